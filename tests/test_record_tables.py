"""Landing from record tables. The record is made up for the test."""

import tempfile

from almacen.streaming import bronze
from almacen.streaming.layout import Layout
from tests.helpers import T0


def test_records_of_a_table_are_not_kept_in_memory(spark, monkeypatch):
    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    columns = "_file string, _landed timestamp, _record_no int, fields map<string,string>, broken string"
    records = spark.createDataFrame([("/landing/pedidos/a.json", T0, 1, {"order_id": "1"}, None)], columns)
    kept, land = [], bronze.land
    monkeypatch.setattr(bronze, "land", lambda rows, *rest: kept.append(rows.is_cached) or land(rows, *rest))
    for i, from_table in enumerate((True, False)):
        bronze.store(spark, records, layout, "pedidos", i, "json", from_table=from_table)
    assert kept == [False, True]
    assert bronze.read_bronze(spark, layout, "pedidos").count() == 2
