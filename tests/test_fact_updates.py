"""Updates of the sales fact against the fact computed anew. The records are made up for the test."""

import tempfile

import pytest

from almacen.operators import star
from almacen.streaming import fact_updates, silver, versions
from almacen.streaming.layout import Layout
from tests.helpers import DETALLE, PEDIDOS, line, order

MONTHS = [
    ([order(1), order(2, fecha="2024-01-08")], [line(1, 1), line(2, 9, cantidad="2")]),
    ([order(1, total="7", n=1)], [line(1, 1, cantidad="5", n=1), line(3, 1, n=1)]),
    # The order of line 2 arrives; line 4 breaks a rule of the fact.
    ([order(9, fecha="2024-01-08", n=2)], [line(4, 2, descuento="1.50", n=2)]),
    ([order(3_000_000, n=3)], [line(5_000_000, 8, n=3), line(2, 1, n=3)]),
]


def files(spark, layout):
    try:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{layout.gold(fact_updates.TABLE)}/lines")
    except Exception:
        return {}
    return {r["path"]: r["modificationTime"] for r in listed.select("path", "modificationTime").collect()}


def test_updates_equal_the_whole_fact_and_leave_old_files(spark, monkeypatch):
    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    added = []
    for i, (orders, lines) in enumerate(MONTHS):
        silver.process_batch(spark, layout, "pedidos", spark.createDataFrame(orders, PEDIDOS), i, "")
        silver.process_batch(spark, layout, "detalle_pedidos", spark.createDataFrame(lines, DETALLE), i, "")
        before = files(spark, layout)
        if i == 2:
            # The update stops before it is logged, and is done again.
            with monkeypatch.context() as m:
                m.setattr(versions, "append", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    fact_updates.update(spark, layout, "x")
            assert fact_updates.read(spark, layout).count() == 2
        added.append(fact_updates.update(spark, layout, f"2024-0{i + 1}-01"))
        assert fact_updates.update(spark, layout, "again") == 0
        assert before.items() <= files(spark, layout).items()
        whole = star.fact_ventas(silver.read_silver(spark, layout, "detalle_pedidos"), silver.read_silver(spark, layout, "pedidos"))
        rows = lambda df: sorted(map(tuple, df.select(*star.FACT_COLUMNS).collect()))
        assert rows(fact_updates.read(spark, layout)) == rows(whole)
    assert added == [1, 1, 1, 0]
    found = {str(r["fecha"]): (r["lineas"], r["refrescos"], str(r["ultimo_refresco"])) for r in fact_updates.sales_by_date(fact_updates.read(spark, layout)).collect()}
    assert found == {"2024-01-07": (2, 2, "2024-02-01"), "2024-01-08": (1, 1, "2024-03-01")}


def test_a_batch_reads_only_key_ranges_it_has_keys_of(spark, monkeypatch):
    monkeypatch.setattr(silver, "KEY_RANGE", 10)
    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for i, ids in enumerate([(1, 2, 11, -3), (2, 12, 35), (3, 35, 36, -3)]):
        batch = spark.createDataFrame([order(n, n=i) for n in ids], PEDIDOS)
        if i == 2:
            seen = silver.seen_keys(spark, layout, "pedidos", i, batch)
            assert sorted(r[0] for r in seen.collect()) == [-3, 1, 2, 35]
            assert "rango" in seen._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("PushedFilters")[0]
        silver.process_batch(spark, layout, "pedidos", batch, i, "")
    assert sorted(r["order_id"] for r in silver.read_silver(spark, layout, "pedidos").collect()) == [-3, 1, 2, 3, 11, 12, 35, 36]
