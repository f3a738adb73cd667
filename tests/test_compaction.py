"""Tables keep their rows while small files are merged between refreshes. The records are made up for the test."""

import tempfile
from collections import Counter

import pytest

from almacen.plans import refresh as plan
from almacen.streaming import bronze, compaction, silver, versions
from almacen.streaming.layout import Layout
from tests.helpers import CLIENTES, customer


def test_refreshes_go_on_over_merged_files(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    layout = Layout(f"{root}/state")
    landed, refreshed = [], []

    def refresh(*rows):
        landed.extend(rows)
        spark.createDataFrame(list(rows), CLIENTES).repartition(3).write.mode("append").parquet(f"{root}/landing/clientes")
        stream = bronze.record_table_stream(spark, f"{root}/landing/clientes", "clientes")
        bronze.start(spark, stream, layout, "clientes").awaitTermination()
        silver.start(spark, layout, "clientes").awaitTermination()
        refreshed.append(1)

    def same_rows():
        rows = lambda df: Counter(map(tuple, df.select("customer_id", "email", "_record_no").collect()))
        assert rows(bronze.read_bronze(spark, layout, "clientes")) == Counter((r[0], r[3], r[-1]) for r in landed)
        kept = silver.read_silver(spark, layout, "clientes").select("customer_id").collect()
        assert sorted(r[0] for r in kept) == sorted({r[0] for r in landed})

    refresh(customer(1), customer(1), customer(2, rec=2))
    refresh(customer(3, n=1), customer(2, email="new@mail.com", n=1, rec=2))
    for layer in ("bronze", "silver"):
        before, after = compaction.compact(spark, layout, layer, "clientes")
        assert before > after == 1
        assert compaction.compact(spark, layout, layer, "clientes") == (1, 1)
    same_rows()
    refresh(customer(4, n=2), customer(1, n=2, rec=2))
    same_rows()

    # A compaction that stops before its list is logged leaves the table as it was.
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(versions, "append", stop)
        with pytest.raises(RuntimeError):
            compaction.compact(spark, layout, "bronze", "clientes")
    same_rows()
    found = {(r["capa"], r["tabla"]): r for r in plan.compact(spark, layout).collect()}
    assert len(found) == 8 and found["bronze", "clientes_raw"]["filas"] == len(landed)
    assert found["silver", "clientes"]["archivos_despues"] == 1 and found["silver", "pedidos"]["filas"] == 0
    same_rows()


def test_large_files_stay_and_no_two_small_ones_do(spark):
    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = spark.range(20000).selectExpr("id as customer_id", "sha2(string(id), 256) as nombre")
    rows.coalesce(1).write.parquet(f"{layout.silver('clientes')}/batch_0000000000")
    rows.limit(9000).repartition(40).write.parquet(f"{layout.silver('clientes')}/batch_0000000001")
    limit = 100_000
    large = {r["path"] for r in compaction.data_files(spark, layout, "silver", "clientes").collect() if r["length"] >= limit}
    assert len(large) == 1
    compaction.compact(spark, layout, "silver", "clientes", small_file=limit)
    files = compaction.data_files(spark, layout, "silver", "clientes").collect()
    assert large < {r["path"] for r in files} and sum(r["length"] < limit for r in files) <= 1
    assert compaction.read_table(spark, layout, "silver", "clientes", "customer_id long").count() == 29000
