"""Landed files that move to an archive. Files and records are made up for the test."""

import hashlib
import os
import tempfile

import pytest

from almacen.plans.refresh import read_fact, rebuild, refresh
from almacen.streaming import archive, bronze, versions
from almacen.streaming.layout import Layout
from tests.test_landing_files import _land_one_sale, _write

HEADER = "product_id,nombre_producto\n"


def _places():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return f"{root}/landing", Layout(f"{root}/state"), f"{root}/archive"


def _left(landing):
    return [f for _, _, files in os.walk(landing) for f in files if not f.endswith(".crc")]


def _ids(spark, layout, entity, key):
    return sorted(r[key] for r in bronze.read_bronze(spark, layout, entity).collect())


def test_broken_files_go_to_quarantine_and_may_come_again(spark):
    landing, layout, away = _places()
    names = {"bien [1] año.json": ('[{"order_id": 1}, {"order_id": 1}]', 2), "roto.json": ('[{"order_id": 7}, {"ord', 0), "vacio.json": ("[]", 0)}
    for name, (text, _) in names.items():
        _write(f"{landing}/pedidos/{name}", text, 1_700_000_000)
    archive.land_and_archive(spark, landing, layout, "pedidos", away)
    assert _left(landing) == []
    moved = {r["_source_file"].rsplit("/", 1)[1]: r for r in archive.archived_files(spark, layout, "pedidos").collect()}
    for name, (text, records) in names.items():
        r = moved.pop(name)
        kind = "cuarentena" if name == "roto.json" else "archivo"
        assert (r["destino"], r["registros"], r["bytes"], r["sha256"]) == (kind, records, len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        with open(f"{away}/{kind}/{0:010d}/pedidos/{name}") as f:
            assert f.read() == text
    assert not moved
    # The same name and an older time, whole this time.
    _write(f"{landing}/pedidos/roto.json", '[{"order_id": 7}]', 1_600_000_000)
    archive.land_and_archive(spark, landing, layout, "pedidos", away)
    records = bronze.read_bronze(spark, layout, "pedidos").where("_record_no > 0")
    assert sorted(r["order_id"] for r in records.collect()) == [1, 1, 7]
    assert archive.archived_files(spark, layout, "pedidos").count() == 4
    assert _left(landing) == []


@pytest.mark.parametrize("step, noted", [("stored 0", False), ("stored 0", True), ("moved 0", False)])
def test_a_stop_loses_and_repeats_nothing(spark, monkeypatch, step, noted):
    """A run stops right before or after a step is noted; a new file of an archived name arrives in between."""
    landing, layout, away = _places()
    for i in (1, 2):
        _write(f"{landing}/productos/p{i}.csv", f"{HEADER}{i},x\n", 1_700_000_000 + i)
    append, stops = versions.append, [step]

    def stopping(spark, log, version, value):
        stopped = log == layout.archive_log("productos") and value in stops
        if noted or not stopped:
            append(spark, log, version, value)
        if stopped:
            stops.clear()
            raise RuntimeError("stopped")

    monkeypatch.setattr(versions, "append", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        archive.land_and_archive(spark, landing, layout, "productos", away, max_files=1)
    expected = [1, 2]
    if not os.path.exists(f"{landing}/productos/p1.csv"):
        _write(f"{landing}/productos/p1.csv", f"{HEADER}3,x\n", 1_600_000_000)
        expected.append(3)
    archive.land_and_archive(spark, landing, layout, "productos", away, max_files=1)
    assert _ids(spark, layout, "productos", "product_id") == expected
    assert archive.archived_files(spark, layout, "productos").agg({"registros": "sum"}).first()[0] == len(expected)
    assert len(_left(away)) == len(expected) and _left(landing) == []


def test_a_file_replaced_after_it_was_read_lands_again(spark, monkeypatch):
    landing, layout, away = _places()
    path = f"{landing}/productos/p.csv"
    _write(path, f"{HEADER}1,x\n", 1_700_000_000)
    store = bronze.store

    def replaced(*args):
        store(*args)
        if args[4] == 0:
            _write(path, f"{HEADER}2,x\n", 1_700_000_005)

    monkeypatch.setattr(bronze, "store", replaced)
    archive.land_and_archive(spark, landing, layout, "productos", away)
    assert _ids(spark, layout, "productos", "product_id") == [1, 2] and _left(landing) == []


def test_refresh_archives_and_a_rebuild_reads_the_archive(spark):
    landing, layout, away = _places()
    _land_one_sale(landing)
    refresh(spark, landing, layout.root, archive_dir=away)
    sales = read_fact(spark, layout.root).collect()
    assert len(sales) == 1 and _left(landing) == []
    with pytest.raises(ValueError, match="archived"):
        refresh(spark, landing, layout.root)
    rebuild(spark, f"{away}/archivo/*", layout.root)
    assert read_fact(spark, layout.root).collect() == sales
    # Batches of the archive go on after those of the rebuild.
    _write(f"{landing}/detalle_pedidos/l2.json", '[{"order_item_id": 2, "order_id": 5, "product_id": 9, "cantidad": "1", "precio_unitario": "10.00", "descuento": "0"}]', 1_600_000_000)
    refresh(spark, landing, layout.root, archive_dir=away)
    assert sorted(r["order_item_id"] for r in read_fact(spark, layout.root).collect()) == [1, 2]
