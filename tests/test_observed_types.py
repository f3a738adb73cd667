"""Observed column types, whatever way files are grouped. The values are made up for the test."""

import datetime as dt
import tempfile

import pytest

from almacen.streaming import observed_types
from almacen.streaming.layout import Layout, batch_dir
from tests.helpers import day

VALUES = {
    "entero": ["1", None, "-9223372036854775808", "+007"],
    "largo": ["1", "2", "9223372036854775808", "3"],
    "precio": ["0.10", "5", "-1.5", None],
    "fecha": [None, "2024-02-29", "2024-12-31", "2024-01-01"],
    "fecha_mala": ["2024-01-01", "2024-02-30", "2024-01-01", "x"],
    "mezcla": ["2024-01-01", None, "7", "2024-01-01"],
    "texto": ["1", " 1", "1.", ""],
    "nada": [None] * 4,
}
EXPECTED = {
    "entero": ("bigint", 3, 0, 0, 0, 1, 0),
    "largo": ("decimal", 3, 1, 0, 0, 0, 2),
    "precio": ("decimal", 1, 2, 0, 0, 1, 0),
    "fecha": ("date", 0, 0, 3, 0, 1, 1),
    "fecha_mala": ("string", 0, 0, 2, 2, 0, 1),
    "mezcla": ("string", 1, 0, 2, 0, 1, 2),
    "texto": ("string", 1, 0, 0, 3, 0, 1),
    "nada": (None, 0, 0, 0, 0, 4, None),
}


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3]], [[3, 1], [2], [0]]])
def test_types_of_all_values(spark, batches):
    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for i, days in enumerate(batches):
        rows = [(day(n), {c: v[n] for c, v in VALUES.items()}) for n in days]
        landed = spark.createDataFrame(rows, "_landed timestamp, fields map<string,string>")
        observed_types.observe(landed).write.parquet(batch_dir(layout.observed_types("pedidos"), i))
    found = {r["columna"]: tuple(r)[2:] for r in observed_types.read(spark, layout, "pedidos").collect()}
    since = lambda n: None if n is None else day(n).replace(tzinfo=None)
    assert found == {c: (*e[:-1], since(e[-1])) for c, e in EXPECTED.items()}


def test_landed_tables(spark, small_dir):
    from almacen.streaming import jobs

    found = {(r["entidad"], r["columna"]): r for r in jobs.tipos_observados(spark, small_dir).collect()}
    raw = spark.read.parquet(f"{small_dir}/pedidos_raw.parquet")
    assert {c for e, c in found if e == "pedidos"} == {c for c in raw.columns if not c.startswith("_")}
    assert found["pedidos", "order_id"]["tipo"] == "bigint" and found["pedidos", "fecha_pedido"]["tipo"] == "date"
    for c in ("total_pedido", "cupon"):
        assert found["pedidos", c]["nulos"] == raw.where(f"{c} is null").count()
    assert isinstance(found["clientes", "segmento"]["desde"], dt.datetime)
