"""Columns and values of landed records against their stored types. The records are made up for the tests."""

from almacen.sources.landing import rescued_values, schema_evolution, schema_inference
from tests.helpers import customer, day, order, product, warehouse


def _landed(spark):
    w = warehouse(spark, clientes=[customer(1, n=0), customer(2, n=1)], pedidos=[order(1, n=0), order(2, n=1, cupon="A1")])
    header = "customer_id,nombre,email"
    files = spark.createDataFrame(
        [("/c0", "clientes", header, day(0)), ("/c1", "clientes", "customer_id,nombre,telefono,email", day(1)), ("/o0", "pedidos", None, day(0)), ("/o1", "pedidos", None, day(1))],
        "_source_file string, entidad string, encabezado string, _landed_at timestamp",
    )
    return files, {"clientes": w.clientes_raw, "pedidos": w.pedidos_raw}


def test_columns_are_ordered_by_first_landing(spark):
    rows = schema_inference(*_landed(spark)).orderBy("entidad", "ordinal").collect()
    assert [(r["columna"], r["tipo"]) for r in rows if r["entidad"] == "clientes"] == [
        ("customer_id", "bigint"), ("nombre", "string"), ("email", "string"), ("telefono", "string")
    ]
    assert [r["columna"] for r in rows if r["entidad"] == "pedidos"][-2:] == ["total_pedido", "cupon"]


def test_added_columns_count_the_rows_before_and_after(spark):
    rows = schema_evolution(*_landed(spark)).collect()
    assert {(r["entidad"], r["columna"], r["filas_previas"], r["filas_posteriores"]) for r in rows} == {
        ("clientes", "telefono", 1, 1), ("pedidos", "cupon", 1, 1)
    }


def test_values_that_do_not_fit_are_listed(spark):
    w = warehouse(spark, productos=[product(1, precio="12,5", stock="many"), product(2), product(3, precio=None)])
    rows = rescued_values(w.productos_raw, "productos").collect()
    assert {(r["clave"], r["columna"], r["valor"]) for r in rows} == {(1, "precio_unitario", "12,5"), (1, "stock_actual", "many")}
