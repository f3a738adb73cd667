"""Later versions of landed records. The records are made up for the tests."""

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from almacen import jobs
from almacen.operators import history
from almacen.streaming import customer_history
from almacen.streaming.layout import Layout
from tests.helpers import CLIENTES, customer, line, order, product, warehouse


def test_customer_versions(spark):
    records = [
        customer(1, ciudad="Lima", n=0), customer(1, ciudad="Lima", n=1), customer(1, ciudad="Cusco", n=2, rec=1),
        customer(1, ciudad="Puno", n=2, rec=2), customer(1, ciudad="Puno", n=2, rec=2), customer(1, email="bad", n=3), customer(1, ciudad="Lima", n=4),
        customer(2, email="bad", n=0), customer(2, n=5),
    ]
    rows = history.historia_clientes(warehouse(spark, clientes=records).clientes_raw).orderBy("customer_id", "valido_desde").collect()
    assert [(r["customer_id"], r["ciudad"], r["vigente"]) for r in rows] == [(1, "Lima", False), (1, "Puno", False), (1, "Lima", True), (2, "Lima", True)]
    assert rows[0]["valido_hasta"] == rows[1]["valido_desde"] and rows[2]["valido_hasta"] is None


def test_history_updated_in_steps_equals_one_made_at_once(spark, monkeypatch):
    monkeypatch.setattr(customer_history, "CUSTOMER_RANGE", 10)
    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    steps = [
        [customer(1), customer(11), customer(25, email="bad")],
        [customer(1, n=1), customer(1, ciudad="Cusco", n=2), customer(12, n=2)],
        [customer(1, n=3), customer(25, n=3), customer(12, email="bad", n=4)],
    ]
    landed = []
    for i, rows in enumerate(steps):
        landed += rows
        customer_history.merge(spark, layout, spark.createDataFrame(rows, CLIENTES), i)
        # A batch that is replayed changes nothing.
        customer_history.merge(spark, layout, spark.createDataFrame(rows, CLIENTES), i)
        found = customer_history.read(spark, layout)
        whole = history.historia_clientes(spark.createDataFrame(landed, CLIENTES))
        assert found.columns == whole.columns and sorted(found.collect(), key=str) == sorted(whole.collect(), key=str)
    touched = {r[0] for r in spark.read.parquet(f"{layout.history('clientes')}").where("lote = 2").select("rango").distinct().collect()}
    assert touched == {0, 2}


def test_corrected_records_recover_sales(spark):
    w = warehouse(
        spark,
        pedidos=[order(1), order(2, total="-1"), order(2, n=3), order(3, total="-1")],
        detalle=[line(10, 1), line(11, 1, cantidad="0"), line(11, 1, cantidad="2", n=2), line(20, 2), line(30, 3)],
    )
    rows = history.recuperar_ventas_rechazadas(w.pedidos_raw, w.detalle_pedidos_raw).collect()
    assert {(r["order_item_id"], r["pedido_recuperado"], r["linea_recuperada"]) for r in rows} == {(11, False, True), (20, True, False)}


def test_recovered_sales_read_each_table_once(spark, small_dir):
    plan = jobs.recuperar_ventas_rechazadas(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2


def test_newest_valid_records_replace_older_ones(spark):
    w = warehouse(
        spark,
        pedidos=[order(1, n=0), order(1, estado="cancelado", n=5), order(1, total="-1", n=6), order(2), order(4)],
        detalle=[line(10, 1), line(11, 2), line(12, 2), line(12, 2, cantidad="3", n=4), line(13, 2, cantidad="0"), line(13, 2, n=2), line(14, 4), line(14, 9, n=1)],
    )
    rows = {r["order_item_id"]: r for r in history.ventas_vigentes(w.fact_ventas, w.pedidos_raw, w.detalle_pedidos_raw).collect()}
    assert {i: r["cambio"] for i, r in rows.items()} == {10: "corregida", 11: "igual", 12: "corregida", 13: "nueva"}
    assert rows[10]["estado_pedido"] == "cancelado" and rows[12]["cantidad"] == 3
    without_fact = history.ventas_vigentes(None, w.pedidos_raw, w.detalle_pedidos_raw).collect()
    assert {r["order_item_id"]: r for r in without_fact} == rows and len(without_fact) == len(rows)


def test_a_sale_moved_to_another_order_is_a_correction(spark):
    """A line goes to another order; the fact lacks another one, whose first order was invalid."""
    w = warehouse(
        spark,
        pedidos=[order(1), order(2), order(3, total="-1")],
        detalle=[line(10, 1), line(10, 2, n=1), line(11, 3), line(11, 2, n=1), line(12, 2), line(12, 2)],
    )
    for fact in (w.fact_ventas, None):
        rows = history.ventas_vigentes(fact, w.pedidos_raw, w.detalle_pedidos_raw).collect()
        assert sorted((r["order_item_id"], r["order_id"], r["cambio"]) for r in rows) == [(10, 2, "corregida"), (11, 2, "nueva"), (12, 2, "igual")]


def test_newest_sales_read_each_table_once(spark, small_dir, monkeypatch):
    plans = []
    store = history.stored
    monkeypatch.setattr(history, "stored", lambda df, purpose: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df, purpose))
    jobs.ventas_vigentes(spark, small_dir).collect()
    assert [p.count("Relation [") for p in plans] == [2]


def test_sales_keep_the_data_of_their_date(spark):
    """Orders of 7 January, day 6; customers and products change before and after."""
    w = warehouse(
        spark,
        clientes=[customer(1, ciudad="Lima", n=2), customer(1, ciudad="Cusco", n=6, rec=1), customer(1, ciudad="Puno", n=6, rec=2), customer(1, ciudad="Ica", n=7), customer(2, ciudad="Ica", n=9, rec=1), customer(2, ciudad="Lima", n=9, rec=2), customer(3, email="bad")],
        productos=[product(1, precio="5.00", n=8), product(1, precio="0", n=1), product(1, precio="6.00", n=9)],
        pedidos=[order(1, cid=1), order(2, cid=2), order(3, cid=3)],
        detalle=[line(10, 1), line(20, 2), line(30, 3, pid=77)],
    )
    rows = {r["order_item_id"]: r for r in history.ventas_a_su_fecha(w.fact_ventas, w.clientes_raw, w.productos_raw).collect()}
    assert {i: r["ciudad"] for i, r in rows.items()} == {10: "Puno", 20: "Ica", 30: None}
    assert rows[10]["precio_lista"] == Decimal("5.00") and rows[30]["precio_lista"] is None


def test_months_grow_as_records_land(spark):
    w = warehouse(spark, pedidos=[order(1, n=0), order(2, n=40)], detalle=[line(10, 1), line(11, 1, n=70), line(20, 2)])
    rows = history.maduracion_ventas_mensuales(w.fact_ventas, w.pedidos_raw, w.detalle_pedidos_raw).orderBy("mes_llegada").collect()
    assert [(r["mes_llegada"].month, r["lineas"], r["monto_acumulado"]) for r in rows] == [(1, 1, Decimal(10)), (2, 1, Decimal(20)), (3, 1, Decimal(30))]


def test_laws_on_the_landed_tables(spark, small_dir):
    fact = jobs.fact_ventas(spark, small_dir)
    recovered = jobs.recuperar_ventas_rechazadas(spark, small_dir)
    assert recovered.count() > 0 and recovered.join(fact, "order_item_id", "left_semi").count() == 0
    grown = jobs.maduracion_ventas_mensuales(spark, small_dir).agg(F.sum("monto_nuevo"), F.sum("lineas")).first()
    assert tuple(grown) == tuple(fact.agg(F.sum("monto_total"), F.count("*")).first())
    current = jobs.historia_clientes(spark, small_dir).where("vigente")
    assert jobs.dim_cliente(spark, small_dir).join(current, "customer_id", "left_anti").count() == 0
