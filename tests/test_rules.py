"""Rules, cleaning and semantics on small tables built here.

Names, emails and values below are made up for the tests.
"""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from almacen.functions.parsing import parse_date, parse_decimal, parse_int, trim_spaces
from almacen.operators import reports
from tests.helpers import customer, line, order, product, warehouse


def test_parsers(spark):
    df = spark.createDataFrame(
        [("3.0",), ("two",), ("10%",), ("132.705",), ("2024-02-30",), ("04/10/2023",), ("-3.9",), ("245,21",), (None,)], "s string"
    )
    out = df.select(
        "s", parse_int("s").alias("i"), parse_decimal("s", 10, 2).alias("d"), parse_date("s").alias("dt")
    ).collect()
    got = {r["s"]: (r["i"], r["d"], r["dt"]) for r in out}
    assert got["3.0"] == (3, Decimal("3.00"), None)
    assert got["two"] == (None, None, None)
    assert got["10%"] == (None, None, None)
    assert got["132.705"][1] == Decimal("132.71")
    assert got["-3.9"][0] == -3
    assert got["245,21"][1] is None
    assert got["2024-02-30"][2] is None and got["04/10/2023"][2] is None
    assert got[None] == (None, None, None)


def test_trim_removes_spaces_only(spark):
    row = spark.createDataFrame([("\t a   ",)], "s string").select(trim_spaces("s").alias("t")).first()
    assert row["t"] == "\t a  "


def test_customer_rules(spark):
    w = warehouse(
        spark,
        clientes=[
            customer(1, email="  A.B@Mail.COM  ", nombre="  Ana "),
            customer(2, email="a@localhost"),
            customer(3, segmento="VIP"),
            customer(4, email="nodomain.com"),
            customer(5, segmento=None),
        ],
    )
    silver = {r["customer_id"]: r for r in w.clientes.collect()}
    assert set(silver) == {1, 3, 5}
    assert silver[1]["email"] == "a.b@mail.com" and silver[1]["nombre"] == "Ana"
    warned = {(r["tabla"], r["clave"]) for r in reports_warn(w)}
    assert ("clientes", 3) in warned and ("clientes", 5) in warned


def reports_warn(w):
    from almacen.plans.quality import expect_warn

    return expect_warn(w).collect()


def test_dedup_runs_before_rules(spark):
    # The first record has a bad email; its corrected resend lands later.
    w = warehouse(spark, clientes=[customer(7, email="bad", n=0), customer(7, n=5)])
    assert w.clientes.count() == 0
    from almacen.plans.quality import expect_drop

    dropped = expect_drop(w).collect()
    assert [(r["tabla"], r["regla"], r["clave"]) for r in dropped] == [("clientes", "valid_email_format", 7)]


def test_first_seen_keeps_first_arrival(spark):
    w = warehouse(spark, pedidos=[order(1, total="5.00", n=3), order(1, total="9.00", n=1), order(1, total="7.00", n=1, rec=2)])
    assert w.pedidos.first()["total_pedido"] == Decimal("9.00")


def test_fail_rule_aborts(spark):
    w = warehouse(spark, pedidos=[order(None)])
    with pytest.raises(PySparkException):
        w.pedidos.collect()


def test_line_without_keys_fails_rather_than_drops(spark):
    w = warehouse(spark, detalle=[line(1, None, cantidad="0")])
    with pytest.raises(PySparkException):
        w.detalle_pedidos.collect()


def test_net_amount_and_fact_rules(spark):
    w = warehouse(
        spark,
        pedidos=[order(10)],
        detalle=[
            line(1, 10, cantidad="3", precio="10.10", descuento="0.15"),
            line(2, 10, precio="-1", descuento="1.00"),
            line(3, 10, descuento="1.50"),
            line(4, 10, descuento=None),
            line(5, 99),
        ],
    )
    fact = {r["order_item_id"]: r for r in w.fact_ventas.collect()}
    assert set(fact) == {1, 2}
    assert fact[1]["monto_total"] == Decimal("25.7550")
    assert fact[2]["monto_total"] == Decimal("0.0000")
    assert dict(w.fact_ventas.dtypes)["monto_total"] == "decimal(28,4)"


def test_date_dimension(spark):
    w = warehouse(spark, pedidos=[order(1, fecha="2024-01-07"), order(2, fecha="2024-01-07")])
    row = w.dim_fecha.collect()
    assert len(row) == 1
    r = row[0]
    assert (r["date_key"], r["nombre_mes"], r["dia_semana"], r["es_fin_de_semana"], r["trimestre"]) == (
        20240107,
        "January",
        "Sunday",
        True,
        1,
    )


def test_null_order_date_fails_date_dimension(spark):
    w = warehouse(spark, pedidos=[order(1, fecha="2024-02-30")])
    assert w.pedidos.first()["fecha_pedido"] is None
    with pytest.raises(PySparkException):
        w.dim_fecha.collect()


def test_kpis_per_line(spark):
    w = warehouse(
        spark,
        pedidos=[order(1, estado="cancelado")],
        detalle=[line(1, 1, precio="10.00"), line(2, 1, precio="30.00")],
    )
    r = reports.kpi_resumen(w.fact_ventas).first()
    assert (r["total_pedidos"], r["monto_total"], r["ticket_promedio"]) == (1, Decimal("40.0000"), Decimal("20.00"))


def test_kpis_on_empty_fact(spark):
    w = warehouse(spark)
    r = reports.kpi_resumen(w.fact_ventas).first()
    assert (r["total_pedidos"], r["monto_total"], r["ticket_promedio"]) == (0, None, None)


def test_namesakes_merge_and_ties_break_on_keys(spark):
    clientes = [customer(i, nombre=f"N{i:02d}", apellido="X") for i in range(1, 12)]
    clientes += [customer(20, nombre="Ana", apellido="Rojas"), customer(21, nombre="Ana", apellido="Rojas")]
    pedidos = [order(100 + i, cid=i) for i in range(1, 12)] + [order(200, cid=20), order(201, cid=21)]
    detalle = [line(1000 + i, 100 + i) for i in range(1, 12)] + [line(2000, 200, precio="30"), line(2001, 201, precio="30")]
    w = warehouse(spark, clientes=clientes, pedidos=pedidos, detalle=detalle)
    top = reports.top_clientes(w.fact_ventas, w.dim_cliente).collect()
    assert (top[0]["nombre"], top[0]["monto_total"]) == ("Ana", Decimal("60.0000"))
    assert [r["nombre"] for r in top[1:]] == [f"N{i:02d}" for i in range(1, 10)]


def test_report_totals_may_differ(spark):
    w = warehouse(
        spark,
        clientes=[customer(1), customer(2, email="broken")],
        productos=[product(1), product(2, precio="0")],
        pedidos=[order(1, cid=1), order(2, cid=2)],
        detalle=[line(1, 1, pid=1), line(2, 1, pid=2), line(3, 2, pid=1)],
    )
    r = reports.report_totals_check(w.fact_ventas, w.dim_producto, w.dim_cliente, w.dim_fecha).first()
    assert r["por_mes"] == r["por_canal"] == r["kpi"] == Decimal("30.0000")
    assert r["por_categoria"] == Decimal("20.0000") and r["por_cliente"] == Decimal("20.0000")


def test_quality_report_counts_every_rule(spark):
    from almacen.plans.quality import quality_report

    w = warehouse(spark, clientes=[customer(1), customer(2, segmento="VIP")], pedidos=[order(1)], detalle=[line(1, 1)])
    rows = quality_report(w).collect()
    assert len(rows) == 21
    seg = [r for r in rows if r["regla"] == "valid_segmento"][0]
    assert (seg["aprobadas"], seg["fallidas"], seg["severidad"]) == (1, 1, "warn")


def test_no_python_udf_in_report_plans(spark):
    w = warehouse(spark, pedidos=[order(1)], detalle=[line(1, 1)])
    plan = reports.ventas_por_categoria(w.fact_ventas, w.dim_producto)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan


def test_listing_a_missing_key_does_not_stop_the_listing(spark):
    from almacen.plans.quality import expect_fail, quality_report

    w = warehouse(spark, pedidos=[order(None), order(1)], detalle=[line(1, 1)])
    assert ("pedidos", "pk_order_id_not_null", None) in [tuple(r) for r in expect_fail(w).collect()]
    counts = {r["regla"]: (r["aprobadas"], r["fallidas"]) for r in quality_report(w).collect()}
    assert counts["pk_order_id_not_null"] == (1, 1)


def test_reports_read_only_the_columns_they_use(spark, small_dir):
    from almacen import jobs

    plan = jobs.kpi_resumen(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for unused in ("canal_venta", "estado_pedido", "cupon"):
        assert unused not in plan
