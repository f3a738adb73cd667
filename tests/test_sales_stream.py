"""The sales stream against its meaning: late orders, late lines and replays. The records are made up for the test."""

import tempfile
from datetime import date
from decimal import Decimal

from almacen.streaming import sales, silver
from almacen.streaming.layout import Layout
from tests.helpers import DETALLE, PEDIDOS, line, order

BATCHES = [
    ([order(1), order(2, fecha="2024-01-08", canal=None)], [line(1, 1), line(2, 9, cantidad="2")]),
    ([order(3_000_000, n=1)], [line(3, 1, n=1), line(4, 2, n=1), line(5, 3_000_000, n=1)]),
    # The order of line 2 arrives; line 6 breaks a rule of the fact.
    ([order(9, fecha="2024-01-08", n=2)], [line(6, 2, descuento="1.50", n=2)]),
]
TOTALS = [
    {(7, "web"): (10, 1)},
    {(7, "web"): (30, 3), (8, None): (10, 1)},
    {(7, "web"): (30, 3), (8, None): (10, 1), (8, "web"): (20, 1)},
]


def _daily(rows):
    return {((r["fecha"] - date(2024, 1, 1)).days + 1, r["canal_venta"]): (r["monto_total"], r["lineas"]) for r in rows.collect()}


def test_late_orders_join_and_replays_count_once(spark):
    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for i, (orders, lines) in enumerate(BATCHES):
        silver.process_batch(spark, layout, "pedidos", spark.createDataFrame(orders, PEDIDOS), i, "")
        silver.process_batch(spark, layout, "detalle_pedidos", spark.createDataFrame(lines, DETALLE), i, "")
        query = sales.start(spark, layout)
        query.awaitTermination()
        # No join state to keep for every line and order that ever landed.
        assert not query.lastProgress["stateOperators"]
        assert _daily(sales.ventas_diarias(spark, layout)) == TOTALS[i]
    new = [silver.read_silver(spark, layout, e, since=2) for e in ("detalle_pedidos", "pedidos")]
    sales._add_partials(spark, layout, *new, 2)
    assert _daily(sales.ventas_diarias(spark, layout)) == TOTALS[2]
    changes = spark.read.parquet(f"{layout.root}/sales/ventas_diarias_cambios/batch_0000000002")
    assert _daily(changes) == {(8, "web"): (20, 1)}
    assert tuple(sales.kpi(spark, layout).first()) == (4, Decimal(60), Decimal(12))
