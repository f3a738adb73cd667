"""Gold layer: the star schema.

Three dimensions keyed by natural ids (``*_key`` is a copy of the id; no
history is kept) and one sales fact at order-line grain. No gold table reads
another gold table: each is computed from silver, and each is published only
after its fail rules pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.functions.calendar import calendar_columns, date_from_key, date_key
from almacen.model import RULES
from almacen.operators.quality import enforce

DIM_CLIENTE_COLUMNS = [
    "customer_id",
    "nombre",
    "apellido",
    "email",
    "ciudad",
    "pais",
    "fecha_registro",
    "segmento",
]
DIM_PRODUCTO_COLUMNS = [
    "product_id",
    "nombre_producto",
    "categoria",
    "subcategoria",
    "precio_unitario",
    "proveedor",
    "stock_actual",
]
FACT_COLUMNS = [
    "order_item_id",
    "order_id",
    "customer_key",
    "product_key",
    "date_key",
    "cantidad",
    "precio_unitario",
    "descuento",
    "monto_total",
    "canal_venta",
    "estado_pedido",
]


def dim_cliente_candidates(clientes: DataFrame) -> DataFrame:
    return clientes.select(F.col("customer_id").alias("customer_key"), *DIM_CLIENTE_COLUMNS)


def dim_cliente(clientes: DataFrame) -> DataFrame:
    """Customer dimension; added columns such as ``telefono`` are left out."""
    return enforce(dim_cliente_candidates(clientes), RULES["dim_cliente"])


def dim_producto_candidates(productos: DataFrame) -> DataFrame:
    return productos.select(F.col("product_id").alias("product_key"), *DIM_PRODUCTO_COLUMNS)


def dim_producto(productos: DataFrame) -> DataFrame:
    """Product dimension."""
    return enforce(dim_producto_candidates(productos), RULES["dim_producto"])


def dim_fecha_candidates(pedidos: DataFrame) -> DataFrame:
    days = pedidos.select(F.col("fecha_pedido").alias("fecha")).distinct()
    return days.select("fecha", *[c.alias(n) for n, c in calendar_columns("fecha").items()])


def dim_fecha(pedidos: DataFrame) -> DataFrame:
    """Date dimension: one row per distinct order date (sparse: only days with orders)."""
    return enforce(dim_fecha_candidates(pedidos), RULES["dim_fecha"])


def net_amount(cantidad: str, precio: str, descuento: str):
    """``cantidad * precio * (1 - descuento)``, exact and unrounded.

    The literal 1 must be an integer: a fractional literal would turn the
    decimal arithmetic into double.
    """
    amount = F.col(cantidad) * F.col(precio) * (F.lit(1) - F.col(descuento))
    return amount.cast("decimal(28,4)")


def fact_ventas_candidates(detalle: DataFrame, pedidos: DataFrame, line_marks: Sequence[str] = (), order_marks: Sequence[str] = ()) -> DataFrame:
    """Order lines joined to their order headers, before the fact rules.

    Columns named as marks of a line or an order follow those of the fact.

    An inner equi-join on ``order_id``: lines without a surviving order and
    orders without lines give nothing. Both sides are large, so Spark
    shuffles both on ``order_id`` (a sort-merge join); adaptive execution
    splits any skewed partition.
    """
    orders = pedidos.select(
        "order_id",
        F.col("customer_id").alias("customer_key"),
        date_key("fecha_pedido").alias("date_key"),
        "canal_venta",
        "estado_pedido",
        *order_marks,
    )
    lines = detalle.select(
        "order_item_id",
        "order_id",
        F.col("product_id").alias("product_key"),
        "cantidad",
        "precio_unitario",
        "descuento",
        *line_marks,
    )
    joined = lines.join(orders, "order_id", "inner")
    return joined.select(
        *[net_amount("cantidad", "precio_unitario", "descuento").alias(c) if c == "monto_total" else c for c in FACT_COLUMNS], *order_marks, *line_marks
    )


def fact_ventas(detalle: DataFrame, pedidos: DataFrame) -> DataFrame:
    """The sales fact, one row per surviving order line, with its net amount."""
    return enforce(fact_ventas_candidates(detalle, pedidos), RULES["fact_ventas"])


def date_from_key_column(k: str):
    """The calendar date of an integer ``yyyymmdd`` key column."""
    return date_from_key(k)
