"""What the landed records say beyond the version that silver keeps.

Silver holds the first record of each key. These jobs follow the later ones:
customer data over time, sales that a corrected record would recover, and how
the figure of a month grew as records landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.functions.calendar import date_from_key
from almacen.model import ARRIVAL_ORDER, ENTITIES, RULES
from almacen.operators import star
from almacen.operators.audit import utc_date
from almacen.operators.cleanse import CLEANERS
from almacen.operators.dedup import first_seen
from almacen.operators.quality import DROP, FAIL, enforce, passes
from almacen.operators.reports import MONEY
from almacen.session import stored


def _valid(entity: str):
    return passes([r for r in RULES[entity] if r.severity == DROP])


def valid_customers(clientes_raw: DataFrame) -> DataFrame:
    """Cleaned customer records without those that break the email rule."""
    return CLEANERS["clientes"](clientes_raw).where(_valid("clientes") & F.col("customer_id").isNotNull())


def customer_versions(records: DataFrame) -> DataFrame:
    """Versions of each customer's data from cleaned records.

    Of records landed at the same time the last one counts; a version begins
    where a column changes. A version may stand in for the records that it was
    made of, as one landed when it began.
    """
    same_time = Window.partitionBy("customer_id", "_landed_at").orderBy(F.desc("_record_no"), F.desc("_source_file"))
    records = records.withColumn("nth", F.row_number().over(same_time)).where("nth = 1")
    data = star.DIM_CLIENTE_COLUMNS
    arrivals = Window.partitionBy("customer_id").orderBy("_landed_at")
    values = F.struct(*data)
    begins = records.withColumn("same", F.lag(values).over(arrivals).eqNullSafe(values)).where("not same")
    until = F.lead("_landed_at").over(arrivals)
    return begins.select(*data, F.col("_landed_at").alias("valido_desde"), until.alias("valido_hasta"), until.isNull().alias("vigente"))


def historia_clientes(clientes_raw: DataFrame) -> DataFrame:
    """Every version of each customer's data, with the period in which it was valid."""
    return customer_versions(valid_customers(clientes_raw))


def recuperar_ventas_rechazadas(pedidos_raw: DataFrame, detalle_raw: DataFrame) -> DataFrame:
    """Sales lines lost because the first record of the line or of its order was invalid, from the first valid ones."""

    def first_valid(raw: DataFrame, entity: str, mark: str) -> DataFrame:
        arrivals = Window.partitionBy(ENTITIES[entity].key).orderBy(*ARRIVAL_ORDER)
        records = CLEANERS[entity](raw).withColumn("valid", _valid(entity))
        return first_seen(records.withColumn(mark, ~F.first("valid").over(arrivals)).where("valid"), ENTITIES[entity].key)

    orders = first_valid(pedidos_raw, "pedidos", "pedido_recuperado")
    lines = first_valid(detalle_raw, "detalle_pedidos", "linea_recuperada")
    sales = star.fact_ventas_candidates(lines, orders, ["linea_recuperada"], ["pedido_recuperado"])
    return enforce(sales, RULES["fact_ventas"]).where("order_item_id is not null and (pedido_recuperado or linea_recuperada)")


def _first_and_newest(raw: DataFrame, entity: str, columns: list[str], first: str, newest: str) -> DataFrame:
    """The first record of each key, if valid, and its newest valid one, marked as such; one row where both say the same.

    Fail rules hold for first records, as in silver. Each task reduces the records of a key before the shuffle.
    """
    key, arrived = ENTITIES[entity].key, F.struct(*ARRIVAL_ORDER, F.struct(*columns).alias("record"))
    found = CLEANERS[entity](raw).groupBy(key).agg(F.min(arrived).alias("a"), F.max(F.when(_valid(entity), arrived)).alias("b"))
    found = found.select(key, F.col("a.record").alias("a"), F.col("b.record").alias("b"))
    same = F.col("a").eqNullSafe(F.col("b"))
    marked = lambda record, is_first, is_newest: F.struct(F.col(record).alias("record"), is_first.alias(first), is_newest.alias(newest))
    other = F.when(~same & F.col("b").isNotNull(), marked("b", F.lit(False), F.lit(True)))
    rows = found.select(key, F.inline(F.array_compact(F.array(marked("a", F.lit(True), same), other)))).select(key, "record.*", first, newest)
    guards = [F.when(F.col(first) & ~r.ok(), F.raise_error(r.message()).cast("boolean")) for r in RULES[entity] if r.severity == FAIL]
    return rows.where(F.coalesce(*guards, _valid(entity)))


def ventas_vigentes(fact: DataFrame | None, pedidos_raw: DataFrame, detalle_raw: DataFrame) -> DataFrame:
    """Sales by the newest valid record of each order and line, and how they differ from the fact.

    ``cambio`` is ``nueva`` for lines that the fact lacks, ``igual`` or ``corregida``.
    Without a ``fact``, they are compared with the one that the same records give. It
    comes from the same pass over them, and only sales with resent records are looked up.
    """
    lines = _first_and_newest(detalle_raw, "detalle_pedidos", ["order_id", "product_id", "cantidad", "precio_unitario", "descuento"], "first_line", "newest_line")
    orders = _first_and_newest(pedidos_raw, "pedidos", ["customer_id", "fecha_pedido", "canal_venta", "estado_pedido", "total_pedido"], "first_order", "newest_order")
    candidates = star.fact_ventas_candidates(lines, orders, ["first_line", "newest_line"], ["first_order", "newest_order"])
    in_fact, is_newest = F.expr("first_line and first_order"), F.expr("newest_line and newest_order")
    sales = enforce(candidates.where(in_fact | is_newest if fact is None else is_newest), RULES["fact_ventas"])
    unchanged = None
    if fact is None:
        sales = stored(sales.select(*star.FACT_COLUMNS, in_fact.alias("in_fact"), is_newest.alias("is_newest")), "newest-sales")
        unchanged = sales.where("in_fact and is_newest").select(*star.FACT_COLUMNS, F.lit("igual").alias("cambio"))
        fact, sales = sales.where("in_fact and not is_newest"), sales.where("is_newest and not in_fact")
    columns = F.struct(*star.FACT_COLUMNS)
    published = fact.select(F.col("order_item_id").alias("published_id"), columns.alias("published"))
    change = F.when(F.col("published").isNull(), "nueva").when(columns == F.col("published"), "igual").otherwise("corregida")
    compared = sales.join(published, F.col("order_item_id") == F.col("published_id"), "left").select(*star.FACT_COLUMNS, change.alias("cambio"))
    return compared if unchanged is None else unchanged.unionByName(compared)


def _by_date(raw: DataFrame, entity: str, columns: list[str]) -> DataFrame:
    """``id, desde, hasta, datos``: which data of a customer or product hold on a date.

    On each date it is the last valid record landed by then; before the first
    one has landed, it is that one.
    """
    records = CLEANERS[entity](raw).where(_valid(entity)).select(
        F.col(ENTITIES[entity].key).alias("id"), utc_date("_landed_at").alias("desde"), F.struct(*ARRIVAL_ORDER).alias("arrival"), F.struct(*columns).alias("datos")
    )
    daily = records.groupBy("id", "desde").agg(F.max_by("datos", "arrival").alias("datos"), F.min_by("datos", "arrival").alias("first"))
    dates = Window.partitionBy("id").orderBy("desde")
    periods = daily.select("id", "desde", F.lead("desde").over(dates).alias("hasta"), "datos", "first", F.lag("desde").over(dates).isNull().alias("begins"))
    earlier = periods.where("begins").select("id", F.lit(None).cast("date").alias("desde"), F.col("desde").alias("hasta"), F.col("first").alias("datos"))
    return periods.select("id", "desde", "hasta", "datos").unionByName(earlier)


def ventas_a_su_fecha(fact: DataFrame, clientes_raw: DataFrame, productos_raw: DataFrame) -> DataFrame:
    """Sales lines with the customer and product data that held on their order date."""
    sales = fact.select("order_item_id", date_from_key("date_key").alias("fecha"), "customer_key", "product_key", "monto_total")

    def dated(sales: DataFrame, key: str, periods: DataFrame, name: str) -> DataFrame:
        p = periods.select(F.col("id").alias(f"{name}_id"), "desde", "hasta", F.col("datos").alias(name))
        holds = F.expr("(desde is null or fecha >= desde) and (hasta is null or fecha < hasta)")
        return sales.join(p, (F.col(key) == F.col(f"{name}_id")) & holds, "left").drop("desde", "hasta", f"{name}_id")

    sales = dated(sales, "customer_key", _by_date(clientes_raw, "clientes", ["segmento", "ciudad", "pais"]), "cliente")
    sales = dated(sales, "product_key", _by_date(productos_raw, "productos", ["categoria", "precio_unitario"]), "producto")
    return sales.select(
        "order_item_id", "fecha", "customer_key", "product_key", "cliente.segmento", "cliente.ciudad", "cliente.pais",
        "producto.categoria", F.col("producto.precio_unitario").alias("precio_lista"), "monto_total",
    )


def maduracion_ventas_mensuales(fact: DataFrame, pedidos_raw: DataFrame, detalle_raw: DataFrame) -> DataFrame:
    """Sales of each order month by the month in which they became known, and their running total.

    A line is known once both its own and its order's first record have landed.
    """
    orders = pedidos_raw.groupBy("order_id").agg(F.min("_landed_at").alias("order_landed"))
    lines = detalle_raw.groupBy("order_item_id").agg(F.min("_landed_at").alias("line_landed"))
    known = fact.select("order_item_id", "order_id", "date_key", "monto_total").join(orders, "order_id").join(lines, "order_item_id")
    known = known.withColumn("known_at", F.greatest("order_landed", "line_landed"))
    month = lambda day: F.trunc(day, "month")
    monthly = known.groupBy(
        month(date_from_key("date_key")).alias("mes_pedido"),
        month(utc_date("known_at")).alias("mes_llegada"),
    ).agg(F.count("*").alias("lineas"), F.sum("monto_total").cast(MONEY).alias("monto_nuevo"))
    so_far = Window.partitionBy("mes_pedido").orderBy("mes_llegada").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("monto_acumulado", F.sum("monto_nuevo").over(so_far).cast(MONEY))
