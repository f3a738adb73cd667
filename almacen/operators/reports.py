"""Sales reports over the star schema.

Each report aggregates the fact to the grain of the dimension it needs
(``product_key``, ``customer_key`` or ``date_key``) *before* joining that
dimension. Partial aggregation runs on the map side, so a best-selling product
or a counter account holding a third of all lines is collapsed to one row per
task before any shuffle, and the dimension join then runs at dimension grain
with unique keys on both sides, where no key is skewed.

Sums of ``monto_total`` are exact decimals: ``decimal(38,4)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.functions.calendar import date_from_key

MONEY = "decimal(38,4)"
KNOWN_CHANNELS = ("web", "app_movil", "tienda_fisica")


def _sum_money(c: str = "monto_total") -> Column:
    return F.sum(c).cast(MONEY)


def _anio(k: str = "date_key") -> Column:
    return (F.col(k) / 10000).cast("int")


def _mes(k: str = "date_key") -> Column:
    return ((F.col(k) / 100) % 100).cast("int")


def _by_product(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_key").agg(
        F.sum("monto_total").alias("monto_total"),
        F.sum("cantidad").cast("bigint").alias("unidades"),
        F.count(F.lit(1)).alias("lineas"),
    )


def _by_customer(fact: DataFrame) -> DataFrame:
    """Per customer: sales, distinct orders and lines.

    Each order belongs to one customer, so counting orders per customer after
    a ``(customer_key, order_id)`` aggregation is exact and avoids a distinct
    aggregate over the hot counter account.
    """
    per_order = fact.groupBy("customer_key", "order_id").agg(
        F.sum("monto_total").alias("monto_total"), F.count(F.lit(1)).alias("lineas")
    )
    return per_order.groupBy("customer_key").agg(
        F.sum("monto_total").alias("monto_total"),
        F.count(F.lit(1)).alias("pedidos"),
        F.sum("lineas").alias("lineas"),
    )


# --- the five dashboard reports -------------------------------------------------


def ventas_por_categoria(fact: DataFrame, dim_producto: DataFrame) -> DataFrame:
    """Sales by product category, largest first; absent products leave."""
    per_product = _by_product(fact)
    joined = per_product.join(dim_producto.select("product_key", "categoria"), "product_key")
    return (
        joined.groupBy("categoria")
        .agg(_sum_money().alias("monto_total"))
        .orderBy(F.desc("monto_total"), F.asc_nulls_last("categoria"))
    )


def ventas_por_mes(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Sales by calendar year and month, chronological; empty months absent.

    The date dimension has one row per calendar day with orders, so its size
    is bounded by the calendar span, not by data volume: it is broadcast.
    """
    per_day = fact.groupBy("date_key").agg(F.sum("monto_total").alias("monto_total"))
    joined = per_day.join(F.broadcast(dim_fecha.select("date_key", "anio", "mes")), "date_key")
    return joined.groupBy("anio", "mes").agg(_sum_money().alias("monto_total")).orderBy("anio", "mes")


def ventas_por_canal(fact: DataFrame) -> DataFrame:
    """Sales by channel as cleaned (case kept; NULL its own group), largest first."""
    return (
        fact.groupBy("canal_venta")
        .agg(_sum_money().alias("monto_total"))
        .orderBy(F.desc("monto_total"), F.asc_nulls_last("canal_venta"))
    )


def customer_groups(fact: DataFrame, dim_cliente: DataFrame) -> DataFrame:
    """Sales per (nombre, apellido, segmento): namesakes in one segment merge."""
    per_customer = _by_customer(fact).select("customer_key", "monto_total")
    joined = per_customer.join(dim_cliente.select("customer_key", "nombre", "apellido", "segmento"), "customer_key")
    return joined.groupBy("nombre", "apellido", "segmento").agg(_sum_money().alias("monto_total"))


def top_clientes(fact: DataFrame, dim_cliente: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` name-and-segment groups with the largest sales.

    Ties break on the group columns ascending, NULLs last. ``orderBy().limit()``
    plans as a top-k (``TakeOrderedAndProject``), never a full sort.
    """
    return (
        customer_groups(fact, dim_cliente)
        .orderBy(
            F.desc("monto_total"),
            F.asc_nulls_last("nombre"),
            F.asc_nulls_last("apellido"),
            F.asc_nulls_last("segmento"),
        )
        .limit(n)
    )


def kpi_resumen(fact: DataFrame) -> DataFrame:
    """Orders with sales, total sales and the mean line amount (per line)."""
    return fact.agg(
        F.count_distinct("order_id").alias("total_pedidos"),
        _sum_money().alias("monto_total"),
        F.round(F.avg("monto_total"), 2).cast("decimal(27,2)").alias("ticket_promedio"),
    )


def report_totals_check(fact: DataFrame, dim_producto: DataFrame, dim_cliente: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Totals of the reports side by side.

    By month, by channel and the KPI total agree; the category and customer
    totals may be lower by the sales of products or customers absent from
    their dimension.
    """
    keys = ["date_key", "product_key", "customer_key"]
    sales = fact.groupBy(*keys).agg(F.sum("monto_total").alias("monto_total"))
    for key, known in zip(keys, (F.broadcast(dim_fecha.select("date_key")), dim_producto.select("product_key"), dim_cliente.select("customer_key"))):
        sales = sales.join(known.withColumn(f"has_{key}", F.lit(True)), key, "left")

    def total(key: str) -> Column:
        return F.sum(F.when(F.col(f"has_{key}"), F.col("monto_total"))).cast(MONEY)

    return sales.agg(
        total("date_key").alias("por_mes"),
        _sum_money().alias("por_canal"),
        _sum_money().alias("kpi"),
        total("product_key").alias("por_categoria"),
        total("customer_key").alias("por_cliente"),
    )


# --- time ------------------------------------------------------------------------


def _monthly(fact: DataFrame) -> DataFrame:
    per_day = fact.groupBy("date_key").agg(F.sum("monto_total").alias("monto_total"))
    return per_day.groupBy(_anio().alias("anio"), _mes().alias("mes")).agg(_sum_money().alias("monto_total"))


def crecimiento_mensual(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Each month's sales against the nearest earlier month with sales.

    The window runs over the monthly totals, one row per calendar month with
    sales, so its single partition is bounded by the calendar span.
    """
    monthly = ventas_por_mes(fact, dim_fecha)
    w = Window.orderBy("anio", "mes")
    prev = F.lag("monto_total").over(w)
    out = monthly.withColumn("monto_anterior", prev.cast(MONEY))
    change = (F.col("monto_total") - F.col("monto_anterior")).cast("double") / F.col("monto_anterior").cast("double")
    return out.withColumn(
        "variacion", F.when(F.col("monto_anterior") != 0, change)
    ).select("anio", "mes", "monto_total", "monto_anterior", "variacion")


def acumulado_mensual(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Running total of sales within each year, month by month."""
    monthly = ventas_por_mes(fact, dim_fecha)
    w = Window.partitionBy("anio").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("acumulado", F.sum("monto_total").over(w).cast(MONEY)).orderBy("anio", "mes")


def ventas_por_mes_y_canal(fact: DataFrame) -> DataFrame:
    """Sales and lines per (year, month, channel); month from the date key."""
    per_day = fact.groupBy("date_key", "canal_venta").agg(
        F.sum("monto_total").alias("monto_total"), F.count(F.lit(1)).alias("lineas")
    )
    return (
        per_day.groupBy(_anio().alias("anio"), _mes().alias("mes"), "canal_venta")
        .agg(_sum_money().alias("monto_total"), F.sum("lineas").cast("bigint").alias("lineas"))
        .orderBy("anio", "mes", F.asc_nulls_last("canal_venta"))
    )


def ventas_pivot_mes_canal(fact: DataFrame) -> DataFrame:
    """Monthly sales pivoted into one column per known channel, plus ``otros``.

    Channels match exactly; NULL and case variants go to ``otros``. The pivot
    values are given, so Spark needs no extra job to discover them.
    """
    bucket = F.when(F.col("canal_venta").isin(*KNOWN_CHANNELS), F.col("canal_venta")).otherwise(F.lit("otros"))
    per_day = fact.groupBy("date_key", bucket.alias("canal")).agg(F.sum("monto_total").alias("monto_total"))
    pivoted = (
        per_day.groupBy(_anio().alias("anio"), _mes().alias("mes"))
        .pivot("canal", [*KNOWN_CHANNELS, "otros"])
        .agg(F.sum("monto_total"))
    )
    return pivoted.select(
        "anio", "mes", *[F.col(c).cast(MONEY).alias(c) for c in (*KNOWN_CHANNELS, "otros")]
    ).orderBy("anio", "mes")


def ventas_por_trimestre(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Sales per (year, quarter) with a subtotal per year and a grand total."""
    per_day = fact.groupBy("date_key").agg(F.sum("monto_total").alias("monto_total"))
    joined = per_day.join(F.broadcast(dim_fecha.select("date_key", "anio", "trimestre")), "date_key")
    return (
        joined.rollup("anio", "trimestre")
        .agg(_sum_money().alias("monto_total"))
        .orderBy(F.asc_nulls_last("anio"), F.asc_nulls_last("trimestre"))
    )


def ventas_fin_de_semana(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Weekend against weekday sales, with the mean per day with sales."""
    per_day = fact.groupBy("date_key").agg(F.sum("monto_total").alias("monto_total"))
    joined = per_day.join(F.broadcast(dim_fecha.select("date_key", "es_fin_de_semana")), "date_key")
    out = joined.groupBy("es_fin_de_semana").agg(
        _sum_money().alias("monto_total"), F.count(F.lit(1)).alias("dias")
    )
    # Narrower types leave the quotient ten decimals, enough to round it only once.
    mean = F.col("monto_total").cast("decimal(28,4)") / F.col("dias").cast("decimal(5,0)")
    return out.withColumn("promedio_diario", F.round(mean, 2).cast("decimal(38,2)")).orderBy("es_fin_de_semana")


def ventas_por_dia_semana(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Sales and lines per weekday name."""
    per_day = fact.groupBy("date_key").agg(F.sum("monto_total").alias("monto_total"), F.count(F.lit(1)).alias("lineas"))
    joined = per_day.join(F.broadcast(dim_fecha.select("date_key", "dia_semana")), "date_key")
    return (
        joined.groupBy("dia_semana")
        .agg(_sum_money().alias("monto_total"), F.sum("lineas").cast("bigint").alias("lineas"))
        .orderBy(F.desc("monto_total"))
    )


# --- products ----------------------------------------------------------------------


def ventas_por_categoria_y_mes(fact: DataFrame, dim_producto: DataFrame) -> DataFrame:
    """Sales and units per (category, year, month); absent products leave."""
    per = fact.groupBy("product_key", "date_key").agg(
        F.sum("monto_total").alias("monto_total"), F.sum("cantidad").alias("unidades")
    )
    joined = per.join(dim_producto.select("product_key", "categoria"), "product_key")
    return (
        joined.groupBy("categoria", _anio().alias("anio"), _mes().alias("mes"))
        .agg(_sum_money().alias("monto_total"), F.sum("unidades").cast("bigint").alias("unidades"))
        .orderBy(F.asc_nulls_last("categoria"), "anio", "mes")
    )


def ventas_rollup_categoria_subcategoria(fact: DataFrame, dim_producto: DataFrame) -> DataFrame:
    """Sales per (category, subcategory) with category subtotals and a grand total.

    ``es_subtotal`` tells a subtotal row apart from a detail row whose own
    subcategory is NULL.
    """
    joined = _by_product(fact).join(dim_producto.select("product_key", "categoria", "subcategoria"), "product_key")
    out = joined.rollup("categoria", "subcategoria").agg(
        _sum_money().alias("monto_total"), F.grouping("subcategoria").alias("_g")
    )
    return out.select(
        "categoria", "subcategoria", (F.col("_g") == 1).alias("es_subtotal"), "monto_total"
    ).orderBy(F.asc_nulls_last("categoria"), "es_subtotal", F.asc_nulls_last("subcategoria"))


def ventas_por_proveedor(fact: DataFrame, dim_producto: DataFrame) -> DataFrame:
    """Sales, units and distinct products sold per supplier."""
    joined = _by_product(fact).join(dim_producto.select("product_key", "proveedor"), "product_key")
    return (
        joined.groupBy("proveedor")
        .agg(
            _sum_money().alias("monto_total"),
            F.sum("unidades").cast("bigint").alias("unidades"),
            F.count(F.lit(1)).alias("productos"),
        )
        .orderBy(F.desc("monto_total"))
    )


def top_productos_por_categoria(fact: DataFrame, dim_producto: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products of each category.

    A ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so each category sends at most ``n`` rows per task.
    """
    joined = _by_product(fact).join(
        dim_producto.select("product_key", "categoria", "nombre_producto"), "product_key"
    )
    w = Window.partitionBy("categoria").orderBy(F.desc("monto_total"), F.asc("product_key"))
    ranked = joined.withColumn("rango", F.row_number().over(w)).where(F.col("rango") <= n)
    return ranked.select(
        "categoria",
        "product_key",
        "nombre_producto",
        F.col("monto_total").cast(MONEY).alias("monto_total"),
        "unidades",
        "rango",
    ).orderBy(F.asc_nulls_last("categoria"), "rango")


def top_productos_unidades(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most units sold; ties by key."""
    return (
        _by_product(fact)
        .orderBy(F.desc("unidades"), F.asc("product_key"))
        .limit(n)
        .select("product_key", "unidades", "lineas", F.col("monto_total").cast(MONEY).alias("monto_total"))
    )


def precio_venta_vs_lista(fact: DataFrame, dim_producto: DataFrame) -> DataFrame:
    """Selling prices of each product against its list price.

    Lines are first counted per (product, price): a product sells at few
    distinct prices, so the best seller shrinks to a handful of rows before
    the join with the product dimension.
    """
    per_price = fact.groupBy("product_key", "precio_unitario").agg(F.count(F.lit(1)).alias("n"))
    joined = per_price.join(dim_producto.select("product_key", F.col("precio_unitario").alias("precio_lista")), "product_key")
    return joined.groupBy("product_key", "precio_lista").agg(
        F.sum("n").alias("lineas"),
        (F.sum(F.col("precio_unitario") * F.col("n")).cast("double") / F.sum("n")).alias("precio_medio"),
        F.coalesce(F.sum(F.when(F.col("precio_unitario") < F.col("precio_lista"), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("lineas_bajo_lista"),
    ).select("product_key", "precio_lista", "lineas", "precio_medio", "lineas_bajo_lista")


def cobertura_stock(fact: DataFrame, dim_producto: DataFrame) -> DataFrame:
    """Each product's stock against the units it sold (0 when none)."""
    sold = fact.groupBy("product_key").agg(F.sum("cantidad").cast("bigint").alias("unidades_vendidas"))
    joined = dim_producto.select("product_key", "stock_actual").join(sold, "product_key", "left")
    units = F.coalesce(F.col("unidades_vendidas"), F.lit(0).cast("bigint"))
    return joined.select(
        "product_key",
        "stock_actual",
        units.alias("unidades_vendidas"),
        (F.col("stock_actual") >= units).alias("cubre"),
    )


# --- customers ---------------------------------------------------------------------


def ventas_por_segmento(fact: DataFrame, dim_cliente: DataFrame) -> DataFrame:
    """Sales, distinct orders and distinct customers per segment."""
    joined = _by_customer(fact).join(dim_cliente.select("customer_key", "segmento"), "customer_key")
    return (
        joined.groupBy("segmento")
        .agg(
            _sum_money().alias("monto_total"),
            F.sum("pedidos").cast("bigint").alias("pedidos"),
            F.count(F.lit(1)).alias("clientes"),
        )
        .orderBy(F.desc("monto_total"))
    )


def ventas_por_pais_ciudad(fact: DataFrame, dim_cliente: DataFrame) -> DataFrame:
    """Sales and distinct customers per (country, city) as cleaned."""
    joined = _by_customer(fact).join(dim_cliente.select("customer_key", "pais", "ciudad"), "customer_key")
    return (
        joined.groupBy("pais", "ciudad")
        .agg(_sum_money().alias("monto_total"), F.count(F.lit(1)).alias("clientes"))
        .orderBy(F.desc("monto_total"))
    )


def clientes_nuevos_por_mes(dim_cliente: DataFrame) -> DataFrame:
    """Newly registered clean customers per registration month and segment."""
    return (
        dim_cliente.groupBy(F.trunc("fecha_registro", "month").alias("mes_registro"), "segmento")
        .agg(F.count("customer_key").alias("clientes"))
        .orderBy(F.asc_nulls_last("mes_registro"), F.asc_nulls_last("segmento"))
    )


def cohortes_registro(fact: DataFrame, dim_cliente: DataFrame) -> DataFrame:
    """Sales of registration-month cohorts over the months that follow."""
    month_index = _anio() * 12 + _mes()
    per = fact.groupBy("customer_key", month_index.alias("m")).agg(F.sum("monto_total").alias("monto_total"))
    cust = dim_cliente.where(F.col("fecha_registro").isNotNull()).select(
        "customer_key",
        F.trunc("fecha_registro", "month").alias("cohorte"),
        (F.year("fecha_registro") * 12 + F.month("fecha_registro")).alias("r"),
    )
    joined = per.join(cust, "customer_key")
    return (
        joined.groupBy("cohorte", (F.col("m") - F.col("r")).cast("int").alias("meses"))
        .agg(F.count(F.lit(1)).alias("clientes"), _sum_money().alias("monto_total"))
        .orderBy("cohorte", "meses")
    )


def recompra_clientes(fact: DataFrame) -> DataFrame:
    """Customers by number of distinct order days, with their sales."""
    per_day = fact.groupBy("customer_key", "date_key").agg(F.sum("monto_total").alias("monto_total"))
    per_customer = per_day.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("dias_compra"), F.sum("monto_total").alias("monto_total")
    )
    return (
        per_customer.groupBy("dias_compra")
        .agg(F.count(F.lit(1)).alias("clientes"), _sum_money().alias("monto_total"))
        .orderBy("dias_compra")
    )


def rfm_clientes(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of each buying customer.

    Recency counts days back from the latest order date over all sales, a
    scalar subquery rather than a join.
    """
    per_order = fact.groupBy("customer_key", "order_id").agg(
        F.max("date_key").alias("date_key"), F.sum("monto_total").alias("monto_total")
    )
    per_customer = per_order.groupBy("customer_key").agg(
        F.max("date_key").alias("k"),
        F.count(F.lit(1)).alias("frecuencia"),
        _sum_money().alias("monto"),
    )
    latest = fact.agg(F.max("date_key").alias("k")).select(date_from_key("k")).scalar()
    ultima = date_from_key("k")
    return per_customer.select(
        "customer_key",
        ultima.alias("ultima_compra"),
        F.datediff(latest, ultima).alias("recencia_dias"),
        "frecuencia",
        "monto",
    )


def ranking_clientes_por_segmento(fact: DataFrame, dim_cliente: DataFrame) -> DataFrame:
    """Customers ranked by sales within their segment, keyed by customer.

    A segment holds a large share of all customers, so the ranking is not a
    window over the segment: see :func:`almacen.operators.ranking.rank_within`.
    """
    from almacen.operators.ranking import rank_within

    per_customer = _by_customer(fact).select("customer_key", "monto_total", "pedidos")
    joined = per_customer.join(dim_cliente.select("customer_key", "segmento"), "customer_key")
    ranked = rank_within(joined, ["segmento"], [F.desc("monto_total"), F.asc("customer_key")], "rango")
    return ranked.select(
        "customer_key",
        "segmento",
        F.col("monto_total").cast(MONEY).alias("monto_total"),
        F.col("pedidos").cast("bigint").alias("pedidos"),
        F.col("rango").cast("int").alias("rango"),
    )


# --- orders ------------------------------------------------------------------------


def ventas_por_estado_pedido(fact: DataFrame) -> DataFrame:
    """Sales and distinct orders per order status (cancelled and open count)."""
    per_order = fact.groupBy("order_id", "estado_pedido").agg(F.sum("monto_total").alias("monto_total"))
    return (
        per_order.groupBy("estado_pedido")
        .agg(_sum_money().alias("monto_total"), F.count(F.lit(1)).alias("pedidos"))
        .orderBy(F.desc("monto_total"))
    )


def ticket_promedio_por_pedido(fact: DataFrame) -> DataFrame:
    """Average order value per channel, measured per order rather than per line."""
    per_order = fact.groupBy("order_id", "canal_venta").agg(F.sum("monto_total").alias("monto_total"))
    return (
        per_order.groupBy("canal_venta")
        .agg(
            F.count(F.lit(1)).alias("pedidos"),
            _sum_money().alias("monto_total"),
            F.round(F.avg("monto_total"), 2).cast("decimal(38,2)").alias("ticket_pedido"),
        )
        .orderBy(F.desc("monto_total"))
    )


def ventas_con_cupon(fact: DataFrame, pedidos: DataFrame) -> DataFrame:
    """Sales of orders with and without a coupon code, per month."""
    per_order = fact.groupBy("order_id", "date_key").agg(F.sum("monto_total").alias("monto_total"))
    coupons = pedidos.select("order_id", "cupon") if "cupon" in pedidos.columns else pedidos.select(
        "order_id", F.lit(None).cast("string").alias("cupon")
    )
    joined = per_order.join(coupons, "order_id")
    con = F.coalesce(F.col("cupon") != "", F.lit(False))
    return (
        joined.groupBy(_anio().alias("anio"), _mes().alias("mes"), con.alias("con_cupon"))
        .agg(F.count(F.lit(1)).alias("pedidos"), _sum_money().alias("monto_total"))
        .orderBy("anio", "mes", "con_cupon")
    )


def conciliacion_total_pedido(fact: DataFrame, pedidos: DataFrame) -> DataFrame:
    """Each order's header total against the sum of its sales lines."""
    per_order = fact.groupBy("order_id").agg(F.sum("monto_total").alias("suma_lineas"))
    joined = per_order.join(pedidos.select("order_id", "total_pedido"), "order_id")
    return joined.select(
        "order_id",
        "total_pedido",
        F.col("suma_lineas").cast(MONEY).alias("suma_lineas"),
        (F.col("total_pedido") - F.col("suma_lineas")).cast(MONEY).alias("diferencia"),
    )


# --- approximate -------------------------------------------------------------------


def clientes_distintos_aprox_mes(fact: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Distinct buying customers per month, estimated with HyperLogLog++.

    The sketch merges partially on each task, so no customer set is ever
    gathered; ``lineas`` is exact.
    """
    return (
        fact.groupBy(_anio().alias("anio"), _mes().alias("mes"))
        .agg(
            F.approx_count_distinct("customer_key", relative_sd).alias("clientes_aprox"),
            F.count(F.lit(1)).alias("lineas"),
        )
        .orderBy("anio", "mes")
    )


def percentiles_monto_linea(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts per channel.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its rank
    error is at most ``1 / accuracy`` of the line count.
    """
    q = F.percentile_approx(F.col("monto_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        fact.groupBy("canal_venta")
        .agg(F.count(F.lit(1)).alias("lineas"), q.alias("q"))
        .select("canal_venta", "lineas", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
        .orderBy(F.asc_nulls_last("canal_venta"))
    )


def productos_frecuentes_aprox(fact: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Products on at least ``fraction`` of all sales lines, with their line counts.

    Counts are exact: per-product partial aggregation is already bounded by the
    number of products per task, and the threshold is a scalar subquery.
    """
    total = fact.agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("lineas_aprox"))
    return counts.where(F.col("lineas_aprox") >= total * F.lit(fraction)).orderBy(F.desc("lineas_aprox"), "product_key")
