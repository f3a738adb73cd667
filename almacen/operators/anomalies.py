"""Days, channels and products whose sales are unusual for them.

Each series of sales is judged by its own recent past: all sales and those of a channel
by day, those of a product by week, since most products don't sell every day. What a
period should have sold is the median of the periods before it, days without sales
included, so a missing file shows as much as a suspicious peak.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.functions.calendar import date_from_key
from almacen.operators.reports import MONEY
from almacen.session import stored

DAY, CHANNEL, PRODUCT = "dia", "canal", "producto"
# A median absolute deviation times this is the standard deviation of normal values.
MAD_TO_DEVIATION = 1.4826

_SERIES = ["tipo", "canal_venta", "product_key"]


def _week(day: Column) -> Column:
    """Number of the week, from Monday on, of a day counted from 1970-01-01, a Thursday."""
    return F.floor((day + 3) / 7)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _median(values: Column) -> Column:
    middle = lambda v: (F.get(v, F.floor((F.size(v) - 1) / 2).cast("int")) + F.get(v, F.floor(F.size(v) / 2).cast("int"))) / 2
    return _once(F.sort_array(values), middle)


def _usual(values: Column) -> Column:
    """The median of values, ``expected``, and how far they lie from it in the median, ``apart``."""
    apart = lambda expected: _median(F.transform(values, lambda x: F.abs(x - expected)))
    return _once(_median(values), lambda expected: F.struct(expected.alias("expected"), apart(expected).alias("apart")))


def _totals(fact: DataFrame) -> DataFrame:
    """Sales of every series and period; a hot channel or product is summed on each task before the shuffle."""
    day = F.unix_date(date_from_key("date_key")).cast("long")
    no_channel, no_product = F.lit(None).cast("string"), F.lit(None).cast("long")
    series = [
        (F.lit(DAY), no_channel, no_product, day),
        (F.lit(CHANNEL), F.col("canal_venta"), no_product, day),
        (F.lit(PRODUCT), no_channel, F.col("product_key").cast("long"), _week(day)),
    ]
    structs = [F.struct(*[c.alias(n) for c, n in zip(s, [*_SERIES, "periodo"])]) for s in series]
    amount = F.col("monto_total").cast("double")
    return fact.where("date_key IS NOT NULL").select(F.inline(F.array(*structs)), "monto_total", (amount * amount).alias("square")).groupBy(*_SERIES, "periodo").agg(
        F.sum("monto_total").cast(MONEY).alias("monto_total"), F.count(F.lit(1)).alias("lineas"), F.sum("square").alias("squares")
    )


def ventas_anomalas(fact: DataFrame, dim_producto: DataFrame, history: int = 21, threshold: float = 4.0) -> DataFrame:
    """Periods that sold far more or less than the ``history`` periods before them.

    ``desviacion`` is the difference from ``monto_esperado`` in units of the usual
    variation; periods with at least ``threshold`` of them, up or down, are returned.
    The usual variation is the larger of two: how far earlier periods lie from their
    median, and what chance alone does to a sum of that many lines of such amounts,
    which keeps rarely sold products from being reported for every sale.

    A period is judged once half of ``history`` lies behind it, and a silent series
    until all of its history is silent too. A week counts once it is over.
    """
    totals = stored(_totals(fact), "sales-series")
    last = F.lit(totals.where(F.col("tipo") == DAY).agg(F.max("periodo")).first()[0]).cast("long")
    end = F.when(F.col("tipo") == PRODUCT, _week(last - 6)).otherwise(last)
    in_order = Window.partitionBy(*_SERIES).orderBy("periodo")

    # Periods without sales follow each one that has some, up to the next or as far as history reaches.
    silent_until = F.least(F.coalesce(F.lead("periodo").over(in_order) - 1, end), F.col("periodo") + history)
    rows = totals.withColumns({"first": F.min("periodo").over(in_order), "until": F.greatest("periodo", silent_until)})
    rows = rows.withColumn("sold", F.col("periodo")).withColumn("periodo", F.explode(F.sequence("sold", "until")))
    rows = rows.withColumns({c: F.when(F.col("periodo") == F.col("sold"), F.col(c)).otherwise(0) for c in ("monto_total", "lineas", "squares")})

    before = in_order.rangeBetween(-history, -1)
    amount = F.col("monto_total").cast("double")
    rows = rows.withColumns({"past": F.collect_list(amount).over(before), "chance": F.sum("squares").over(before)})
    n = F.least(F.lit(history), F.col("periodo") - F.col("first")).cast("int")
    rows = rows.withColumn("n", n).where((F.col("n") * 2 >= history) & (F.col("periodo") <= end))
    past = F.concat("past", F.array_repeat(F.lit(0.0), F.col("n") - F.size("past")))
    # One row each; filters on what it holds stay behind it and don't work it out again.
    rows = rows.select("*", F.inline(F.array(_once(past, _usual))))
    rows = rows.withColumn("usual", F.greatest(F.col("apart") * MAD_TO_DEVIATION, F.sqrt(F.col("chance") / F.col("n")))).where("usual > 0")
    rows = rows.withColumn("desviacion", (amount - F.col("expected")) / F.col("usual")).where(F.abs("desviacion") >= threshold)

    weekly = F.col("tipo") == PRODUCT
    start = F.when(weekly, F.col("periodo") * 7 - 3).otherwise(F.col("periodo")).cast("int")
    names = dim_producto.select(F.col("product_key").cast("long").alias("product_key"), "nombre_producto", "categoria")
    return rows.join(names, "product_key", "left").select(
        "tipo",
        "canal_venta",
        "product_key",
        "nombre_producto",
        "categoria",
        F.date_from_unix_date(start).alias("desde"),
        F.date_from_unix_date(start + F.when(weekly, 6).otherwise(0)).alias("hasta"),
        "lineas",
        "monto_total",
        F.col("expected").cast(MONEY).alias("monto_esperado"),
        "desviacion",
    )
