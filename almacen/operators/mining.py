"""Market-basket mining over orders: frequent product sets and co-purchase rules.

Baskets are the distinct products of each order with sales. Frequent sets are
counted size by size within the baskets, with joins and grouping, so no task has
to hold a tree of all sets that contain some product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.session import stored


def baskets(fact: DataFrame) -> DataFrame:
    """One row per order with sales: ``order_id, items`` (distinct product keys)."""
    return fact.groupBy("order_id").agg(F.array_sort(F.collect_set("product_key")).alias("items"))


def _products_by_order(fact: DataFrame, min_orders: int) -> DataFrame:
    """Each order's products that are in at least ``min_orders`` orders: ``order_id, items``, in ascending order."""
    bought = fact.select("order_id", "product_key").distinct()
    frequent = bought.groupBy("product_key").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
    return baskets(bought.join(frequent, "product_key", "left_semi"))


def _extended(found: DataFrame) -> DataFrame:
    """Each order's sets with one more product: ``order_id, productos, items``.

    ``items`` are the products after the last of ``productos`` that may extend it further.
    """
    one_more = found.select("order_id", "productos", "items", F.posexplode("items").alias("i", "p"))
    return one_more.select(
        "order_id", F.concat("productos", F.array("p")).alias("productos"), F.slice("items", F.col("i") + 2, F.size("items")).alias("items")
    ).where(F.size("items") > 0)


def conjuntos_frecuentes(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Every product set of two or more bought together in ``min_orders`` orders.

    Sets grow by one product at a time, within the orders that hold them, and only
    those found often enough grow further, since no set is in more orders than its subsets.
    """
    orders = stored(_products_by_order(fact, min_orders).where(F.size("items") > 1), "baskets")
    held = orders.select("order_id", F.array().cast("array<bigint>").alias("productos"), "items")
    levels = []
    while True:
        # A set is its products but the last, and the last.
        sets = _extended(held).select("order_id", "productos", F.explode("items").alias("ultimo"))
        counts = sets.groupBy("productos", "ultimo").agg(F.count("*").alias("pedidos")).where(F.col("pedidos") >= min_orders)
        frequent = stored(counts, "frequent-sets")
        levels.append(frequent)
        if frequent.isEmpty():
            break
        # Two sets that differ in the last product make a larger one.
        again = sets.join(frequent, ["productos", "ultimo"], "left_semi").groupBy("order_id", "productos")
        held = stored(again.agg(F.array_sort(F.collect_list("ultimo")).alias("items")).where(F.size("items") > 1), "held-sets")
    return reduce(DataFrame.unionByName, levels).select(
        F.concat("productos", F.array("ultimo")).alias("productos"),
        (F.size("productos") + 1).cast("int").alias("tamano"),
        "pedidos",
    )


def _pair_counts(fact: DataFrame, min_orders: int) -> DataFrame:
    """Orders that hold both products of a pair: ``producto_a, producto_b, pedidos``."""
    orders = _products_by_order(fact, min_orders).select("items", F.posexplode("items").alias("i", "producto_a"))
    pairs = orders.select("producto_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("producto_b"))
    return pairs.groupBy("producto_a", "producto_b").agg(F.count("*").alias("pedidos")).where(F.col("pedidos") >= min_orders)


def pares_productos_frecuentes(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support.

    Products that are not in that many orders themselves are left out before
    pairs are formed, and pairs are formed within an order's own products only.
    """
    counts = _pair_counts(fact, min_orders)
    n = fact.agg(F.count_distinct("order_id")).scalar()
    return counts.withColumn("soporte", F.col("pedidos") / n).orderBy(F.desc("pedidos"), "producto_a", "producto_b")


def recomendaciones_productos(
    fact: DataFrame, min_orders: int = 20, min_confidence: float = 0.05, per_customer: int = 5
) -> DataFrame:
    """Products to suggest to each customer from co-purchase rules.

    A rule ``A -> B`` with one antecedent product says that orders holding A
    also hold B with probability ``confidence``. A customer who bought A but
    never B gets B, scored by the best such confidence (lift breaks ties),
    keeping the top ``per_customer`` suggestions.
    """
    # Rules and customers each read the sales again.
    fact = stored(fact.select("order_id", "customer_key", "product_key"), "bought")
    pairs = stored(_pair_counts(fact, min_orders), "pairs")
    both = pairs.unionByName(pairs.select(F.col("producto_b").alias("producto_a"), F.col("producto_a").alias("producto_b"), "pedidos"))
    orders = fact.groupBy("product_key").agg(F.count_distinct("order_id").alias("n"))
    confident = (
        both.join(orders.withColumnsRenamed({"product_key": "producto_a", "n": "n_a"}), "producto_a")
        .withColumn("confidence", F.col("pedidos") / F.col("n_a"))
        .where(F.col("confidence") >= min_confidence)
    )
    share = F.col("n_b") / fact.agg(F.count_distinct("order_id")).scalar()
    rules = confident.join(orders.withColumnsRenamed({"product_key": "producto_b", "n": "n_b"}), "producto_b").select(
        F.col("producto_a").alias("product_key"), F.col("producto_b").alias("recomendado"), "confidence", (F.col("confidence") / share).alias("lift")
    )
    bought = fact.select("customer_key", "product_key").distinct()
    candidates = bought.join(rules, "product_key").select("customer_key", "recomendado", "confidence", "lift")
    owned = bought.withColumnRenamed("product_key", "recomendado")
    fresh = candidates.join(owned, ["customer_key", "recomendado"], "left_anti")
    scored = fresh.groupBy("customer_key", "recomendado").agg(
        F.max("confidence").alias("confianza"), F.max("lift").alias("lift")
    )
    w = Window.partitionBy("customer_key").orderBy(F.desc("confianza"), F.desc("lift"), F.asc("recomendado"))
    return (
        scored.withColumn("rango", F.row_number().over(w))
        .where(F.col("rango") <= per_customer)
        .select("customer_key", F.col("recomendado").alias("product_key"), "confianza", "lift", "rango")
    )
