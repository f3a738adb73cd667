"""Basket mining and large-group ranking against brute-force versions."""

import itertools
from decimal import Decimal
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from almacen.operators import mining
from almacen.operators.ranking import rank_within

FACT = "order_id bigint, product_key bigint, customer_key bigint, monto_total decimal(28,4), cantidad int"


def _fact(spark, seed=3, orders=300):
    rnd = random.Random(seed)
    rows = []
    for o in range(orders):
        k = rnd.randint(1, 5)
        items = rnd.sample(range(1, 9), k)
        items += [items[0]]  # a product twice in one order counts once
        for p in items:
            rows.append((o, p, o % 97, Decimal(1), 1))
    return spark.createDataFrame(rows, FACT), rows


def _brute_sets(rows, min_orders):
    baskets = {}
    for o, p, *_ in rows:
        baskets.setdefault(o, set()).add(p)
    counts = Counter()
    for items in baskets.values():
        s = sorted(items)
        for size in range(2, len(s) + 1):
            for combo in itertools.combinations(s, size):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= min_orders}, len(baskets)


def test_frequent_sets_equal_brute_force(spark):
    fact, rows = _fact(spark)
    expected, _ = _brute_sets(rows, 20)
    got = {tuple(r["productos"]): r["pedidos"] for r in mining.conjuntos_frecuentes(fact, 20).collect()}
    assert got == expected


def test_large_sets_and_products_below_the_limit(spark):
    # One set of six products with all its subsets; product 9 is in too few orders.
    rows = [(o, p, 1, Decimal(1), 1) for o in range(5) for p in (range(1, 7) if o < 4 else (1, 2, 9))]
    expected, _ = _brute_sets(rows, 4)
    got = {tuple(r["productos"]): (r["tamano"], r["pedidos"]) for r in mining.conjuntos_frecuentes(spark.createDataFrame(rows, FACT), 4).collect()}
    assert got == {k: (len(k), v) for k, v in expected.items()} and len(got) == 57
    assert mining.conjuntos_frecuentes(spark.createDataFrame([], FACT), 4).collect() == []


def test_frequent_pairs_equal_brute_force(spark):
    fact, rows = _fact(spark, seed=5)
    sets, n = _brute_sets(rows, 20)
    expected = {k: v for k, v in sets.items() if len(k) == 2}
    got = {(r["producto_a"], r["producto_b"]): (r["pedidos"], r["soporte"]) for r in mining.pares_productos_frecuentes(fact, 20).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(abs(v[1] - v[0] / n) < 1e-12 for v in got.values())


def test_recommendations_exclude_owned_products(spark):
    fact, _ = _fact(spark, seed=7)
    recs = mining.recomendaciones_productos(fact, min_orders=10, min_confidence=0.01)
    owned = fact.select("customer_key", "product_key").distinct()
    assert recs.join(owned, ["customer_key", "product_key"]).count() == 0
    per_customer = recs.groupBy("customer_key").count().agg(F.max("count")).first()[0]
    assert per_customer is not None and per_customer <= 5


def test_recommendations_equal_brute_force(spark):
    fact, rows = _fact(spark, seed=13)
    baskets, owned = {}, {}
    for o, p, c, *_ in rows:
        baskets.setdefault(o, set()).add(p)
        owned.setdefault(c, set()).add(p)
    alone = Counter(p for items in baskets.values() for p in items)
    both = Counter(pair for items in baskets.values() for pair in itertools.permutations(items, 2))
    rules = {(a, b): (n / alone[a], n / alone[a] / (alone[b] / len(baskets))) for (a, b), n in both.items() if n >= 10 and n / alone[a] >= 0.3}
    expected = set()
    for c, items in owned.items():
        found = {}
        for (a, b), scores in rules.items():
            if a in items and b not in items:
                found[b] = tuple(map(max, scores, found.get(b, scores)))
        best = sorted(found.items(), key=lambda f: (-f[1][0], -f[1][1], f[0]))[:2]
        expected |= {(c, b, *scores, i) for i, (b, scores) in enumerate(best, 1)}
    got = mining.recomendaciones_productos(fact, min_orders=10, min_confidence=0.3, per_customer=2).collect()
    assert expected and set(map(tuple, got)) == expected


def test_rank_within_matches_window(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.choice(["A", "B", None]), rnd.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k bigint, g string, v int").repartition(7)
    got = rank_within(df, ["g"], [F.desc("v"), F.asc("k")], "r")
    w = Window.partitionBy("g").orderBy(F.desc("v"), F.asc("k"))
    expected = df.withColumn("r", F.row_number().over(w))
    assert sorted(map(tuple, got.select("k", "r").collect())) == sorted(map(tuple, expected.select("k", "r").collect()))
