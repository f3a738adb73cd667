"""Models and approximate reports: held-out accuracy, closed forms and error bounds."""

import math
import random

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from almacen import jobs
from almacen.operators import learning, reports


def test_segment_model_held_out_accuracy(spark):
    rnd = random.Random(1)
    rows = []
    for c in range(400):
        premium = c % 2 == 0
        for o in range(rnd.randint(4, 8) if premium else rnd.randint(1, 3)):
            amount = rnd.uniform(200, 400) if premium else rnd.uniform(10, 60)
            rows.append((c * 100 + o, c, 20240101 + o, amount, "web" if premium else "app_movil"))
    fact = spark.createDataFrame(rows, "order_id bigint, customer_key bigint, date_key int, m double, canal_venta string")
    fact = fact.withColumns({"monto_total": F.col("m").cast("decimal(28,4)"), "cantidad": F.lit(1)}).drop("m")
    dim = spark.createDataFrame([(c, "Premium" if c % 2 == 0 else "Retail") for c in range(400)], "customer_key bigint, segmento string")
    data = learning.segment_model_data(fact, dim)
    train, test = data.randomSplit([0.7, 0.3], seed=3)
    model = learning.fit_segment_model(train)
    scored = model.transform(test)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("etiqueta")).cast("double"))).first()[0]
    assert accuracy >= 0.9


def test_segments_are_predicted_after_the_session_observed_a_metric(spark, small_dir):
    seen = Observation()
    spark.range(5).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 5}
    unknown = jobs.dim_cliente(spark, small_dir).where("segmento IS NULL OR segmento NOT IN ('Retail', 'Premium')")
    predicted = jobs.segmento_predicho(spark, small_dir).collect()
    assert sorted(r["customer_key"] for r in predicted) == sorted(r["customer_key"] for r in unknown.collect())


def test_forecast_matches_least_squares(spark):
    rows, ys = [], [100.0, 130.0, 170.0, 190.0]
    for i, y in enumerate(ys):
        rows.append((1, 20240115 + i * 100, y))
    fact = spark.createDataFrame(rows, "product_key bigint, date_key int, m double").withColumn(
        "monto_total", F.col("m").cast("decimal(28,4)")
    )
    dim = spark.createDataFrame([(1, "Hogar")], "product_key bigint, categoria string")
    out = learning.pronostico_ventas_mensual(fact, dim, horizon=2).collect()
    slope, intercept = np.polyfit([0, 1, 2, 3], ys, 1)
    assert [(r["anio"], r["mes"]) for r in out] == [(2024, 5), (2024, 6)]
    assert math.isclose(float(out[0]["monto_pronosticado"]), intercept + slope * 4, rel_tol=1e-6)


def test_clusters_assign_every_customer(spark, small_dir):
    out = jobs.clusters_clientes(spark, small_dir)
    rfm = jobs.rfm_clientes(spark, small_dir)
    assert out.count() == rfm.count()
    assert out.agg(F.countDistinct("cluster")).first()[0] <= 4


def test_distinct_customers_estimate(spark, small_dir):
    w = jobs.warehouse(spark, small_dir)
    est = {(r["anio"], r["mes"]): r["clientes_aprox"] for r in reports.clientes_distintos_aprox_mes(w.fact_ventas).collect()}
    exact = w.fact_ventas.groupBy((F.col("date_key") / 10000).cast("int").alias("a"), ((F.col("date_key") / 100) % 100).cast("int").alias("m")).agg(
        F.countDistinct("customer_key").alias("n")
    )
    within = [abs(est[(r["a"], r["m"])] - r["n"]) <= 0.05 * r["n"] for r in exact.collect()]
    assert sum(within) >= 0.95 * len(within)


def test_percentile_ranks(spark, small_dir):
    w = jobs.warehouse(spark, small_dir)
    fact = w.fact_ventas
    got = {r["canal_venta"]: r for r in reports.percentiles_monto_linea(fact).collect()}
    for canal, r in got.items():
        vals = sorted(float(x[0]) for x in fact.where(F.col("canal_venta").eqNullSafe(canal)).select("monto_total").collect())
        n = len(vals)
        assert r["lineas"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_frequent_products_threshold(spark, small_dir):
    w = jobs.warehouse(spark, small_dir)
    n = w.fact_ventas.count()
    counts = {r["product_key"]: r["count"] for r in w.fact_ventas.groupBy("product_key").count().collect()}
    got = {r["product_key"]: r["lineas_aprox"] for r in reports.productos_frecuentes_aprox(w.fact_ventas).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())
