"""Unusual sales against a plain count over every day. The sales are made up for the test."""

import datetime as dt
import random
from statistics import median

from almacen.operators.anomalies import ventas_anomalas

FACT = "date_key int, canal_venta string, product_key bigint, monto_total decimal(28,4)"
DIM = "product_key bigint, nombre_producto string, categoria string"
MONDAY = dt.date(2024, 1, 1)


def _run(spark, sales, **options):
    rows = [(int(d.strftime("%Y%m%d")), c, p, m) for d, c, p, m in sales]
    fact = spark.createDataFrame(rows, FACT.replace("decimal(28,4)", "double")).selectExpr("date_key", "canal_venta", "product_key", "cast(monto_total AS decimal(28,4)) monto_total")
    return ventas_anomalas(fact, spark.createDataFrame([(1, "Taza", "Hogar")], DIM), **options).collect()


def _expected(sales, history, threshold):
    end = max(d for d, *_ in sales)
    series = {}
    for d, channel, product, amount in sales:
        week = d - dt.timedelta(days=d.weekday())
        for key, start in ((("dia", None, None), d), (("canal", channel, None), d), (("producto", None, product), week)):
            series.setdefault(key, {}).setdefault(start, []).append(amount)
    found = {}
    for key, periods in series.items():
        days = 7 if key[0] == "producto" else 1
        start, dense = min(periods), []
        while start + dt.timedelta(days=days - 1) <= end:
            dense.append((start, periods.get(start, [])))
            start += dt.timedelta(days=days)
        for i, (start, amounts) in enumerate(dense):
            past = [p for _, p in dense[max(0, i - history) : i]]
            if 2 * len(past) < history:
                continue
            sums = [sum(p) for p in past]
            usual = max(1.4826 * median(abs(s - median(sums)) for s in sums), (sum(a * a for p in past for a in p) / len(past)) ** 0.5)
            if usual and abs(sum(amounts) - median(sums)) >= threshold * usual:
                found[(*key, start)] = round((sum(amounts) - median(sums)) / usual, 6)
    return found


def test_every_period_is_judged_by_its_past(spark):
    rng = random.Random(5)
    sales = []
    for n in range(120):
        day = MONDAY + dt.timedelta(days=n)
        if n in (40, 41) or 60 <= n < 75:
            continue  # missing files, and a gap longer than the history
        for _ in range(rng.randint(3, 9)):
            sales.append((day, rng.choice(["web", "app", None]), rng.choice([1, 2, 3, None]), float(rng.randint(5, 20))))
    sales += [(MONDAY + dt.timedelta(days=90), "web", 1, 900.0), (MONDAY + dt.timedelta(days=3), "quiosco", 9, 5.0)]
    for threshold in (1.5, 4.0):
        found = {(r["tipo"], r["canal_venta"], r["product_key"], r["desde"]): round(r["desviacion"], 6) for r in _run(spark, sales, history=8, threshold=threshold)}
        assert found == _expected(sales, 8, threshold) and found


def test_missing_day_and_peak_are_found_and_steady_sales_are_not(spark):
    days = [MONDAY + dt.timedelta(days=n) for n in range(60)]
    sales = [(d, "web", 1, 10.0) for d in days if d != days[40] for _ in range(30)]
    sales.append((days[50], "app", 1, 5000.0))
    found = _run(spark, sales)
    assert {(r["tipo"], r["desde"], r["monto_total"] > r["monto_esperado"]) for r in found} == {
        ("dia", days[40], False), ("canal", days[40], False), ("dia", days[50], True)
    }


def test_medians_are_worked_out_once(spark):
    """Filters on what comes of a median must not repeat its sorting."""
    found = ventas_anomalas(spark.createDataFrame([(20240101, "web", 1, 5)], FACT.replace("decimal(28,4)", "int")), spark.createDataFrame([], DIM))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("sort_array(") == 2


def test_no_sales(spark):
    assert ventas_anomalas(spark.createDataFrame([], FACT), spark.createDataFrame([], DIM)).count() == 0
