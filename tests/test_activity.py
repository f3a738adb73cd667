"""Rolling numbers of active customers against exact ones."""

import datetime as dt

from almacen import jobs
from almacen.streaming import jobs as streaming


def test_estimates_stay_close_to_exact_numbers(spark, small_dir):
    bought = {}
    for r in jobs.fact_ventas(spark, small_dir).select("date_key", "customer_key").distinct().collect():
        bought.setdefault(dt.datetime.strptime(str(r["date_key"]), "%Y%m%d").date(), set()).add(r["customer_key"])
    found = {r["fecha"]: r for r in streaming.clientes_activos_moviles(spark, small_dir).collect()}
    first, last = min(bought), max(bought)
    assert sorted(found) == [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    for days in (7, 30, 90):
        errors = []
        for day, row in found.items():
            exact = len(set().union(*[bought.get(day - dt.timedelta(n), set()) - {None} for n in range(days)]))
            errors.append(abs(row[f"activos_{days}"] - exact) / max(exact, 1))
        assert max(errors) <= 0.1 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
