"""Rule outcomes across the silver and gold tables of a :class:`Warehouse`.

Rules see a table's output after cleaning and deduplication; for gold, the
rows before its drop rules. Warn rules are reported on the rows that were
kept, since those are the rows a warning is about.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from almacen.model import RULES, TABLE_KEYS
from almacen.operators.quality import DROP, FAIL, WARN, rule_counts, violations
from almacen.plans.warehouse import Warehouse

SILVER = ("clientes", "productos", "pedidos", "detalle_pedidos")
GOLD = ("dim_cliente", "dim_producto", "dim_fecha", "fact_ventas")


def _candidates(w: Warehouse, table: str) -> DataFrame:
    return w.silver_candidates(table) if table in SILVER else w.gold_candidates(table)


def _published(w: Warehouse, table: str) -> DataFrame:
    return w.silver(table) if table in SILVER else w.table(table)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rules_of(table: str, severity: str):
    return [r for r in RULES[table] if r.severity == severity]


def expect_warn(w: Warehouse) -> DataFrame:
    """Rows kept despite breaking a warn rule: ``tabla, regla, clave``."""
    frames = [
        violations(_published(w, t), _rules_of(t, WARN), TABLE_KEYS[t])
        for t in (*SILVER, *GOLD)
        if _rules_of(t, WARN)
    ]
    return _union(frames)


def expect_drop(w: Warehouse) -> DataFrame:
    """Rows removed by each drop rule (the quarantine): ``tabla, regla, clave``."""
    frames = [
        violations(_candidates(w, t), _rules_of(t, DROP), TABLE_KEYS[t])
        for t in (*SILVER, *GOLD)
        if _rules_of(t, DROP)
    ]
    return _union(frames)


def expect_fail(w: Warehouse) -> DataFrame:
    """Rows breaking a fail rule; any row here aborts that table's update."""
    frames = [
        violations(_candidates(w, t), _rules_of(t, FAIL), TABLE_KEYS[t])
        for t in (*SILVER, *GOLD)
        if _rules_of(t, FAIL)
    ]
    return _union(frames)


def quality_report(w: Warehouse) -> DataFrame:
    """Pass and fail counts of all 21 rules, one scan per table."""
    return _union([rule_counts(_candidates(w, t), RULES[t]) for t in (*SILVER, *GOLD)])
