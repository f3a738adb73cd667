"""Data-quality rules with three severities: warn, drop and fail.

A rule is a name, a SQL predicate and a severity. Only TRUE passes: a NULL
predicate is a violation at every severity, and every rule sees every row, so a
row that breaks two rules counts against both and fail wins over drop.

* warn keeps the row and reports it;
* drop removes the row (and can quarantine it);
* fail aborts the update when any row violates it.

Fail and drop are evaluated in one ``CASE`` inside a single filter. A separate,
earlier drop filter would hide violating rows from the fail guard, and a guard
kept in a projection would be pruned away when its column is unused.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN = "warn"
DROP = "drop"
FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A named data-quality expectation on one table."""

    table: str
    name: str
    predicate: str
    severity: str

    def ok(self) -> Column:
        """TRUE only where the predicate holds; NULL counts as a violation."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    def message(self) -> Column:
        return F.lit(f"expectation {self.name} failed on table {self.table}: {self.predicate}")


def _by_severity(rules: list[Rule], severity: str) -> list[Rule]:
    return [r for r in rules if r.severity == severity]


def enforce(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Apply drop and fail rules: drop violating rows, abort on fail violations.

    Warn rules do not change the rows; count them with :func:`rule_counts`.
    """
    fail = _by_severity(rules, FAIL)
    drop = _by_severity(rules, DROP)
    if not fail and not drop:
        return df
    branches: Column | None = None
    for r in fail:
        cond, value = ~r.ok(), F.raise_error(r.message()).cast("boolean")
        branches = F.when(cond, value) if branches is None else branches.when(cond, value)
    for r in drop:
        cond = ~r.ok()
        branches = F.when(cond, F.lit(False)) if branches is None else branches.when(cond, F.lit(False))
    return df.filter(branches.otherwise(F.lit(True)))


def passes(rules: list[Rule]) -> Column:
    """TRUE where a row passes every given rule."""
    return reduce(lambda a, b: a & b, [r.ok() for r in rules], F.lit(True))


def violations(df: DataFrame, rules: list[Rule], key: str) -> DataFrame:
    """One row per violating row and rule: ``tabla, regla, clave``.

    A row that breaks several rules appears once per rule.
    """
    if not rules:
        raise ValueError("no rules given")
    tagged = df.select(
        F.col(key).cast("bigint").alias("clave"),
        F.array(
            *[F.when(~r.ok(), F.struct(F.lit(r.table).alias("tabla"), F.lit(r.name).alias("regla"))) for r in rules]
        ).alias("_v"),
    )
    return (
        tagged.select("clave", F.explode("_v").alias("v"))
        .where(F.col("v").isNotNull())
        .select("v.tabla", "v.regla", "clave")
    )


def rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Pass and fail counts of each rule over ``df`` in a single scan.

    Returns ``tabla, regla, severidad, aprobadas, fallidas``.
    """
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.ok()).alias(f"p{i}"))
        aggs.append(F.count_if(~r.ok()).alias(f"f{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r.table).alias("tabla"),
                F.lit(r.name).alias("regla"),
                F.lit(r.severity).alias("severidad"),
                F.col(f"p{i}").alias("aprobadas"),
                F.col(f"f{i}").alias("fallidas"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows))
