"""Calendar attributes of a date, shared by the date dimension and the fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: str | Column) -> Column:
    """Integer ``yyyymmdd`` key of a date, for example 20240107."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: str | Column) -> Column:
    """The date that an integer ``yyyymmdd`` key stands for."""
    k = F.col(k) if isinstance(k, str) else k
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def calendar_columns(d: str | Column) -> dict[str, Column]:
    """Year, month, day, quarter, English month and weekday names, weekend flag."""
    d = F.col(d) if isinstance(d, str) else d
    return {
        "date_key": date_key(d),
        "anio": F.year(d),
        "mes": F.month(d),
        "dia": F.dayofmonth(d),
        "trimestre": F.quarter(d),
        # Full names; the short forms of monthname/dayname would abbreviate.
        "nombre_mes": F.date_format(d, "MMMM"),
        "dia_semana": F.date_format(d, "EEEE"),
        # dayofweek: 1 is Sunday, 7 is Saturday.
        "es_fin_de_semana": F.dayofweek(d).isin(1, 7),
    }
