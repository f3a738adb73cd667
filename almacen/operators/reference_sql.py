"""Reference SQL for the batch jobs, written for DuckDB over the raw tables.

Each ``sql/<job>.sql`` file states what one job returns as plain SQL over the
tables ``clientes_raw``, ``productos_raw``, ``pedidos_raw``,
``detalle_pedidos_raw`` and ``archivos_landing``. The silver and gold tables
are restated once in ``sql/star_schema.sql`` as common table expressions.
Tests compare each Spark job with its reference.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "star_schema"


@cache
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    return f"WITH {_read(PRELUDE)}\n{_read(name)}"
