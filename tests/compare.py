"""Compare a Spark result with a DuckDB reference as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW = ("clientes_raw", "productos_raw", "pedidos_raw", "detalle_pedidos_raw", "archivos_landing")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only in spark: {only_a}; only in reference: {only_b}"


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.5g}"))
    if v is None:
        return ("0",)
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", str(type(v)), v)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def same(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets; doubles need only agree to a relative 1e-9."""
    if Counter(a) == Counter(b):
        return True
    if len(a) != len(b):
        return False
    sa = sorted(a, key=lambda r: tuple(_coarse(x) for x in r))
    sb = sorted(b, key=lambda r: tuple(_coarse(x) for x in r))
    return all(_close(x, y) for x, y in zip(sa, sb))
