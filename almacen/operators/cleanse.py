"""Silver layer: clean, type and deduplicate each entity, then apply its rules.

Always in this order: clean, deduplicate by first arrival, drop the ingest
columns, enforce the rules. Deduplication comes before the rules, so an invalid
first record takes its key and is then dropped, and a corrected resend is still
discarded as a duplicate.

The schema is open: known columns are rewritten in place and any column added
to the landed files later passes through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almacen.functions.parsing import parse_date, parse_decimal, parse_int, trim_spaces
from almacen.model import ARRIVAL_ORDER, ENTITIES, INGEST_COLUMNS, RULES
from almacen.operators.dedup import first_seen
from almacen.operators.quality import enforce


def _rewrite(df: DataFrame, exprs: dict[str, Callable[[str], Column]]) -> DataFrame:
    present = {c: f(c) for c, f in exprs.items() if c in df.columns}
    return df.withColumns(present) if present else df


def clean_clientes(df: DataFrame) -> DataFrame:
    """Trim names, place and segment; lower-case then trim email; parse the date."""
    return _rewrite(
        df,
        {
            "nombre": trim_spaces,
            "apellido": trim_spaces,
            "email": lambda c: trim_spaces(F.lower(F.col(c))),
            "ciudad": trim_spaces,
            "pais": trim_spaces,
            "fecha_registro": parse_date,
            "segmento": trim_spaces,
        },
    )


def clean_productos(df: DataFrame) -> DataFrame:
    """Trim text columns; price to decimal(10,2), stock to int."""
    return _rewrite(
        df,
        {
            "nombre_producto": trim_spaces,
            "categoria": trim_spaces,
            "subcategoria": trim_spaces,
            "precio_unitario": lambda c: parse_decimal(c, 10, 2),
            "proveedor": trim_spaces,
            "stock_actual": parse_int,
        },
    )


def clean_pedidos(df: DataFrame) -> DataFrame:
    """Parse the order date; trim channel and status (case kept); total to decimal."""
    return _rewrite(
        df,
        {
            "fecha_pedido": parse_date,
            "canal_venta": trim_spaces,
            "estado_pedido": trim_spaces,
            "total_pedido": lambda c: parse_decimal(c, 10, 2),
        },
    )


def clean_detalle_pedidos(df: DataFrame) -> DataFrame:
    """Quantity to int; price to decimal(10,2); discount to decimal(5,2)."""
    return _rewrite(
        df,
        {
            "cantidad": parse_int,
            "precio_unitario": lambda c: parse_decimal(c, 10, 2),
            "descuento": lambda c: parse_decimal(c, 5, 2),
        },
    )


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "clientes": clean_clientes,
    "productos": clean_productos,
    "pedidos": clean_pedidos,
    "detalle_pedidos": clean_detalle_pedidos,
}


def as_text(df: DataFrame, entity: str) -> DataFrame:
    """Text view of landed records, whatever types they were stored with.

    Bronze stores typed values and keeps the text of values that did not fit in
    ``_rescued_data``; this restores the text so that silver parses every value
    by its own rules. Ids stay bigint.
    """
    key_like = {c for c in ENTITIES[entity].columns if c.endswith("_id")}
    rescued = (
        F.from_json(F.col("_rescued_data"), "map<string,string>") if "_rescued_data" in df.columns else None
    )
    exprs = {}
    for c, t in df.dtypes:
        if c.startswith("_") or c in key_like or t == "string":
            continue
        text = F.col(c).cast("string")
        exprs[c] = F.coalesce(text, rescued[c]) if rescued is not None else text
    out = df.withColumns(exprs) if exprs else df
    if "_ingest_timestamp" in out.columns and "_landed_at" not in out.columns:
        out = out.withColumnRenamed("_ingest_timestamp", "_landed_at")
    return out


def silver_candidates(raw: DataFrame, entity: str) -> DataFrame:
    """Cleaned first-seen records of an entity, before its rules are applied."""
    e = ENTITIES[entity]
    # Only the arrival columns take part in the choice; other lineage columns
    # are dropped first so they are not carried through the shuffle.
    unused = [c for c in INGEST_COLUMNS if c not in ARRIVAL_ORDER]
    deduped = first_seen(CLEANERS[entity](raw).drop(*unused), e.key)
    return deduped.drop(*INGEST_COLUMNS)


def silver(raw: DataFrame, entity: str) -> DataFrame:
    """The silver table of an entity: cleaned, deduplicated, rules enforced."""
    return enforce(silver_candidates(raw, entity), RULES[entity])
