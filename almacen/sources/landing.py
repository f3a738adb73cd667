"""Bronze typing of landed records: stored types, rescued values, schema history.

Landed values arrive as text. Each column has a stored type (see
:func:`almacen.model.stored_type`); a value whose text does not parse as that
type is stored as NULL and its original text is kept in ``_rescued_data``, a
JSON object from column name to text. NULL input is never rescued.

The stored schema of an entity grows when a new column appears in its files:
older rows read the new column as NULL and are never rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.functions.parsing import DECIMAL_TEXT, INTEGER_TEXT
from almacen.model import ENTITIES, LINEAGE_COLUMNS


def parses(text: Column, type_name: str) -> Column:
    """TRUE where non-NULL ``text`` parses as ``type_name``."""
    if type_name == "string":
        return F.lit(True)
    if type_name in ("int", "bigint"):
        return text.rlike(INTEGER_TEXT) & text.try_cast(type_name).isNotNull()
    if type_name == "double":
        return text.rlike(DECIMAL_TEXT) & text.try_cast("double").isNotNull()
    raise ValueError(f"unsupported stored type {type_name}")


def typed(text: Column, type_name: str) -> Column:
    """The value of ``text`` in its stored type, or NULL when it does not parse."""
    if type_name == "string":
        return text
    return F.when(parses(text, type_name), text.try_cast(type_name))


def type_records(records: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Type text columns by ``schema`` and collect the failures in ``_rescued_data``.

    Columns of ``schema`` missing from ``records`` read as NULL. Lineage
    columns pass through.
    """
    cols = {c: (F.col(c).cast("string") if c in records.columns else F.lit(None).cast("string")) for c in schema}
    failed = [
        (c, F.when(t.isNotNull() & ~parses(t, schema[c]), t))
        for c, t in cols.items()
        if schema[c] != "string"
    ]
    if failed:
        pairs = F.map_filter(
            F.create_map(*[x for c, v in failed for x in (F.lit(c), v)]), lambda k, v: v.isNotNull()
        )
        # Most records have no such value and need no map.
        rescued = F.when(reduce(lambda a, b: a | b, [v.isNotNull() for _, v in failed]), F.to_json(pairs))
    else:
        rescued = F.lit(None).cast("string")
    lineage = [c for c in records.columns if c.startswith("_") and c != "_rescued_data"]
    return records.select(
        *[typed(t, schema[c]).alias(c) for c, t in cols.items()],
        rescued.alias("_rescued_data"),
        *lineage,
    )


def rescued_values(raw: DataFrame, entity: str) -> DataFrame:
    """Every non-NULL raw value that does not fit its column's stored type.

    One row per raw row (repeats count separately) and failing value:
    ``entidad, columna, valor, _source_file, _record_no, clave``.
    """
    e = ENTITIES[entity]
    checks = [
        F.when(F.col(c).isNotNull() & ~parses(F.col(c).cast("string"), t), F.struct(F.lit(c).alias("columna"), F.col(c).cast("string").alias("valor")))
        for c, t in e.stored_types.items()
        if t != "string" and c in raw.columns and dict(raw.dtypes)[c] == "string"
    ]
    if not checks:
        return raw.sparkSession.createDataFrame(
            [], "entidad string, columna string, valor string, _source_file string, _record_no int, clave bigint"
        )
    exploded = raw.select(
        F.explode(F.array(*checks)).alias("v"), "_source_file", "_record_no", F.col(e.key).alias("clave")
    ).where(F.col("v").isNotNull())
    return exploded.select(
        F.lit(entity).alias("entidad"), "v.columna", "v.valor", "_source_file", "_record_no", "clave"
    )


def column_history(archivos: DataFrame, raws: dict[str, DataFrame]) -> DataFrame:
    """When each column of each entity was first landed, and its position.

    CSV columns come from each file's header line; a JSON field is present in
    a file when some record there has it non-NULL. Returns ``entidad, columna,
    primera_llegada, orden`` where ``orden`` breaks ties between columns first
    seen in the same file (header position, or table order for JSON).
    """
    headers = archivos.where(F.col("encabezado").isNotNull()).select(
        "entidad", "_landed_at", F.posexplode(F.split("encabezado", ",")).alias("orden", "columna")
    )
    frames = [headers.select("entidad", F.trim("columna").alias("columna"), "_landed_at", "orden")]
    for entity, raw in raws.items():
        if ENTITIES[entity].file_format != "json":
            continue
        data = [c for c in raw.columns if c not in LINEAGE_COLUMNS]
        per_file = raw.groupBy("_landed_at").agg(*[F.max(F.col(c).isNotNull()).alias(c) for c in data])
        present = per_file.select(
            "_landed_at",
            F.explode(
                F.array(*[F.when(F.col(c), F.struct(F.lit(c).alias("columna"), F.lit(i).alias("orden"))) for i, c in enumerate(data)])
            ).alias("p"),
        ).where(F.col("p").isNotNull())
        frames.append(present.select(F.lit(entity).alias("entidad"), "p.columna", "_landed_at", "p.orden"))
    seen = reduce(lambda a, b: a.unionByName(b), frames)
    return seen.groupBy("entidad", "columna").agg(
        F.min("_landed_at").alias("primera_llegada"),
        F.min_by("orden", F.struct("_landed_at", "orden")).alias("orden"),
    )


def schema_inference(archivos: DataFrame, raws: dict[str, DataFrame]) -> DataFrame:
    """Stored schema of each entity: ``entidad, columna, ordinal, tipo, primera_llegada``."""
    hist = column_history(archivos, raws)
    w = Window.partitionBy("entidad").orderBy("primera_llegada", "orden")
    tipo = _stored_type_column(F.col("columna"))
    return hist.select(
        "entidad",
        "columna",
        F.row_number().over(w).cast("int").alias("ordinal"),
        tipo.alias("tipo"),
        "primera_llegada",
    )


def _stored_type_column(name: Column) -> Column:
    """:func:`almacen.model.stored_type` as a column expression."""
    fixed = {"precio_unitario": "double", "descuento": "double", "total_pedido": "double", "stock_actual": "int", "cantidad": "bigint"}
    out = F.when(name.endswith("_id"), F.lit("bigint"))
    for col_name, t in fixed.items():
        out = out.when(name == col_name, F.lit(t))
    return out.otherwise(F.lit("string"))


def schema_evolution(archivos: DataFrame, raws: dict[str, DataFrame]) -> DataFrame:
    """Columns added after an entity's first file, with the raw rows before and after.

    ``desde`` is the landing time of the first file carrying the column;
    rows landed strictly before it read the column as NULL.
    """
    hist = column_history(archivos, raws)
    first = archivos.groupBy("entidad").agg(F.min("_landed_at").alias("inicio"))
    added = hist.join(first, "entidad").where(F.col("primera_llegada") > F.col("inicio"))
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [raw.groupBy("_landed_at").count().withColumn("entidad", F.lit(e)) for e, raw in raws.items()],
    )
    joined = added.join(counts, "entidad")
    return joined.groupBy("entidad", "columna", F.col("primera_llegada").alias("desde")).agg(
        F.coalesce(F.sum(F.when(F.col("_landed_at") < F.col("primera_llegada"), F.col("count"))), F.lit(0)).cast("bigint").alias("filas_previas"),
        F.coalesce(F.sum(F.when(F.col("_landed_at") >= F.col("primera_llegada"), F.col("count"))), F.lit(0)).cast("bigint").alias("filas_posteriores"),
    )
