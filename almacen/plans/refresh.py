"""The daily refresh: new landed files through bronze and silver, then gold.

Layers run in order. The four bronze streams run concurrently, each on its own
Spark thread, and stop once no new file is left (``availableNow``); then the
four silver streams; then every gold table whose silver batches are not all in
its current version is recomputed and published as a new version. So a refresh
that stopped anywhere is completed by the next one, and one without new files
changes no table. A fail rule stops the refresh; what earlier batches and
versions committed stays readable.

A rebuild runs the same layers in a new folder under the root, with fresh
checkpoints, and readers move to it only once it is complete.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.model import ENTITIES, RULES, TABLE_KEYS
from almacen.operators import star
from almacen.operators.quality import DROP, enforce, rule_counts, violations
from almacen.streaming import archive, bronze, compaction, gold, silver, versions
from almacen.streaming.layout import Layout

# Silver tables behind each gold table.
GOLD_SOURCES = {
    "dim_cliente": ("clientes",),
    "dim_producto": ("productos",),
    "dim_fecha": ("pedidos",),
    "fact_ventas": ("detalle_pedidos", "pedidos"),
}


def active(spark: SparkSession, root: str) -> Layout:
    """The folders readers use: those of the last complete rebuild, or of the root itself."""
    rebuilt = versions.latest(spark, f"{root}/rebuilds")[1]
    return Layout(f"{root}/{rebuilt}" if rebuilt else root)


def _await(queries) -> None:
    """Wait for every query; the first error is raised once all have ended."""
    errors = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as err:
            errors.append(err)
    if errors:
        raise errors[0]


def run_bronze(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    source: str = "files",
    options: dict[str, dict[str, str]] | None = None,
    archive_dir: str | None = None,
) -> None:
    """Land every entity's new input: ``files`` (CSV/JSON) or ``records`` (record tables)."""
    if archive_dir:
        if source != "files":
            raise ValueError("only landed files can be archived")
        with ThreadPoolExecutor(len(ENTITIES)) as pool:
            runs = [pool.submit(archive.land_and_archive, spark, landing_dir, layout, e, archive_dir, options=(options or {}).get(e)) for e in ENTITIES]
        for run in runs:
            run.result()
        return
    queries = []
    for e in ENTITIES:
        own = (options or {}).get(e)
        if source == "files":
            stream = bronze.file_stream(spark, landing_dir, e, options=own)
        else:
            stream = bronze.record_table_stream(spark, f"{landing_dir.rstrip('/')}/{e}", e)
        queries.append(bronze.start(spark, stream, layout, e, options=own, from_table=source == "records"))
    _await(queries)


def run_silver(spark: SparkSession, layout: Layout, run: str = "") -> None:
    _await([silver.start(spark, layout, e, run) for e in ENTITIES])


def gold_candidates(spark: SparkSession, layout: Layout, table: str) -> DataFrame:
    """Rows of a gold table before its rules, from the current silver tables."""
    build = {
        "dim_cliente": star.dim_cliente_candidates,
        "dim_producto": star.dim_producto_candidates,
        "dim_fecha": star.dim_fecha_candidates,
        "fact_ventas": star.fact_ventas_candidates,
    }[table]
    return build(*[silver.read_silver(spark, layout, e) for e in GOLD_SOURCES[table]])


def run_gold(spark: SparkSession, layout: Layout, run: str = "") -> list[str]:
    """Publish the gold tables that lack silver batches; returns their names."""
    taken = {e: silver.batches(spark, layout, e) for e in ENTITIES}
    published = []
    for table, sources in GOLD_SOURCES.items():
        covers = ",".join(f"{e}={taken[e]}" for e in sources)
        if gold.covered(spark, layout.gold(table)) == covers:
            continue
        folder = layout.candidates("gold", table)
        gold_candidates(spark, layout, table).write.mode("overwrite").parquet(folder)
        rows = spark.read.parquet(folder)
        rule_counts(rows, RULES[table]).select(
            F.lit(run).alias("ejecucion"), F.lit(None).cast("long").alias("lote"), "*"
        ).write.mode("append").parquet(f"{layout.metrics()}/{table}")
        drops = [r for r in RULES[table] if r.severity == DROP]
        if drops:
            # Gold is recomputed whole, so each version has its own rejected rows.
            rejected = violations(rows, drops, TABLE_KEYS[table])
            gold.publish(spark, rejected, layout.quarantine(table), covers)
        gold.publish(spark, enforce(rows, RULES[table]), layout.gold(table), covers)
        published.append(table)
    return published


def _run_layers(spark: SparkSession, landing_dir: str, layout: Layout, source: str, options, archive_dir: str | None = None) -> str:
    run = uuid.uuid4().hex[:12]
    run_bronze(spark, landing_dir, layout, source, options, archive_dir)
    run_silver(spark, layout, run)
    run_gold(spark, layout, run)
    return run


def refresh(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    source: str = "files",
    options: dict[str, dict[str, str]] | None = None,
    archive_dir: str | None = None,
) -> str:
    """Run one refresh over ``landing_dir`` with state under ``root``; returns the run id.

    ``source`` says what the landing folder holds per entity: ``files`` (CSV
    and JSON files) or ``records`` (Parquet record tables). ``options`` gives
    reader options per entity, such as ``{"productos": {"sep": ";"}}``. With
    ``archive_dir``, files leave the landing folder once they are stored; see
    :mod:`almacen.streaming.archive`.
    """
    return _run_layers(spark, landing_dir, active(spark, root), source, options, archive_dir)


def rebuild(
    spark: SparkSession, landing_dir: str, root: str, source: str = "files", options: dict[str, dict[str, str]] | None = None
) -> str:
    """Reprocess every landed file from the start; readers keep the old tables until all new ones are published."""
    name = f"rebuild-{uuid.uuid4().hex[:12]}"
    run = _run_layers(spark, landing_dir, Layout(f"{root}/{name}"), source, options)
    log = f"{root}/rebuilds"
    versions.append(spark, log, versions.latest(spark, log)[0] + 1, name)
    return run


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    return gold.read(spark, active(spark, root).gold("fact_ventas"))


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact with the category and segment of its dimensions, where they have them."""
    table = lambda name: gold.read(spark, active(spark, root).gold(name))
    products = table("dim_producto").select("product_key", "categoria")
    customers = table("dim_cliente").select("customer_key", "segmento")
    return table("fact_ventas").join(products, "product_key", "left").join(customers, "customer_key", "left").select(*star.FACT_COLUMNS, "categoria", "segmento")


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every table of the three layers: ``capa, tabla, filas``."""
    layout = active(spark, root)
    frames = []
    for e in ENTITIES:
        frames.append(bronze.read_bronze(spark, layout, e).select(F.lit("bronze").alias("capa"), F.lit(f"{e}_raw").alias("tabla")))
        frames.append(silver.read_silver(spark, layout, e).select(F.lit("silver").alias("capa"), F.lit(e).alias("tabla")))
    for t in GOLD_SOURCES:
        frames.append(gold.read(spark, layout.gold(t)).select(F.lit("gold").alias("capa"), F.lit(t).alias("tabla")))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy("capa", "tabla").agg(F.count(F.lit(1)).alias("filas"))


def compact(spark: SparkSession, layout: Layout) -> DataFrame:
    """Merge the small files of every bronze and silver table: ``capa, tabla, filas, archivos_antes, archivos_despues``."""
    found = []
    for e in ENTITIES:
        for layer, name, read in (("bronze", f"{e}_raw", bronze.read_bronze), ("silver", e, silver.read_silver)):
            before, after = compaction.compact(spark, layout, layer, e)
            found.append((layer, name, read(spark, layout, e).count(), before, after))
    return spark.createDataFrame(found, "capa string, tabla string, filas long, archivos_antes long, archivos_despues long")


def silver_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct keys of each silver table: ``tabla, filas, claves``."""
    layout = active(spark, root)
    frames = [
        silver.read_silver(spark, layout, e).agg(
            F.lit(e).alias("tabla"), F.count(F.lit(1)).alias("filas"), F.count_distinct(ENTITIES[e].key).alias("claves")
        )
        for e in ENTITIES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
