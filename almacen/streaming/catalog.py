"""Name the stored tables in the session catalog, one schema per layer.

Each table is an external Parquet table over its folder, with a comment, so
that SQL users can query ``bronze.clientes_raw`` or ``gold.fact_ventas``
directly. Bronze and silver folders hold one sub-folder per micro-batch and
are read recursively; gold names the current published version.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from almacen.model import ENTITIES
from almacen.plans.refresh import GOLD_SOURCES, active
from almacen.streaming import gold, versions

COMMENTS = {
    "bronze": "Every landed {e} record, typed, with rescued values and lineage",
    "silver": "Clean, deduplicated {e} that passed their data-quality rules",
    "dim_cliente": "Customer dimension, keyed by the natural customer id",
    "dim_producto": "Product dimension, keyed by the natural product id",
    "dim_fecha": "Date dimension: one row per distinct order date",
    "fact_ventas": "Sales fact: one row per surviving order line with its net amount",
}


def _external(spark: SparkSession, name: str, path: str, comment: str, recursive: bool) -> None:
    options = "OPTIONS (recursiveFileLookup 'true', mergeSchema 'true') " if recursive else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet {options}LOCATION '{path}' COMMENT '{comment}'")


def register(spark: SparkSession, root: str, layers: tuple[str, str, str] = ("bronze", "silver", "gold")) -> list[str]:
    """Create the layer schemas and (re)point every table at its folder; returns the names."""
    layout = active(spark, root)
    bronze_db, silver_db, gold_db = layers
    for db in layers:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {db}")
    names = []
    for e in ENTITIES:
        stored = [(f"{bronze_db}.{e}_raw", layout.bronze(e), "bronze"), (f"{silver_db}.{e}", layout.silver(e), "silver")]
        for name, folder, layer in stored:
            if versions.read_if_present(spark, f"{folder}/batch_*", "_batch long") is not None:
                _external(spark, name, folder, COMMENTS[layer].format(e=e), True)
                names.append(name)
    for t in GOLD_SOURCES:
        version = gold.current_version(spark, layout.gold(t))
        if version is not None:
            _external(spark, f"{gold_db}.{t}", f"{layout.gold(t)}/v_{version:06d}", COMMENTS[t], False)
            names.append(f"{gold_db}.{t}")
    return names
