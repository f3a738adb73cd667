"""Audits of what the pipeline keeps, drops and joins.

They explain why report totals differ: lines whose order was dropped, orders
without lines, sales of products or customers absent from a dimension,
resends that lost to an earlier version, late arrivals and per-file outcomes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.functions.parsing import parse_date
from almacen.model import ARRIVAL_ORDER, ENTITIES, LINEAGE_COLUMNS, RULES
from almacen.operators.cleanse import CLEANERS
from almacen.operators.dedup import first_seen
from almacen.operators.quality import DROP, passes
from almacen.operators.reports import MONEY

_DAY_MICROS = 86_400_000_000


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / _DAY_MICROS).cast("int"))


def _ids(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.select(F.col(column).alias(alias)).distinct()


def _flag_landed(df: DataFrame, key: str, raw: DataFrame, raw_key: str) -> DataFrame:
    """Add ``en_bruto``: whether ``key`` appears among the raw ids."""
    landed = _ids(raw, raw_key, key).withColumn("en_bruto", F.lit(True))
    return df.join(landed, key, "left").withColumn("en_bruto", F.coalesce("en_bruto", F.lit(False)))


def lineas_sin_pedido(detalle: DataFrame, pedidos: DataFrame, pedidos_raw: DataFrame) -> DataFrame:
    """Surviving lines whose order did not survive: they leave every report."""
    orphans = detalle.select("order_item_id", "order_id").join(pedidos.select("order_id"), "order_id", "left_anti")
    return _flag_landed(orphans, "order_id", pedidos_raw, "order_id").select("order_item_id", "order_id", "en_bruto")


def pedidos_sin_lineas(pedidos: DataFrame, detalle: DataFrame) -> DataFrame:
    """Surviving orders with no surviving line: they count in no sales report."""
    with_lines = detalle.select("order_id").distinct()
    return pedidos.join(with_lines, "order_id", "left_anti").select(
        "order_id", "customer_id", "fecha_pedido", "total_pedido"
    )


def ventas_sin_dimension(fact: DataFrame, dim: DataFrame, key: str, raw: DataFrame, raw_key: str) -> DataFrame:
    """Sales whose ``key`` is missing from a dimension, per key."""
    per_key = fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("lineas"), F.sum("monto_total").cast(MONEY).alias("monto_total")
    )
    missing = per_key.join(dim.select(key), key, "left_anti")
    return _flag_landed(missing, key, raw, raw_key).select(key, "lineas", "monto_total", "en_bruto")


def clientes_sin_pedidos(dim_cliente: DataFrame, pedidos: DataFrame) -> DataFrame:
    """Clean customers with no surviving order."""
    buyers = _ids(pedidos, "customer_id", "customer_key")
    return dim_cliente.join(buyers, "customer_key", "left_anti").select("customer_key", "segmento", "fecha_registro")


def homonimos_clientes(dim_cliente: DataFrame) -> DataFrame:
    """Distinct customers sharing name and segment (the top-customer report merges them)."""
    return (
        dim_cliente.groupBy("nombre", "apellido", "segmento")
        .agg(F.count(F.lit(1)).alias("clientes"), F.sort_array(F.collect_list("customer_key")).alias("claves"))
        .where(F.col("clientes") >= 2)
    )


def reenvios_descartados(raw: DataFrame, entity: str) -> DataFrame:
    """Keys landed in two or more differing versions, and which arrival won.

    A version is a distinct combination of the data columns; copies at one
    file position are one sending.
    """
    e = ENTITIES[entity]
    data = [c for c in raw.columns if c not in LINEAGE_COLUMNS and c != e.key]
    sendings = raw.dropDuplicates(["_source_file", "_record_no"])
    per_key = sendings.groupBy(e.key).agg(
        F.count_distinct(F.struct(*data)).alias("versiones"),
        F.count(F.lit(1)).alias("envios"),
        F.min(F.struct("_landed_at", "_record_no"))["_landed_at"].alias("primera_llegada"),
        F.max("_landed_at").alias("ultima_llegada"),
    )
    return per_key.where(F.col("versiones") >= 2).select(
        F.lit(entity).alias("entidad"),
        F.col(e.key).alias("clave"),
        "versiones",
        "envios",
        "primera_llegada",
        "ultima_llegada",
    )


def llegadas_tardias(pedidos_raw: DataFrame, min_days: int = 7) -> DataFrame:
    """Orders whose first record landed ``min_days`` or more after the order date."""
    first = first_seen(pedidos_raw.select("order_id", "fecha_pedido", *ARRIVAL_ORDER), "order_id")
    out = first.select(
        "order_id",
        parse_date("fecha_pedido").alias("fecha_pedido"),
        utc_date("_landed_at").alias("llegada"),
    ).withColumn("dias_retraso", F.datediff("llegada", "fecha_pedido"))
    return out.where(F.col("dias_retraso") >= min_days)


def lineas_antes_del_pedido(detalle_raw: DataFrame, pedidos_raw: DataFrame) -> DataFrame:
    """Lines whose first record landed before their order's first record."""
    lines = first_seen(detalle_raw.select("order_item_id", "order_id", *ARRIVAL_ORDER), "order_item_id")
    orders = pedidos_raw.groupBy("order_id").agg(F.min("_landed_at").alias("llegada_pedido"))
    joined = lines.join(orders, "order_id")
    return joined.where(F.col("_landed_at") < F.col("llegada_pedido")).select(
        "order_item_id", "order_id", F.col("_landed_at").alias("llegada_linea"), "llegada_pedido"
    )


def calidad_por_archivo(raw: DataFrame, entity: str) -> DataFrame:
    """Per landed file: records kept, discarded as duplicates or dropped by rules.

    ``registros = duplicados + descartados + conservados``. A record counts as
    kept or dropped in the file where its key was first seen.
    """
    e = ENTITIES[entity]
    cleaned = CLEANERS[entity](raw)
    winners = first_seen(cleaned.drop(*[c for c in cleaned.columns if c.startswith("_rescued")]), e.key)
    drop_rules = [r for r in RULES[entity] if r.severity == DROP]
    outcome = winners.groupBy("_source_file").agg(
        F.count_if(~passes(drop_rules)).alias("descartados"),
        F.count_if(passes(drop_rules)).alias("conservados"),
    )
    landed = raw.groupBy("_source_file").agg(F.count(F.lit(1)).alias("registros"))
    out = landed.join(outcome, "_source_file", "left").fillna(0, ["descartados", "conservados"])
    return out.select(
        "_source_file",
        F.lit(entity).alias("entidad"),
        "registros",
        (F.col("registros") - F.col("descartados") - F.col("conservados")).alias("duplicados"),
        "descartados",
        "conservados",
    )


def ingest_lineage(archivos: DataFrame, raws: dict[str, DataFrame]) -> DataFrame:
    """Records per landed file: every raw row tied to its file and landing time."""
    counts = None
    for entity, raw in raws.items():
        c = raw.groupBy("_source_file").agg(
            F.count(F.lit(1)).alias("registros"), F.max("_record_no").alias("max_record_no")
        ).withColumn("entidad", F.lit(entity))
        counts = c if counts is None else counts.unionByName(c)
    joined = archivos.select("_source_file", "entidad", "_landed_at").join(counts, ["_source_file", "entidad"], "left")
    return joined.select(
        "_source_file",
        "entidad",
        "_landed_at",
        F.coalesce("registros", F.lit(0).cast("bigint")).alias("registros"),
        "max_record_no",
    )


def monitor_archivos_landing(archivos: DataFrame, raws: dict[str, DataFrame]) -> DataFrame:
    """Files, bytes and the records those files held, per entity and UTC day of landing."""
    records = reduce(
        DataFrame.unionByName,
        [
            raw.groupBy("_source_file").agg(F.count(F.lit(1)).alias("registros")).withColumn("entidad", F.lit(entity))
            for entity, raw in raws.items()
        ],
    )
    return (
        archivos.join(records, ["entidad", "_source_file"], "left")
        .groupBy("entidad", utc_date("_landed_at").alias("dia"))
        .agg(
            F.count(F.lit(1)).alias("archivos"),
            F.coalesce(F.sum("registros"), F.lit(0)).cast("bigint").alias("registros"),
            F.sum("bytes").cast("bigint").alias("bytes"),
        )
    )
