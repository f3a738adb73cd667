"""Raw landing-record tables stored as Parquet.

Each raw table holds one row per landed record, values as the text the file
held (ids excepted), plus ``_source_file``, ``_landed_at`` and ``_record_no``.
``archivos_landing`` lists every landed file with its header and size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("clientes_raw", "productos_raw", "pedidos_raw", "detalle_pedidos_raw", "archivos_landing")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The four raw entity tables and the landed-file manifest of one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def entity(self, entity: str) -> DataFrame:
        return self.table(f"{entity}_raw")

    @property
    def clientes(self) -> DataFrame:
        return self.entity("clientes")

    @property
    def productos(self) -> DataFrame:
        return self.entity("productos")

    @property
    def pedidos(self) -> DataFrame:
        return self.entity("pedidos")

    @property
    def detalle_pedidos(self) -> DataFrame:
        return self.entity("detalle_pedidos")

    @property
    def archivos(self) -> DataFrame:
        return self.table("archivos_landing")
