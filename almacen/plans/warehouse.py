"""The three layers as lazily composed DataFrames over one set of inputs.

``Warehouse`` takes the four entity inputs (raw record tables, or bronze
tables as text) and exposes silver, gold and their pre-rule candidates. Nothing
runs until an action; Catalyst prunes the columns each report needs down to the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from almacen.model import RULES
from almacen.operators import cleanse, star
from almacen.operators.quality import DROP, passes


@dataclass
class Warehouse:
    """Silver and gold tables derived from landed entity records."""

    clientes_raw: DataFrame
    productos_raw: DataFrame
    pedidos_raw: DataFrame
    detalle_pedidos_raw: DataFrame

    @classmethod
    def from_raw(cls, raw) -> "Warehouse":
        """Build from a :class:`almacen.sources.raw.RawTables`."""
        return cls(raw.clientes, raw.productos, raw.pedidos, raw.detalle_pedidos)

    def raw(self, entity: str) -> DataFrame:
        return getattr(self, f"{entity}_raw")

    # silver
    def silver_candidates(self, entity: str) -> DataFrame:
        return cleanse.silver_candidates(self.raw(entity), entity)

    @cached_property
    def clientes(self) -> DataFrame:
        return cleanse.silver(self.clientes_raw, "clientes")

    @cached_property
    def productos(self) -> DataFrame:
        return cleanse.silver(self.productos_raw, "productos")

    @cached_property
    def pedidos(self) -> DataFrame:
        return cleanse.silver(self.pedidos_raw, "pedidos")

    @cached_property
    def detalle_pedidos(self) -> DataFrame:
        return cleanse.silver(self.detalle_pedidos_raw, "detalle_pedidos")

    def silver(self, entity: str) -> DataFrame:
        return getattr(self, entity)

    def unguarded(self, entity: str) -> DataFrame:
        """Silver rows by the drop rules alone: breaking a fail rule does not stop whoever lists violations."""
        drops = [r for r in RULES[entity] if r.severity == DROP]
        return self.silver_candidates(entity).where(passes(drops))

    # gold
    @cached_property
    def dim_cliente(self) -> DataFrame:
        return star.dim_cliente(self.clientes)

    @cached_property
    def dim_producto(self) -> DataFrame:
        return star.dim_producto(self.productos)

    @cached_property
    def dim_fecha(self) -> DataFrame:
        return star.dim_fecha(self.pedidos)

    @cached_property
    def fact_ventas(self) -> DataFrame:
        return star.fact_ventas(self.detalle_pedidos, self.pedidos)

    def gold_candidates(self, table: str) -> DataFrame:
        """Rows a gold table's rules see: before its drop and fail rules."""
        if table == "dim_cliente":
            return star.dim_cliente_candidates(self.unguarded("clientes"))
        if table == "dim_producto":
            return star.dim_producto_candidates(self.unguarded("productos"))
        if table == "dim_fecha":
            return star.dim_fecha_candidates(self.unguarded("pedidos"))
        if table == "fact_ventas":
            return star.fact_ventas_candidates(self.unguarded("detalle_pedidos"), self.unguarded("pedidos"))
        raise KeyError(table)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
