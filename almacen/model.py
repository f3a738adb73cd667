"""The retail data model: entities, their keys, stored types and rules.

Table and column names stay in Spanish because they are the published
names users query; the Python API is in English. clientes = customers, productos =
products, pedidos = orders, detalle_pedidos = order lines, ventas = sales.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from almacen.operators.quality import DROP, FAIL, WARN, Rule

# Columns that only describe where and when a record landed.
LINEAGE_COLUMNS = ("_source_file", "_landed_at", "_record_no")
# Columns the bronze layer adds; silver drops them.
INGEST_COLUMNS = ("_rescued_data", "_ingest_timestamp", "_source_file", "_landed_at", "_record_no")
# Arrival order of records: file landing time, then position in the file, then
# the file's name for files that landed at the same moment.
ARRIVAL_ORDER = ("_landed_at", "_record_no", "_source_file")

EMAIL_PATTERN = "^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$"


@dataclass(frozen=True)
class Entity:
    """One landed entity: its raw table, key, file format and stored types."""

    name: str
    key: str
    file_format: str
    # Stored (bronze) type of every data column, in landing order.
    stored_types: dict[str, str] = field(default_factory=dict)

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def columns(self) -> list[str]:
        return list(self.stored_types)


CLIENTES = Entity(
    "clientes",
    "customer_id",
    "csv",
    {
        "customer_id": "bigint",
        "nombre": "string",
        "apellido": "string",
        "email": "string",
        "telefono": "string",
        "ciudad": "string",
        "pais": "string",
        "fecha_registro": "string",
        "segmento": "string",
    },
)
PRODUCTOS = Entity(
    "productos",
    "product_id",
    "csv",
    {
        "product_id": "bigint",
        "nombre_producto": "string",
        "categoria": "string",
        "subcategoria": "string",
        "precio_unitario": "double",
        "proveedor": "string",
        "stock_actual": "int",
    },
)
PEDIDOS = Entity(
    "pedidos",
    "order_id",
    "json",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "fecha_pedido": "string",
        "canal_venta": "string",
        "estado_pedido": "string",
        "total_pedido": "double",
        "cupon": "string",
    },
)
DETALLE_PEDIDOS = Entity(
    "detalle_pedidos",
    "order_item_id",
    "json",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "cantidad": "bigint",
        "precio_unitario": "double",
        "descuento": "double",
    },
)

ENTITIES = {e.name: e for e in (CLIENTES, PRODUCTOS, PEDIDOS, DETALLE_PEDIDOS)}


def stored_type(column: str) -> str:
    """Type the bronze layer stores for a newly seen column.

    Keys and ids are bigint, money and fractions double, stock int, quantity
    bigint and everything else text.
    """
    if column.endswith("_id"):
        return "bigint"
    return {
        "precio_unitario": "double",
        "descuento": "double",
        "total_pedido": "double",
        "stock_actual": "int",
        "cantidad": "bigint",
    }.get(column, "string")


# The 21 named rules, per table, in the order they are declared.
RULES: dict[str, list[Rule]] = {
    "clientes": [
        Rule("clientes", "pk_customer_id_not_null", "customer_id IS NOT NULL", FAIL),
        Rule("clientes", "valid_email_format", f"email RLIKE '{EMAIL_PATTERN}'", DROP),
        Rule("clientes", "valid_segmento", "segmento IN ('Retail', 'Premium')", WARN),
    ],
    "productos": [
        Rule("productos", "pk_product_id_not_null", "product_id IS NOT NULL", FAIL),
        Rule("productos", "precio_valido", "precio_unitario > 0", DROP),
        Rule("productos", "stock_no_negativo", "stock_actual >= 0", WARN),
    ],
    "pedidos": [
        Rule("pedidos", "pk_order_id_not_null", "order_id IS NOT NULL", FAIL),
        Rule(
            "pedidos",
            "estado_pedido_valido",
            "estado_pedido IN ('completado', 'en_proceso', 'cancelado')",
            WARN,
        ),
        Rule("pedidos", "total_pedido_no_negativo", "total_pedido >= 0", DROP),
    ],
    "detalle_pedidos": [
        Rule("detalle_pedidos", "pk_order_item_id_not_null", "order_item_id IS NOT NULL", FAIL),
        Rule("detalle_pedidos", "cantidad_valida", "cantidad > 0", DROP),
        Rule(
            "detalle_pedidos",
            "fk_order_product_not_null",
            "order_id IS NOT NULL AND product_id IS NOT NULL",
            FAIL,
        ),
    ],
    "dim_cliente": [Rule("dim_cliente", "customer_key_not_null", "customer_key IS NOT NULL", FAIL)],
    "dim_producto": [Rule("dim_producto", "product_key_not_null", "product_key IS NOT NULL", FAIL)],
    "dim_fecha": [Rule("dim_fecha", "date_key_not_null", "date_key IS NOT NULL", FAIL)],
    "fact_ventas": [
        Rule("fact_ventas", "fk_customer_key_not_null", "customer_key IS NOT NULL", FAIL),
        Rule("fact_ventas", "fk_product_key_not_null", "product_key IS NOT NULL", FAIL),
        Rule("fact_ventas", "fk_date_key_not_null", "date_key IS NOT NULL", FAIL),
        Rule("fact_ventas", "cantidad_no_negativa", "cantidad > 0", DROP),
        Rule("fact_ventas", "monto_total_no_negativo", "monto_total >= 0", DROP),
        Rule("fact_ventas", "precio_unitario_no_negativo", "precio_unitario >= 0", WARN),
    ],
}

# Key column of each table, as reported by the quality queries.
TABLE_KEYS = {
    "clientes": "customer_id",
    "productos": "product_id",
    "pedidos": "order_id",
    "detalle_pedidos": "order_item_id",
    "dim_cliente": "customer_key",
    "dim_producto": "product_key",
    "dim_fecha": "date_key",
    "fact_ventas": "order_item_id",
}
