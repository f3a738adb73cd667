"""Small tables built by the tests, in the raw landing-record layout."""

from __future__ import annotations

import datetime as dt

from almacen.plans.warehouse import Warehouse

T0 = dt.datetime(2024, 1, 1, 6, 0, tzinfo=dt.timezone.utc)

CLIENTES = "customer_id bigint, nombre string, apellido string, email string, telefono string, ciudad string, pais string, fecha_registro string, segmento string, _source_file string, _landed_at timestamp, _record_no int"
PRODUCTOS = "product_id bigint, nombre_producto string, categoria string, subcategoria string, precio_unitario string, proveedor string, stock_actual string, _source_file string, _landed_at timestamp, _record_no int"
PEDIDOS = "order_id bigint, customer_id bigint, fecha_pedido string, canal_venta string, estado_pedido string, total_pedido string, cupon string, _source_file string, _landed_at timestamp, _record_no int"
DETALLE = "order_item_id bigint, order_id bigint, product_id bigint, cantidad string, precio_unitario string, descuento string, _source_file string, _landed_at timestamp, _record_no int"


def day(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def lineage(n: int, rec: int, entity: str) -> tuple:
    return (f"/landing/{entity}/{entity}_{n:03d}.csv", day(n), rec)


def customer(cid, nombre="Ana", apellido="Rojas", email=None, segmento="Retail", fecha="2024-01-05", n=0, rec=1, ciudad="Lima"):
    email = email if email is not None else f"c{cid}@mail.com"
    return (cid, nombre, apellido, email, None, ciudad, "Peru", fecha, segmento, *lineage(n, rec, "clientes"))


def product(pid, precio="10.00", categoria="Hogar", stock="5", n=0, rec=1):
    return (pid, f"P{pid}", categoria, "Cocina", precio, "Prov", stock, *lineage(n, rec, "productos"))


def order(oid, cid=1, fecha="2024-01-07", canal="web", estado="completado", total="100.00", n=0, rec=1, cupon=None):
    return (oid, cid, fecha, canal, estado, total, cupon, *lineage(n, rec, "pedidos"))


def line(lid, oid, pid=1, cantidad="1", precio="10.00", descuento="0", n=0, rec=1):
    return (lid, oid, pid, cantidad, precio, descuento, *lineage(n, rec, "detalle_pedidos"))


def warehouse(spark, clientes=(), productos=(), pedidos=(), detalle=()) -> Warehouse:
    return Warehouse(
        spark.createDataFrame(list(clientes), CLIENTES),
        spark.createDataFrame(list(productos), PRODUCTOS),
        spark.createDataFrame(list(pedidos), PEDIDOS),
        spark.createDataFrame(list(detalle), DETALLE),
    )
