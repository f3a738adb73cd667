"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the raw landing-record tables of ``data_dir`` (see
:mod:`almacen.sources.raw`), derives silver and gold lazily and returns the
result as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almacen.model import ENTITIES
from almacen.operators import anomalies, audit, history, learning, mining, reports
from almacen.operators.dedup import first_seen
from almacen.plans import quality
from almacen.plans.warehouse import Warehouse
from almacen.sources.raw import RawTables


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.from_raw(RawTables(spark, data_dir))


def _w(spark: SparkSession, data_dir: str) -> Warehouse:
    return warehouse(spark, data_dir)


# silver and gold tables


def silver_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _w(spark, data_dir).clientes


def silver_productos(spark: SparkSession, data_dir: str) -> DataFrame:
    return _w(spark, data_dir).productos


def silver_pedidos(spark: SparkSession, data_dir: str) -> DataFrame:
    return _w(spark, data_dir).pedidos


def silver_detalle_pedidos(spark: SparkSession, data_dir: str) -> DataFrame:
    return _w(spark, data_dir).detalle_pedidos


def dim_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    return _w(spark, data_dir).dim_cliente


def dim_producto(spark: SparkSession, data_dir: str) -> DataFrame:
    return _w(spark, data_dir).dim_producto


def dim_fecha(spark: SparkSession, data_dir: str) -> DataFrame:
    return _w(spark, data_dir).dim_fecha


def fact_ventas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _w(spark, data_dir).fact_ventas


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-arriving raw version of each order, uncleaned."""
    return first_seen(RawTables(spark, data_dir).pedidos, ENTITIES["pedidos"].key)


# dashboard reports


def ventas_por_categoria(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.ventas_por_categoria(w.fact_ventas, w.dim_producto)


def ventas_por_mes(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.ventas_por_mes(w.fact_ventas, w.dim_fecha)


def ventas_por_canal(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ventas_por_canal(_w(spark, data_dir).fact_ventas)


def top_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.top_clientes(w.fact_ventas, w.dim_cliente)


def kpi_resumen(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_resumen(_w(spark, data_dir).fact_ventas)


def report_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.report_totals_check(w.fact_ventas, w.dim_producto, w.dim_cliente, w.dim_fecha)


# time


def crecimiento_mensual(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.crecimiento_mensual(w.fact_ventas, w.dim_fecha)


def acumulado_mensual(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.acumulado_mensual(w.fact_ventas, w.dim_fecha)


def ventas_por_mes_y_canal(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ventas_por_mes_y_canal(_w(spark, data_dir).fact_ventas)


def ventas_pivot_mes_canal(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ventas_pivot_mes_canal(_w(spark, data_dir).fact_ventas)


def ventas_por_trimestre(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.ventas_por_trimestre(w.fact_ventas, w.dim_fecha)


def ventas_fin_de_semana(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.ventas_fin_de_semana(w.fact_ventas, w.dim_fecha)


def ventas_por_dia_semana(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.ventas_por_dia_semana(w.fact_ventas, w.dim_fecha)


# products


def ventas_por_categoria_y_mes(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.ventas_por_categoria_y_mes(w.fact_ventas, w.dim_producto)


def ventas_rollup_categoria_subcategoria(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.ventas_rollup_categoria_subcategoria(w.fact_ventas, w.dim_producto)


def ventas_por_proveedor(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.ventas_por_proveedor(w.fact_ventas, w.dim_producto)


def top_productos_por_categoria(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.top_productos_por_categoria(w.fact_ventas, w.dim_producto)


def top_productos_unidades(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_productos_unidades(_w(spark, data_dir).fact_ventas)


def precio_venta_vs_lista(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.precio_venta_vs_lista(w.fact_ventas, w.dim_producto)


def cobertura_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.cobertura_stock(w.fact_ventas, w.dim_producto)


# customers


def ventas_por_segmento(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.ventas_por_segmento(w.fact_ventas, w.dim_cliente)


def ventas_por_pais_ciudad(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.ventas_por_pais_ciudad(w.fact_ventas, w.dim_cliente)


def clientes_nuevos_por_mes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clientes_nuevos_por_mes(_w(spark, data_dir).dim_cliente)


def cohortes_registro(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.cohortes_registro(w.fact_ventas, w.dim_cliente)


def recompra_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recompra_clientes(_w(spark, data_dir).fact_ventas)


def rfm_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rfm_clientes(_w(spark, data_dir).fact_ventas)


def ranking_clientes_por_segmento(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.ranking_clientes_por_segmento(w.fact_ventas, w.dim_cliente)


def homonimos_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.homonimos_clientes(_w(spark, data_dir).dim_cliente)


def clientes_sin_pedidos(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return audit.clientes_sin_pedidos(w.dim_cliente, w.pedidos)


# orders


def ventas_por_estado_pedido(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ventas_por_estado_pedido(_w(spark, data_dir).fact_ventas)


def ticket_promedio_por_pedido(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ticket_promedio_por_pedido(_w(spark, data_dir).fact_ventas)


def ventas_con_cupon(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.ventas_con_cupon(w.fact_ventas, w.pedidos)


def conciliacion_total_pedido(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return reports.conciliacion_total_pedido(w.fact_ventas, w.pedidos)


def lineas_sin_pedido(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return audit.lineas_sin_pedido(w.detalle_pedidos, w.pedidos, w.pedidos_raw)


def pedidos_sin_lineas(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return audit.pedidos_sin_lineas(w.pedidos, w.detalle_pedidos)


def ventas_sin_producto(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return audit.ventas_sin_dimension(w.fact_ventas, w.dim_producto, "product_key", w.productos_raw, "product_id")


def ventas_sin_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return audit.ventas_sin_dimension(w.fact_ventas, w.dim_cliente, "customer_key", w.clientes_raw, "customer_id")


# landing audits


def reenvios_descartados(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    frames = [audit.reenvios_descartados(raw.entity(e), e) for e in ENTITIES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def llegadas_tardias(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.llegadas_tardias(RawTables(spark, data_dir).pedidos)


def lineas_antes_del_pedido(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return audit.lineas_antes_del_pedido(raw.detalle_pedidos, raw.pedidos)


def calidad_por_archivo(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    frames = [audit.calidad_por_archivo(raw.entity(e), e) for e in ENTITIES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return audit.ingest_lineage(raw.archivos, {e: raw.entity(e) for e in ENTITIES})


def monitor_archivos_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return audit.monitor_archivos_landing(raw.archivos, {e: raw.entity(e) for e in ENTITIES})


# quality


def expect_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.expect_warn(_w(spark, data_dir))


def expect_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.expect_drop(_w(spark, data_dir))


def expect_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.expect_fail(_w(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(_w(spark, data_dir))


# approximate


def clientes_distintos_aprox_mes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clientes_distintos_aprox_mes(_w(spark, data_dir).fact_ventas)


def percentiles_monto_linea(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.percentiles_monto_linea(_w(spark, data_dir).fact_ventas)


def productos_frecuentes_aprox(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.productos_frecuentes_aprox(_w(spark, data_dir).fact_ventas)


# later versions and late arrivals


def historia_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.historia_clientes(RawTables(spark, data_dir).clientes)


def recuperar_ventas_rechazadas(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return history.recuperar_ventas_rechazadas(raw.pedidos, raw.detalle_pedidos)


def ventas_vigentes(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return history.ventas_vigentes(None, raw.pedidos, raw.detalle_pedidos)


def ventas_a_su_fecha(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return history.ventas_a_su_fecha(_w(spark, data_dir).fact_ventas, raw.clientes, raw.productos)


def maduracion_ventas_mensuales(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return history.maduracion_ventas_mensuales(_w(spark, data_dir).fact_ventas, raw.pedidos, raw.detalle_pedidos)


# baskets and models


def conjuntos_frecuentes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.conjuntos_frecuentes(_w(spark, data_dir).fact_ventas)


def pares_productos_frecuentes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.pares_productos_frecuentes(_w(spark, data_dir).fact_ventas)


def recomendaciones_productos(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.recomendaciones_productos(_w(spark, data_dir).fact_ventas)


def clusters_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.clusters_clientes(_w(spark, data_dir).fact_ventas)


def segmento_predicho(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return learning.segmento_predicho(w.fact_ventas, w.dim_cliente)


def pronostico_ventas_mensual(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return learning.pronostico_ventas_mensual(w.fact_ventas, w.dim_producto)


def ventas_anomalas(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _w(spark, data_dir)
    return anomalies.ventas_anomalas(w.fact_ventas, w.dim_producto)


# landing and bronze


def _raws(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, data_dir)
    return {e: raw.entity(e) for e in ENTITIES}


def rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    from almacen.sources.landing import rescued_values as rescued

    raws = _raws(spark, data_dir)
    frames = [rescued(raws[e], e) for e in ("productos", "pedidos", "detalle_pedidos")]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    from almacen.sources.landing import schema_inference as infer

    return infer(RawTables(spark, data_dir).archivos, _raws(spark, data_dir))


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    from almacen.sources.landing import schema_evolution as evolution

    return evolution(RawTables(spark, data_dir).archivos, _raws(spark, data_dir))
