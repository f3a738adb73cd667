"""Bronze ingestion of landed CSV and JSON files written by the test.

The records are made up for the test.
"""

import json
import os
import tempfile

from almacen.streaming import bronze
from almacen.streaming.layout import Layout


def _write(path: str, text: str, mtime: int) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def _run(spark, landing, layout, entity, options=None):
    stream = bronze.file_stream(spark, landing, entity, options=options)
    bronze.start(spark, stream, layout, entity, options=options).awaitTermination()
    return bronze.read_bronze(spark, layout, entity)


def test_csv_binds_by_header_and_widens_schema(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, layout = f"{root}/landing", Layout(f"{root}/state")
    _write(
        f"{landing}/clientes/clientes_1.csv",
        "customer_id,nombre,apellido,email,ciudad,pais,fecha_registro,segmento\n"
        '1,Ana,Rojas,a@x.com,"Lima, Centro",Peru,2024-01-01,Retail\n',
        1_700_000_000,
    )
    first = _run(spark, landing, layout, "clientes")
    assert first.count() == 1
    _write(
        f"{landing}/clientes/clientes_2.csv",
        "customer_id,nombre,apellido,email,telefono,ciudad,pais,fecha_registro,segmento\n"
        "2,Luis,Paz,l@x.com,555,Cusco,Peru,2024-02-01,Premium\n",
        1_700_100_000,
    )
    table = {r["customer_id"]: r for r in _run(spark, landing, layout, "clientes").collect()}
    assert table[1]["telefono"] is None and table[1]["ciudad"] == "Lima, Centro"
    assert table[2]["telefono"] == "555" and table[2]["ciudad"] == "Cusco"
    assert table[2]["_source_file"] == "/landing/clientes/clientes_2.csv" and table[2]["_record_no"] == 1
    # A rerun without new files adds nothing.
    assert _run(spark, landing, layout, "clientes").count() == 2


def test_json_rescues_values_that_do_not_fit(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, layout = f"{root}/landing", Layout(f"{root}/state")
    records = [
        {"order_item_id": 1, "order_id": 5, "product_id": 9, "cantidad": "2", "precio_unitario": "10.5", "descuento": "0"},
        {"order_item_id": 2, "order_id": 5, "product_id": 9, "cantidad": "two", "precio_unitario": "10.5", "descuento": "10%"},
        {"order_item_id": 3, "order_id": 5, "product_id": 9, "cantidad": "3.0", "precio_unitario": None, "descuento": "0.10"},
    ]
    _write(f"{landing}/detalle_pedidos/detalle_1.json", json.dumps(records, indent=2), 1_700_000_000)
    rows = {r["order_item_id"]: r for r in _run(spark, landing, layout, "detalle_pedidos").collect()}
    assert rows[1]["cantidad"] == 2 and rows[1]["_rescued_data"] is None
    assert rows[2]["cantidad"] is None and json.loads(rows[2]["_rescued_data"]) == {"cantidad": "two", "descuento": "10%"}
    assert json.loads(rows[3]["_rescued_data"]) == {"cantidad": "3.0"}
    assert [rows[i]["_record_no"] for i in (1, 2, 3)] == [1, 2, 3]


def _land_one_sale(landing: str, customers: bool = True) -> None:
    if customers:
        _write(f"{landing}/clientes/c1.csv", "customer_id,nombre,apellido,email,ciudad,pais,fecha_registro,segmento\n1,Ana,Rojas,a@x.com,Lima,Peru,2024-01-01,Retail\n", 1_700_000_000)
    _write(f"{landing}/productos/p1.csv", "product_id,nombre_producto,categoria,subcategoria,precio_unitario,proveedor,stock_actual\n9,Taza,Hogar,Cocina,10.00,Prov,4\n", 1_700_000_100)
    _write(f"{landing}/pedidos/o1.json", json.dumps([{"order_id": 5, "customer_id": 1, "fecha_pedido": "2024-01-07", "canal_venta": "web", "estado_pedido": "completado", "total_pedido": "20.00"}]), 1_700_000_200)
    _write(f"{landing}/detalle_pedidos/l1.json", json.dumps([{"order_item_id": 1, "order_id": 5, "product_id": 9, "cantidad": "2", "precio_unitario": "10.00", "descuento": "0.10"}]), 1_700_000_300)


def test_refresh_over_files_publishes_named_tables(spark):
    from almacen.plans.refresh import read_fact, refresh
    from almacen.streaming import catalog

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    _land_one_sale(landing)
    refresh(spark, landing, f"{root}/state", source="files")
    fact = read_fact(spark, f"{root}/state").collect()
    assert [(r["order_item_id"], str(r["monto_total"])) for r in fact] == [(1, "18.0000")]
    names = catalog.register(spark, f"{root}/state")
    assert "gold.fact_ventas" in names
    assert spark.sql("SELECT count(*) FROM bronze.detalle_pedidos_raw").first()[0] == 1
    assert spark.sql("SELECT sum(monto_total) FROM gold.fact_ventas").first()[0] == fact[0]["monto_total"]


def test_csv_with_quoted_breaks_blank_lines_and_many_columns(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, layout = f"{root}/landing", Layout(f"{root}/state")
    extra = [f"x{i}" for i in range(80)]
    _write(
        f"{landing}/productos/ancho.csv",
        '"product_id";"nombre_producto";' + ";".join(extra) + "\n\n"
        '1;"Mesa\n""grande"" ; roja";' + ";".join(extra) + "\n\n2; Silla ;" + ";".join(extra) + "\n",
        1_700_000_000,
    )
    # Ten days older than the first file.
    _write(f"{landing}/productos/viejo.csv", "nombre_producto;product_id\nTaza;3\n", 1_699_000_000)
    rows = {r["product_id"]: r for r in _run(spark, landing, layout, "productos", {"sep": ";"}).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["nombre_producto"] == 'Mesa\n"grande" ; roja' and rows[2]["nombre_producto"] == " Silla "
    assert rows[1]["x79"] == "x79" and rows[3]["x79"] is None and rows[3]["nombre_producto"] == "Taza"
    assert [rows[i]["_record_no"] for i in (1, 2, 3)] == [1, 2, 1]


def test_split_csv_keeps_its_record_numbers_on_any_number_of_cores(spark):
    """The file is parsed in many blocks; other sizes of partition hold by the time its rows are numbered."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/productos/p.csv"
    _write(path, "product_id,nombre_producto\n" + "".join(f"{i},producto {i}\n" for i in range(1, 5001)), 1_700_000_000)
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "10000")
        lines = bronze.parse_csv(spark, [path], 2, "/landing", f"{folder}/parsed", {"multiLine": "false"})
        assert lines.select("block").distinct().count() > 4
        for size in ("3000", "100000000"):
            spark.conf.set(name, size)
            rows = bronze.number_csv(lines)
            assert rows.where("_record_no = cast(fields['product_id'] as int)").count() == 5000 == rows.count()
    finally:
        spark.conf.set(name, before)


def test_landed_text_is_kept_as_it_was(spark):
    """Made-up records with quotes, line breaks, empty and missing fields, in both formats."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, layout = f"{root}/landing", Layout(f"{root}/state")
    _write(f"{landing}/productos/a.csv", 'product_id;"precio_unitario";nombre_producto;stock_actual\r\n1;0.10;"a\r\n ""b"";";\r\n\r\n2;"";  x ;\r\n', 1_700_000_000)
    _write(f"{landing}/pedidos/a.json", '[{"order_id": 1, "total_pedido": 0.10, "cupon": null}, {"order_id": 1, "cupon": "\\u00e9 "}]', 1_700_000_000)
    _write(f"{landing}/pedidos/b.json", '[{"order_id": 1},', 1_700_000_000)
    found = []
    for entity, options in (("productos", {"sep": ";"}), ("pedidos", None)):
        stream = bronze.file_stream(spark, landing, entity, options=options)
        bronze.start(spark, stream, layout, entity, options=options, keep_text=True).awaitTermination()
        found += bronze.landed_records(spark, layout, entity).collect()
    assert [r["_source_file"] for r in found if r["registro"] is None] == ["/landing/pedidos/b.json"]
    assert [r["_rescued_data"] for r in found if r["registro"] is None] == ['[{"order_id": 1},']
    records = [json.loads(r["registro"]) for r in found if r["registro"]]
    assert sorted(records, key=str) == sorted(
        [
            {"product_id": "1", "precio_unitario": "0.10", "nombre_producto": 'a\r\n "b";'},
            {"product_id": "2", "precio_unitario": "", "nombre_producto": "  x "},
            {"order_id": "1", "total_pedido": "0.10"},
            {"order_id": "1", "cupon": "é "},
        ],
        key=str,
    )


def test_broken_json_file_stays_visible_and_stops_nothing(spark):
    from almacen.plans.refresh import active, read_fact, refresh
    from almacen.streaming import silver

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state = f"{root}/landing", f"{root}/state"
    _land_one_sale(landing)
    cut = '[{"order_id": 7, "customer_id": 1}, {"order_id": 8, "cust'
    _write(f"{landing}/pedidos/o2.json", cut, 1_700_000_400)
    _write(f"{landing}/pedidos/o3.json", "[]", 1_700_000_500)
    refresh(spark, landing, state)
    rows = bronze.read_bronze(spark, active(spark, state), "pedidos").where("_record_no = 0").collect()
    assert [(r["order_id"], json.loads(r["_rescued_data"])) for r in rows] == [(None, {"_corrupt_record": cut})]
    assert silver.read_silver(spark, active(spark, state), "pedidos").count() == 1 == read_fact(spark, state).count()


def test_refresh_completes_whatever_an_earlier_one_left_open(spark):
    from almacen.plans import refresh as plan
    from almacen.streaming import gold

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state = f"{root}/landing", f"{root}/state"
    # No customer has landed yet.
    os.makedirs(f"{landing}/clientes")
    _land_one_sale(landing, customers=False)
    plan.refresh(spark, landing, state)
    layout = Layout(state)
    versions = lambda: {t: gold.current_version(spark, layout.gold(t)) for t in plan.GOLD_SOURCES}
    before = versions()
    plan.refresh(spark, landing, state)
    assert versions() == before and gold.read(spark, layout.gold("dim_cliente")).count() == 0
    lines = [{"order_item_id": i, "order_id": 5, "product_id": 9, "cantidad": "1", "precio_unitario": "10.00", "descuento": d} for i, d in ((2, "0"), (3, "1.50"))]
    _write(f"{landing}/detalle_pedidos/l2.json", json.dumps(lines), 1_700_000_600)
    # The refresh stops after silver.
    plan.run_bronze(spark, landing, layout)
    plan.run_silver(spark, layout)
    assert plan.read_fact(spark, state).count() == 1
    plan.refresh(spark, landing, state)
    assert sorted(r["order_item_id"] for r in plan.read_fact(spark, state).collect()) == [1, 2]
    assert versions() == {**before, "fact_ventas": before["fact_ventas"] + 1}
    rejected = gold.read(spark, layout.quarantine("fact_ventas")).collect()
    assert [tuple(r) for r in rejected] == [("fact_ventas", "monto_total_no_negativo", 3)]


def test_failed_rebuild_leaves_the_old_tables_readable(spark):
    import pytest

    from almacen.plans import refresh as plan

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state = f"{root}/landing", f"{root}/state"
    _land_one_sale(landing)
    plan.refresh(spark, landing, state)
    _write(f"{landing}/pedidos/o2.json", '[{"customer_id": 1}]', 1_700_000_400)
    with pytest.raises(Exception, match="pk_order_id_not_null"):
        plan.rebuild(spark, landing, state)
    assert plan.active(spark, state).root == state and plan.read_fact(spark, state).count() == 1
    _write(f"{landing}/pedidos/o2.json", "[]", 1_700_000_500)
    plan.rebuild(spark, landing, state)
    assert plan.active(spark, state).root != state and plan.read_fact(spark, state).count() == 1
