"""Numbers at the edge of rounding, and files that arrive with old times."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from almacen.functions.parsing import parse_int
from almacen.operators.learning import segment_model_data
from almacen.operators.reports import ventas_fin_de_semana
from almacen.streaming.bronze import file_stream


def test_integers_are_cut_not_rounded(spark):
    cases = {"2.9999999": 2, "-3.9999999": -3, "3.": 3, ".5": 0, "-.5": 0, "1e2": 100, "2.9999999e0": 2, "29999999e-7": 2, "+7": 7, "two": None, "99999999999": None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_int("t").alias("n"))
    assert {r["t"]: r["n"] for r in rows.collect()} == cases


def test_daily_mean_is_rounded_once(spark):
    days = spark.range(30011).select(F.col("id").cast("int").alias("date_key"), F.lit(False).alias("es_fin_de_semana"))
    # The mean is 0.01499999667: six decimals would make it 0.015000.
    amount = F.when(F.col("date_key") == 0, Decimal("450.1649")).otherwise(Decimal("0.0000")).cast("decimal(28,4)")
    row = ventas_fin_de_semana(days.select("date_key", amount.alias("monto_total")), days).first()
    assert row["promedio_diario"] == Decimal("0.01")


def test_customers_without_sales_are_a_year_away(spark):
    fact = spark.createDataFrame([], "customer_key long, order_id long, date_key int, monto_total decimal(28,4), cantidad int, product_key long, canal_venta string, descuento decimal(5,2), precio_unitario decimal(10,2)")
    row = segment_model_data(fact, spark.createDataFrame([(1, "Retail")], "customer_key long, segmento string")).first()
    assert (row["recencia_dias"], row["log_frecuencia"]) == (365, 0)


def test_a_file_with_an_old_time_is_read(spark, tmp_path):
    folder = tmp_path / "landing" / "pedidos"
    folder.mkdir(parents=True)

    def land(name, order, days_ago):
        path = folder / name
        path.write_text(f'[{{"order_id": {order}}}]')
        at = (dt.datetime.now() - dt.timedelta(days=days_ago)).timestamp()
        os.utime(path, (at, at))

    def read():
        stream = file_stream(spark, str(tmp_path / "landing"), "pedidos").writeStream.format("parquet")
        stream.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
        return spark.read.parquet(str(tmp_path / "out")).count()

    land("new.json", 1, 0)
    assert read() == 1
    land("old.json", 2, 400)
    assert read() == 2
