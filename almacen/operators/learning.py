"""Models on customer and category behaviour, trained with Spark ML.

Features are aggregated per customer or per category with the DataFrame API;
model fitting (k-means, logistic regression) runs distributed in Spark ML, and
the sales forecast is a per-category least-squares trend solved in closed
form from grouped sums.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.operators.reports import KNOWN_CHANNELS, MONEY, _anio, _mes, rfm_clientes
from almacen.session import new_run_dir, stored

SEGMENTS = ("Retail", "Premium")


def customer_features(fact: DataFrame) -> DataFrame:
    """Behaviour of each buying customer: RFM, basket size and channel mix."""
    rfm = rfm_clientes(fact)
    mix = fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.sum("cantidad").cast("double").alias("unidades"),
        *[
            F.avg(F.when(F.col("canal_venta") == c, 1.0).otherwise(0.0)).alias(f"cuota_{c}")
            for c in KNOWN_CHANNELS
        ],
    )
    out = rfm.join(mix, "customer_key")
    return out.withColumns(
        {
            "log_monto": F.log1p(F.greatest(F.col("monto").cast("double"), F.lit(0.0))),
            "log_frecuencia": F.log1p(F.col("frecuencia").cast("double")),
            "ticket_medio": F.col("monto").cast("double") / F.col("frecuencia"),
            "lineas_por_pedido": F.col("lineas") / F.col("frecuencia"),
        }
    )


BEHAVIOUR = ["recencia_dias", "log_frecuencia", "log_monto"]
PROFILE = [
    "recencia_dias",
    "log_frecuencia",
    "log_monto",
    "ticket_medio",
    "lineas_por_pedido",
    *[f"cuota_{c}" for c in KNOWN_CHANNELS],
]


def clusters_clientes(fact: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Behaviour clusters from recency, frequency and spend (k-means on scaled features)."""
    feats = stored(customer_features(fact).select("customer_key", "frecuencia", "monto", *BEHAVIOUR), "behaviour")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=BEHAVIOUR, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "customer_key",
        "recencia_dias",
        "frecuencia",
        "monto",
        F.col("cluster").cast("int").alias("cluster"),
        vector_to_array("features").alias("rasgos"),
    )


def segment_model_data(fact: DataFrame, dim_cliente: DataFrame) -> DataFrame:
    """Customers of the dimension with their behaviour and a label where known.

    ``etiqueta`` is 1.0 for Premium, 0.0 for Retail and NULL for a missing or
    unknown segment. Customers without sales count as a year away, with no purchases.
    """
    feats = customer_features(fact)
    base = dim_cliente.select("customer_key", "segmento").join(feats, "customer_key", "left")
    base = base.fillna({"recencia_dias": 365}).fillna(0.0, subset=PROFILE)
    label = F.when(F.col("segmento") == "Premium", 1.0).when(F.col("segmento") == "Retail", 0.0)
    return base.withColumn("etiqueta", label)


def fit_segment_model(data: DataFrame):
    """Logistic regression of Premium against Retail on customer behaviour."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="etiqueta", maxIter=50, regParam=0.01),
        ]
    )
    # A new model takes its training summary, and with it the session, into every task that
    # scores rows, which fails once the session has observed a metric. A stored model has none.
    folder = new_run_dir(data.sparkSession, "segment-model")
    pipeline.fit(data.where(F.col("etiqueta").isNotNull())).save(folder)
    return PipelineModel.load(folder)


def segmento_predicho(fact: DataFrame, dim_cliente: DataFrame) -> DataFrame:
    """Retail or Premium for customers whose segment is missing or invalid."""
    # Fitting reads the rows again and again.
    data = stored(segment_model_data(fact, dim_cliente), "segments")
    model = fit_segment_model(data)
    unknown = data.where(F.col("etiqueta").isNull())
    scored = model.transform(unknown)
    p = vector_to_array("probability")[1]
    return scored.select(
        "customer_key",
        "segmento",
        F.when(F.col("prediction") == 1.0, "Premium").otherwise("Retail").alias("segmento_predicho"),
        p.alias("probabilidad_premium"),
    )


def pronostico_ventas_mensual(fact: DataFrame, dim_producto: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of sales per category from a least-squares trend.

    Per category, monthly totals ``y`` over month index ``x`` give the slope
    ``b = (n*Sxy - Sx*Sy) / (n*Sxx - Sx^2)`` and intercept ``a = (Sy - b*Sx) / n``
    from five grouped sums; a single month gives a flat forecast. Forecasts
    start after the last month with sales overall and are floored at zero.
    """
    per = fact.groupBy("product_key", "date_key").agg(F.sum("monto_total").alias("monto_total"))
    joined = per.join(dim_producto.select("product_key", "categoria"), "product_key")
    monthly = joined.groupBy("categoria", (_anio() * 12 + _mes() - 1).alias("x")).agg(
        F.sum("monto_total").cast("double").alias("y")
    )
    fit = monthly.groupBy("categoria").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("x").cast("double").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x").cast("double") * F.col("x")).alias("sxx"),
        F.max("x").alias("ultimo"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("sx")) / F.col("n"))
    last = monthly.agg(F.max("x")).scalar()
    steps = F.sequence(last + 1, last + horizon)
    future = fit.select("categoria", "a", "b", "n", F.explode(steps).alias("x"))
    value = F.greatest(F.col("a") + F.col("b") * F.col("x"), F.lit(0.0))
    return future.select(
        "categoria",
        (F.floor(F.col("x") / 12)).cast("int").alias("anio"),
        (F.col("x") % 12 + 1).cast("int").alias("mes"),
        value.cast(MONEY).alias("monto_pronosticado"),
        F.col("n").cast("int").alias("meses_historia"),
    ).orderBy(F.asc_nulls_last("categoria"), "anio", "mes")
