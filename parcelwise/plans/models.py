"""Learned views: weekly volume forecast and the chance of missing a delivery SLA.

Both learn only from Spark aggregations of the facts (weekly counts, encoded
features) and score with Spark, so the work grows with the data and runs on
the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.dates import monday_of
from parcelwise.plans import sla
from parcelwise.sources.tables import read_table


def weekly_counts(parcels: DataFrame) -> DataFrame:
    return parcels.groupBy("prov_codigo", monday_of("fecha_caratula").alias("semana")).agg(
        F.count(F.lit(1)).alias("lineas"))


def weekly_volume_forecast(parcels: DataFrame, cutoff: str = "2026-08-31", horizon: int = 4,
                           check_weeks: int = 8, min_rows: int = 200) -> DataFrame:
    """Forecast weekly lines per branch for the weeks after a cutoff from earlier weeks only.

    Weekly counts swing widely around a stable level, so the forecast is the
    branch's mean weekly count over all weeks since its first one (missing
    weeks count as zero). Branches qualify with at least
    ``min_rows`` lines in each of the last ``check_weeks`` training weeks.
    """
    cut = F.lit(cutoff).cast("date")
    w = weekly_counts(parcels.filter(F.col("fecha_caratula") < cut))
    age = (F.datediff(cut, F.col("semana")) / 7).cast("int")  # 1 = the last training week
    per_branch = w.withColumn("__age", age).groupBy("prov_codigo").agg(
        F.sum("lineas").alias("__sum"), F.max("__age").alias("__weeks"),
        F.count(F.when((F.col("__age") <= check_weeks) & (F.col("lineas") >= min_rows), 1)).alias("__ok"))
    eligible = per_branch.filter(F.col("__ok") == check_weeks)
    weeks = F.sequence(cut, F.date_add(cut, 7 * (horizon - 1)), F.expr("interval 7 days"))
    return eligible.select("prov_codigo", F.explode(weeks).alias("semana"),
                           (F.col("__sum") / F.greatest("__weeks", F.lit(1))).alias("pronostico"))


FEATURES = ["servicio", "sucursal", "dia_semana"]
SHIPPER_PLACES = 4096


def delay_examples(joined: DataFrame) -> DataFrame:
    """One example per shipment with a target: missed = delivered after the target or not at all."""
    j = joined.filter(F.col("sla").isNotNull())
    days = sla.delivery_days()
    missed = F.col("fecha_entrega").isNull() | (days > F.col("sla"))
    return j.select(
        "gui_numero", F.col("servicio_urbano").cast("string").alias("servicio"),
        F.coalesce(F.col("sucursal"), F.lit("?")).alias("sucursal"),
        F.coalesce(F.col("shipper").cast("string"), F.lit("?")).alias("shipper"),
        (F.weekday("vl_fecha_ge") + 1).cast("string").alias("dia_semana"),
        missed.cast("double").alias("atrasado"),
        (F.pmod(F.xxhash64("gui_numero"), F.lit(5)) == 0).alias("prueba"))


def delivery_delay_model(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training shipments and score the held-out fifth.

    Every shipper counts: they are hashed to a fixed number of places, so the
    model's width does not grow with them. Returns held-out shipments with the predicted probability of missing the SLA.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler

    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in FEATURES]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in FEATURES], outputCols=[f"{c}_v" for c in FEATURES],
                        handleInvalid="keep")
    hashed = FeatureHasher(inputCols=["shipper"], outputCol="shipper_v", numFeatures=SHIPPER_PLACES)
    vec = VectorAssembler(inputCols=[*[f"{c}_v" for c in FEATURES], "shipper_v"], outputCol="features")
    lr = LogisticRegression(labelCol="atrasado", featuresCol="features", regParam=0.1, standardization=False, maxIter=50)
    model = Pipeline(stages=[*idx, enc, hashed, vec, lr]).fit(examples.filter(~F.col("prueba")))
    scored = model.transform(examples.filter(F.col("prueba")))
    from pyspark.ml.functions import vector_to_array

    return scored.select("gui_numero", "shipper", *FEATURES, "atrasado",
                         vector_to_array("probability")[1].alias("prob_atraso"))


def weekly_volume_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_volume_forecast(read_table(spark, data_dir, "trip_parcels"))


def delivery_delay_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_delay_model(delay_examples(sla._joined(spark, data_dir)))
