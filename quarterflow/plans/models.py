"""Learning from clean trips with Spark ML: pickup clusters and a duration model.

Training runs as distributed Spark ML jobs over the clean trips; features are
built with built-in column expressions, so scoring stays inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterflow.functions.geo import haversine_km, usable_position
from quarterflow.functions.timestamps import parse_utc_timestamp
from quarterflow.plans.snapshot import newest_clean_trips
from quarterflow.session import checkpointed

# Trips picked up before this instant train the model; later ones are predicted.
MODEL_CUTOFF = "2021-07-01 00:00:00"


def pickup_clusters(clean: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Assign each trip with a usable pickup position to one of ``k`` k-means clusters.

    Returns ``id``, the position, ``cluster`` and the cluster centre.
    """
    pts = clean.where(usable_position("pickup_longitude", "pickup_latitude")).select(
        "id", "pickup_longitude", "pickup_latitude"
    )
    assembled = checkpointed(
        VectorAssembler(inputCols=["pickup_longitude", "pickup_latitude"], outputCol="features").transform(pts)
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(assembled)
    centres = model.clusterCenters()
    lon = F.element_at(F.array(*[F.lit(float(c[0])) for c in centres]), F.col("cluster") + 1)
    lat = F.element_at(F.array(*[F.lit(float(c[1])) for c in centres]), F.col("cluster") + 1)
    return model.transform(assembled).select(
        "id", "pickup_longitude", "pickup_latitude", F.col("cluster").cast("int"),
        lon.alias("centre_longitude"), lat.alias("centre_latitude"),
    )


def pickup_kmeans(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Clusters of the newest snapshot's clean pickup positions."""
    return pickup_clusters(newest_clean_trips(spark, data_dir), k=k)


FEATURES = [
    "distance_km",
    "log_distance",
    "hour",
    "weekday",
    "month",
    "pickup_longitude_f",
    "pickup_latitude_f",
    "dropoff_longitude_f",
    "dropoff_latitude_f",
    "has_positions",
    "passenger_count_f",
    "vendor_id_f",
]


def trip_features(clean: DataFrame) -> DataFrame:
    """Model features from a trip's own columns (never its duration or dropoff time)."""
    usable = usable_position("pickup_longitude", "pickup_latitude") & usable_position("dropoff_longitude", "dropoff_latitude")
    dist = F.when(usable, haversine_km("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"))
    cols = {
        "distance_km": F.coalesce(dist, F.lit(-1.0)),
        "log_distance": F.coalesce(F.log1p(dist), F.lit(-1.0)),
        "hour": F.hour("pickup_ts").cast("double"),
        "weekday": F.dayofweek("pickup_ts").cast("double"),
        "month": F.month("pickup_ts").cast("double"),
        "has_positions": usable.cast("double"),
        "passenger_count_f": F.coalesce(F.col("passenger_count").cast("double"), F.lit(-1.0)),
        "vendor_id_f": F.coalesce(F.col("vendor_id").cast("double"), F.lit(-1.0)),
    }
    for c in ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"):
        cols[f"{c}_f"] = F.coalesce(F.col(c), F.lit(0.0))
    return clean.withColumns(cols)


def fit_duration_model(train: DataFrame, seed: int = 11, max_iter: int = 20, max_depth: int = 6):
    """Gradient-boosted trees on ``ln(1 + duration)``, so the loss is the squared log error."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features", labelCol="label", predictionCol="log_pred",
        maxIter=max_iter, maxDepth=max_depth, seed=seed, subsamplingRate=0.8,
    )
    data = checkpointed(trip_features(train).withColumn("label", F.log1p(F.col("trip_duration").cast("double"))))
    return Pipeline(stages=[assembler, gbt]).fit(data)


def predict_durations(model, trips: DataFrame) -> DataFrame:
    """``id`` and ``predicted_duration`` (seconds, > 0) for each trip."""
    scored = model.transform(trip_features(trips))
    pred = F.greatest(F.expm1(F.col("log_pred")), F.lit(1.0))
    return scored.select("id", pred.alias("predicted_duration"))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on trips picked up before the cut-off and predict the duration of later ones."""
    clean = newest_clean_trips(spark, data_dir)
    cutoff = parse_utc_timestamp(F.lit(MODEL_CUTOFF))
    train = clean.where(F.col("pickup_ts") < cutoff)
    test = clean.where(F.col("pickup_ts") >= cutoff)
    return predict_durations(fit_duration_model(train), test)


def rmsle(predictions: DataFrame, actual: DataFrame) -> float:
    """Root mean squared log error of ``predicted_duration`` against ``trip_duration`` (joined on id)."""
    j = predictions.join(actual.select("id", "trip_duration"), "id")
    err = F.pow(F.log1p("predicted_duration") - F.log1p(F.col("trip_duration").cast("double")), 2)
    return float(j.agg(F.sqrt(F.avg(err))).first()[0])
