"""Cluster patients by healthcare utilisation, for care management."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.money import total_or_zero
from wardhouse.hospital import EMERGENCY, FACT_ENCOUNTER, INPATIENT
from wardhouse.plans.layers import open_layers
from wardhouse.scratch import checkpoint

MEASURES = ("encounter_count", "emergency_count", "inpatient_count", "claim_amount")

_MAX_ATTEMPTS = 10


def patient_segments(spark: SparkSession, folder: str, segments: int = 5) -> DataFrame:
    """Return each patient's utilisation, cost and k-means ``segment``; 0 has the lowest claims.

    The measures are log-transformed and standardised, so that a few high-utilisation outliers do
    not each form their own cluster.
    """
    utilisation = (
        open_layers(spark, folder)
        .facts(FACT_ENCOUNTER)
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("encounter_count"),
            F.count_if(F.col("encounter_class") == EMERGENCY).alias("emergency_count"),
            F.count_if(F.col("encounter_class") == INPATIENT).alias("inpatient_count"),
            total_or_zero("claim_amount").alias("claim_amount"),
        )
    )
    log_measures = F.array(
        *(F.expr(f"log1p(greatest({name}, 0))") for name in MEASURES)
    )
    patients = checkpoint(utilisation).withColumn("point", log_measures)

    num_clusters = patients.select("point").distinct().limit(segments).count()
    if num_clusters < 2:
        return patients.select("patient_id", *MEASURES, F.lit(0).alias("segment"))

    points = patients.withColumn("point", array_to_vector(F.col("point")))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    points = scaler.fit(points).transform(points)
    model = _fit_kmeans(points, num_clusters)

    centroid_claims = [centroid[-1] for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_claims)), key=centroid_claims.__getitem__)
    segment = (
        F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int") - 1
    )
    return model.transform(points).select(
        "patient_id", *MEASURES, segment.alias("segment")
    )


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialisation steps if a cluster is empty."""
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, seed=attempt, initSteps=2 + attempt, maxIter=60, tol=0.01
        )
        model = kmeans.fit(points)
        if all(model.summary.clusterSizes):
            break
    return model
