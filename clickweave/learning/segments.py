"""Behavioural customer segmentation using k-means on customer profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.storage.folders import materialize

SEGMENTS = 5

MEASURES = (
    "sessions",
    "days_since_last_session",
    "total_transactions",
    "total_transaction_value",
)


def assign_segments(
    profiles: DataFrame, k: int = SEGMENTS, n_init: int = 3
) -> DataFrame:
    """Add each customer's feature vector (``point``) and ``segment``. ``profiles`` is scanned three times.

    Features are the log-transformed, standardised ``MEASURES``. Of ``n_init`` random initialisations, the one with the
    most non-empty clusters is selected, with ties broken by lowest cost. Segments are numbered by ascending spend.
    """
    logs = [F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES]
    moments = profiles.agg(*(F.array(F.avg(x), F.stddev_pop(x)) for x in logs)).first()
    scaled = (
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(logs, moments)
    )
    features_df = profiles.withColumn("point", array_to_vector(F.array(*scaled)))
    if not any(stddev for _, stddev in moments):
        return features_df.withColumn("segment", F.lit(0))

    # Customers with no purchases share a few distinct feature vectors, so deduplicate the vectors and weight by count.
    weighted_points = materialize(features_df.groupBy("point").count())
    k_means = KMeans(
        k=k, featuresCol="point", weightCol="count", initSteps=k, maxIter=100, tol=0.005
    )
    model = min(
        (k_means.setSeed(seed).fit(weighted_points) for seed in range(n_init)),
        key=lambda fitted: (
            -sum(map(bool, fitted.summary.clusterSizes)),
            fitted.summary.trainingCost,
        ),
    )
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        model.transform(features_df)
        .withColumn("segment", segment_ids[F.col("prediction")])
        .drop("prediction")
    )


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return each segment's customer count, centroid (``centre``) and unscaled mean of each measure."""
    coordinates = (
        F.avg(vector_to_array(F.col("point"))[i]) for i in range(len(MEASURES))
    )
    return assignments.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.array(*coordinates).alias("centre"),
        *(F.avg(name).alias(f"mean_{name}") for name in MEASURES),
    )
