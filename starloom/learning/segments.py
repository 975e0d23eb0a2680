"""Behavioural segmentation of reviewers using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from starloom.functions.measures import mean_rating, rating_totals
from starloom.scratch import materialize_measured
from starloom.sentiment.keywords import sentiment_count_aggregates

FEATURES = ("log_reviews", "avg_rating", "negative_share")
# K-means runs until the centroids converge. Reaching this iteration limit raises an error.
MAX_PASSES = 10_000


def build_reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Compute each reviewer's log review count, mean stored rating and share of negative reviews."""
    return (
        reviews.groupBy("reviewer_id")
        .agg(*rating_totals(), *sentiment_count_aggregates())
        .select(
            "reviewer_id",
            log("review_count").alias("log_reviews"),
            mean_rating().alias("avg_rating"),
            (col("negative_count") / col("review_count")).alias("negative_share"),
        )
    )


def assign_segments(profiles: DataFrame, count: int = 5, seed: int = 0) -> DataFrame:
    """Cluster the standardized features and add `segment`, numbered from least to most active.

    Most reviewers have few reviews, so many share the same feature vector. The model is fitted on
    the distinct vectors weighted by frequency, which is equivalent and uses far fewer rows.
    """
    moments = {
        name: struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in FEATURES
    }
    profiles, metrics = materialize_measured(profiles, **moments)
    if not any(stddev for _, stddev in metrics.values()):
        return profiles.withColumn("segment", lit(0))

    standardized = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, map(metrics.get, FEATURES))
    ]
    feature_vector = array_to_vector(array(*standardized))
    weighted_df = profiles.groupBy(*FEATURES).count().sortWithinPartitions(*FEATURES)
    model = KMeans(
        k=count, weightCol="count", seed=seed, maxIter=MAX_PASSES, tol=1e-3
    ).fit(weighted_df.withColumn("features", feature_vector))
    if model.summary.numIter >= MAX_PASSES:
        raise RuntimeError(f"The segments have not settled after {MAX_PASSES} passes")
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(profiles.withColumn("features", feature_vector))
    return predictions.select(
        *profiles.columns, get(segment_ids, col("prediction")).alias("segment")
    )
