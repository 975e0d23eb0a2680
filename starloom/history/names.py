"""Reconstruct reviewer name history from the names recorded on reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, max_by, sequence, struct, when

from starloom.operators.ordered import OrderedGroups


def build_name_history(reviews_df: DataFrame) -> DataFrame:
    """Build one version per run of consecutive review timestamps with the same reviewer name.

    For reviews with the same timestamp, the name comes from the highest product ID. A version ends
    where the next begins, so each version's first row is also assigned to the previous version.
    """
    names_df = (
        reviews_df.filter(col("reviewer_name").isNotNull())
        .groupBy("reviewer_id", col("unix_review_timestamp").alias("at"))
        .agg(
            max_by("reviewer_name", "product_id").alias("name"),
            count("*").alias("reviews"),
        )
    )
    is_new_version = ~col("name").eqNullSafe(col("previous.name"))
    versioned_df = (
        OrderedGroups.slicing_hot(names_df, ["reviewer_id"], ["at"])
        .with_preceding(maxima={"previous": struct("at", "name")})
        .with_preceding(sums={"begun": is_new_version.cast("int")})
        .rows.withColumn("own_version", col("begun") + is_new_version.cast("int"))
    )
    is_own_version = col("version_no") == col("own_version")
    return (
        versioned_df.withColumn("version_no", explode(sequence("begun", "own_version")))
        .filter(col("version_no") > 0)
        .groupBy("reviewer_id", "version_no")
        .agg(
            F.max(when(is_own_version, col("name"))).alias("reviewer_name"),
            F.min("at").alias("valid_from"),
            F.max(when(~is_own_version, col("at"))).alias("valid_to"),
            F.sum(when(is_own_version, col("reviews"))).alias("review_count"),
        )
        .withColumn("version_no", col("version_no").cast("int"))
    )
