"""Point-in-time comparison of the monthly category report, with changes broken down by cause."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from starloom.functions.dates import is_in_calendar, instant, month_start
from starloom.functions.measures import mean_rating, rating_totals


def compute_restated_ratings(
    reviews: DataFrame, product_history: DataFrame, old_at: datetime, new_at: datetime
) -> DataFrame:
    """Compute review count and average rating per month and category as of two timestamps.

    Each report covers the reviews ingested by its timestamp and uses the product versions valid at
    that time. The change in a count is `loaded_since + moved_in - moved_out`. Reviews are
    pre-aggregated by product and month before the join to the product history, and both reports
    are computed in a single pass.
    """
    cutoffs = {"old": instant(old_at), "new": instant(new_at)}

    def category_as_of(cutoff: Column) -> Column:
        is_expired = coalesce(col("valid_to") <= cutoff, lit(False))
        is_valid = (col("valid_from") <= cutoff) & ~is_expired
        return F.max(when(is_valid, struct("valid_from", "category")))["category"]

    categories = product_history.groupBy("product_id").agg(
        *[
            category_as_of(cutoff).alias(f"{name}_category")
            for name, cutoff in cutoffs.items()
        ]
    )
    ingested_flags = [
        (col("ingestion_timestamp") <= ts).alias(name) for name, ts in cutoffs.items()
    ]
    old, new = (when(col(name), col(f"{name}_category")) for name in cutoffs)
    in_old, in_new = (col("category").eqNullSafe(category) for category in (old, new))

    def sum_if(condition: Column, measure: str = "review_count") -> Column:
        return F.sum(when(condition, col(measure)).otherwise(0))

    return (
        reviews.filter(is_in_calendar(col("review_timestamp")))
        .groupBy(
            "product_id",
            month_start("review_timestamp").alias("month_start"),
            *ingested_flags,
        )
        .agg(*rating_totals())
        .join(categories, "product_id")
        .withColumn("category", explode(array_distinct(array_compact(array(old, new)))))
        .groupBy("month_start", "category")
        .agg(
            sum_if(in_old).alias("old_count"),
            sum_if(in_new).alias("new_count"),
            mean_rating(sum_if(in_old, "rating_tenths"), sum_if(in_old)).alias(
                "old_avg_rating"
            ),
            mean_rating(sum_if(in_new, "rating_tenths"), sum_if(in_new)).alias(
                "new_avg_rating"
            ),
            sum_if(in_new & ~col("old")).alias("loaded_since"),
            sum_if(in_new & ~in_old & col("old")).alias("moved_in"),
            sum_if(in_old & ~in_new).alias("moved_out"),
        )
    )
