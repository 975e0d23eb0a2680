"""Reviewer profile and cohort retention reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from starloom.functions.dates import (
    date_key,
    is_in_calendar,
    month_from_number,
    month_number,
)
from starloom.functions.measures import (
    mean_rating,
    is_valid_rating,
    sum_columns,
    tenths,
)
from starloom.operators.joins import lookup_join
from starloom.sentiment.keywords import NEGATIVE


def build_reviewer_profiles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return each reviewer's activity, rating statistics and most-reviewed category.

    Totals are rolled up from product to category to reviewer using only simple aggregations.
    """
    rating_tenths = when(is_valid_rating(col("rating")), tenths(col("rating")))
    review_date = date_key(col("review_timestamp"))
    per_product = reviews.groupBy("reviewer_id", "product_id").agg(
        count("*").alias("review_count"),
        lit(1).alias("product_count"),
        count(rating_tenths).alias("rated_count"),
        F.sum(rating_tenths).alias("rating_tenths"),
        count_if(col("sentiment") == NEGATIVE).alias("negative_count"),
        F.min(review_date).alias("first_date"),
        F.max(review_date).alias("last_date"),
    )
    aggregates = [
        *sum_columns(
            "review_count",
            "product_count",
            "rated_count",
            "rating_tenths",
            "negative_count",
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    sort_key = when(
        col("category").isNotNull(), struct(-col("review_count"), "category")
    )
    categories = products.select("product_id", "category")
    return (
        lookup_join(per_product, categories, ["product_id"], keys_as_in=reviews)
        .groupBy("reviewer_id", "category")
        .agg(*aggregates)
        .groupBy("reviewer_id")
        .agg(*aggregates, F.min(sort_key)["category"].alias("top_category"))
        .select(
            "reviewer_id",
            "review_count",
            "product_count",
            mean_rating(count="rated_count").alias("avg_rating"),
            "negative_count",
            "first_date",
            "last_date",
            "top_category",
        )
    )


def compute_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly retention for reviewer cohorts, defined by the month of the first review.

    The calendar's 372 months bound both each reviewer's month set and each window partition.
    """
    first_month = array_min("months")
    # Every reviewer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_reviewers").over(Window.partitionBy("cohort"))
    return (
        reviews.filter(is_in_calendar(col("review_timestamp")))
        .groupBy("reviewer_id")
        .agg(collect_set(month_number("review_timestamp")).alias("months"))
        .select(first_month.alias("cohort"), explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_reviewers"))
        .select(
            month_from_number(col("cohort")).alias("cohort_month"),
            (col("month") - col("cohort")).alias("months_since"),
            "active_reviewers",
            cohort_size.alias("cohort_size"),
        )
        .withColumn("retention", col("active_reviewers") / col("cohort_size"))
    )
