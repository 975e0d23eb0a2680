"""Category dashboards: rollups, distinct reviewer counts and price quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from starloom.functions.dates import month_start
from starloom.functions.measures import (
    is_valid_price,
    mean_rating,
    is_valid_rating,
    rating_totals,
    stars,
    sum_columns,
)
from starloom.operators.joins import lookup_join
from starloom.reports.star import Star
from starloom.sentiment.keywords import sentiment_count_aggregates

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1000


def rollup(star: Star) -> DataFrame:
    """Roll up ratings, sentiment and exact distinct reviewer counts by category, brand and year."""
    rollup_level = (
        when(grouping("category") == 1, "total")
        .when(grouping("brand") == 1, "category")
        .when(grouping("year_number") == 1, "brand")
        .otherwise("year")
    )
    return (
        star.rows(
            ["reviewer_id", "date_sk", "rating", "sentiment"], ["category", "brand"]
        )
        .withColumn("year_number", year("date_sk"))
        .rollup("category", "brand", "year_number")
        .agg(
            rollup_level.alias("rollup_level"),
            count_distinct("reviewer_id").alias("reviewer_count"),
            *rating_totals(),
            *sentiment_count_aggregates(),
        )
        .select(
            "rollup_level",
            "category",
            "brand",
            "year_number",
            "review_count",
            "reviewer_count",
            mean_rating().alias("avg_rating"),
            "positive_count",
            "negative_count",
        )
    )


def build_monthly_reviewer_sketches(star: Star) -> DataFrame:
    """Return a HyperLogLog sketch of reviewers and the review count per category and month."""
    sketch = hll_sketch_agg(xxhash64("reviewer_id"), SKETCH_PRECISION)
    return (
        star.rows(["reviewer_id", "date_sk"], ["category"])
        .groupBy("category", month_start("date_sk").alias("month_start"))
        .agg(count("*").alias("review_count"), sketch.alias("sketch"))
    )


def estimate_reviewers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per month, year and overall by merging the monthly sketches."""
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    approx_reviewers = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.withColumn("period_name", explode(periods))
        .groupBy("category", "period_name")
        .agg(*sum_columns("review_count"), approx_reviewers.alias("approx_reviewers"))
    )


def estimate_price_quantiles(
    reviews: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate review-weighted product price percentiles by category and whole-star rating."""
    rated_reviews = reviews.filter(is_valid_rating(col("rating")))
    priced_products = products.filter(is_valid_price(col("product_price")))
    prices = priced_products.select("product_id", "category", "product_price")
    quantiles = percentile_approx(
        "product_price",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    price_by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        lookup_join(
            rated_reviews, prices, ["product_id"], "inner", spread_by=["reviewer_id"]
        )
        .groupBy("category", stars(col("rating")).alias("stars"))
        .agg(count("*").alias("review_count"), quantiles.alias("quantiles"))
        .select("*", explode(price_by_percentile).alias("percentile", "price"))
        .select("category", "stars", "percentile", "review_count", "price")
    )
