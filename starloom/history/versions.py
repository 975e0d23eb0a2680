"""Point-in-time queries over the SCD Type 2 history tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    try_divide,
    when,
)

from starloom.functions.dates import (
    is_in_calendar,
    month_from_number,
    month_number,
    month_start,
)
from starloom.functions.measures import (
    is_valid_price,
    mean_rating,
    rating_totals,
    sum_columns,
)
from starloom.operators import temporal
from starloom.operators.keyed import union_by_name
from starloom.schemas import REVIEW_KEY
from starloom.session import run_concurrently


def join_versions_as_of_review(
    reviews_df: DataFrame, product_history_df: DataFrame, reviewer_history_df: DataFrame
) -> DataFrame:
    """Join each review key to the product and reviewer versions valid on the review date."""
    products_df = product_history_df.withColumnRenamed("scd_id", "product_scd_id")
    reviewers_df = reviewer_history_df.withColumnRenamed("scd_id", "reviewer_scd_id")
    product_columns = ["product_scd_id", "category", "brand"]
    joined_df = _join_as_of_written_date(
        reviews_df,
        product_id=temporal.build_timeline(products_df, "product_id", product_columns),
        reviewer_id=temporal.build_timeline(
            reviewers_df, "reviewer_id", ["reviewer_name", "reviewer_scd_id"]
        ),
    )
    return joined_df.select(
        *REVIEW_KEY, *product_columns, "reviewer_scd_id", "reviewer_name"
    )


def inclusive_join_fanout(
    reviews_df: DataFrame, product_history_df: DataFrame, reviewer_history_df: DataFrame
) -> DataFrame:
    """Return the reviews that joins with inclusive validity bounds would duplicate, with row counts."""
    count_matches = temporal.inclusive_match_counts
    match_counts_df = _join_as_of_written_date(
        reviews_df,
        product_id=count_matches(product_history_df, "product_id", "product_matches"),
        reviewer_id=count_matches(
            reviewer_history_df, "reviewer_id", "reviewer_matches"
        ),
    )
    fact_rows = greatest("product_matches", lit(1)) * greatest(
        "reviewer_matches", lit(1)
    )
    return (
        match_counts_df.fillna(0)
        .withColumn("fact_rows", fact_rows)
        .filter(col("fact_rows") > 1)
    )


def ratings_by_version_policy(
    reviews_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute monthly category ratings under each policy for selecting a review's product version.

    `all` counts a review once per version, `current` uses the open version, `as_of` uses the one
    valid on the review date, and `backdated` also extends the first version to earlier dates.
    The intervals of all four policies are unioned, so the reviews are read and joined only once.
    """
    key, columns = "product_id", ["category"]

    def with_policies(df: DataFrame, *policies: str) -> DataFrame:
        return df.withColumns({"policies": lit(list(policies)), "versions": lit(1)})

    all_versions_df = history_df.groupBy(key, *columns).agg(
        lit(["all"]).alias("policies"), count("*").alias("versions")
    )
    interval_dfs = [
        temporal.with_unbounded_interval(all_versions_df),
        with_policies(
            temporal.with_unbounded_interval(
                temporal.get_current_versions(history_df, key, columns)
            ),
            "current",
        ),
        with_policies(
            temporal.build_timeline(history_df, key, columns), "as_of", "backdated"
        ),
        with_policies(
            temporal.build_backdated_intervals(history_df, key, columns), "backdated"
        ),
    ]
    daily_totals_df = (
        reviews_df.filter(is_in_calendar(col("review_timestamp")))
        .groupBy(key, "review_timestamp")
        .agg(*rating_totals())
    )
    lookup = temporal.TimelineLookup(union_by_name(interval_dfs), key)
    joined_df = lookup.join(
        daily_totals_df, "review_timestamp", "inner", keys_as_in=reviews_df
    )
    weighted_count = F.sum(col("versions") * col("review_count"))
    weighted_tenths = F.sum(col("versions") * col("rating_tenths"))
    return (
        joined_df.withColumn("policy", explode("policies"))
        .groupBy(
            "policy", month_start("review_timestamp").alias("month_start"), "category"
        )
        .agg(
            weighted_count.alias("review_count"),
            mean_rating(weighted_tenths, weighted_count).alias("avg_rating"),
        )
    )


def catalogue_by_month(history_df: DataFrame) -> DataFrame:
    """Compute product count, brand count and average price per category at each month start.

    The output runs through the month after the latest version began. Products with the same
    category, brand and month range are pre-aggregated before the range is exploded.
    """
    (last_start_month,) = history_df.agg(F.max(month_number("valid_from"))).first()
    end_month = lit((last_start_month or 0) + 2)
    valid_price = when(is_valid_price(col("product_price")), col("product_price"))
    until_day = nullif("until_day", lit(temporal.MAX_DAY))
    return (
        temporal.build_timeline(
            history_df, "product_id", ["category", "brand", "product_price"]
        )
        .withColumn("from_month", _next_month_start(col("from_day")))
        .withColumn("until_month", least(_next_month_start(until_day), end_month))
        .filter(col("from_month") < col("until_month"))
        .groupBy("category", "brand", "from_month", "until_month")
        .agg(
            count("*").alias("product_count"),
            count(valid_price).alias("priced"),
            F.sum(valid_price).alias("price_sum"),
        )
        .withColumn("month", explode(sequence("from_month", col("until_month") - 1)))
        .groupBy(month_from_number(col("month")).alias("month_start"), "category")
        .agg(
            *sum_columns("product_count"),
            count_distinct("brand").alias("brand_count"),
            try_divide(F.sum("price_sum"), F.sum("priced")).alias("avg_price"),
        )
    )


def _join_as_of_written_date(
    reviews_df: DataFrame, **timelines: DataFrame
) -> DataFrame:
    """Join review keys to each timeline as of the review date. Each keyword names the join key."""
    lookup_builders = [
        partial(temporal.TimelineLookup, df, key) for key, df in timelines.items()
    ]
    joined_df = review_keys_df = reviews_df.select(*REVIEW_KEY, "review_timestamp")
    for lookup in run_concurrently(reviews_df.sparkSession, *lookup_builders):
        joined_df = lookup.join(
            joined_df, "review_timestamp", keys_as_in=review_keys_df
        )
    return joined_df.drop("review_timestamp")


def _next_month_start(epoch_day: Column) -> Column:
    """Return the index of the first month that starts on or after `epoch_day`."""
    return month_number(date_from_unix_date(epoch_day - 1)) + 1
