"""Audits that find invalid rows in stored tables and measure their impact on reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    lag,
    length,
    lit,
    percentile,
    when,
)

from starloom.functions.dates import is_in_calendar, month_start, unknown_timestamp
from starloom.functions.keys import is_product_id
from starloom.functions.measures import (
    mean_rating,
    is_valid_rating,
    rating_totals,
    sum_columns,
)
from starloom.operators.history import with_current_flag
from starloom.operators.joins import lookup_join
from starloom.operators.ordered import OrderedGroups
from starloom.quality import checks
from starloom.quality.suite import ACCEPTED_LABELS
from starloom.schemas import DOUBLE, REVIEW_KEY
from starloom.scratch import materialize

LATE_AFTER_DAYS = 7


def split_invalid_reviews(
    reviews: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split reviews into (valid, invalid) by the fact's row checks; invalid rows get `reasons`."""
    failure_conditions = {
        "date": col("review_timestamp").isNull()
        | ~is_in_calendar(col("review_timestamp")),
        "id_format": ~is_product_id(col("product_id")),
        "orphan": col("known").isNull(),
        "rating": ~is_valid_rating(col("rating")),
        "sentiment": ~col("sentiment").isin(*ACCEPTED_LABELS),
    }
    reasons = concat_ws(
        ",", *[when(condition, name) for name, condition in failure_conditions.items()]
    )
    known_products = products.select("product_id", lit(True).alias("known"))
    joined = lookup_join(reviews, known_products, ["product_id"], spread_by=REVIEW_KEY)
    checked = materialize(joined.select(*reviews.columns, reasons.alias("reasons")))
    is_valid = col("reasons") == ""
    return checked.filter(is_valid).drop("reasons"), checked.filter(~is_valid)


def find_invalid_product_versions(history: DataFrame) -> DataFrame:
    """Return one row for each null title, null brand or negative price in a product version."""
    if history.schema["product_price"].dataType != DOUBLE:
        raise TypeError(
            f"product_price is stored as {dict(history.dtypes)['product_price']}"
        )
    row_checks = [
        *checks.not_null("dim_product", "product_title", "brand"),
        checks.at_least("dim_product", "product_price", 0),
    ]
    return checks.failed_row_checks(with_current_flag(history), row_checks).select(
        "scd_id",
        "column_name",
        "check_name",
        "product_id",
        "product_price",
        "is_current",
    )


def find_orphan_keys(
    reviews: DataFrame, products: DataFrame, reviewers: DataFrame
) -> DataFrame:
    """Return product IDs, reviewer IDs and dates in reviews with no matching dimension row."""

    def count_by_key(dimension: str, df: DataFrame, column: str) -> DataFrame:
        key_value = col(column).cast("string").alias("key_value")
        return df.groupBy(lit(dimension).alias("dimension"), key_value).agg(
            count("*").alias("review_count"),
            F.min("ingestion_timestamp").alias("first_loaded"),
        )

    def find_unmatched(dimension: str, history: DataFrame, key: str) -> DataFrame:
        dimension_keys = history.select(col(key).alias("key_value")).distinct()
        return count_by_key(dimension, reviews, key).join(
            dimension_keys, "key_value", "left_anti"
        )

    outside_calendar = reviews.filter(~is_in_calendar(col("review_timestamp")))
    return (
        count_by_key("date", outside_calendar, "review_timestamp")
        .unionByName(find_unmatched("product", products, "product_id"))
        .unionByName(find_unmatched("reviewer", reviewers, "reviewer_id"))
    )


def find_malformed_ids(table_name: str, df: DataFrame) -> DataFrame:
    """Return each malformed `product_id` in a table, with its row count and length."""
    return (
        df.filter(~is_product_id(col("product_id")))
        .groupBy(lit(table_name).alias("table_name"), "product_id")
        .agg(count("*").alias("row_count"))
        .withColumn("id_length", length("product_id"))
    )


def find_history_violations(versions: DataFrame, key: list[str]) -> DataFrame:
    """Return SCD Type 2 keys with multiple open rows or duplicate, invalid or overlapping ranges.

    A row overlaps if an earlier version of its key is still open or ends after the row starts.
    A running maximum of `valid_to` avoids comparing versions pairwise.
    """
    per_start = versions.groupBy(*key, "valid_from").agg(
        count("*").alias("row_count"),
        count_if(col("valid_to").isNull()).alias("open_rows"),
        count_if(col("valid_to") <= col("valid_from")).alias("bad_intervals"),
        F.max("valid_to").alias("reach"),
    )
    cumulative = OrderedGroups.slicing_hot(
        per_start, key, ["valid_from"]
    ).with_preceding(
        sums={"open_before": col("open_rows")}, maxima={"reach_before": col("reach")}
    )
    is_overlapping = (col("open_before") > 0) | (
        col("reach_before") > col("valid_from")
    )
    violation_count = (
        col("repeated_starts") + col("bad_intervals") + col("overlapping_rows")
    )
    return (
        cumulative.rows.groupBy(*key)
        .agg(
            *sum_columns("row_count", "open_rows"),
            F.sum(col("row_count") - 1).alias("repeated_starts"),
            *sum_columns("bad_intervals"),
            F.sum(when(is_overlapping, col("row_count")).otherwise(0)).alias(
                "overlapping_rows"
            ),
        )
        .filter((col("open_rows") > 1) | (violation_count > 0))
    )


def compute_freshness(reviews: DataFrame) -> DataFrame:
    """Compute volume, days since the previous load, missing labels and latency per load day.

    Delays are whole days, so the exact median is computed from a small histogram per load day.
    """
    load_day = col("ingestion_timestamp").cast("date")
    review_time = col("unix_review_timestamp")
    delay = when(
        review_time != unknown_timestamp(), datediff(load_day, review_time.cast("date"))
    )
    late_reviews = when(col("delay") > LATE_AFTER_DAYS, col("review_count")).otherwise(
        0
    )
    # The unpartitioned window is safe: it has one row per load day, regardless of review volume.
    previous_day = lag("load_day").over(Window.orderBy("load_day"))
    return (
        reviews.groupBy(load_day.alias("load_day"), delay.alias("delay"))
        .agg(
            count("*").alias("review_count"),
            count_if(col("sentiment").isNull()).alias("unlabelled_count"),
        )
        .groupBy("load_day")
        .agg(
            *sum_columns("review_count", "unlabelled_count"),
            F.sum(late_reviews).alias("late_count"),
            percentile("delay", 0.5, col("review_count")).alias("median_delay"),
            F.max("delay").alias("max_delay"),
        )
        .select(
            "load_day",
            "review_count",
            datediff("load_day", previous_day).alias("days_since_previous"),
            "unlabelled_count",
            "late_count",
            "median_delay",
            "max_delay",
        )
    )


def find_date_mismatches(reviews: DataFrame) -> DataFrame:
    """Return reviews whose review date, which the reports use, differs from their key's date."""
    review_date = col("review_timestamp")
    key_date = col("unix_review_timestamp").cast("date")
    is_timestamp_unknown = col("unix_review_timestamp") == unknown_timestamp()
    mismatch_type = (
        when(is_timestamp_unknown, "no_instant")
        .when(review_date.isNull(), "no_date")
        .when(month_start(review_date) != month_start(key_date), "other_month")
        .otherwise("other_day")
    )
    return reviews.filter(
        is_timestamp_unknown | ~review_date.eqNullSafe(key_date)
    ).select(
        *REVIEW_KEY,
        "review_timestamp",
        mismatch_type.alias("problem"),
        when(~is_timestamp_unknown, datediff(review_date, key_date)).alias(
            "days_apart"
        ),
    )


def compute_report_coverage(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count the reviews included in the reports and those excluded, by load month and reason."""
    per_product = reviews.groupBy(
        "product_id",
        month_start(col("ingestion_timestamp").cast("date")).alias("load_month"),
        _date_exclusion_reason(col("review_timestamp")).alias("date_problem"),
    ).agg(*rating_totals(), count_if(col("rating") == 0).alias("zero_ratings"))
    coverage = when(col("product_brand").isNull(), "no_brand").otherwise("all_reports")
    outcome = coalesce("date_problem", "reach", lit("unknown_product"))
    return (
        per_product.join(
            products.select("product_id", coverage.alias("reach")), "product_id", "left"
        )
        .groupBy("load_month", outcome.alias("outcome"))
        .agg(*sum_columns("review_count", "zero_ratings", "rating_tenths"))
        .withColumn("avg_rating", mean_rating())
        .drop("rating_tenths")
    )


def _date_exclusion_reason(review_date: Column) -> Column:
    return when(review_date.isNull(), "no_date").when(
        ~is_in_calendar(review_date), "outside_calendar"
    )
