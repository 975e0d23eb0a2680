"""Warehouse loads over a data folder. Each uses a scratch warehouse and never modifies its input."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField, StructType

from starloom import schemas
from starloom.functions.dates import is_in_calendar, instant
from starloom.operators.history import with_current_flag
from starloom.plans import dimensions, fact, publishing, recovery, staging
from starloom.plans.calendar import build_date_dimension
from starloom.plans.cleaning import clean_products
from starloom.plans.daily_run import DailyRun, run_warehouse
from starloom.plans.warehouse import Warehouse
from starloom.reports import monthly
from starloom.reports.star import Star, denormalize_fact
from starloom.scratch import new_scratch_path
from starloom.sentiment.relabelling import repair_labels
from starloom.session import run_concurrently
from starloom.sources import feeds, seller_files
from starloom.sources.dataset import (
    WAREHOUSE_TABLE_NAMES,
    deliver_feed,
    replay_seller_files,
    scan_table,
)

DEFAULT_RUN_TIME = datetime(2025, 7, 1, 4)
SUCCESSIVE_RUN_TIMES = tuple(datetime(2025, 6, day, 4) for day in (27, 28, 29, 30))
# January 1 of each year is the cutoff for one fact backfill batch. A final batch loads the rest.
BACKFILL_YEARS = (2021, 2022, 2024, 2025)


def warehouse_daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the daily pipeline on the stored state and return the fact with current attributes."""
    location = Warehouse.scratch(spark, data_dir, *WAREHOUSE_TABLE_NAMES).location
    warehouse = run_warehouse(spark, *_write_feeds(spark, data_dir), location, run_time)
    return denormalize_fact(warehouse)


def warehouse_resume_after_stop(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the daily pipeline through two failures and restarts, and return row and key counts."""
    warehouse = Warehouse.scratch(spark, data_dir, *WAREHOUSE_TABLE_NAMES)
    recovery.simulate_recovery(
        DailyRun(warehouse, *_write_feeds(spark, data_dir), run_time)
    )
    return recovery.collect_table_counts(warehouse, run_time)


def warehouse_run_ledger(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = SUCCESSIVE_RUN_TIMES,
) -> DataFrame:
    """Execute successive daily runs and return their ledger of load totals and star schema changes.

    Each run loads the deliveries received since the previous run. The last loads all that remain.
    """
    warehouse = Warehouse.scratch(spark, data_dir, *WAREHOUSE_TABLE_NAMES)
    after_cutoff_flags = [
        (col("delivered_at") >= instant(cutoff)).cast("int")
        for cutoff in run_times[:-1]
    ]
    for run_no, run_time in enumerate(run_times):
        feed_dirs = _write_feeds(
            spark, data_dir, where=sum(after_cutoff_flags, lit(0)) == run_no
        )
        DailyRun(warehouse, *feed_dirs, run_time).execute()
    return warehouse.table("run_ledger").read()


def publish_star(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Publish the star schema, repair labels, republish and return the four standard SQL reports."""
    warehouse = Warehouse.scratch(spark, data_dir, *WAREHOUSE_TABLE_NAMES)
    reviews_table = warehouse.landed_reviews
    products_table = warehouse.landed_products
    run_concurrently(
        spark,
        partial(fact.follow_landing, warehouse.fact, reviews_table),
        partial(warehouse.calendar.replace, build_date_dimension(spark)),
        partial(
            dimensions.snapshot_products,
            warehouse.dim_product,
            products_table.read(),
            as_of,
        ),
        partial(
            dimensions.snapshot_reviewers,
            warehouse.dim_reviewer,
            reviews_table.read(),
            as_of,
        ),
    )
    publish_dir = new_scratch_path(spark, "published")
    publishing.publish(warehouse, publish_dir)
    repair_labels(warehouse)
    publishing.publish(warehouse, publish_dir)
    return publishing.query_published(
        spark, publish_dir, publishing.STANDARD_REPORTS_SQL
    )


def first_load_to_report(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load both feeds into an empty warehouse and return the monthly average rating per category.

    Also registers the star schema tables as temp views for use in `spark.sql`.
    """
    location = new_scratch_path(spark, "warehouse")
    warehouse = run_warehouse(spark, *_write_feeds(spark, data_dir), location, run_time)
    warehouse.register_views()
    return monthly.compute_average_ratings(Star.from_warehouse(warehouse), "category")


def clean_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned records from the seller product files, whose columns may vary by file."""
    records_df = seller_files.parse_product_records(
        replay_seller_files(spark, data_dir, "product_files")
    )
    return clean_products(records_df, keep=["file_id", "record_no"]).drop(
        "ingestion_timestamp"
    )


def refresh_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both staging tables and return the staged reviews."""
    warehouse = Warehouse.scratch(spark, data_dir, "landed_reviews", "landed_products")
    run_concurrently(
        spark,
        partial(staging.refresh_staged_reviews, warehouse),
        partial(staging.refresh_staged_products, warehouse),
    )
    return warehouse.staged_reviews.read()


def snapshot_product_dimension(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the SCD2 product dimension after applying new, changed, restored and deleted products."""
    dim_table = Warehouse.scratch(spark, data_dir, "product_versions").dim_product
    dimensions.snapshot_products(
        dim_table, scan_table(spark, data_dir, "landed_products"), as_of
    )
    return with_current_flag(dim_table.read())


def snapshot_reviewer_dimension(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the SCD2 reviewer dimension after applying the latest names from landed reviews."""
    dim_table = Warehouse.scratch(spark, data_dir, "reviewer_versions").dim_reviewer
    dimensions.snapshot_reviewers(
        dim_table, scan_table(spark, data_dir, "landed_reviews"), as_of
    )
    return with_current_flag(dim_table.read())


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension and return each day with its review count."""
    calendar_table = Warehouse.scratch(spark).calendar
    calendar_table.replace(build_date_dimension(spark))
    daily_counts_df = (
        scan_table(spark, data_dir, "landed_reviews")
        .filter(is_in_calendar(col("review_timestamp")))
        .groupBy(col("review_timestamp").alias("date_day"))
        .agg(count("*").alias("review_count"))
    )
    return (
        calendar_table.read()
        .join(daily_counts_df, "date_day", "left")
        .fillna({"review_count": 0})
    )


def build_review_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review fact table with a full refresh and return the stored rows."""
    fact_table = Warehouse.scratch(spark).fact
    fact_table.replace(fact.review_fact(scan_table(spark, data_dir, "landed_reviews")))
    return fact_table.read()


def increment_review_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the review fact incrementally and return it with the `run_no` that wrote each row."""
    schema = StructType([*schemas.FACT_SCHEMA, StructField("run_no", schemas.INT)])
    fact_table = Warehouse.scratch(spark).table("fact", schema, ["review_sk"])
    reviews_df = scan_table(spark, data_dir, "landed_reviews")
    snapshot_dfs = [
        reviews_df.filter(col("ingestion_timestamp") < instant(datetime(year, 1, 1)))
        for year in BACKFILL_YEARS
    ]
    for run_no, snapshot_df in enumerate([*snapshot_dfs, reviews_df], start=1):
        fact.load_fact(fact_table, snapshot_df, stamps={"run_no": lit(run_no)})
    return fact_table.read()


def upsert_fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review fact after upserting the feed's resent and edited reviews."""
    fact_table = Warehouse.scratch(spark).fact
    fact_table.replace(fact.review_fact(scan_table(spark, data_dir, "landed_reviews")))
    fact.apply_corrections(fact_table, scan_table(spark, data_dir, "review_feed"))
    return fact_table.read()


def _write_feeds(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> list[str]:
    """Write the review and product feeds and return their folders, in that order."""
    write_feed = partial(deliver_feed, spark, data_dir, where=where)
    return run_concurrently(
        spark, partial(write_feed, "review_feed"), partial(write_feed, "product_feed")
    )
