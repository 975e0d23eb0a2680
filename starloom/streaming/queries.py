"""Streaming queries that replay a data directory in three batches, restarting after each."""

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.operators.history import with_current_flag
from starloom.plans.warehouse import Warehouse
from starloom.reports.star import denormalize_fact
from starloom.sources.dataset import scan_table, scan_tables
from starloom.streaming.loads import (
    IntradayLoad,
    ProductHistoryUpdate,
    ProductIngestion,
    ReviewIngestion,
    StarRefresh,
)
from starloom.streaming.replay import replay
from starloom.streaming.reports import BrandSentimentAlerts, CategoryMonthRatings
from starloom.streaming.streaks import LowRatingStreakDetector
from starloom.streaming.waiting import BufferedReviewProductJoin

_LANDED_TABLES = ("landed_reviews", "landed_products")


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews added to the landing table from CSV, exactly once across restarts."""
    warehouse = Warehouse.scratch(spark, data_dir, "landed_reviews")
    landing = warehouse.landed_reviews
    start_version = landing.version().number
    feed_df = scan_table(spark, data_dir, "review_feed")
    job = ReviewIngestion(warehouse, feed_df.columns)
    replay(job.catch_up, [feed_df], "delivered_at", as_csv=True)
    return landing.changes(start_version, landing.version()).rows(spark)


def stream_refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed rows into the star schema and return the facts with current attributes."""
    warehouse = Warehouse.scratch(spark)
    landed_dfs = scan_tables(spark, data_dir, *_LANDED_TABLES)
    replay(StarRefresh(warehouse).catch_up, landed_dfs, "ingestion_timestamp")
    denormalized_df = denormalize_fact(warehouse)
    return denormalized_df.select(
        *schemas.FACT_SCHEMA.names, "reviewer_name", "category", "brand"
    )


def stream_feeds_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both CSV feeds into an empty warehouse and return facts with current attributes."""
    warehouse = Warehouse.scratch(spark)
    reviews, products = scan_tables(spark, data_dir, "review_feed", "product_feed")
    load = IntradayLoad(
        ReviewIngestion(warehouse, reviews.columns),
        ProductIngestion(warehouse, products.columns),
    )
    replay(load.catch_up, [reviews, products], "delivered_at", as_csv=True)
    return denormalize_fact(warehouse)


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of partial exports into the stored product history and return the result."""
    warehouse = Warehouse.scratch(spark, data_dir, "product_versions")
    feed_df = scan_table(spark, data_dir, "product_feed")
    job = ProductHistoryUpdate(warehouse, feed_df.columns)
    replay(job.catch_up, [feed_df], "delivered_at", as_csv=True)
    return with_current_flag(warehouse.dim_product.read().drop("scd_id", "updated_at"))


def stream_category_month_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category-by-month report after streaming all raw reviews."""
    feed_df, products = scan_tables(spark, data_dir, "review_feed", "landed_products")
    job = CategoryMonthRatings(Warehouse.scratch(spark), products, feed_df.columns)
    replay(job.catch_up, [feed_df], "delivered_at", as_csv=True)
    return job.report()


def stream_reviews_await_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews emitted once their product arrived, flagging those that had to wait."""
    job = BufferedReviewProductJoin(Warehouse.scratch(spark))
    replay(
        job.catch_up,
        scan_tables(spark, data_dir, *_LANDED_TABLES),
        "ingestion_timestamp",
    )
    return job.released.read()


def stream_brand_sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-week windows in which at least 25% of a brand's reviews are negative."""
    reviews, products = scan_tables(spark, data_dir, *_LANDED_TABLES)
    job = BrandSentimentAlerts(Warehouse.scratch(spark), products)
    replay(job.catch_up, [reviews], "ingestion_timestamp")
    return job.alerts.read()


def stream_low_rating_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each time a product received its third consecutive low rating."""
    job = LowRatingStreakDetector(Warehouse.scratch(spark))
    replay(
        job.catch_up,
        [scan_table(spark, data_dir, "landed_reviews")],
        "ingestion_timestamp",
    )
    return job.alerts.read()
