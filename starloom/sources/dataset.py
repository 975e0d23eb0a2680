"""Access to a data directory: recorded deliveries and stored state, as named Parquet tables.

A warehouse location can be used in place of a data directory. Its landing and history tables are
then read at their latest committed version, so every job on stored state also runs on a live
warehouse.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from starloom import schemas
from starloom.scratch import new_scratch_path
from starloom.sources import feeds, seller_files
from starloom.sources.tables import Table, Version

TABLE_SCHEMAS = {
    "review_feed": schemas.REVIEW_FEED_SCHEMA,
    "product_feed": schemas.PRODUCT_FEED_SCHEMA,
    "review_files": schemas.SELLER_FILES_SCHEMA,
    "product_files": schemas.SELLER_FILES_SCHEMA,
    "landed_reviews": schemas.LANDED_REVIEWS_SCHEMA,
    "landed_products": schemas.LANDED_PRODUCTS_SCHEMA,
    "product_versions": schemas.PRODUCT_VERSIONS_SCHEMA,
    "reviewer_versions": schemas.REVIEWER_VERSIONS_SCHEMA,
    "sentiment_lexicon": schemas.LEXICON_SCHEMA,
}
# Maps each table that holds stored state to its name in a warehouse.
WAREHOUSE_TABLE_NAMES = {
    "landed_reviews": "landed_reviews",
    "landed_products": "landed_products",
    "product_versions": "dim_product",
    "reviewer_versions": "dim_reviewer",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a data directory, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def locate_table(spark: SparkSession, data_dir: str, name: str) -> Version:
    """Return the `Version` listing a table's Parquet files in a data directory or warehouse."""
    if name in WAREHOUSE_TABLE_NAMES:
        version = Table(spark, f"{data_dir}/{WAREHOUSE_TABLE_NAMES[name]}").version()
        if version.number:
            return version
    return Version(0, TABLE_SCHEMAS[name], paths=[table_path(data_dir, name)])


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return locate_table(spark, data_dir, name).rows(spark)


def scan_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [scan_table(spark, data_dir, name) for name in names]


def deliver_feed(
    spark: SparkSession, data_dir: str, name: str, where: Column | None = None
) -> str:
    """Write a recorded feed, optionally filtered, as gzipped CSV files; return their directory."""
    feed_df = scan_table(spark, data_dir, name)
    filtered_df = feed_df if where is None else feed_df.filter(where)
    return feeds.write_feed(filtered_df, new_scratch_path(spark, name), gzipped=True)


def replay_seller_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write recorded seller files to a scratch directory and read them back."""
    recorded_df = scan_table(spark, data_dir, name)
    scratch_dir = seller_files.write_files(recorded_df, new_scratch_path(spark, name))
    return seller_files.scan_files(spark, scratch_dir)
