"""History jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.history import exports, names, versions
from starloom.operators.history import with_current_flag
from starloom.plans.warehouse import Warehouse
from starloom.sources.dataset import scan_table, scan_tables

_REVIEW_AND_HISTORY_TABLES = ("landed_reviews", "product_versions", "reviewer_versions")


def replay_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the product history by replaying the feed's full exports in order."""
    history_df = exports.build_history_from_exports(
        scan_table(spark, data_dir, "product_feed")
    )
    return with_current_flag(
        Warehouse.scratch(spark).store("replayed_product_history", history_df)
    )


def product_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive product exports, including price changes."""
    return exports.diff_consecutive_exports(scan_table(spark, data_dir, "product_feed"))


def rebuild_reviewer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild reviewer name history by event time, including the period before the first snapshot."""
    return names.build_name_history(scan_table(spark, data_dir, "landed_reviews"))


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each landed review to the product and reviewer versions valid on its review date."""
    return versions.join_versions_as_of_review(
        *scan_tables(spark, data_dir, *_REVIEW_AND_HISTORY_TABLES)
    )


def interval_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reviews that joins with inclusive validity bounds would duplicate."""
    return versions.inclusive_join_fanout(
        *scan_tables(spark, data_dir, *_REVIEW_AND_HISTORY_TABLES)
    )


def version_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly category ratings across policies for joining the product history."""
    tables = scan_tables(spark, data_dir, "landed_reviews", "product_versions")
    return versions.ratings_by_version_policy(*tables)


def monthly_catalogue_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and average price of each category at the start of every month."""
    return versions.catalogue_by_month(scan_table(spark, data_dir, "product_versions"))
