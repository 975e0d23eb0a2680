"""Data quality jobs that run against a data directory."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom import schemas
from starloom.operators.history import with_current_flag
from starloom.operators.keyed import union_by_name
from starloom.operators.sizing import repartition_if_small
from starloom.plans import dimensions, staging
from starloom.plans.calendar import build_date_dimension
from starloom.plans.fact import review_fact
from starloom.plans.queries import DEFAULT_RUN_TIME
from starloom.plans.warehouse import Warehouse
from starloom.quality import checks, deliveries, stored
from starloom.quality.suite import WAREHOUSE_CHECKS
from starloom.session import run_concurrently
from starloom.sources.dataset import locate_table, scan_table, scan_tables


def quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the star schema from stored data, run all checks, and store and return the results."""
    warehouse = Warehouse.scratch(
        spark, data_dir, "product_versions", "reviewer_versions"
    )
    tables = _build_star_tables(warehouse, data_dir, as_of)
    return warehouse.store(
        "quality_report", checks.run_checks(tables, WAREHOUSE_CHECKS)
    )


def quality_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the offending values and their counts for each failed check in the quality report."""
    warehouse = Warehouse.scratch(
        spark, data_dir, "product_versions", "reviewer_versions"
    )
    return checks.list_failures(
        _build_star_tables(warehouse, data_dir, as_of), WAREHOUSE_CHECKS
    )


def review_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return unparseable ratings, epochs and dates, which the load silently replaces."""
    rejects = deliveries.review_rejects(scan_table(spark, data_dir, "review_feed"))
    return Warehouse.scratch(spark).store("review_rejects", rejects)


def product_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the rank, category and price values that cannot be parsed."""
    rejects = deliveries.product_rejects(
        repartition_if_small(scan_table(spark, data_dir, "product_feed"))
    )
    return Warehouse.scratch(spark).store("product_rejects", rejects)


def load_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert and return row counts per delivery: read, rejected, existing, duplicate, inserted."""
    reviews = scan_tables(spark, data_dir, "review_feed", "landed_reviews")
    products = scan_tables(spark, data_dir, "product_feed", "landed_products")
    totals = [
        deliveries.audit_review_load(*reviews),
        deliveries.audit_product_load(*products),
    ]
    warehouse = warehouse or Warehouse.scratch(spark)
    audit_table = warehouse.table("load_audit", key=["feed", "delivered_at"])
    audit_table.upsert(union_by_name(totals))
    return audit_table.read()


def duplicate_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review keys delivered more than once, and whether the duplicates conflict."""
    return deliveries.find_duplicate_review_keys(
        scan_table(spark, data_dir, "review_feed")
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and length of each raw column per delivery."""
    reviews, products = scan_tables(spark, data_dir, "review_feed", "product_feed")
    return deliveries.profile_columns(
        "reviews", repartition_if_small(reviews)
    ).unionByName(
        deliveries.profile_columns("products", repartition_if_small(products))
    )


def file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column differences between each seller file's header and the expected schema."""
    reviews, products = scan_tables(spark, data_dir, "review_files", "product_files")
    return deliveries.detect_header_drift(
        "reviews", reviews, schemas.RAW_REVIEW_COLUMNS
    ).unionByName(
        deliveries.detect_header_drift(
            "products", products, schemas.RAW_PRODUCT_COLUMNS
        )
    )


def quarantine_bad_reviews(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store valid and invalid landed reviews separately; return the invalid ones with reasons."""
    landed_tables = scan_tables(spark, data_dir, "landed_reviews", "landed_products")
    valid_reviews, invalid_reviews = stored.split_invalid_reviews(*landed_tables)
    warehouse = warehouse or Warehouse.scratch(spark)
    _, quarantined = run_concurrently(
        spark,
        partial(warehouse.store, "passing_reviews", valid_reviews),
        partial(warehouse.store, "quarantined_reviews", invalid_reviews),
    )
    return quarantined.select(*schemas.REVIEW_KEY, "rating", "sentiment", "reasons")


def product_dimension_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored product versions with a null title, null brand or negative price."""
    history = locate_table(spark, data_dir, "product_versions")
    # Read with the file schema, not the declared one, because the stored types are being validated.
    if history.paths:
        history = history._replace(schema=history.file_schema(spark))
    return stored.find_invalid_product_versions(history.rows(spark))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product, reviewer and date keys in landed reviews with no matching dimension row."""
    table_names = ("landed_reviews", "product_versions", "reviewer_versions")
    return stored.find_orphan_keys(*scan_tables(spark, data_dir, *table_names))


def malformed_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product IDs that violate the ten-character format, in each table that stores them."""
    table_names = ("landed_reviews", "landed_products", "product_versions")
    return union_by_name(
        [
            stored.find_malformed_ids(name, scan_table(spark, data_dir, name))
            for name in table_names
        ]
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products and reviewers with invalid SCD Type 2 history, with violation counts."""
    versions = [
        scan_table(spark, data_dir, f"{dimension}_versions").select(
            lit(dimension).alias("dimension"),
            col(f"{dimension}_id").alias("key_value"),
            "valid_from",
            "valid_to",
        )
        for dimension in ("product", "reviewer")
    ]
    return stored.find_history_violations(
        union_by_name(versions), ["dimension", "key_value"]
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, days since the previous load, latency and missing labels per load day."""
    return stored.compute_freshness(scan_table(spark, data_dir, "landed_reviews"))


def review_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed reviews whose review date does not match the timestamp in their key."""
    return stored.find_date_mismatches(scan_table(spark, data_dir, "landed_reviews"))


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed reviews with the reports, giving counts and ratings by exclusion reason."""
    return stored.compute_report_coverage(
        *scan_tables(spark, data_dir, "landed_reviews", "landed_products")
    )


def _build_star_tables(
    warehouse: Warehouse, data_dir: str, as_of: datetime
) -> checks.Tables:
    """Build the tables to check. Only SCD tables are written; the rest are input projections."""
    spark = warehouse.spark
    reviews, products = scan_tables(
        spark, data_dir, "landed_reviews", "landed_products"
    )
    run_concurrently(
        spark,
        partial(dimensions.snapshot_products, warehouse.dim_product, products, as_of),
        partial(dimensions.snapshot_reviewers, warehouse.dim_reviewer, reviews, as_of),
    )
    return {
        "staged_reviews": staging.stage_reviews(reviews),
        "staged_products": staging.stage_products(products),
        "dim_product": with_current_flag(warehouse.dim_product.read()),
        "dim_reviewer": with_current_flag(warehouse.dim_reviewer.read()),
        "calendar": build_date_dimension(spark),
        "fact": review_fact(reviews),
    }
