"""The checks declared for the warehouse. The daily run evaluates them last."""

from pyspark.sql import DataFrame

from starloom.functions.dates import CALENDAR_START_DATE, CALENDAR_END_DATE
from starloom.operators.history import with_current_flag
from starloom.plans.warehouse import Warehouse
from starloom.quality.checks import (
    Check,
    accepted_values,
    at_least,
    between,
    column_type,
    id_format,
    not_null,
    relationship,
    run_checks,
    unique,
)
from starloom.schemas import CALENDAR_SCHEMA, FACT_SCHEMA
from starloom.sentiment.keywords import NEGATIVE, NEUTRAL, POSITIVE, UNLABELLED
from starloom.sources.tables import scan_converted

ACCEPTED_LABELS = (POSITIVE, NEGATIVE, NEUTRAL, UNLABELLED)


def _history_checks(table: str) -> list[Check]:
    return [
        *not_null(table, "scd_id", "valid_from", "is_current"),
        unique(table, "scd_id"),
        accepted_values(table, "is_current", (True, False)),
    ]


WAREHOUSE_CHECKS: list[Check] = [
    *not_null("staged_reviews", "reviewer_id", "product_id"),
    id_format("staged_reviews", "product_id"),
    *not_null("staged_products", "product_id"),
    id_format("staged_products", "product_id"),
    *not_null("calendar", *CALENDAR_SCHEMA.names),
    unique("calendar", "date_day"),
    between("calendar", "day_of_month", 1, 31),
    between("calendar", "month_of_year", 1, 12),
    between("calendar", "quarter_of_year", 1, 4),
    between(
        "calendar", "year_number", CALENDAR_START_DATE.year, CALENDAR_END_DATE.year
    ),
    *not_null(
        "fact", *[name for name in FACT_SCHEMA.names if name != "review_summary"]
    ),
    unique("fact", "review_sk"),
    relationship("fact", "reviewer_id", "dim_reviewer", "reviewer_id"),
    relationship("fact", "product_id", "dim_product", "product_id"),
    relationship("fact", "date_sk", "calendar", "date_day", few_values=True),
    between("fact", "rating", 1, 5),
    accepted_values("fact", "sentiment", ACCEPTED_LABELS),
    *_history_checks("dim_reviewer"),
    *not_null("dim_reviewer", "reviewer_id", "reviewer_name"),
    *_history_checks("dim_product"),
    *not_null("dim_product", "product_id", "product_title", "category", "brand"),
    id_format("dim_product", "product_id"),
    column_type("dim_product", "product_price", "double"),
    at_least("dim_product", "product_price", 0),
]


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run all warehouse checks, store the results as `quality_report`, and return them."""
    # A file with the wrong column type must fail the type check without aborting the other checks.
    products = warehouse.dim_product.version().rows(warehouse.spark, scan_converted)
    tables = {**warehouse.read_all(), "dim_product": with_current_flag(products)}
    return warehouse.store("quality_report", run_checks(tables, WAREHOUSE_CHECKS))
