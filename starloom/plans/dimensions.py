"""The product and reviewer dimensions, both maintained as SCD Type 2 tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from starloom.operators.history import SCD2Dimension
from starloom.operators.sizing import is_broadcastable
from starloom.scratch import materialize
from starloom.sources.tables import Batch, Table

UNCATEGORIZED = "Uncategorized"

# Price changes too often to be tracked, so each version keeps its initial price.
PRODUCTS = SCD2Dimension("product_id", tracked=("product_title", "category", "brand"))
REVIEWER_SCD = SCD2Dimension("reviewer_id", tracked=("reviewer_name",))


def select_product_attributes(products: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the dimension attributes and `extra_cols` from landed or staged products."""
    return products.select(
        "product_id",
        "product_title",
        coalesce("first_category", lit(UNCATEGORIZED)).alias("category"),
        col("product_brand").alias("brand"),
        "product_price",
        *extra_cols,
    )


def sortable_reviewer_name() -> Column:
    """Return a struct that sorts by review time, so its max holds the latest non-null reviewer name."""
    name_struct = struct("unix_review_timestamp", "product_id", "reviewer_name")
    return when(col("reviewer_name").isNotNull(), name_struct)


def get_reviewer_attributes(reviews: DataFrame) -> DataFrame:
    """Return one row per reviewer, with their latest non-null name."""
    latest_name = F.max(sortable_reviewer_name())["reviewer_name"]
    return reviews.groupBy("reviewer_id").agg(latest_name.alias("reviewer_name"))


def build_product_dimension(
    history: DataFrame, products: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the product history after applying a full snapshot of the catalogue."""
    return PRODUCTS.snapshot(history, select_product_attributes(products), as_of)


def build_reviewer_dimension(
    history: DataFrame, reviews: DataFrame, as_of: datetime
) -> DataFrame:
    """Deduplicate the reviewer history and apply a full snapshot built from all reviews."""
    return REVIEWER_SCD.snapshot(
        history.distinct(), materialize(get_reviewer_attributes(reviews)), as_of
    )


def snapshot_products(history: Table, products: DataFrame, as_of: datetime) -> None:
    """Update the product dimension table from a snapshot taken at `as_of`."""
    if _needs_full_rewrite(history):
        history.replace(
            build_product_dimension(history.read(), products, as_of),
            _snapshot_batch(history),
        )
    else:
        _merge_changed_keys(
            history, PRODUCTS, select_product_attributes(products), as_of
        )


def snapshot_reviewers(history: Table, reviews: DataFrame, as_of: datetime) -> None:
    """Update the reviewer dimension table from a snapshot taken at `as_of`."""
    if _needs_full_rewrite(history):
        history.replace(
            build_reviewer_dimension(history.read(), reviews, as_of),
            _snapshot_batch(history),
        )
    else:
        _merge_changed_keys(
            history, REVIEWER_SCD, materialize(get_reviewer_attributes(reviews)), as_of
        )


def _snapshot_batch(history: Table) -> Batch:
    return Batch("snapshot", history.version().number)


def _needs_full_rewrite(history: Table) -> bool:
    """Return True for the first snapshot, which also deduplicates, and while the table is small."""
    return _snapshot_batch(
        history
    ).writer not in history.version().batches or is_broadcastable(history.read())


def _merge_changed_keys(
    history: Table, dimension: SCD2Dimension, source: DataFrame, as_of: datetime
) -> None:
    def apply_snapshot(existing: DataFrame, keys: DataFrame) -> DataFrame:
        return dimension.snapshot(
            existing, source.join(keys, dimension.key, "left_semi"), as_of
        )

    history.merge(dimension.changed_keys(history.read(), source), apply_snapshot)
