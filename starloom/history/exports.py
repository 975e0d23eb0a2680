"""Derive product history from a series of catalogue exports, compared in a single pass.

After deduplication a product has at most one row per export, so the size of its window partition
is bounded by the number of exports.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from starloom.operators.joins import lookup_join
from starloom.operators.keyed import first_per_key
from starloom.plans.cleaning import clean_products
from starloom.plans.dimensions import PRODUCTS, select_product_attributes

# Columns tracked by the change feed, in the order they appear in `changed_columns`.
COMPARED_COLUMNS = ("first_category", "product_brand", "product_price", "product_title")

_PRODUCT_EXPORT_KEY = ("product_id", "delivered_at")


def deduplicate_exports(feed_df: DataFrame) -> DataFrame:
    """Return the compared columns of the first record for each product in each export."""
    cleaned_df = clean_products(feed_df, keep=["line_id", "delivered_at"])
    records_df = cleaned_df.select(*_PRODUCT_EXPORT_KEY, "line_id", *COMPARED_COLUMNS)
    return first_per_key(records_df, _PRODUCT_EXPORT_KEY, ["line_id"]).drop("line_id")


def build_history_from_exports(feed_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history that snapshotting each export in order would produce."""
    attributes_df = select_product_attributes(
        deduplicate_exports(feed_df), "delivered_at"
    )
    tracked_values = struct(*PRODUCTS.tracked)
    is_new_version = ~_adjacent_export_value(
        lag, "previous_export", tracked_values
    ).eqNullSafe(tracked_values)
    return (
        _with_adjacent_exports(attributes_df, feed_df)
        .withColumn("begins", is_new_version)
        .withColumn("version", count_if("begins").over(_product_window()))
        .groupBy("product_id", "version", *PRODUCTS.tracked)
        .agg(
            min_by("product_price", "delivered_at").alias("product_price"),
            F.min("delivered_at").alias("valid_from"),
            max_by("next_export", "delivered_at").alias("valid_to"),
        )
        .drop("version")
    )


def diff_consecutive_exports(feed_df: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between consecutive exports."""
    current_values = struct(*COMPARED_COLUMNS)
    before = col("before")
    after = col("after")
    price = col("product_price")
    changed_names = [
        when(~col(name).eqNullSafe(before[name]), name) for name in COMPARED_COLUMNS
    ]

    def build_event(
        time_col: str, change_type: str, columns=None, old_price=None, new_price=None
    ) -> Column:
        return struct(
            col(time_col).alias("delivered_at"),
            "product_id",
            lit(change_type).alias("change_type"),
            lit(columns).cast("string").alias("changed_columns"),
            lit(old_price).cast("double").alias("old_price"),
            lit(new_price).cast("double").alias("new_price"),
        )

    added = build_event("delivered_at", "added", new_price=price)
    changed = build_event(
        "delivered_at",
        "changed",
        concat_ws(",", *changed_names),
        before["product_price"],
        price,
    )
    removed = build_event("next_export", "removed", old_price=price)
    events = array(
        when(before.isNull() & col("previous_export").isNotNull(), added),
        when(before != current_values, changed),
        when(after.isNull() & col("next_export").isNotNull(), removed),
    )
    adjacent_cols = {
        "before": _adjacent_export_value(lag, "previous_export", current_values),
        "after": _adjacent_export_value(lead, "next_export", col("delivered_at")),
    }
    return (
        _with_adjacent_exports(deduplicate_exports(feed_df), feed_df)
        .withColumns(adjacent_cols)
        .select(inline(events))
        .filter(col("change_type").isNotNull())
    )


def _product_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("delivered_at")


def _adjacent_export_value(
    offset_fn: Callable, adjacent_export_col: str, value: Column
) -> Column:
    """Return the product's `value` in the adjacent export, or null if the product is not in it."""
    is_adjacent = offset_fn("delivered_at").over(_product_window()) == col(
        adjacent_export_col
    )
    return when(is_adjacent, offset_fn(value).over(_product_window()))


def _with_adjacent_exports(df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Add the previous and next export times. The unpartitioned window has one row per export."""
    export_window = Window.orderBy("delivered_at")
    adjacent_cols = {
        "previous_export": lag("delivered_at").over(export_window),
        "next_export": lead("delivered_at").over(export_window),
    }
    exports_df = feed_df.select("delivered_at").distinct().withColumns(adjacent_cols)
    return lookup_join(
        df,
        exports_df,
        ["delivered_at"],
        "inner",
        spread_by=["product_id"],
        keys_as_in=feed_df,
    )
