"""Audits of raw deliveries: rejected rows, duplicates, unparseable values and schema drift."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    min_by,
    sha2,
    struct,
    when,
)

from starloom.functions import cells, literals
from starloom.functions.cells import is_present, present
from starloom.functions.measures import sum_columns
from starloom.plans.cleaning import has_product_id, has_review_ids, review_key
from starloom.schemas import FEED_ORDER, REVIEW_KEY
from starloom.sources import seller_files

# Longer values are compared by SHA-256 hash to avoid shuffling long text.
_MAX_PLAIN_VALUE_LENGTH = 64


def review_rejects(feed_df: DataFrame) -> DataFrame:
    """Return ratings, epochs and dates that are present but unparseable. The load replaces them."""
    return feed_df.filter(has_review_ids()).select(inline(unparseable_review_cells()))


def product_rejects(feed_df: DataFrame) -> DataFrame:
    """Return rank, category and price cells that are present but unparseable."""
    return feed_df.filter(has_product_id()).select(inline(unparseable_product_cells()))


def unparseable_review_cells() -> Column:
    """Return an array of the `review_rejects` records for a feed row."""
    validators = {
        "overall": lambda cell: cells.parse_number(cell).isNotNull(),
        "unixreviewtime": lambda cell: cells.parse_epoch(cell).isNotNull(),
        "reviewtime": lambda cell: cells.parse_review_date(cell).isNotNull(),
    }
    id_columns = [
        col("reviewerid").alias("reviewer_id"),
        col("asin").alias("product_id"),
    ]
    return _unparseable_cells(validators, id_columns)


def unparseable_product_cells() -> Column:
    """Return an array of the `product_rejects` records for a feed row."""
    validators = {
        "salesrank": literals.is_literal,
        "categories": literals.is_literal,
        "price": lambda cell: cells.parse_price(cell).isNotNull(),
    }
    return _unparseable_cells(validators, [col("asin").alias("product_id")])


def _unparseable_cells(
    validators: Mapping[str, Callable[[Column], Column]], id_columns: Sequence[Column]
) -> Column:
    def build_reject(name: str) -> Column:
        cell = col(name)
        reject = struct(
            "line_id",
            lit(name).alias("column_name"),
            *id_columns,
            cell.alias("raw_value"),
        )
        return when(is_present(cell) & ~validators[name](cell), reject)

    return array_compact(array(*map(build_reject, validators)))


def audit_review_load(feed_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Count the reviews read, rejected, already stored, duplicated and inserted per delivery."""
    return _audit_load("reviews", feed_df, has_review_ids(), review_key(), landed_df)


def audit_product_load(feed_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Count the products read, rejected, already stored, duplicated and inserted per delivery."""
    key_columns = [col("asin").alias("product_id")]
    return _audit_load("products", feed_df, has_product_id(), key_columns, landed_df)


def _audit_load(
    feed_name: str,
    feed_df: DataFrame,
    has_ids: Column,
    key_columns: Sequence[Column],
    landed_df: DataFrame,
) -> DataFrame:
    """Count load outcomes per delivery, after pre-aggregating to one row per key and delivery."""
    key_names = feed_df.select(*key_columns).columns
    key_counts_df = feed_df.groupBy(
        *key_columns, "delivered_at", has_ids.alias("has_ids")
    ).count()
    flagged_df = key_counts_df.join(
        landed_df.select(*key_names, lit(True).alias("stored")), key_names, "left"
    ).withColumn(
        "is_first",
        col("delivered_at")
        == F.min("delivered_at").over(Window.partitionBy(*key_names)),
    )
    is_stored = col("has_ids") & col("stored").isNotNull()
    is_new = col("has_ids") & col("stored").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    inserted_count = count_if(is_new & col("is_first"))
    return flagged_df.groupBy(lit(feed_name).alias("feed"), "delivered_at").agg(
        F.sum("count").alias("rows_read"),
        count_rows_where(~col("has_ids")).alias("rows_rejected"),
        count_rows_where(is_stored).alias("rows_already_stored"),
        (count_rows_where(is_new) - inserted_count).alias("rows_repeated"),
        inserted_count.alias("rows_inserted"),
    )


def find_duplicate_review_keys(feed_df: DataFrame) -> DataFrame:
    """Return review keys delivered more than once, flagging conflicting ratings or summaries."""
    compared_values = struct(present(col("overall")), present(col("summary")))
    return (
        feed_df.filter(has_review_ids())
        .groupBy(*review_key(), "delivered_at")
        .agg(
            count("*").alias("copies"),
            F.min("line_id").alias("line_id"),
            F.min(compared_values).alias("least"),
            F.max(compared_values).alias("greatest"),
        )
        .groupBy(*REVIEW_KEY)
        .agg(
            *sum_columns("copies"),
            count("*").alias("deliveries"),
            min_by("line_id", "delivered_at").alias("first_line_id"),
            (F.min("least") != F.max("greatest")).alias("conflicting"),
        )
        .filter(col("copies") > 1)
    )


def profile_columns(feed_name: str, feed_df: DataFrame) -> DataFrame:
    """Return missing-value counts, distinct count and maximum length per column and delivery."""
    columns = [column for column in feed_df.columns if column not in FEED_ORDER]
    length = F.length("value")
    value_or_hash = when(
        length > _MAX_PLAIN_VALUE_LENGTH, sha2("value", 256)
    ).otherwise(col("value"))
    has_value = is_present(col("value"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        feed_df.unpivot("delivered_at", columns, "column_name", "value")
        .groupBy(
            "delivered_at",
            "column_name",
            value_or_hash.alias("value"),
            length.alias("length"),
        )
        .count()
        .groupBy(lit(feed_name).alias("feed"), "delivered_at", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(col("value").isNull()).alias("null_count"),
            count_rows_where(col("value").isNotNull() & ~has_value).alias(
                "marker_count"
            ),
            count_if(has_value).alias("distinct_count"),
            F.max(when(has_value, col("length"))).alias("max_length"),
        )
    )


def detect_header_drift(
    feed_name: str, files_df: DataFrame, expected_columns: list[str]
) -> DataFrame:
    """Return the columns `dropped` or `added` in each file's header relative to `expected_columns`."""
    columns_by_drift_type = create_map(
        lit("dropped"),
        array_except(lit(expected_columns), "header"),
        lit("added"),
        array_except("header", lit(expected_columns)),
    )
    return (
        files_df.withColumn("header", seller_files.header(col("body")))
        .select("file_id", explode(columns_by_drift_type).alias("drift", "names"))
        .select(
            lit(feed_name).alias("feed"),
            "file_id",
            explode("names").alias("column_name"),
            "drift",
        )
    )
