"""Key-based deduplication and upserts, with helpers for incremental loads and schema drift."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from starloom.operators.sizing import filter_with_file_pruning


def union_by_name(dfs: Sequence[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if `fill_missing`."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from the rows where none of them is null.

    Unlike `dropna`, this filter is pushed down to the scan.
    """
    return df.filter(reduce(and_, map(isnotnull, columns))).select(*columns)


def cast_keys_like(reference_df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Cast the key columns to their types in `reference_df`, so equal keys have equal hashes."""
    return [
        col(name).try_cast(reference_df.schema[name].dataType.simpleString())
        for name in keys
    ]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Partial aggregation emits one candidate per key from each task, so hot keys cause no skew.
    """
    return _deduplicate_by_key(df, keys, min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(df, keys, max_by, order_by)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with a 1-based `rank_no`.

    Spark applies the limit in each task before the shuffle, so no task receives an entire group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `other`. Only the key columns of `other` are read."""
    return df.join(other.select(*keys), list(keys), "left_anti").select(*df.columns)


def upsert_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `batch` into `target`, replacing existing rows that have the same key."""
    return anti_join(target, batch, keys).unionByName(batch)


def filter_after_high_water_mark(
    source: DataFrame, target: DataFrame, column: str
) -> DataFrame:
    """Return source rows strictly after the target's high-water mark, or all if it is empty."""
    (high_water_mark,) = target.agg(F.max(column).cast("string")).first()
    if high_water_mark is None:
        return source
    return filter_with_file_pruning(
        source, col(column) > lit(high_water_mark).cast(target.schema[column].dataType)
    )


class ColumnDrift(NamedTuple):
    """A column that differs between a stored table and a batch. A None type means it is missing."""

    column_name: str
    stored_type: str | None
    batch_type: str | None


class SchemaDriftError(ValueError):
    """Raised when a batch's columns or types do not match the target table's schema."""

    def __init__(self, drifts: Sequence[ColumnDrift]) -> None:
        self.drifts = list(drifts)
        details = "; ".join(
            f"{name} is {stored_type or 'absent'} in the table but {batch_type or 'absent'} in the batch"
            for name, stored_type, batch_type in drifts
        )
        super().__init__(f"Schema drift: {details}")


def detect_schema_drift(
    stored_schema: StructType, batch_schema: StructType
) -> list[ColumnDrift]:
    """Return the columns added, dropped or changed in type, ignoring order and nullability."""
    old_types, new_types = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (stored_schema, batch_schema)
    )
    comparisons = [
        ColumnDrift(name, old_types.get(name), new_types.get(name))
        for name in {**old_types, **new_types}
    ]
    return [drift for drift in comparisons if drift.stored_type != drift.batch_type]


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order_by: Sequence[Column | str],
) -> DataFrame:
    non_key_columns = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(non_key_columns, struct(*order_by)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*").select(*df.columns)
