"""Skew-tolerant running totals and lag operations over groups of any size.

A plain window function sends an entire group to one task. Here, large groups are range-partitioned
by their sort order into evenly sized slices. Each slice is aggregated independently, then combined
with the carry-over from preceding slices, taken from a summary with at most one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from starloom.operators.sizing import hot_keys
from starloom.scratch import materialize

_SLICE_COLUMN = "_slice"
_WHOLE_GROUP_SLICE = -1
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


class _Measure(NamedTuple):
    name: str
    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys` and sorted by `order`, which must be unique in each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    has_slices: bool = True

    @classmethod
    def slicing_all(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Range-partition all rows and materialize them to keep the slice boundaries stable.

        Use this when there are few groups or the input is moderately sized.
        """
        partitioned = df.repartitionByRange(*keys, *order_by)
        return cls(
            materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())),
            keys,
            order_by,
        )

    @classmethod
    def slicing_hot(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Range-partition only the groups with hot keys, avoiding a second shuffle for the rest.

        Use this when there are many small groups.
        """
        df = materialize(df)
        unsliced = df.withColumn(_SLICE_COLUMN, lit(_WHOLE_GROUP_SLICE))
        hot_key_hashes = hot_keys(df, keys)
        if not hot_key_hashes:
            return cls(unsliced, keys, order_by, has_slices=False)
        is_hot = F.hash(*keys).isin(*hot_key_hashes)
        sliced = cls.slicing_all(df.filter(is_hot), keys, order_by).sliced
        return cls(unsliced.filter(~is_hot).unionByName(sliced), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, without the internal slice column."""
        return self.sliced.drop(_SLICE_COLUMN)

    def with_preceding(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> "OrderedGroups":
        """Add running sums and maxima over the preceding rows of each group.

        With no preceding rows, sums are 0 and maxima are null. To emulate `lag`, take the maximum
        of a struct whose leading fields are the order columns.
        """
        measures = [
            _Measure(*item, F.sum, _null_safe_add) for item in (sums or {}).items()
        ]
        measures += [
            _Measure(*item, F.max, greatest) for item in (maxima or {}).items()
        ]
        partition_keys = [*self.keys, _SLICE_COLUMN]
        slice_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*self.order)
            .rowsBetween(*_PRECEDING_ROWS)
        )

        df = self.sliced
        if self.has_slices:
            df = df.join(broadcast(self._carried(measures)), partition_keys, "left")
        running_aggregates = {
            name: combine(
                aggregate(value).over(slice_window),
                col("_carried")[name] if self.has_slices else lit(None),
            )
            for name, value, aggregate, combine in measures
        }
        return replace(self, sliced=df.withColumns(running_aggregates).drop("_carried"))

    def numbered(self, output_column: str) -> "OrderedGroups":
        """Add a 1-based, 64-bit row number within each group."""
        counted = self.with_preceding(sums={output_column: lit(1)}).sliced
        return replace(
            self, sliced=counted.withColumn(output_column, col(output_column) + 1)
        )

    def _carried(self, measures: Sequence[_Measure]) -> DataFrame:
        """Compute each slice's carry-over by aggregating the preceding slices of the same group.

        Only the first group in a slice can have started in an earlier one, so the result always
        has fewer rows than there are shuffle partitions.
        """
        group_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(*_PRECEDING_ROWS)
        )
        carry_over = struct(
            *[m.aggregate(m.name).over(group_window).alias(m.name) for m in measures]
        )
        return (
            self.sliced.filter(col(_SLICE_COLUMN) != _WHOLE_GROUP_SLICE)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*[m.aggregate(m.value).alias(m.name) for m in measures])
            .withColumns(
                {
                    "_carried": carry_over,
                    "_continues": count("*").over(group_window) > 0,
                }
            )
            .filter("_continues")
            .select(*self.keys, _SLICE_COLUMN, "_carried")
        )


def with_ordinal_codes(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add a compact, order-preserving integer code for `key`, which must be unique."""
    ordered = OrderedGroups.slicing_all(df.withColumn("_all", lit(0)), ["_all"], [key])
    return ordered.numbered(output_column).rows.drop("_all")


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))
