"""Skew-aware lookup joins that salt hot keys."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from starloom.operators.keyed import cast_keys_like
from starloom.operators.sizing import hot_keys, is_broadcastable
from starloom.scratch import materialize

# Salt buckets are smaller than a partition because several may hash to the same partition.
SPLITS_PER_PARTITION = 4


class SkewAwareJoiner:
    """Joins `rows` to one or more lookup tables on the join keys `on`, salting hot keys.

    If either side is small, a plain join is used and Spark decides whether to broadcast.
    Otherwise, rows with a hot key are salted with a hash of the `spread_by` columns (all columns
    by default), and only that key's lookup rows are replicated to each salt bucket. The salt is
    deterministic, so a retried task assigns its rows to the same buckets.

    If given, `keys_as_in` is used for hot key detection. It should have the same keys as `rows`
    and be cheaper to compute.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str] | None = None,
        keys_as_in: DataFrame | None = None,
    ) -> None:
        self.rows = rows
        self.on = list(on)
        self.spread_by = list(spread_by or rows.columns)
        self._probed = rows if keys_as_in is None else keys_as_in

    def join(
        self, lookup: DataFrame, how: str = "left", where: Column | None = None
    ) -> DataFrame:
        """Run an inner, left, left semi or left anti join, with `where` as an extra condition."""
        if is_broadcastable(lookup) or is_broadcastable(self._probed):
            return _equi_join(self.rows, lookup, self.on, how, where)
        lookup = materialize(lookup)
        if is_broadcastable(lookup) or not self.is_skewed:
            return _equi_join(self.rows, lookup, self.on, how, where)

        bucket_counts = create_map(
            *[lit(item) for entry in self._pieces.items() for item in entry]
        )
        key_hash = F.hash(*cast_keys_like(self.rows, self.on))
        num_buckets = coalesce(try_element_at(bucket_counts, key_hash), lit(1))
        salt = pmod(xxhash64(*self.spread_by), num_buckets).cast("int")
        salted = self.rows.withColumn("_salt", salt)
        replicated = lookup.withColumn(
            "_salt", explode(sequence(lit(0), num_buckets - 1))
        )
        return _equi_join(salted, replicated, [*self.on, "_salt"], how, where).drop(
            "_salt"
        )

    @cached_property
    def is_skewed(self) -> bool:
        """Whether any key has enough rows to cause a straggler task in a shuffle join."""
        return not is_broadcastable(self._probed) and bool(self._pieces)

    @cached_property
    def _pieces(self) -> dict[int, int]:
        partitions_per_key = hot_keys(self._probed, self.on)
        return {
            key: math.ceil(SPLITS_PER_PARTITION * count)
            for key, count in partitions_per_key.items()
        }


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    spread_by: Sequence[str] | None = None,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a table with few rows per key. See `SkewAwareJoiner`."""
    return SkewAwareJoiner(rows, on, spread_by, keys_as_in).join(lookup, how, where)


def _equi_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
