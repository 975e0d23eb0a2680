"""Type-2 slowly changing dimensions: one row per version, valid over `[valid_from, valid_to)`."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct, when

from starloom.functions.dates import instant
from starloom.functions.keys import version_id
from starloom.operators.joins import lookup_join


def with_current_flag(history: DataFrame) -> DataFrame:
    """Add `is_current`. It is derived on reading, so it cannot disagree with `valid_to`."""
    return history.withColumn("is_current", col("valid_to").isNull())


@dataclass(frozen=True)
class SCD2Dimension:
    """A dimension identified by `key`, in which a change of a `tracked` column makes a version.

    Values compare exactly, null equal to null. Other columns are carried: they are written with
    a new version and never updated. A damaged history, such as one with several open versions of
    a key, is accepted; each open version is compared by itself and closed ones are never touched.
    """

    key: str
    tracked: Sequence[str]

    def snapshot(
        self,
        history: DataFrame,
        source: DataFrame,
        as_of: datetime,
        close_missing: bool = True,
    ) -> DataFrame:
        """The history after comparing it with `source`, which has one row per key, at `as_of`.

        Keys that the source lacks are closed unless it is partial (`close_missing=False`).
        """
        versions = source.withColumns(
            {
                "valid_from": instant(as_of),
                "valid_to": _null_valid_to(),
                "_is_first": lit(True),
            }
        )
        return self._merge(
            history, versions, instant(as_of) if close_missing else _null_valid_to()
        )

    def changed_keys(self, history: DataFrame, source: DataFrame) -> DataFrame:
        """The keys, once or more, for which a full `snapshot` would open or close a version."""
        sides = [history.filter(col("valid_to").isNull()), source]
        held, seen = (
            rows.select(
                self.key, self._values().alias("_values"), lit(side).alias("_side")
            )
            for side, rows in enumerate(sides)
        )
        return (
            held.union(seen)
            .groupBy(self.key, "_values")
            .agg((F.min("_side") == F.max("_side")).alias("_on_one_side"))
            .filter("_on_one_side")
            .select(self.key)
        )

    def apply_sightings(
        self, history: DataFrame, sightings: DataFrame, seen_at: str
    ) -> DataFrame:
        """The history after several partial snapshots, all applied in one pass.

        `sightings` has one row per key and snapshot time, so a key's window holds no more rows
        than there are snapshots. Every version between the first and the last is kept.
        """
        in_time = Window.partitionBy(self.key).orderBy("valid_from")
        versions = (
            sightings.withColumnRenamed(seen_at, "valid_from")
            .withColumn("_before", lag(self._values()).over(in_time))
            .filter(~self._values().eqNullSafe(col("_before")))
            .withColumn("valid_to", lead("valid_from").over(in_time))
            .withColumn("_is_first", col("_before").isNull())
        )
        return self._merge(history, versions, _null_valid_to())

    def _values(self) -> Column:
        """The tracked columns as one struct; structs compare null fields as equal."""
        return struct(*self.tracked)

    def _merge(
        self, history: DataFrame, versions: DataFrame, missing_end: Column
    ) -> DataFrame:
        """Continue each key's open versions with its first new one, and append the later ones."""
        versions = versions.filter(col(self.key).isNotNull())
        is_open = col("valid_to").isNull()
        still_open = history.filter(is_open)

        successors = versions.filter("_is_first").select(
            self.key,
            struct(self._values().alias("values"), "valid_from", "valid_to").alias(
                "_next"
            ),
        )
        end = (
            when(col("_next").isNull(), missing_end)
            .when(self._values() == col("_next.values"), col("_next.valid_to"))
            .otherwise(col("_next.valid_from"))
        )
        continued = lookup_join(still_open, successors, [self.key]).withColumn(
            "valid_to", end
        )

        held = still_open.select(
            col(self.key).alias("_held_key"), self._values().alias("_held_values")
        ).distinct()
        is_held = [
            col(self.key) == col("_held_key"),
            self._values() == col("_held_values"),
            col("_is_first"),
        ]
        opened = versions.join(held, is_held, "left_anti").withColumns(
            {
                "scd_id": version_id(col(self.key), col("valid_from")),
                "updated_at": col("valid_from"),
            }
        )
        return (
            history.filter(~is_open)
            .unionByName(continued.select(*history.columns))
            .unionByName(opened.select(*history.columns))
        )


def _null_valid_to() -> Column:
    return lit(None).cast("timestamp_ntz")
