"""Point-in-time joins between dated rows and SCD Type 2 history tables.

A date is treated as midnight at the start of that day. The history is first flattened into a
*timeline*: for each key, non-overlapping intervals `[from_day, until_day)` in days since the Unix
epoch. Each row then matches at most one interval, so the large side is shuffled once and never
re-aggregated. A long history is split into segments that are flattened in parallel, so only a key's
distinct day boundaries, never all of its versions, pass through a single task.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    timestamp_diff,
    transform,
    unix_date,
    when,
)

from starloom.functions.dates import day, unknown_timestamp
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import select_non_null, first_per_key, last_per_key
from starloom.scratch import materialize_measured

MIN_DAY = -(2**31)
MAX_DAY = 2**31 - 1
BLOCK_DAYS = 64
# End date given to open versions in joins with inclusive bounds.
LAST_VALID_DAY = date(9999, 12, 31)


def get_current_versions(
    history: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` of each key's open version, taking the latest `valid_from` if several are open."""
    candidates = history.filter(col("valid_to").isNull()).select(
        key, "valid_from", *columns
    )
    return last_per_key(candidates, [key], ["valid_from", *columns]).drop("valid_from")


def build_timeline(
    history: DataFrame, key: str, columns: Sequence[str], backdate_first: bool = False
) -> DataFrame:
    """Return day intervals with the `columns` of the version in effect. Gaps produce no interval.

    Where versions overlap, the latest `valid_from` takes precedence. Remaining ties go to the smallest
    `columns`, nulls last. With `backdate_first`, the earliest version also covers all earlier days.
    """
    newest_first = -timestamp_diff(
        "MICROSECOND", unknown_timestamp(), col("valid_from")
    )
    tie_breakers = [
        expr for name in columns for expr in (isnull(name).alias(f"_no_{name}"), name)
    ]
    boundaries = _collect_day_boundaries(history, key)
    intervals = boundaries.select(key, inline(transform("_days", _interval_struct)))
    versions = history.select(
        key,
        _ceil_to_day(col("valid_from")).alias("_start"),
        coalesce(_ceil_to_day(col("valid_to")), lit(MAX_DAY)).alias("_end"),
        struct(newest_first.alias("_age"), *tie_breakers).alias("_version"),
    )
    spans = (
        _split_into_segments(
            versions.filter(col("_start") < col("_end")), boundaries, key
        )
        .groupBy(key, "_segment", "_start", "_end")
        .agg(F.min("_version").alias("_version"))
    )
    timeline = (
        intervals.join(spans, [key, "_segment"])
        .filter((col("_start") <= col("from_day")) & (col("from_day") < col("_end")))
        .groupBy(key, "_segment", "from_day", "until_day")
        .agg(F.min("_version").alias("_version"))
        .select(key, "from_day", "until_day", *[f"_version.{name}" for name in columns])
    )
    return (
        timeline.unionByName(build_backdated_intervals(history, key, columns))
        if backdate_first
        else timeline
    )


def build_backdated_intervals(
    history: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one interval per key that extends its earliest version back over all earlier days."""
    versions = history.select(key, "valid_from", *columns)
    return first_per_key(versions, [key], ["valid_from", *columns]).select(
        key,
        lit(MIN_DAY).alias("from_day"),
        _ceil_to_day(col("valid_from")).alias("until_day"),
        *columns,
    )


def with_unbounded_interval(df: DataFrame) -> DataFrame:
    """Add `from_day` and `until_day` bounds that cover every day."""
    return df.withColumns({"from_day": lit(MIN_DAY), "until_day": lit(MAX_DAY)})


class TimelineLookup:
    """A timeline that is materialized once and reused for point-in-time joins.

    Keys with long timelines are also matched on a block of `BLOCK_DAYS` days (range join binning),
    so no row is compared with more than one block's intervals.
    """

    def __init__(self, intervals: DataFrame, key: str) -> None:
        # Only long timelines get an `_extent`: their first and last boundary.
        key_window = Window.partitionBy(key)
        boundary = nullif("from_day", lit(MIN_DAY))
        extent = array(
            F.min(boundary).over(key_window), F.max(boundary).over(key_window)
        )
        is_long = count(boundary).over(key_window) > BLOCK_DAYS
        self._stretches, metrics = materialize_measured(
            intervals.withColumn("_extent", when(is_long, extent)),
            long=count("_extent"),
        )
        self._has_long_timelines = metrics["long"] > 0
        self._on = [key]

    def join(
        self,
        df: DataFrame,
        at: str,
        how: str = "left",
        keys_as_in: DataFrame | None = None,
    ) -> DataFrame:
        """Join each row to the intervals of its key that contain the date in column `at`.

        See `SkewAwareJoiner` for `keys_as_in`.
        """
        keys_as_in = df if keys_as_in is None else keys_as_in
        join = partial(lookup_join, on=self._on, keys_as_in=keys_as_in)
        intervals = self._stretches
        epoch_day = unix_date(at)
        condition = (col("from_day") <= epoch_day) & (epoch_day < col("until_day"))
        if self._has_long_timelines:
            extents = select_non_null(intervals, *self._on, "_extent").distinct()
            df = join(df, extents).withColumn("_block", _block(epoch_day))
            blocks = sequence(_block(col("from_day")), _block(col("until_day") - 1))
            intervals = intervals.withColumn("_in_block", explode(blocks))
            condition &= col("_block") == col("_in_block")
        joined = join(df, intervals.drop("_extent"), how=how, where=condition)
        return joined.drop("from_day", "until_day", "_extent", "_block", "_in_block")


def point_in_time_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    columns: Sequence[str],
    backdate_first: bool = False,
) -> DataFrame:
    """Add `columns` of the version in effect on each row's date. No row is dropped or duplicated."""
    return TimelineLookup(
        build_timeline(history, key, columns, backdate_first), key
    ).join(df, at)


def inclusive_join(
    df: DataFrame, history: DataFrame, key: str, at: str, columns: Sequence[str]
) -> DataFrame:
    """Left join on `at BETWEEN valid_from AND valid_to`, as is common in hand-written SQL.

    Unlike `point_in_time_join`, this duplicates rows dated on a version boundary or in an overlap.
    """
    end = coalesce("valid_to", day(LAST_VALID_DAY).cast("timestamp_ntz"))
    condition = col(at).cast("timestamp_ntz").between(col("valid_from"), end)
    versions = history.select(key, "valid_from", "valid_to", *columns)
    return lookup_join(df, versions, [key], where=condition).drop(
        "valid_from", "valid_to"
    )


def inclusive_match_counts(history: DataFrame, key: str, name: str) -> DataFrame:
    """Return a timeline of how many history rows `inclusive_join` would match, in column `name`.

    The count is a running sum over version starts and ends, so the join itself is never executed.
    """
    start = _ceil_to_day(col("valid_from"))
    end = unix_date(coalesce(col("valid_to").cast("date"), day(LAST_VALID_DAY))) + 1
    deltas = array(
        struct(start.alias("from_day"), lit(1).alias("change")),
        struct(end.alias("from_day"), lit(-1).alias("change")),
    )
    return (
        history.filter(start < end)
        .select(key, inline(deltas))
        .groupBy(key, "from_day")
        .agg(F.sum("change").alias("change"))
        .select(
            key,
            "from_day",
            _next_interval_start(key).alias("until_day"),
            F.sum("change")
            .over(Window.partitionBy(key).orderBy("from_day"))
            .alias(name),
        )
        .filter(col(name) > 0)
    )


def _collect_day_boundaries(history: DataFrame, key: str) -> DataFrame:
    """Return, per key, the sorted `_days` on which a version starts or ends, and the segment size:
    about the square root of their count, but at least `BLOCK_DAYS`."""
    boundaries = array(_ceil_to_day(col("valid_from")), _ceil_to_day(col("valid_to")))
    segment_size = greatest(ceil(sqrt(size("_days"))), lit(BLOCK_DAYS))
    return (
        history.filter(isnotnull(key))
        .select(key, explode(boundaries).alias("_day"))
        .groupBy(key)
        .agg(sort_array(collect_set("_day")).alias("_days"))
        .withColumn("_per_segment", segment_size)
    )


def _interval_struct(from_day: Column, at: Column) -> Column:
    return struct(
        from_day.alias("from_day"),
        coalesce(get("_days", at + 1), lit(MAX_DAY)).alias("until_day"),
        (at / col("_per_segment")).cast("int").alias("_segment"),
    )


def _split_into_segments(
    spans: DataFrame, boundaries: DataFrame, key: str
) -> DataFrame:
    """Clip each span to every segment it overlaps, so spans covering a whole segment group together."""
    segment_starts = F.filter(
        "_days", lambda _, at: (at > 0) & (at % col("_per_segment") == 0)
    )
    split_points = boundaries.filter(size("_days") > BLOCK_DAYS).select(
        key, segment_starts.alias("_cuts")
    )

    def get_segment_index(epoch_day: Column) -> Column:
        return coalesce(
            array_size(F.filter("_cuts", lambda start: start <= epoch_day)), lit(0)
        )

    def clip_to_segment(segment: Column) -> Column:
        return struct(
            segment.alias("_segment"),
            greatest("_start", get("_cuts", segment - 1)).alias("_start"),
            least("_end", get("_cuts", segment)).alias("_end"),
        )

    segments = sequence(
        get_segment_index(col("_start")), get_segment_index(col("_end") - 1)
    )
    clipped_spans = inline(transform(segments, clip_to_segment))
    return lookup_join(spans, split_points, [key]).select(
        key, "_version", clipped_spans
    )


def _block(epoch_day: Column) -> Column:
    """Return the block index of a day clamped to the key's `_extent`, or 0 if there is no extent."""
    first = col("_extent")[0]
    last = col("_extent")[1]
    clamped_day = greatest(first, least(last, epoch_day))
    return when(first.isNotNull(), floor(clamped_day / BLOCK_DAYS)).otherwise(0)


def _ceil_to_day(timestamp: Column) -> Column:
    """Return the first epoch day that starts at or after `timestamp`."""
    date_col = timestamp.cast("date")
    return unix_date(date_col) + (timestamp > date_col.cast("timestamp_ntz")).cast(
        "int"
    )


def _next_interval_start(key: str) -> Column:
    return lead("from_day", default=MAX_DAY).over(
        Window.partitionBy(key).orderBy("from_day")
    )
