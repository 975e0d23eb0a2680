"""Input size and skew estimates for choosing an execution plan. Nothing here affects results."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

# Any key beyond this many holds under a thousandth of the rows.
MAX_HOT_KEYS = 1000
# Target sample size and minimum sampling fraction for hot key detection.
PROBE_BYTES = 16 * 2**20
MIN_PROBE_FRACTION = 0.001
# Less input than this is not worth the overhead of launching a task.
MIN_TASK_BYTES = 32 * 2**10
MAX_LISTED_FILES = 20_000
# This many narrow rows can be grouped or sorted in a few hundred megabytes.
EXPLODED_ROWS_PER_TASK = 2_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, an overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition input too small for one file split per core, ahead of expensive per-row work.

    Larger input is already parallelized by the scan and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if (
        2 * MIN_TASK_BYTES
        <= size_bytes
        <= cores * _get_sql_conf(df).filesOpenCostInBytes()
    ):
        return df.repartition(min(cores, size_bytes // MIN_TASK_BYTES))
    return df


def repartition_for_explode(
    df: DataFrame, key: str, exploded_row_count: int
) -> DataFrame:
    """Repartition by `key` into enough partitions for `exploded_row_count` output rows.

    By default Spark sizes tasks by input bytes, so they would spill after the explode.
    """
    num_partitions = exploded_row_count // EXPLODED_ROWS_PER_TASK
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), key
    )


def filter_with_file_pruning(df: DataFrame, condition: Column) -> DataFrame:
    """Apply `df.where(condition)`, reading the other columns only from files that have a match.

    Spark does not use Parquet statistics for `timestamp_ntz` columns, so a plain filter on ingestion
    time would read every column of the whole table to find the last day's few files.
    """
    filtered = df.filter(condition)
    if is_broadcastable(df):
        return filtered
    try:
        file_name_col = df.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return filtered
    files = [
        name
        for (name,) in filtered.select(file_name_col)
        .distinct()
        .take(MAX_LISTED_FILES + 1)
    ]
    if len(files) > MAX_LISTED_FILES or None in files:
        return filtered
    return filtered.filter(file_name_col.isin(files))


def hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map `hash(keys)` to the estimated number of shuffle partitions a key fills, if above 0.5."""
    num_partitions = _get_sql_conf(df).numShufflePartitions()
    fraction = PROBE_BYTES / max(estimate_size_bytes(df), PROBE_BYTES)
    counts = dict(
        df.select(F.hash(*keys).alias("key"))
        .sample(max(fraction, MIN_PROBE_FRACTION), seed=0)
        .rollup("key")
        .count()
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    total = counts.pop(None, 0)
    partitions_per_key = {
        key: num_partitions * count / total for key, count in counts.items()
    }
    return {key: share for key, share in partitions_per_key.items() if share > 0.5}


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
