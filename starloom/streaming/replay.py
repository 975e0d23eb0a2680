"""Backfill a stream by replaying historical rows in their original arrival order."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from starloom.filesystem import FileSystem
from starloom.operators.keyed import union_by_name
from starloom.scratch import new_scratch_path
from starloom.session import run_concurrently
from starloom.sources import feeds
from starloom.sources.tables import COMPRESSION


def replay(
    run_stream: Callable[..., None],
    dfs: Sequence[DataFrame],
    arrival_col: str,
    waves: int = 3,
    as_csv: bool = False,
) -> None:
    """Replay each DataFrame, unchanged, into its own input directory in `waves` batches.

    Batches (waves) are ordered by `arrival_col`, and rows with the same arrival time share a wave.
    Each wave is published atomically with a rename. `run_stream` is then called with the input
    directories, so every wave after the first restarts the stream.
    """
    spark = dfs[0].sparkSession
    root = new_scratch_path(spark, "replay")
    fs = FileSystem(spark, root)
    wave_expr = _wave_number(dfs, arrival_col, waves)
    input_dirs = [f"{root}/inbox-{index}" for index in range(len(dfs))]

    def stage_waves(df: DataFrame, input_dir: str) -> None:
        writer = df.withColumn("wave", wave_expr).write.partitionBy("wave")
        if as_csv:
            writer.options(**feeds.WRITE_OPTIONS).csv(f"{input_dir}-held")
        else:
            writer.parquet(f"{input_dir}-held", compression=COMPRESSION)
        fs.make_folder(input_dir)

    run_concurrently(
        spark, *[partial(stage_waves, *args) for args in zip(dfs, input_dirs)]
    )
    for wave in range(waves):
        for input_dir in input_dirs:
            if fs.exists(staged_path := f"{input_dir}-held/wave={wave}"):
                fs.rename(staged_path, f"{input_dir}/wave-{wave}")
        run_stream(*input_dirs)


def _wave_number(dfs: Sequence[DataFrame], arrival_col: str, waves: int) -> Column:
    """Return each row's zero-based wave, bucketed by quantiles of the distinct arrival times."""
    arrival_times_df = union_by_name([df.select(arrival_col) for df in dfs]).distinct()
    quantiles = [wave / waves for wave in range(1, waves + 1)]
    (cutoffs,) = arrival_times_df.agg(
        percentile_approx(arrival_col, quantiles).cast("array<string>")
    ).first()
    conditions = [
        (col(arrival_col) > lit(cutoff).cast("timestamp_ntz"))
        for cutoff in cutoffs or []
    ]
    return sum((is_after_cutoff.cast("int") for is_after_cutoff in conditions), lit(0))
