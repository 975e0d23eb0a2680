"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starloom.filesystem import FileSystem
from starloom.session import is_local

# Intermediate files are only read once or twice, so use the fastest level of a high-ratio codec.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_MEASURE_WAIT_SECONDS = 30

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`), optional only for local sessions."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's scratch folder.

    Data written there is deleted when the enclosing `short_lived_scratch` block exits or, if there
    is none, when the application ends.
    """
    return f"{_scoped_folder.get() or get_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, as required for long-running streams."""
    parent = get_application_folder(spark)
    with FileSystem(spark, parent).temporary_folder(parent) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


class IterationCheckpointer:
    """Manages scratch folders for loops where each iteration reads only the previous output."""

    def __init__(self, spark: SparkSession) -> None:
        self._parent = _scoped_folder.get() or get_application_folder(spark)
        self._files = FileSystem(spark, self._parent)
        self._previous = ExitStack()

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration, then delete the previous one's output. The final output is kept."""
        folder = self._files.make_unique_folder(self._parent)
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)
        self._previous.close()
        self._previous.callback(self._files.remove_own_folder, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame that reads the result.

    This truncates the lineage and replaces Spark's size estimate with the actual size, so that
    downstream joins broadcast the result only if it is small.
    """
    folder = new_scratch_path(rows.sparkSession, "rows")
    rows.write.options(**_WRITE_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_groups(rows: DataFrame, number: Column) -> list[DataFrame]:
    """Materialize `rows` partitioned by `number`, a low-cardinality integer column.

    Returns one DataFrame per partition, in ascending order of `number`.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "groups")
    writer = rows.withColumn("group", number).write.options(**_WRITE_OPTIONS)
    writer.partitionBy("group").parquet(folder)
    partitions = [
        name
        for name in FileSystem(spark, folder).names(folder)
        if name.startswith("group=")
    ]
    partitions.sort(key=lambda name: int(name.removeprefix("group=")))
    return [
        spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
        for name in partitions
    ]


def materialize_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregates in the same pass."""
    return write_with_metrics(rows, materialize, **measures)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    written_df, metrics = materialize_measured(rows, row_count=count("*"))
    return written_df, metrics["row_count"]


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame], **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call `write`, which must return the written rows, and observe the named aggregates.

    Spark reports observed metrics through the listener bus, which drops events when overloaded.
    To avoid blocking indefinitely, they are recomputed from the written rows after a timeout.
    """
    observation, metrics = Observation(), {}
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    written_df = write(rows.observe(observation, *agg_exprs))
    listener = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    listener.start()
    listener.join(_MEASURE_WAIT_SECONDS)
    return written_df, metrics or written_df.agg(*agg_exprs).first().asDict()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the checkpoint folder, which is deleted on exit."""
    parent = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = FileSystem(
                spark, parent
            ).make_folder_until_exit(parent)
    return _application_folders[cache_key]
