"""Read and write feeds: CSV files of any size with a header row and a shared schema.

All columns are read as strings, so IDs keep their leading zeros. A feed's rows are ordered by
`delivered_at`, then `line_id`. If the files lack these two columns, they default to the load time
and to the file and record order.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from starloom import schemas
from starloom.filesystem import FileSystem
from starloom.functions.dates import instant
from starloom.operators.sizing import is_broadcastable, repartition_if_small
from starloom.sources import csv_records

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Cap the file size, because a multiline CSV file is read by a single task.
    "maxRecordsPerFile": "500000",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def write_feed(df: DataFrame, output_dir: str, gzipped: bool = False) -> str:
    """Write `df` to a new directory as CSV files with headers, and return that directory."""
    repartition_if_small(df).write.options(
        **WRITE_OPTIONS, **(_GZIP_OPTIONS if gzipped else {})
    ).csv(output_dir)
    return output_dir


def scan_reviews(
    spark: SparkSession,
    path: str,
    loaded_at: datetime | None = None,
    multi_line: bool = True,
    may_be_empty: bool = False,
) -> DataFrame:
    """Read the review feed from a file or directory.

    Raises `FileNotFoundError` if the path is missing, or is empty and `may_be_empty` is false.
    Pass `multi_line=False` if no field contains a line break, so that Spark can split large files.
    """
    records_df = _scan_csv(
        spark, path, multi_line, may_be_empty, schemas.RAW_REVIEW_COLUMNS
    )
    feed_df = as_review_feed(records_df, loaded_at)
    return _repartition_unsplittable(feed_df) if multi_line else feed_df


def scan_products(
    spark: SparkSession,
    path: str,
    loaded_at: datetime | None = None,
    multi_line: bool = True,
    may_be_empty: bool = False,
) -> DataFrame:
    """Read the product feed from a file or directory. See `scan_reviews`."""
    records_df = _scan_csv(
        spark, path, multi_line, may_be_empty, schemas.RAW_PRODUCT_COLUMNS
    )
    feed_df = as_product_feed(records_df, loaded_at)
    return _repartition_unsplittable(feed_df) if multi_line else feed_df


def stream_csv(
    spark: SparkSession,
    input_dir: str,
    header: Sequence[str],
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the CSV files arriving in a directory, all with the string columns in `header`.

    With `max_batch_bytes`, a backlog is split into several micro-batches, oldest files first.
    """
    rate_limit_options = (
        {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    )
    return csv_records.read_records(
        spark.readStream.options(**rate_limit_options), input_dir, header
    )


def as_review_feed(cells: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Map CSV columns to the review feed schema, using `reviewtext` if `summary` is absent."""
    if "summary" not in cells.columns and "reviewtext" in cells.columns:
        cells = cells.withColumn("summary", col("reviewtext"))
    return _bind_columns(
        cells, schemas.RAW_REVIEW_COLUMNS, schemas.REQUIRED_REVIEW_COLUMNS, loaded_at
    )


def as_product_feed(cells: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Map CSV columns to the product feed schema, keeping any derived columns in the source."""
    derived_columns = [
        name for name in schemas.DERIVED_PRODUCT_COLUMNS if name in cells.columns
    ]
    return _bind_columns(
        cells, schemas.RAW_PRODUCT_COLUMNS + derived_columns, ["asin"], loaded_at
    )


def _scan_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool,
    may_be_empty: bool,
    default_header: Sequence[str],
) -> DataFrame:
    fs = FileSystem(spark, path)
    if not fs.exists(path) or not (may_be_empty or fs.has_data(path)):
        raise FileNotFoundError(f"No input files at {path}")
    header = (
        csv_records.read_header(spark, path) if fs.has_data(path) else None
    ) or default_header
    records_df = csv_records.read_records(spark.read, path, header, multi_line)
    return csv_records.without_headers(
        records_df, csv_records.read_lines(spark, path, header)
    )


def _repartition_unsplittable(feed_df: DataFrame) -> DataFrame:
    """Repartition a feed of a few large, unsplittable files so that cleaning uses all cores."""
    parallelism = feed_df.sparkSession.sparkContext.defaultParallelism
    if is_broadcastable(feed_df) or 2 * len(feed_df.inputFiles()) > parallelism:
        return feed_df
    return feed_df.repartition(parallelism, "line_id")


def _bind_columns(
    cells: DataFrame,
    columns: Sequence[str],
    required_columns: Sequence[str],
    loaded_at: datetime | None,
) -> DataFrame:
    input_columns = set(cells.columns)
    if missing_columns := [
        name for name in required_columns if name not in input_columns
    ]:
        raise ValueError(f"The feed lacks the columns {', '.join(missing_columns)}")

    def cast_or_default(name: str, data_type: str, default: Column) -> Column:
        return (col(name).cast(data_type) if name in input_columns else default).alias(
            name
        )

    records_df = (
        csv_records.without_headers(cells) if "_is_header" in input_columns else cells
    )
    return records_df.select(
        cast_or_default(
            "line_id", "long", struct("_origin", monotonically_increasing_id())
        ),
        cast_or_default(
            "delivered_at",
            "timestamp_ntz",
            instant(loaded_at or datetime.now(timezone.utc)),
        ),
        *[
            cast_or_default(name, "string", lit(None).cast("string"))
            for name in columns
        ],
    )
