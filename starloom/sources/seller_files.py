"""Read and write seller files: many small CSV files, each with its own header.

Spark's CSV reader applies one schema to all files and rewrites line breaks inside fields. Instead,
each file is read as a single row (`file_id`, `delivered_at`, `body`) and split into records and
fields by two regular expressions, so any mix of schemas is read in one pass without a shuffle.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    length,
    lit,
    ltrim,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from starloom import schemas
from starloom.filesystem import FileSystem
from starloom.functions.cells import present
from starloom.functions.dates import instant
from starloom.operators.sizing import repartition_if_small

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def write_files(files: DataFrame, output_dir: str) -> str:
    """Write each `body` to its own file, named as `scan_files` expects; return the directory.

    Spark's writer needs one partition directory per file, and on a mounted file system each one
    spawns several processes. In that case tasks write the files directly; retries are idempotent.
    """
    path_timestamp = translate(col("delivered_at").cast("string"), " :", "T_")
    output_df = repartition_if_small(
        files.select(path_timestamp.alias("delivered_at"), "file_id", "body")
    )
    fs = FileSystem(files.sparkSession, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(output_dir)
    scheme, _, local_dir = fs.qualify(output_dir).partition(":")
    if scheme != "file":
        output_df.write.partitionBy("delivered_at", "file_id").text(output_dir)
        return output_dir

    def write_file(row: Row) -> None:
        temp_path = Path(local_dir, f".{uuid.uuid4().hex}")
        # Spark skips zero-byte files, so write a blank line, which is not parsed as a record.
        temp_path.write_bytes(row.body.encode() or b"\n")
        temp_path.replace(
            Path(
                local_dir, f"delivered_at={row.delivered_at}+file_id={row.file_id}.csv"
            )
        )

    fs.make_folder(output_dir)
    output_df.foreach(write_file)
    return output_dir


def scan_files(
    spark: SparkSession, input_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Recursively read each file in a directory as one row, stripping any byte order mark.

    The ID and delivery time are parsed from `file_id=7` and `delivered_at=2025-06-26T04_00_00`
    anywhere in the path. They fall back to a hash of the path and to `loaded_at` (default: now).
    """
    id_from_path = regexp_extract("path", r"file_id=(-?\d+)", 1).try_cast("long")
    time_from_path = regexp_extract("path", r"delivered_at=([\d.T_-]*\d)", 1)
    delivered_at = coalesce(
        translate(time_from_path, "_", ":").try_cast("timestamp_ntz"),
        instant(loaded_at or datetime.now(timezone.utc)),
    )
    return spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True).select(
        coalesce(id_from_path, xxhash64("path")).alias("file_id"),
        delivered_at.alias("delivered_at"),
        ltrim(col("content").cast("string"), lit("\N{BYTE ORDER MARK}")).alias("body"),
    )


def header(body: Column) -> Column:
    """Return a file's unquoted column names, or an empty array for an empty file."""
    header_line = regexp_extract(body, _RECORD_PATTERN, 0)
    return when(header_line != "", transform(_cells(header_line), _unquote)).otherwise(
        array()
    )


def parse_records(
    files: DataFrame,
    columns: Sequence[str],
    fallback_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per record, with a 1-based `record_no` and `columns` mapped by file header.

    Absent columns, fields past the end of a short record and missing-value markers become null.
    `fallback_columns` maps a column to the one to read instead when a file's header lacks it.
    """
    metadata_columns = [name for name in files.columns if name != "body"]

    def find_position(name: str) -> Column:
        candidates = [
            name,
            *([fallback_columns[name]] if name in (fallback_columns or {}) else []),
        ]
        positions = [
            nullif(array_position("_header", candidate), lit(0))
            for candidate in candidates
        ]
        return coalesce(*positions).cast("int")

    records_df = (
        files.withColumn("_header", header(col("body")))
        .withColumn(
            "_places", struct(*[find_position(name).alias(name) for name in columns])
        )
        .select(
            *metadata_columns,
            "_places",
            posexplode(regexp_extract_all("body", lit(_RECORD_PATTERN), 0)).alias(
                "record_no", "_line"
            ),
        )
        .filter(col("record_no") > 0)
        .withColumn("_cells", transform(_cells(col("_line")), _unquote))
    )
    return records_df.select(
        *metadata_columns,
        col("record_no").cast("long"),
        *[
            present(try_element_at("_cells", f"_places.{name}")).alias(name)
            for name in columns
        ],
    )


def review_records(files: DataFrame) -> DataFrame:
    """Parse review files into records, using `reviewtext` for files without a `summary` column."""
    return parse_records(files, schemas.RAW_REVIEW_COLUMNS, {"summary": "reviewtext"})


def parse_product_records(files: DataFrame) -> DataFrame:
    """Parse product files into records, including any derived columns the seller supplied."""
    return parse_records(
        files, schemas.RAW_PRODUCT_COLUMNS + schemas.DERIVED_PRODUCT_COLUMNS
    )


def _cells(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(f",({_CELL_PATTERN})"), 1)


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)
