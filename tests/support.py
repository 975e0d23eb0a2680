"""Shared test helpers."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.dataset import TABLE_SCHEMAS, table_path

# Force the large-input code paths: salted joins, split groups and file-level merges.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def supplied(name: str) -> str:
    """Return the path of a supplied test dataset, such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def write_data_folder(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write a test dataset as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def submit_checks_concurrently(
    request, test_name: str, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run `check` in a thread pool for each selected `name` parameter of a test.

    Small jobs are dominated by single-threaded query planning, so running them concurrently
    is much faster.
    """
    cases = [item for item in request.session.items if item.originalname == test_name]
    names = [case.callspec.params["name"] for case in cases]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def create_df(spark: SparkSession, schema: StructType, *rows: Mapping) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_csv(path: Path, *lines: str) -> str:
    """Write the lines to a file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path.parent)


def plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered=False
):
    """Assert that rows match within floating-point tolerance, ignoring order unless `ordered`."""
    actual, expected = list(actual), list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for the query.

    Row order is also checked if the last line of the query starts with ORDER BY.
    """
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = conn.sql(query)
        types = [str(dtype).lower() for dtype in expected.types]
        columns = list(
            zip(expected.columns, [_SPARK_TYPE_NAMES.get(t, t) for t in types])
        )
        assert result.dtypes == columns, f"{result.dtypes} != {columns}"
        ordered = query.strip().splitlines()[-1].startswith("ORDER BY")
        assert_same_rows(collect_tuples(result), expected.fetchall(), ordered)


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
