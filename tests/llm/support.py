"""Helpers for the corpus operator tests. All texts in these tests are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, create_df, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"key row size count kept stratum fingerprint copies group weight edits new".split(),
    *"language block part first col start length path root slice norm slab score".split(),
    "with.dot",
    "with space",
]
# Null and blank texts, null and duplicate IDs, and an exact duplicate row.
EDGE_CASE_DOCUMENTS = [
    (9001, None, None, None),
    (9002, "", "en", "web"),
    (9003, " \t\r\n\x0b\x0c", None, "web"),
    (None, "a text without an id", "en", None),
    (9004, "one of two texts under one id", "en", "web"),
    (9004, "the other text with that same id 😀", "de", ""),
    (9005, "a row that is there twice", "en", "web"),
    (9005, "a row that is there twice", "en", "web"),
]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, padding missing trailing fields with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    return create_df(spark, schema, *[dict(zip(schema.names, row)) for row in rows])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *[lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame that includes the conflicting columns."""
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))


def collect_document_rows(docs_df: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns are unchanged and return the rows without them."""
    assert docs_df.columns[4:] == CONFLICTING_COLUMN_NAMES
    rows = collect_tuples(docs_df)
    assert all(
        row[4:] == tuple(f"extra {name}" for name in CONFLICTING_COLUMN_NAMES)
        for row in rows
    )
    return [row[:4] for row in rows]


def prose(
    seed: int, num_words: int, syllables: str = "ta ri mo ken sal u pe dor ni va"
) -> str:
    """Generate a text of random words built from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def assert_columns_match_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `result_df` matches a DuckDB query on the columns that the query returns."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(query)
        assert_same_rows(
            collect_tuples(result_df.select(*expected.columns)), expected.fetchall()
        )
