"""Shared helpers for corpus operators: word splitting and document join keys.

A document is a row with an integer `doc_id` and a `text`. Operators compute their results on narrow
rows identified by `key`, so text is shuffled at most once, when the results are joined back.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as `documents` or `labels`, from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of non-empty words, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key(*extra_key_columns: str) -> Column:
    """Build the join key `key` from the document id, a text hash and `extra_key_columns`.

    The key distinguishes rows that share an id. As a struct, it matches even if a field is null.
    """
    fields = [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]
    return struct(*fields, *extra_key_columns).alias("key")


def nest_documents(docs: DataFrame, *extra_key_columns: str) -> DataFrame:
    """Return `key` and the document nested in a `row` struct, to avoid column name collisions."""
    return docs.select(document_key(*extra_key_columns), struct("*").alias("row"))


def unnest_documents(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the `row` struct into columns. An extra column replaces a field of the same name."""
    fields = {name.lower(): name for name in rows.schema["row"].dataType.names}
    columns = {name: col("row")[name] for name in fields.values()}
    columns |= {
        fields.get(name.lower(), name): value for name, value in extra_columns.items()
    }
    return rows.select(*[value.alias(name) for name, value in columns.items()])


def filter_documents_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the documents whose `key` is in `selected_keys`, unchanged."""
    return unnest_documents(
        nest_documents(docs).join(selected_keys.select("key"), "key", "left_semi")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reuse it."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single constant from nested lists and dicts, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
