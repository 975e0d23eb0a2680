"""Tests that shards are contiguous, balanced by byte size, and independent of partitioning."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import xxhash64

from starloom.llm import queries
from starloom.llm.sharding import assign_shards, write_shards
from starloom.llm.statements import BALANCED_SHARDS_SQL
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_match_sql,
    documents,
    prose,
)
from tests.support import configured, read_rows, supplied, collect_tuples

DUPLICATE_ROWS = [
    (n, "a third of all rows are this text", "en", "hot") for n in range(100)
]
ROWS = [
    *DUPLICATE_ROWS,
    *[(n, prose(n, n % 40), "en", "web") for n in range(100, 300)],
    *EDGE_CASE_DOCUMENTS,
]


def get_shard_sizes(rows, num_shards):
    """Return each shard's size in bytes, validating every row's offset, shard and slot."""
    total_bytes = sum(row.size for row in rows)
    offset = 0
    next_slot = Counter()
    sizes = [0] * num_shards
    for row in sorted(rows, key=lambda row: row.byte_offset):
        assert (
            row.size == len((row.text or "").encode()) + 8 and row.byte_offset == offset
        )
        assert row.shard == (2 * offset + row.size) * num_shards // (2 * total_bytes)
        assert row.slot == next_slot[row.shard]
        offset += row.size
        next_slot[row.shard] += 1
        sizes[row.shard] += row.size
    return sizes


def test_edge_case_rows_are_written_once_to_sorted_balanced_shards(spark, tmp_path):
    output_dir = tmp_path / "shards"
    rows = write_shards(
        assign_shards(documents(spark, ROWS), 7), str(output_dir)
    ).collect()
    assert Counter(tuple(row)[:4] for row in rows) == Counter(ROWS)
    assert {(row["part"], row["with.dot"]) for row in rows} == {
        ("extra part", "extra with.dot")
    }

    sizes = get_shard_sizes(rows, 7)
    max_row_size = max(row.size for row in rows)
    assert all(abs(size - sum(sizes) / 7) <= max_row_size for size in sizes)
    ids = [row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
    assert ids == [None, *sorted(ids[1:])]
    for file in output_dir.glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


def test_hash_ordering_is_independent_of_partitioning(spark):
    def collect_assignments(docs_df):
        assigned_df = assign_shards(docs_df, 5, order=xxhash64("doc_id"))
        return Counter(
            collect_tuples(assigned_df.select("doc_id", "text", "shard", "slot"))
        )

    baseline = collect_assignments(documents(spark, ROWS))
    with configured(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert collect_assignments(documents(spark, reversed(ROWS))) == baseline


def test_oversized_document_leaves_empty_shards(spark):
    docs_df = documents(spark, [(1, "a"), (2, "é" * 1_000_000), (3, None)])
    assert get_shard_sizes(assign_shards(docs_df, 5).collect(), 5) == [
        9,
        0,
        2_000_008,
        0,
        8,
    ]


def test_empty_input(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, []), 3), f"{tmp_path}/out"
        ).collect()
        == []
    )


def test_shards_match_sql_on_supplied_dataset(spark):
    data_dir = supplied("sf0.01")
    result_df = queries.balanced_shards(spark, data_dir)
    assert_columns_match_sql(result_df, BALANCED_SHARDS_SQL, data_dir)
    assert dict(collect_tuples(result_df.select("doc_id", "text_crc32"))) == {
        doc["doc_id"]: zlib.crc32(doc["text"].encode())
        for doc in read_rows(data_dir, "documents")
    }
