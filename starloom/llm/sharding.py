"""Split documents into contiguous shards of nearly equal byte size.

Documents are range-partitioned by sort key. Prefix sums of the partition totals give each
partition's starting offset, so it can compute the global byte offsets of its rows independently.
Planning uses only document sizes; the texts are shuffled once, directly into their final order.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    count,
    get,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starloom.llm.corpus import nested_literal, text_or_empty, unnest_documents
from starloom.scratch import materialize


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order: Column | str = "doc_id",
    record_overhead: int = 8,
) -> DataFrame:
    """Add `size`, `byte_offset`, `shard` (0-based) and `slot` (consecutive from 0 in each shard).

    A document's size is the UTF-8 length of its text (0 if null) plus `record_overhead`. The total
    is split into `num_shards` equal byte ranges, and each document goes to the range containing its
    midpoint. A shard's size therefore differs from the mean by at most the largest document, and a
    shard is empty only if a single document covers its whole range.

    `order` is an integer sort key, such as a hash of the id for shuffled shards. Nulls sort first,
    and ties are broken by size and text hash, so the result does not depend on partitioning.
    Duplicate rows get consecutive slots. Existing columns with the same names as the added ones are
    overwritten, and empty input produces empty output. `docs` is read twice.
    """
    if num_shards < 1 or record_overhead < 1:
        raise ValueError(
            "The number of shards and the record overhead must be positive"
        )
    size = octet_length(text_or_empty()).cast("long") + record_overhead
    order_col = (col(order) if isinstance(order, str) else order).cast("long")
    keyed_docs = docs.select(
        struct("*").alias("row"),
        array(order_col, size, xxhash64("text")).alias("key"),
        size.alias("size"),
    )
    sizes = materialize(keyed_docs.drop("row"))
    partition_totals = _collect_partition_totals(sizes)
    # One row per shard, so this is small enough to broadcast.
    first_ranks = (
        _assign_offsets_and_shards(sizes, partition_totals, num_shards)
        .groupBy("shard")
        .agg(F.min("rank").alias("first"))
    )
    return unnest_documents(
        _assign_offsets_and_shards(keyed_docs, partition_totals, num_shards).join(
            broadcast(first_ranks), "shard"
        ),
        size=col("size"),
        byte_offset=col("byte_offset"),
        shard=col("shard"),
        slot=col("rank") - col("first"),
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned by `shard`, with each file sorted by `slot`, and read it back.

    `output_dir` must not already exist.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        output_dir
    )


def _collect_partition_totals(sizes: DataFrame) -> list[Row]:
    """Collect each range's first key, bytes and row count; at most one per shuffle partition."""
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sorted(
        sizes.repartitionByRange(num_partitions, "key")
        .withColumn("part", spark_partition_id())
        .groupBy("part")
        .agg(
            F.min("key").alias("first"),
            F.sum("size").alias("bytes"),
            count("*").alias("rows"),
        )
        .collect()
    )


def _assign_offsets_and_shards(
    df: DataFrame, partition_totals: list[Row], num_shards: int
) -> DataFrame:
    """Add each row's global `byte_offset` and `rank`, and its `shard`."""
    byte_offsets = list(
        accumulate((total.bytes for total in partition_totals), initial=0)
    )
    row_offsets = list(
        accumulate((total.rows for total in partition_totals), initial=0)
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def exclusive_prefix_sum(value: Column, partition_offsets: list[int]) -> Column:
        base_offset = get(
            nested_literal(partition_offsets, "array<bigint>"), col("part")
        )
        return base_offset + F.sum(value).over(running_window) - value

    twice_midpoint = (2 * col("byte_offset") + col("size")).cast("decimal(20,0)")
    shard = call_function(
        "div", twice_midpoint * num_shards, lit(2 * max(byte_offsets[-1], 1))
    )
    return (
        df.withColumn(
            "part",
            _find_range_index(col("key"), [total.first for total in partition_totals]),
        )
        .repartitionById(max(len(partition_totals), 1), col("part"))
        .withColumns(
            {
                "byte_offset": exclusive_prefix_sum(col("size"), byte_offsets),
                "rank": exclusive_prefix_sum(lit(1), row_offsets),
            }
        )
        .withColumn("shard", shard.cast("int"))
    )


def _find_range_index(key: Column, first_keys: list[list]) -> Column:
    """Binary search for the index of the last range that starts at or before `key`."""
    lower_bounds = nested_literal(first_keys, "array<array<bigint>>")
    steps = [2**power for power in reversed(range(len(first_keys).bit_length()))]
    return aggregate(
        nested_literal(steps, "array<int>"),
        lit(0),
        lambda index, step: when(
            get(lower_bounds, index + step) <= key, index + step
        ).otherwise(index),
    )
