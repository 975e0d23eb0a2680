"""Exact top-k maximum inner product search over vectors partitioned by norm.

Vectors are range-partitioned by norm into slabs, and queries are hash-partitioned into blocks.
Each (slab, block) pair is a tile, searched by a single task (see `norm_buckets`). Every query
searches the highest-norm slab first. Its k-th best score there becomes a threshold (`floor`) for
pruning slabs whose norms are too small to reach it. Neither side is broadcast or collected, so
both can be arbitrarily large.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from starloom.llm.corpus import nested_literal
from starloom.llm.norm_buckets import TOLERANCE, Vectors, search_top_k
from starloom.llm.workers import ship_package
from starloom.operators.keyed import top_n_per_key
from starloom.scratch import materialize, materialize_measured

# Target number of embedding components per vector slab and per query block.
TILE_VALUES = 2**20
_TILE_KEY = ["slab", "block"]


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to the integer `floor(scale * x)`, or null if it is not finite."""
    return transform(
        embedding, lambda x: when(_is_finite(x), floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return up to `k` best matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Scores are exact 64-bit
    integers if both inputs have integer embeddings, and doubles otherwise. Ties are broken by the
    smaller id. With `skip_own_id`, a query never matches the vector with the same id.

    Rows are dropped if the id, the embedding or any component is null or not finite. Duplicate ids
    are resolved by keeping the lexicographically greatest embedding. Shorter embeddings are
    zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(vectors.sparkSession)
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries, query_stats = _materialize_with_stats(
        _valid_embeddings(queries, numeric_type)
    )
    # Among identical vectors, only those with the smallest ids can appear in the top k.
    candidates = top_n_per_key(
        _valid_embeddings(vectors, numeric_type),
        ["embedding"],
        ["vec_id"],
        k + skip_own_id,
    )
    vectors, vector_stats = _materialize_with_stats(candidates.drop("rank_no"))
    if (
        numeric_type == "bigint"
        and query_stats["longest"] * vector_stats["longest"] >= 2**63
    ):
        raise OverflowError("Inner products of these vectors may not fit into 64 bits")

    dim = max(query_stats["width"], vector_stats["width"], 1)
    slab_count, block_count = (
        max(math.ceil(stats["count"] * dim / tile_values), 1)
        for stats in (vector_stats, query_stats)
    )
    vectors_by_norm = vectors.repartitionByRange(slab_count, desc("norm"), "vec_id")
    slabs = materialize(vectors_by_norm.withColumn("slab", spark_partition_id()))
    queries = queries.withColumn("block", pmod(F.hash("vec_id"), lit(block_count)))

    def search_tiles(tile_queries: DataFrame, tile_vectors: DataFrame) -> DataFrame:
        return (
            _group_by_tile(tile_queries, "floor")
            .cogroup(_group_by_tile(tile_vectors))
            .applyInArrow(
                lambda block, slab: _search_tile(block, slab, dim, k, skip_own_id),
                f"query_id long, vec_id long, score {numeric_type}",
            )
        )

    all_blocks = explode(sequence(lit(0), lit(block_count - 1)))
    initial_matches = search_tiles(
        queries.withColumns({"slab": lit(0), "floor": lit(-math.inf)}),
        slabs.filter(col("slab") == 0).withColumn("block", all_blocks),
    )
    initial_matches = materialize(initial_matches)
    all_matches = initial_matches.unionByName(
        search_tiles(*_build_remaining_tiles(queries, slabs, initial_matches, k))
    )
    top_matches = top_n_per_key(all_matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select(
        "query_id", col("rank_no").alias("rank"), "vec_id", "score"
    )


def _build_remaining_tiles(
    queries: DataFrame, slabs: DataFrame, initial_matches: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the query and vector inputs for the tiles left after pruning.

    Each query is replicated to every remaining slab that can reach its score threshold, and each
    of those slabs is replicated to the query's block.
    """
    threshold = when(count("*") == k, F.min("score").cast("double")).alias("floor")
    thresholds = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(threshold)
    max_norms = [
        row.asDict() for row in slabs.groupBy("slab").agg(_max("norm")).collect()
    ]
    candidate_slabs = F.filter(
        nested_literal(max_norms, "array<struct<slab:int,norm:double>>"),
        lambda slab: slab["norm"] * col("norm") * (1 + TOLERANCE) >= col("floor"),
    )
    pending_queries = materialize(
        queries.join(thresholds, "vec_id", "left")
        .withColumn("floor", coalesce("floor", lit(-math.inf)))
        .withColumn("reach", array_max(candidate_slabs["slab"]))
        .filter(col("reach") > 0)
    )
    max_slab_per_block = [
        row.asDict()
        for row in pending_queries.groupBy("block").agg(_max("reach")).collect()
    ]
    target_blocks = F.filter(
        nested_literal(max_slab_per_block, "array<struct<block:int,reach:int>>"),
        lambda block: block["reach"] >= col("slab"),
    )
    return (
        pending_queries.withColumn("slab", explode(sequence(lit(1), "reach"))),
        slabs.filter(col("slab") > 0).withColumn(
            "block", explode(target_blocks["block"])
        ),
    )


def _valid_embeddings(df: DataFrame, numeric_type: str) -> DataFrame:
    """Return `vec_id`, `embedding` and its L2 `norm` for valid rows, deduplicated by id."""
    sum_of_squares = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.select(
            col("vec_id").cast("long"), col("embedding").cast(f"array<{numeric_type}>")
        )
        .filter(isnotnull("vec_id") & forall("embedding", _is_finite))
        .groupBy("vec_id")
        .agg(_max("embedding"))
        .withColumn("norm", sqrt(sum_of_squares))
    )


def _materialize_with_stats(df: DataFrame) -> tuple[DataFrame, dict]:
    materialized, stats = materialize_measured(
        df, count=count("*"), width=F.max(size("embedding")), longest=F.max("norm")
    )
    return materialized, {name: value or 0 for name, value in stats.items()}


def _group_by_tile(df: DataFrame, *extra_columns: str) -> GroupedData:
    """Group rows by tile, using an explicit partition count.

    Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [
        col(name).alias(name)
        for name in (*_TILE_KEY, "vec_id", "embedding", *extra_columns)
    ]
    return (
        df.select(*columns).repartition(num_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
    )


def _search_tile(
    block: pa.Table, slab: pa.Table, dim: int, k: int, skip_own_id: bool
) -> pa.Table:
    queries = _as_vectors(block, dim)
    vectors = _as_vectors(slab, dim)
    matches = (queries.ids[:0], vectors.ids[:0], vectors.values[:0, 0])
    if block.num_rows and slab.num_rows:
        matches = search_top_k(
            queries, block["floor"].to_numpy(), vectors, k, skip_own_id
        )
    return pa.table(list(matches), names=["query_id", "vec_id", "score"])


def _as_vectors(table: pa.Table, dim: int) -> Vectors:
    embeddings = table["embedding"].combine_chunks()
    components = embeddings.flatten().to_numpy()
    values = np.zeros((table.num_rows, dim), components.dtype)
    values[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = components
    return Vectors(table["vec_id"].to_numpy(), values)


def _is_finite(value: Column) -> Column:
    return F.abs(value.cast("double")) < math.inf


def _max(column: str) -> Column:
    return F.max(column).alias(column)
