"""Tests that norm-bucketed top-k search prunes candidates and exactly matches brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom.llm import norm_buckets, queries
from starloom.llm.norm_buckets import Vectors, candidates, bucket_by_norm, search_top_k
from starloom.llm.statements import BEST_INNER_PRODUCTS_SQL
from starloom.llm.top_k import quantize, top_inner_products
from tests.llm.support import assert_columns_match_sql, table, with_conflicting_columns
from tests.support import supplied, collect_tuples

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(query_vectors, vectors, k, skip_own_id=True):
    top_k = []
    for query_id, query in query_vectors:
        others = [row for row in vectors if not (skip_own_id and row[0] == query_id)]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in others
        )
        top_k += [
            (query_id, rank, vec, -score)
            for rank, (score, vec) in enumerate(scored[:k], 1)
        ]
    return sorted(top_k)


def generate_vectors(seed, count, dim):
    """Generate clustered vectors, including duplicates and a zero vector.

    Norms span up to about two orders of magnitude, depending on the seed.
    """
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(12, dim))[rng.integers(12, size=count)]
    directions += rng.normal(scale=0.1, size=(count, dim))
    norms = np.exp(rng.normal(size=(count, 1)) * (seed % 3) / 2)
    values = (
        30 * norms * directions / np.linalg.norm(directions, axis=1)[:, None]
    ).astype(int)
    values[: count // 3], values[count // 2] = values[-1], 0
    return values


@pytest.mark.parametrize(
    "seed, width", [(0, 1), (1, 2), (2, 8), (3, 3), (4, 24), (6, 8)]
)
def test_local_search_matches_brute_force(monkeypatch, seed, width):
    monkeypatch.setattr(norm_buckets, "MAX_BUCKET", 64)
    monkeypatch.setattr(norm_buckets, "_QUERIES_AT_ONCE", 25)
    vectors = Vectors(np.arange(600), generate_vectors(seed, 600, width))
    result = search_top_k(
        vectors[::10], np.full(60, -np.inf), vectors, 5, skip_own_id=True
    )
    rows = list(enumerate(vectors.values.tolist()))
    expected = [
        (query, vec, score)
        for query, _, vec, score in brute_force_top_k(rows[::10], rows, 5)
    ]
    assert list(zip(*[column.tolist() for column in result])) == expected


def test_local_threshold_selects_bucket_pruning_strategy():
    angles = np.linspace(0, 2 * np.pi, 360, endpoint=False)
    circle = Vectors(np.arange(360), np.stack([np.cos(angles), np.sin(angles)], axis=1))

    def get_pruning_stats(cosine):
        (bucket,) = bucket_by_norm(circle)
        _, columns = candidates(circle[:1], np.array([cosine]), bucket, 360)
        return len(columns), "sorted_lists" in vars(bucket)

    assert get_pruning_stats(1.1) == (0, False)
    assert get_pruning_stats(math.cos(math.radians(10))) == (21, True)
    assert get_pruning_stats(0.0) == (181, False)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_search_across_many_tiles_matches_brute_force(spark, skip_own_id):
    rows = list(enumerate(generate_vectors(2, 400, 4).tolist()))
    vectors = with_conflicting_columns(table(spark, INTEGER_VECTOR_SCHEMA, rows))
    result = top_inner_products(
        vectors.filter("vec_id % 4 = 0"), vectors, 3, skip_own_id, 160
    )
    assert sorted(collect_tuples(result)) == brute_force_top_k(
        rows[::4], rows, 3, skip_own_id
    )


def test_handles_invalid_rows_and_fewer_than_k_candidates(spark):
    valid = [(1, [0.5, -0.3]), (2, [-1.0]), (3, []), (4, [0.25, 0.25, 9.0])]
    invalid = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    rows = [*valid, *invalid, valid[0], (4, [0.0])]
    float_df = table(spark, "vec_id long, embedding array<double>", rows)
    assert sorted(
        collect_tuples(top_inner_products(float_df, float_df, 5))
    ) == brute_force_top_k(valid, valid, 5)

    quantized_df = float_df.withColumn("embedding", quantize(col("embedding"), 256))
    quantized = [
        (vec_id, [math.floor(256 * x) for x in values]) for vec_id, values in valid
    ]
    result = top_inner_products(quantized_df, quantized_df, 5, tile_values=3)
    assert sorted(collect_tuples(result)) == brute_force_top_k(quantized, quantized, 5)


def test_scores_are_exact_beyond_double_precision_and_raise_on_int64_overflow(spark):
    rows = [(n, [2**30, n]) for n in range(1, 20)]
    vectors = table(spark, INTEGER_VECTOR_SCHEMA, rows)
    assert sorted(
        collect_tuples(top_inner_products(vectors, vectors, 1))
    ) == brute_force_top_k(rows, rows, 1)
    with pytest.raises(OverflowError):
        top_inner_products(
            table(spark, INTEGER_VECTOR_SCHEMA, [(1, [2**40])]), vectors, 1
        )


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = table(spark, INTEGER_VECTOR_SCHEMA, [(1, [1])])
    empty_df = table(spark, INTEGER_VECTOR_SCHEMA, [])
    assert top_inner_products(non_empty_df, empty_df, 5).collect() == []
    assert top_inner_products(empty_df, non_empty_df, 5).collect() == []


def test_best_inner_products_match_sql_on_supplied_embeddings(spark):
    data_dir = supplied("sf0.1")
    result = queries.best_inner_products(spark, data_dir)
    assert_columns_match_sql(result, BEST_INNER_PRODUCTS_SQL, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
