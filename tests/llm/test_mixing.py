"""Tests that pivotal sampling preserves probabilities and totals, and mixes meet their targets."""

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starloom.llm import queries
from starloom.llm.mixing import (
    MixConfig,
    mix_documents,
    named_weights,
    plan_mix,
    cyclic_weights,
)
from starloom.llm.pivotal import pivotal_sample, apply_dependent_rounding
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_document_rows,
    prose,
    split_words,
)
from tests.support import configured, read_rows, supplied, collect_tuples

# The full-width letter sorts before the emoji by code point, but after it in UTF-16.
SOURCES = ["hot"] * 6 + ["Z", "a", "ｚ", "😀", None]
ROWS = [(n, prose(n, 1 + n % 23), "en", SOURCES[n % 11]) for n in range(440)]
ROWS += [
    (440, prose(0, 20_000), "en", "hot"),
    (441, None, "en", "wordless"),
    *EDGE_CASE_DOCUMENTS,
]


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, remaining = (
        dict(zip(sorted_sources, cycle([5, 2, 1]))),
        {},
        sum(sizes.values()),
    )
    while True:
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del weights[source]


def assert_meets_targets(plan_rows, texts_and_sources, allowance):
    """Assert that each source is within `allowance` times its largest document of its target."""
    sizes = defaultdict(list)
    for text, source in texts_and_sources:
        sizes[source].append(len(split_words(text)))
    targets = compute_expected_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    for source, target in targets.items():
        rows = [row for row in plan_rows if row.source == source]
        assert sorted(row.size for row in rows) == sorted(sizes[source])
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(row.source_size == sum(sizes[source]) for row in rows)
        assert all(
            abs(row.copies - target / max(row.source_size, 1)) < 1 for row in rows
        )
        sampled_words = sum(row.size * row.copies for row in rows)
        assert abs(sampled_words - target) <= allowance * max(sizes[source])


def test_pivotal_sample_preserves_weighted_total_and_inclusion_probabilities():
    weights = np.array([9, 1, 4, 4, 0, 2, 7])
    probabilities = [0.1, 0.9, 0.5, 1.0, 0.3, 0.25, 0.6]
    draws = np.random.default_rng(0).random((20_000, 7))
    outcomes = np.array(
        [pivotal_sample(weights.tolist(), probabilities, row) for row in draws.tolist()]
    )
    assert outcomes @ weights == pytest.approx(weights @ probabilities)
    assert ((outcomes % 1 > 0) & (weights > 0)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


@pytest.mark.parametrize("chance", [0.1, 0.3, 0.7, 0.9])
def test_steering_bounds_rounding_error_with_outlier_weight(chance):
    weights = np.array([2000, *range(45, 0, -1)])

    def compute_rounding_errors(steer):
        draws = np.random.default_rng(0).random((300, len(weights))).tolist()
        outcomes = [
            pivotal_sample(weights.tolist(), [chance] * len(weights), row, steer)
            for row in draws
        ]
        return abs(np.round(outcomes) @ weights - chance * weights.sum())

    assert (
        compute_rounding_errors(steer=True).max()
        < 10
        < 200
        < compute_rounding_errors(steer=False).max()
    )


def test_steering_preserves_inclusion_probabilities_of_typical_items():
    weights = list(range(60, 0, -1))
    probabilities = [0.3] * 60
    draws = np.random.default_rng(0).random((4000, 60)).tolist()
    outcomes = np.array(
        [pivotal_sample(weights, probabilities, row, steer=True) for row in draws]
    )
    assert outcomes.mean(axis=0)[:45] == pytest.approx(probabilities[:45], abs=0.03)


def test_sources_with_outlier_document_stay_close_to_targets(spark):
    lengths = [
        (source, num_words)
        for source in range(12)
        for num_words in (2000, *range(1, 46))
    ]
    rows = [
        (n, prose(n, num_words), "en", str(source))
        for n, (source, num_words) in enumerate(lengths)
    ]
    plan_df = plan_mix(
        documents(spark, rows), MixConfig(named_weights({}, 1), 0.3, unbiased=False)
    )
    totals_df = plan_df.groupBy("source", "target").agg(
        F.sum(col("size") * col("copies"))
    )
    assert [
        abs(num_words - target) < 10
        for _, target, num_words in collect_tuples(totals_df)
    ] == [True] * 12


def test_multilevel_rounding_is_exact_for_hot_group_and_unbiased_for_singletons(spark):
    is_hot = col("id") < 1000
    items_df = spark.range(2000).select(
        col("id").alias("key"),
        when(is_hot, -1).otherwise(col("id")).alias("group"),
        when(is_hot, 1000).otherwise(1).alias("group_items"),
        lit(1).alias("weight"),
        lit(0.25).alias("chance"),
    )
    chosen = dict(
        collect_tuples(
            apply_dependent_rounding(items_df, fan_in=8).select("key", "chosen")
        )
    )
    assert len(chosen) == 2000
    assert sum(chosen[key] for key in range(1000)) == 250
    assert 200 < sum(chosen[key] for key in range(1000, 2000)) < 300


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark, as_if_large):
    config = MixConfig(cyclic_weights([5, 2, 1]), fan_in=32)
    plan_rows = plan_mix(documents(spark, ROWS), config).collect()
    assert_meets_targets(plan_rows, [(row[1], row[3]) for row in ROWS], allowance=2)

    with configured(spark, {"spark.sql.shuffle.partitions": "7"}):
        mixed_rows = collect_document_rows(
            mix_documents(documents(spark, reversed(ROWS)), config)
        )
    assert set(mixed_rows) <= set(ROWS)
    assert Counter(row[0] for row in mixed_rows) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )


def test_named_weights_and_volume(spark):
    rows = [(n, "four words in each", "en", "abc"[n % 3]) for n in range(120)]
    mixed_df = mix_documents(
        documents(spark, rows), MixConfig(named_weights({"a": 3, "b": 1}), volume=0.5)
    )
    assert Counter(row[3] for row in collect_document_rows(mixed_df)) == {
        "a": 45,
        "b": 15,
    }


def test_empty_input(spark):
    assert plan_mix(documents(spark, []), queries.SOURCE_MIX).collect() == []


def test_mix_meets_targets_on_supplied_dataset(spark):
    data_dir = supplied("sf0.01")
    plan_rows = queries.source_mix(spark, data_dir).collect()
    docs = [(doc["text"], doc["source"]) for doc in read_rows(data_dir, "documents")]
    assert_meets_targets(plan_rows, docs, allowance=0.5)
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in plan_rows)
