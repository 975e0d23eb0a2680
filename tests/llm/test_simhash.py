"""Tests that SimHash fingerprints and the pigeonhole search match brute-force results."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from starloom.llm import queries
from starloom.llm.pigeonhole import (
    Planner,
    allocate_thresholds,
    group_bits,
    find_hamming_edges,
)
from starloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_document_rows,
    prose,
    split_words,
    table,
)
from tests.support import read_rows, supplied, collect_tuples


def compute_expected_fingerprint(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_close_pairs(fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    for i, value in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ value) <= max_distance):
            yield i, int(j)


def generate_skewed_fingerprints():
    """Generate a dense cluster, a shared-prefix group, and random values with near-duplicates."""
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    values = {
        centre ^ (low_bits << 3) for low_bits in range(2**12) if rng.random() < 0.7
    }
    values |= {(centre >> 40 << 40) | rng.getrandbits(40) for _ in range(500)}
    values |= {rng.getrandbits(64) for _ in range(1500)} | {0, 1, 2**63, 2**64 - 1}
    for value in rng.sample(sorted(values), 1500):
        values.add(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(value - 2**64 * (value >= 2**63) for value in values)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one TWO",
        "a a a a b",
        "É\xa0é İ x\x1cy\x0bz\x0cw",
        prose(1, 40_000),
    ],
    ids=lambda text: repr(text[:12]),
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == compute_expected_fingerprint(text)


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(50, 3, 5)).cumsum(axis=2)
    thresholds, min_costs = allocate_thresholds(costs)
    allocations = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    for row_costs, row_thresholds, min_cost in zip(costs, thresholds, min_costs):
        assert sum(row_thresholds) == 3 - 3 + 1
        assert min_cost == pytest.approx(row_costs[range(3), row_thresholds + 1].sum())
        assert min_cost == pytest.approx(
            min(row_costs[range(3), units].sum() for units in allocations)
        )


def test_groups_correlated_bits_together():
    cluster_ids = np.arange(64) % 4
    groups = group_bits(np.where(cluster_ids[:, None] == cluster_ids, -0.8, 0.05), 4)
    assert sorted(groups) == [list(range(start, 64, 4)) for start in range(4)]


def test_skew_triggers_unequal_thresholds_and_meet_in_the_middle_search(spark):
    fingerprints = generate_skewed_fingerprints()
    planner = Planner.fit(table(spark, "fingerprint long", zip(fingerprints)), 2)
    plans = planner.plan(pa.record_batch({"fingerprint": fingerprints})).to_pylist()
    threshold_patterns = {
        tuple(sorted(plan["thresholds"])) for plan in plans if not plan["crowded"]
    }
    assert {(0, 0, 0), (-1, 0, 1)} <= threshold_patterns
    assert any(plan["crowded"] for plan in plans)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_connected_components_match_brute_force(spark, distance):
    fingerprints = generate_skewed_fingerprints()
    edges = collect_tuples(
        find_hamming_edges(
            table(spark, "fingerprint long", zip(fingerprints)), distance
        )
    )
    assert all(0 < ((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_close_pairs(fingerprints, distance)
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_deduplicates_edge_case_rows_and_hot_group(spark, as_if_large):
    base_text = prose(0, 3000)
    rows = [
        (n, "A third of all rows are this text", "en", "hot") for n in range(100, 130)
    ]
    rows += [(n, f"{base_text} {prose(n, 2)}", "en", "web") for n in range(200, 220)]
    rows += [(n, prose(n, 50), "en", "web") for n in range(40)] + EDGE_CASE_DOCUMENTS
    rows += [(None, "a third OF all rows are this text", None, None)]
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    fingerprints = [compute_expected_fingerprint(row[1]) for row in rows]
    roots = find_connected_components(
        range(len(rows)), find_close_pairs(fingerprints, 2)
    )
    assert len(set(roots.values())) < len(set(fingerprints))

    actual = collect_tuples(group_near_duplicates(documents(spark, rows)))
    assert Counter(
        (doc_id, value % 2**64, canonical_id) for doc_id, value, canonical_id in actual
    ) == Counter(
        (row[0], fingerprints[i], rows[roots[i]][0]) for i, row in enumerate(rows)
    )
    deduplicated_rows = collect_document_rows(
        drop_near_duplicates(documents(spark, rows))
    )
    assert Counter(deduplicated_rows) == Counter(rows[i] for i in set(roots.values()))


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_groups_match_brute_force_on_supplied_dataset(spark):
    data_dir = supplied("sf0.001")
    docs = sorted(read_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    fingerprints = [compute_expected_fingerprint(doc["text"]) for doc in docs]
    roots = find_connected_components(
        range(len(docs)), find_close_pairs(fingerprints, 2)
    )
    assert sorted(collect_tuples(queries.near_duplicate_groups(spark, data_dir))) == [
        (doc["doc_id"], f"{fingerprints[i]:016x}", docs[roots[i]]["doc_id"])
        for i, doc in enumerate(docs)
    ]
