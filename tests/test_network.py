"""Tests comparing graph jobs with brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.network.queries import infer_category_from_links, product_link_rank
from starloom.operators import graph, overlap
from tests import by_hand
from tests.support import assert_same_rows, read_rows, supplied, collect_tuples


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request):
    if request.param == "supplied":
        return supplied("sf0.01")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


def test_link_rank_matches_exact_pagerank(spark, data_dir):
    products = read_rows(data_dir, "landed_products")
    index = {product["product_id"]: i for i, product in enumerate(products)}
    num_nodes = len(index)
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target in by_hand.get_related_product_pairs(products, "also_bought"):
        adjacency[index[target], index[source]] = 1
    out_degrees = adjacency.sum(axis=0)
    transitions = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions, np.full(num_nodes, 0.15)
    )

    rows = product_link_rank(spark, data_dir).collect()

    assert sorted(row.product_id for row in rows) == sorted(index)
    for row in rows:
        i = index[row.product_id]
        assert (row.in_links, row.out_links) == (adjacency[i].sum(), out_degrees[i])
        assert row.score == pytest.approx(expected[i], rel=0.005)


def test_category_labels_propagate_one_hop_per_iteration(spark, data_dir):
    products = read_rows(data_dir, "landed_products")
    neighbours = defaultdict(set)
    for source, target in by_hand.get_related_product_pairs(
        products, "also_viewed", "bought_together"
    ):
        neighbours[source].add(target)
        neighbours[target].add(source)
    labels = {product["product_id"]: product["first_category"] for product in products}
    expected = {
        key: (key, None, None) for key, label in labels.items() if label is None
    }
    for step in range(1, len(expected) + 1):
        previous_labels = dict(labels)
        for key in expected:
            votes = Counter(previous_labels[neighbour] for neighbour in neighbours[key])
            del votes[None]
            if previous_labels[key] is None and votes:
                labels[key] = min((-count, label) for label, count in votes.items())[1]
                expected[key] = (key, labels[key], step)
    assert_same_rows(
        collect_tuples(infer_category_from_links(spark, data_dir)), expected.values()
    )


def test_connected_components_converge_in_few_iterations_on_long_chains(
    spark, monkeypatch
):
    iterations = []
    choose_leaders = graph._choose_leaders
    monkeypatch.setattr(
        graph,
        "_choose_leaders",
        lambda edges, seed: iterations.append(seed) or choose_leaders(edges, seed),
    )
    chains = (
        spark.range(5000)
        .filter("id != 1999")
        .selectExpr("id AS source", "id + 1 AS target")
    )

    result = graph.connected_components(chains).groupBy("component", "size").count()

    assert sorted(collect_tuples(result)) == [(0, 2000, 2000), (2000, 3001, 3001)]
    assert len(iterations) <= 12


@pytest.mark.parametrize("busy_above", [0, 12, 1000])
def test_top_k_by_jaccard_is_exact_for_any_hot_member_threshold(
    spark, either_size, busy_above
):
    rng = random.Random(5)
    item_counts = [150, 150, 100, 60, 30, 15, *[rng.randrange(1, 9) for _ in range(90)]]
    members_by_item = defaultdict(set)
    for member, item_count in enumerate(item_counts):
        for item in rng.sample(range(150), item_count):
            members_by_item[item].add(member)
    expected = []
    for item, members in members_by_item.items():
        scored = sorted(
            (
                -len(members & other_members) / len(members | other_members),
                other,
                len(members & other_members),
            )
            for other, other_members in members_by_item.items()
            if other != item and len(members & other_members) >= 2
        )
        for rank_no, (neg_similarity, other, shared) in enumerate(scored[:3], start=1):
            expected.append((item, rank_no, other, shared, -neg_similarity))
    pairs = [
        (item, member)
        for item, members in members_by_item.items()
        for member in members
    ]
    memberships = spark.createDataFrame(pairs + pairs[:40], "item int, member int")

    top_k_df = overlap.top_k_by_jaccard(
        memberships, 3, min_shared=2, busy_above=busy_above
    )

    columns = ["item", "rank_no", "other", "shared", "similarity"]
    assert_same_rows(collect_tuples(top_k_df.select(*columns)), expected)


@pytest.mark.parametrize("popular_above", [2, 10_000])
def test_pairs_are_shuffled_as_one_array_per_membership(
    spark, monkeypatch, popular_above
):
    """Two members have all 30 items and a third has five, giving 880 co-occurrences."""
    memberships = [
        (f"p{item}", member)
        for member, size in enumerate([30, 30, 5])
        for item in range(size)
    ]
    shuffled_counts = []
    explode_pairs = overlap._meetings
    monkeypatch.setattr(overlap, "_POPULAR_ABOVE", popular_above)
    monkeypatch.setattr(
        overlap,
        "_meetings",
        lambda df: shuffled_counts.append(df.count()) or explode_pairs(df),
    )

    top_k_df = overlap.top_k_by_jaccard(
        spark.createDataFrame(memberships, "item string, member int"), 1
    )

    result = top_k_df.groupBy("other", "size", "shared", "similarity").count()
    expected = [("p0", 3, 4), ("p1", 3, 1), ("p10", 2, 24), ("p11", 2, 1)]
    assert sorted(collect_tuples(result)) == [
        (other, n, n, 1.0, count) for other, n, count in expected
    ]
    assert sum(shuffled_counts) < len(memberships)


def test_members_shared_by_all_items_do_not_cause_cross_join(spark):
    """A full self-join would produce 2.5 billion rows for each of the two members."""
    memberships = spark.range(100_000).selectExpr(
        "id DIV 2 AS item", "id % 2 AS member"
    )
    top_k_df = overlap.top_k_by_jaccard(memberships, 2, min_shared=2)
    result = top_k_df.groupBy("other", "shared", "similarity").count()
    assert sorted(collect_tuples(result)) == [
        (0, 2, 1.0, 49_999),
        (1, 2, 1.0, 49_999),
        (2, 2, 1.0, 2),
    ]


def test_prunes_candidate_pairs_with_many_uncorrelated_hot_members(spark, monkeypatch):
    incidence = np.random.default_rng(0).random((4000, 40)) < 0.3
    memberships = spark.createDataFrame(
        np.argwhere(incidence).tolist(), "item int, member int"
    )
    pair_counts = []
    score_pairs = overlap._with_busy_members
    monkeypatch.setattr(
        overlap,
        "_with_busy_members",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or score_pairs(pairs, *args),
    )

    top_k_df = overlap.top_k_by_jaccard(memberships, 10, min_shared=2)

    shared = incidence.astype(float) @ incidence.T
    sizes = incidence.sum(axis=1)
    np.fill_diagonal(shared, 0)
    similarity = np.where(shared >= 2, shared / (sizes[:, None] + sizes - shared), 0)
    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :10].tolist()
    expected = [
        (item, *ranked)
        for item, neighbours in enumerate(top_indices)
        for ranked in enumerate(neighbours, 1)
    ]
    assert (
        sorted(collect_tuples(top_k_df.select("item", "rank_no", "other"))) == expected
    )
    assert incidence.sum(axis=0).min() > overlap.HOT_MEMBER_THRESHOLD
    assert sum(pair_counts) < 0.02 * shared.sum()
