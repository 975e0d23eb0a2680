"""Graph algorithms implemented as iterative joins over a `source`, `target` edge list.

Each iteration is checkpointed to shared storage, which keeps query plans short and limits
recomputation after an executor loss to the current iteration. All three algorithms run to
convergence, with no iteration limit.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    xxhash64,
)

from starloom.operators.joins import SkewAwareJoiner, lookup_join
from starloom.operators.keyed import anti_join, union_by_name
from starloom.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
    materialize_measured,
)

# Number of PageRank steps chained into one query plan so that they share a single edge shuffle.
STEPS_PER_PASS = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    directions = array(
        struct("source", "target"),
        struct(col("target").alias("source"), col("source").alias("target")),
    )
    return (
        edges.filter(col("source") != col("target"))
        .select(inline(directions))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component` (its smallest node id) and `size` for every non-isolated node.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into a
    neighbour chosen by hash, so the graph shrinks by a constant factor per iteration and even a
    long chain converges in a logarithmic number of iterations.
    """
    leader_mappings: list[DataFrame] = []
    checkpointer = IterationCheckpointer(edges.sparkSession)
    with checkpointer.next():
        edges, edge_count = materialize_with_count(symmetrize_edges(edges))
    while edge_count or not leader_mappings:
        leader_mappings.append(_choose_leaders(edges, seed=len(leader_mappings)))
        with checkpointer.next():
            contracted = _replace_with_leader(
                _replace_with_leader(edges, "source", leader_mappings[-1]),
                "target",
                leader_mappings[-1],
            )
            edges, edge_count = materialize_with_count(symmetrize_edges(contracted))

    leaders = leader_mappings.pop()
    while leader_mappings:
        leaders = _replace_with_leader(leader_mappings.pop(), "leader", leaders)
    leaders = materialize(leaders)
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(leaders, components, ["leader"], "inner").drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours.

    The resulting pointers are then followed two more hops (pointer jumping).
    """
    hashed_source, hashed_target = (
        struct(xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    )
    pointers = edges.groupBy(col("source").alias("node")).agg(
        F.min(least(hashed_source, hashed_target))["node"].alias("leader")
    )
    return materialize(
        _replace_with_leader(
            _replace_with_leader(pointers, "leader", pointers), "leader", pointers
        )
    )


def _replace_with_leader(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the node in `column` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_next"))
    joined = lookup_join(rows, lookup, [column])
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return `node`, `in_links`, `out_links` and a PageRank `score` normalized to a mean of 1.

    `edges` must be distinct. Redistributing the score of dangling nodes only rescales the
    solution, so the series `1 + M·1 + M²·1 + ...` is summed without it and normalized at the
    end. If the k-th term adds at most a fraction e to every node, all later terms add at most
    `k·e / (1 - k·e)`. Iteration stops once this bound puts every score within the relative
    `tolerance`.

    High in-degree nodes do not cause skew, because contributions are pre-aggregated in each task.
    """
    endpoints = array(
        struct(col("source").alias("node"), lit(True).alias("outward")),
        struct(col("target").alias("node"), lit(False).alias("outward")),
    )
    edges = materialize(edges)
    degrees = materialize(
        edges.select(inline(endpoints))
        .unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            count_if(~col("outward")).alias("in_links"),
            count_if("outward").alias("out_links"),
        )
    )
    weights = degrees.select(
        col("node").alias("source"),
        try_divide(lit(damping), "out_links").alias("share"),
    )
    weighted_edges = materialize(lookup_join(edges, weights, ["source"], "inner"))
    # Filter nulls up front so that every step has an identical edge scan and can reuse one shuffle.
    edge_joiner = SkewAwareJoiner(
        weighted_edges.filter("source IS NOT NULL AND target IS NOT NULL"), ["source"]
    )

    scores = degrees.select("node", lit(0.0).alias("inflow"), lit(1.0).alias("term"))
    checkpointer = IterationCheckpointer(edges.sparkSession)
    for num_steps in count(STEPS_PER_PASS, STEPS_PER_PASS):
        with checkpointer.next():
            for _ in range(STEPS_PER_PASS):
                scores = _propagate_scores(edge_joiner, scores)
            scores, metrics = materialize_measured(
                scores,
                growth=F.max(col("term") / (1 + col("inflow"))),
                inflow=F.sum("inflow"),
            )
        if (num_steps + 1) * (metrics["growth"] or 0) <= tolerance / (1 + tolerance):
            break

    mean_score = 1 + (metrics["inflow"] or 0) / max(degrees.count(), 1)
    normalized_score = (1 + coalesce("inflow", lit(0.0))) / mean_score
    return degrees.join(scores, "node", "left").select(
        *degrees.columns, normalized_score.alias("score")
    )


def _propagate_scores(edge_joiner: SkewAwareJoiner, scores: DataFrame) -> DataFrame:
    """Propagate each node's cumulative score and latest series term along its outgoing edges."""
    source_scores = scores.withColumnRenamed("node", "source")
    if edge_joiner.is_skewed:
        scored_edges = edge_joiner.join(source_scores)
    else:
        scored_edges = edge_joiner.rows.join(source_scores, "source", "left")
    return scored_edges.groupBy(col("target").alias("node")).agg(
        F.sum(col("share") * (1 + coalesce("inflow", lit(0.0)))).alias("inflow"),
        F.sum(col("share") * col("term")).alias("term"),
    )


def propagate_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Infer labels for nodes with a null `label` by breadth-first propagation.

    At each `distance`, a node takes the most frequent label among its labelled neighbours, with
    ties broken by the smallest label. Unreachable nodes stay null. Only the current frontier
    votes, and only edges between unlabelled nodes are read after the first iteration.
    """
    unlabelled = nodes.filter(col("label").isNull()).select("node")
    incoming_edges = lookup_join(
        symmetrize_edges(edges), unlabelled.toDF("target"), ["target"], "left_semi"
    )
    incoming_edges = materialize(
        lookup_join(
            incoming_edges, nodes.withColumnRenamed("node", "source"), ["source"]
        )
    )
    edge_joiner = SkewAwareJoiner(
        incoming_edges.filter(col("label").isNull()).drop("label"), ["source"]
    )

    frontiers: list[DataFrame] = []
    new_labels = _majority_vote(incoming_edges.filter(col("label").isNotNull()))
    for distance in count(1):
        frontier, frontier_size = materialize_with_count(
            new_labels.withColumn("distance", lit(distance))
        )
        frontiers.append(frontier)
        if not frontier_size:
            break
        votes = edge_joiner.join(
            frontier.select(col("node").alias("source"), "label"), "inner"
        )
        # Any already labelled neighbour is in the current or previous frontier, so check only those.
        new_labels = anti_join(
            _majority_vote(votes), union_by_name(frontiers[-2:]), ["node"]
        )
    return unlabelled.join(union_by_name(frontiers), "node", "left")


def _majority_vote(votes: DataFrame) -> DataFrame:
    vote_counts = votes.groupBy(col("target").alias("node"), "label").count()
    top_label = min_by("label", struct(-col("count"), "label"))
    return vote_counts.groupBy("node").agg(top_label.alias("label"))
