"""Community detection on a bipartite item-member graph, using label propagation.

Each member votes for the communities that contain most of their items, and each item moves to the
community whose votes most exceed the expected value. An iteration produces a few rows per edge and
never generates item pairs, regardless of member degree. The number of communities is determined by
the data.
"""

from collections.abc import Collection
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
)

from starloom.operators.joins import SkewAwareJoiner, lookup_join
from starloom.operators.keyed import select_non_null, top_n_per_key
from starloom.operators.ordered import with_ordinal_codes
from starloom.operators.sizing import repartition_for_explode, hot_keys
from starloom.scratch import IterationCheckpointer, materialize, materialize_measured

# Maximum number of communities a member votes for in each iteration.
MAX_COMMUNITIES_PER_MEMBER = 3
# Values above 1 favour smaller communities than standard modularity does.
RESOLUTION = 1.5
# Stop after the first iteration whose relative modularity improvement is below this threshold.
MIN_IMPROVEMENT = 0.1


def find_communities(memberships: DataFrame) -> DataFrame:
    """Return each item's `size` and `community`, given distinct rows of `item` and `member`.

    A community is identified by an item name, and its `volume` is the sum of its items' sizes.
    """
    # Encode items and communities as ordinal codes, which break ties in the same order as names.
    edges = memberships.filter(isnotnull("member")).select(
        col("item").alias("name"), "member"
    )
    sizes = materialize(
        select_non_null(edges, "name").groupBy("name").agg(F.count("*").alias("size"))
    )
    encoded_items, metrics = materialize_measured(
        with_ordinal_codes(sizes, "name", "item"), edges=F.sum("size")
    )
    items = encoded_items.withColumns({"community": col("item"), "volume": col("size")})
    item_joiner = SkewAwareJoiner(edges, ["name"])
    hot_members = hot_keys(edges, ["member"])

    checkpointer = IterationCheckpointer(edges.sparkSession)
    modularity = 0.0
    for iteration in count():
        with checkpointer.next():
            labelled_edges = item_joiner.join(items).select(
                "member", "item", "community", "volume"
            )
            votes = _aggregate_votes(
                _with_top_communities(
                    labelled_edges, metrics["edges"] or 0, hot_members
                )
            )
            # In the first iteration, items only move toward larger ones, or pairs would just swap labels.
            items, new_modularity = _reassign_communities(
                items, votes, only_upward=iteration == 0
            )
        if new_modularity <= (1 + MIN_IMPROVEMENT) * modularity:
            break
        modularity = new_modularity
    community_names = encoded_items.select(
        col("item").alias("community"), col("name").alias("founder")
    )
    decoded_items = lookup_join(items, community_names, ["community"], "inner")
    return decoded_items.selectExpr(
        "name AS item", "size", "founder AS community", "volume"
    )


def _with_top_communities(
    edges: DataFrame, edge_count: int, hot_members: Collection[int]
) -> DataFrame:
    """Expand each edge to one row per top community (`choice`) of its member.

    Also adds `choice_volume`, the member's degree (`activity`) and the number of the member's items
    in that community (`held`).
    """
    is_hot = F.hash("member").isin(*hot_members)
    partitioned_edges = repartition_for_explode(
        edges.filter(~is_hot), "member", MAX_COMMUNITIES_PER_MEMBER * edge_count
    )
    expanded_edges = _top_communities_colocated(partitioned_edges)
    if hot_members:
        return expanded_edges.unionByName(
            _top_communities_by_join(materialize(edges.filter(is_hot)))
        )
    return expanded_edges


def _top_communities_colocated(edges: DataFrame) -> DataFrame:
    """Add top communities to edges already partitioned by member, without another shuffle."""
    member_window = Window.partitionBy("member")
    community_window = Window.partitionBy("member", "community")
    community_rank = dense_rank().over(
        member_window.orderBy(desc("held"), desc("volume"), "community")
    )
    choice_cols = (
        col("community").alias("choice"),
        col("volume").alias("choice_volume"),
        "held",
    )
    is_first = col("item") == F.min("item").over(community_window)
    top_community = when(
        (community_rank <= MAX_COMMUNITIES_PER_MEMBER) & col("is_first"),
        struct(*choice_cols),
    )
    member_aggs = {"activity": F.count("*"), "loyalties": collect_list("loyalty")}
    return (
        edges.withColumns(
            {"held": F.count("*").over(community_window), "is_first": is_first}
        )
        .withColumn("loyalty", top_community)
        .withColumns(
            {name: agg.over(member_window) for name, agg in member_aggs.items()}
        )
        .select(*edges.columns, "activity", inline("loyalties"))
    )


def _top_communities_by_join(edges: DataFrame) -> DataFrame:
    """Add top communities with a join, for the few hot members with too many edges for one task."""
    item_counts = edges.groupBy("member", col("community").alias("choice")).agg(
        F.count("*").alias("held"), F.max("volume").alias("choice_volume")
    )
    order_by = [desc("held"), desc("choice_volume"), "choice"]
    degrees = edges.groupBy("member").agg(F.count("*").alias("activity"))
    top_communities = top_n_per_key(
        item_counts, ["member"], order_by, MAX_COMMUNITIES_PER_MEMBER
    ).join(degrees, "member")
    return lookup_join(edges, top_communities.drop("rank_no"), ["member"], "inner")


def _aggregate_votes(expanded_edges: DataFrame) -> DataFrame:
    """Sum the `vote` per `item` and community `choice`, counting only each member's other items."""
    other_item_count = col("held") - (col("choice") == col("community")).cast("int")
    return (
        expanded_edges.filter(other_item_count > 0)
        .groupBy(
            "item", "choice", (col("choice_volume") >= col("volume")).alias("upward")
        )
        .agg(
            F.sum(
                F.round(1000 * other_item_count / sqrt("activity")).cast("long")
            ).alias("vote")
        )
    )


def _reassign_communities(
    items: DataFrame, votes: DataFrame, only_upward: bool
) -> tuple[DataFrame, float]:
    """Move each item to its highest-gain community and return the items and the modularity."""
    votes, metrics = materialize_measured(votes, total=F.sum("vote"))
    total_votes = metrics["total"] or 1
    scored_votes = votes
    for key in ("choice", "item"):
        totals = votes.groupBy(key).agg(F.sum("vote").alias(f"{key}_total"))
        scored_votes = lookup_join(
            scored_votes, totals, [key], "inner", keys_as_in=votes
        )
    gain = (
        col("vote") - RESOLUTION * col("item_total") * col("choice_total") / total_votes
    )
    best_choices = (
        scored_votes.filter((gain > 0) & (col("upward") | lit(not only_upward)))
        .groupBy("item")
        .agg(F.max(struct(ceil(gain).alias("gain"), "choice")).alias("best"))
    )
    new_community = coalesce("best.choice", "community").alias("community")
    reassigned_items, metrics = materialize_measured(
        items.join(best_choices, "item", "left").select(
            "name", "item", "size", new_community, "best.gain"
        ),
        gain=F.sum("gain"),
    )
    volumes = reassigned_items.groupBy("community").agg(F.sum("size").alias("volume"))
    updated_items = lookup_join(
        reassigned_items.drop("gain"), volumes, ["community"], "inner"
    )
    return updated_items, (metrics["gain"] or 0) / total_votes
