"""Product recommendations based on communities of co-reviewed products.

The model assumes a reviewer picks a community in proportion to their past reviews, or occasionally
the whole catalogue, and then picks a product from it by popularity. It uses every review, without
sampling. Scores increase with popularity within a community, so scanning the top of each popularity
ranking gives a reviewer's exact top products without a cross join against the whole catalogue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    isnull,
    lit,
    sequence,
    size,
    struct,
    when,
)

from starloom.learning.communities import find_communities
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import top_n_per_key
from starloom.operators.ordered import OrderedGroups
from starloom.operators.sizing import repartition_for_explode, hot_keys
from starloom.scratch import materialize, materialize_with_count

# Added to a community's review count in the denominator to down-weight very small communities.
SHRINKAGE = 50
# Weight of the catalogue-wide popularity prior, as an equivalent number of a reviewer's own reviews.
CATALOGUE_WEIGHT = 5
# Rankings are joined to reviewers in pages of this many products. This does not affect the result.
_RANKS_PER_PAGE = 16


def recommend(reviews: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` unreviewed products per reviewer, or all of them if there are fewer."""
    pairs = reviews.select("product_id", "reviewer_id").toDF("item", "member")
    interactions, interaction_count = materialize_with_count(pairs.distinct())
    items = materialize(find_communities(interactions))

    # Rank each item within its community and within the whole catalogue, whose key is an empty array.
    ranking_key = explode(array(array("community"), array())).alias("chart")
    entries = items.select(ranking_key, "item", "size")
    rankings = OrderedGroups.slicing_all(entries, ["chart"], [desc("size"), "item"])
    pages = (
        rankings.numbered("rank")
        .rows.groupBy("chart", _rank_to_page("rank").alias("page"))
        .agg(collect_list(struct("item", "size")).alias("entries"))
    )
    affinity = when(
        size("chart") > 0, F.count("*") / (F.max("volume") + SHRINKAGE)
    ).otherwise(0)
    preferences = (
        lookup_join(interactions, items, ["item"], "inner")
        .select("member", "volume", ranking_key)
        .groupBy("member", "chart")
        .agg(
            (F.count("*") + count).alias("depth"),
            (affinity + CATALOGUE_WEIGHT / max(interaction_count, 1)).alias("weight"),
        )
    )
    required_pages, page_count = materialize_with_count(
        preferences.withColumn(
            "page", explode(sequence(lit(0), _rank_to_page("depth")))
        ).drop("depth")
    )
    # Add already-reviewed products as pages with a null weight, which marks them for exclusion.
    seen_entries = array(struct("item", lit(0).cast("long").alias("size"))).alias(
        "entries"
    )
    candidate_pages = (
        lookup_join(required_pages, pages, ["chart", "page"], "inner")
        .select("member", "weight", "entries")
        .unionByName(
            interactions.select("member", seen_entries), allowMissingColumns=True
        )
    )

    # Explode pages only after partitioning by reviewer, except for hot keys too large for one task.
    hot_members = hot_keys(interactions, ["member"])
    is_hot = F.hash("member").isin(*hot_members)
    partitioned_pages = repartition_for_explode(
        candidate_pages.filter(~is_hot),
        "member",
        _RANKS_PER_PAGE * page_count + interaction_count,
    )
    top_products = _top_unseen_products(partitioned_pages, count)
    return (
        top_products.unionByName(
            _top_unseen_products(candidate_pages.filter(is_hot), count)
        )
        if hot_members
        else top_products
    )


def _rank_to_page(rank: str) -> Column:
    return floor((col(rank) - 1) / _RANKS_PER_PAGE)


def _top_unseen_products(candidate_pages: DataFrame, count: int) -> DataFrame:
    score = F.max(col("weight") * col("size"))
    is_seen = bool_or(isnull("weight"))
    candidates = (
        candidate_pages.select("member", "weight", inline("entries"))
        .groupBy("member", "item")
        .agg(score.alias("score"), is_seen.alias("is_seen"))
        .filter(~col("is_seen"))
    )
    top_products = top_n_per_key(candidates, ["member"], [desc("score"), "item"], count)
    return top_products.selectExpr(
        "member AS reviewer_id", "rank_no", "item AS product_id", "score"
    )
