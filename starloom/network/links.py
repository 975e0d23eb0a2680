"""Extract product links from the `related_products` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from starloom.functions.literals import extract_named_lists
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import select_non_null
from starloom.operators.sizing import repartition_if_small
from starloom.scratch import materialize


def explode_related_links(products: DataFrame, *relations: str) -> DataFrame:
    """Return one row per listed id with `product_id`, `relation`, `related_id` and `list_place`.

    Duplicates are kept. If `relations` are given, only those lists are exploded.
    """
    raw_links = repartition_if_small(
        select_non_null(products, "product_id", "related_products")
    )
    relation_lists = raw_links.select(
        "product_id",
        explode(extract_named_lists(col("related_products"))).alias("relation", "ids"),
    )
    if relations:
        relation_lists = relation_lists.filter(col("relation").isin(*relations))
    return (
        relation_lists.select(
            "product_id", "relation", posexplode("ids").alias("index", "related_id")
        )
        .filter(col("related_id").isNotNull())
        .select(
            "product_id",
            "relation",
            "related_id",
            (col("index") + 1).alias("list_place"),
        )
    )


def build_link_table(products: DataFrame) -> DataFrame:
    """Return distinct links, flagged with `is_known` (target exists) and `is_mutual` (reciprocal).

    Both directions of a link share a grouping key, so a single shuffle deduplicates the links and
    detects reciprocal ones.
    """
    endpoints = ("product_id", "related_id")
    low = least(*endpoints)
    high = greatest(*endpoints)
    position = col("list_place")
    pairs = (
        explode_related_links(products)
        .groupBy("relation", low.alias("low"), high.alias("high"))
        .agg(
            F.min(when(col("product_id") == low, position)).alias("upward"),
            F.min(when(col("product_id") == high, position)).alias("downward"),
        )
    )

    def build_link(source: str, target: str, list_position: Column) -> Column:
        return struct(
            col(source).alias("product_id"),
            "relation",
            col(target).alias("related_id"),
            list_position.alias("list_place"),
        )

    directions = array(
        build_link("low", "high", col("upward")),
        build_link("high", "low", when(col("low") != col("high"), col("downward"))),
    )
    is_mutual = col("upward").isNotNull() & col("downward").isNotNull()
    links = materialize(
        pairs.select(inline(directions), is_mutual.alias("is_mutual")).dropna()
    )
    known_ids = products.select(
        col("product_id").alias("related_id"), lit(True).alias("is_known")
    )
    return (
        lookup_join(links, known_ids, ["related_id"], spread_by=["product_id"])
        .fillna({"is_known": False})
        .select(
            "product_id",
            "relation",
            "related_id",
            "list_place",
            "is_known",
            "is_mutual",
        )
    )


def build_product_edges(products: DataFrame, *relations: str) -> DataFrame:
    """Return distinct `source`, `target` edges between known products, excluding self-loops."""
    edges = materialize(
        explode_related_links(products, *relations)
        .select(col("product_id").alias("source"), col("related_id").alias("target"))
        .filter(col("source") != col("target"))
    )
    known_ids = products.select(col("product_id").alias("target"))
    return lookup_join(edges, known_ids, ["target"], "left_semi").distinct()
