"""Ratings at every level of the category tree. The load itself keeps only the first category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    flatten,
    inline,
    struct,
    transform,
)

from starloom.functions.literals import extract_category_paths
from starloom.functions.measures import mean_rating, rating_totals, sum_columns
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import first_per_key
from starloom.plans.cleaning import has_product_id
from starloom.schemas import FEED_ORDER
from starloom.scratch import materialize

_NODE_KEY = ["category_path", "depth"]


def explode_category_nodes(feed: DataFrame) -> DataFrame:
    """Explode each product's first record into one row per distinct category path prefix."""

    def path_prefixes(path: Column) -> Column:
        def build_node(_: Column, index: Column) -> Column:
            prefix = array_join(F.slice(path, 1, index + 1), " > ")
            return struct(prefix.alias("category_path"), (index + 1).alias("depth"))

        return transform(path, build_node)

    records = feed.filter(has_product_id()).select("asin", *FEED_ORDER, "categories")
    nodes = flatten(transform(extract_category_paths(col("categories")), path_prefixes))
    return first_per_key(records, ["asin"], FEED_ORDER).select(
        col("asin").alias("product_id"), inline(array_distinct(nodes))
    )


def compute_category_tree_ratings(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute product, review and distinct reviewer counts and the mean rating per tree node.

    Reviews are pre-aggregated by node and reviewer to avoid skew on root nodes.
    """
    nodes = materialize(explode_category_nodes(feed))
    ratings = reviews.select("product_id", "reviewer_id", "rating")
    review_stats = (
        lookup_join(ratings, nodes, ["product_id"], "inner")
        .groupBy(*_NODE_KEY, "reviewer_id")
        .agg(*rating_totals())
        .groupBy(*_NODE_KEY)
        .agg(
            *sum_columns("review_count", "rating_tenths"),
            count("*").alias("reviewer_count")
        )
    )
    count_columns = ["product_count", "review_count", "reviewer_count"]
    return (
        nodes.groupBy(*_NODE_KEY)
        .agg(count("*").alias("product_count"))
        .join(review_stats, _NODE_KEY, "left")
        .select(*_NODE_KEY, *count_columns, mean_rating().alias("avg_rating"))
        .fillna(0, count_columns)
    )
