"""Product graph jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starloom.network.links import build_link_table, build_product_edges
from starloom.operators import graph
from starloom.operators.overlap import top_k_by_jaccard
from starloom.plans.warehouse import Warehouse
from starloom.sources.dataset import scan_table


def related_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `related_products` into a product link table, store it and return it."""
    links = build_link_table(scan_table(spark, data_dir, "landed_products"))
    return Warehouse.scratch(spark).store("product_links", links)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product a family: its connected component in the bought-together graph."""
    products = scan_table(spark, data_dir, "landed_products")
    families = graph.connected_components(
        build_product_edges(products, "bought_together")
    )
    return products.join(families, col("product_id") == col("node"), "left").select(
        "product_id",
        coalesce("component", "product_id").alias("family_id"),
        coalesce("size", lit(1)).alias("family_size"),
    )


def product_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the also-bought graph."""
    products = scan_table(spark, data_dir, "landed_products")
    nodes = products.select(col("product_id").alias("node"))
    ranks = graph.page_rank(nodes, build_product_edges(products, "also_bought"))
    return ranks.withColumnRenamed("node", "product_id")


def infer_category_from_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing product categories by breadth-first label propagation over product links."""
    products = scan_table(spark, data_dir, "landed_products")
    nodes = products.select("product_id", "first_category").toDF("node", "label")
    edges = build_product_edges(products, "also_viewed", "bought_together")
    column_mapping = {"node": "product_id", "label": "category", "distance": "round_no"}
    return graph.propagate_labels(nodes, edges).withColumnsRenamed(column_mapping)


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten matches by Jaccard similarity of their reviewer sets.

    A pair of products must share at least two reviewers.
    """
    reviews = scan_table(spark, data_dir, "landed_reviews")
    product_reviewers = reviews.select("product_id", "reviewer_id").toDF(
        "item", "member"
    )
    return top_k_by_jaccard(product_reviewers, count=10, min_shared=2).select(
        col("item").alias("product_id"),
        "rank_no",
        col("other").alias("other_id"),
        col("shared").alias("shared_reviewers"),
        "similarity",
    )
