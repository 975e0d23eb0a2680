"""Staging layer: prepare the landing tables for building the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom import schemas
from starloom.plans.warehouse import Warehouse
from starloom.sentiment.keywords import fill_unlabelled


def stage_reviews(landed_df: DataFrame) -> DataFrame:
    """Select the staged review columns, filling missing sentiment labels with a placeholder."""
    labelled_df = landed_df.withColumn("sentiment", fill_unlabelled(col("sentiment")))
    return labelled_df.select(*schemas.STAGED_REVIEWS_SCHEMA.names)


def stage_products(landed_df: DataFrame) -> DataFrame:
    """Select the staged product columns, dropping the source record number."""
    return landed_df.select(*schemas.STAGED_PRODUCTS_SCHEMA.names)


def refresh_staged_reviews(warehouse: Warehouse) -> None:
    """Run a full refresh of the staged reviews table."""
    warehouse.staged_reviews.replace(stage_reviews(warehouse.landed_reviews.read()))


def refresh_staged_products(warehouse: Warehouse) -> None:
    """Run a full refresh of the staged products table."""
    warehouse.staged_products.replace(stage_products(warehouse.landed_products.read()))
