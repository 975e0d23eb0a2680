"""Source and sink jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.operators.joins import lookup_join
from starloom.plans.dimensions import select_product_attributes
from starloom.plans.fact import review_fact
from starloom.plans.warehouse import Warehouse
from starloom.sources import feeds, seller_files
from starloom.sources.dataset import deliver_feed, replay_seller_files, scan_table


def scan_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all seller review records, numbered in file order, with columns mapped by header."""
    files_df = replay_seller_files(spark, data_dir, "review_files")
    return seller_files.review_records(files_df.drop("delivered_at"))
