"""Buffered join between the review and product streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from starloom.operators.joins import lookup_join
from starloom.plans.dimensions import select_product_attributes
from starloom.plans.warehouse import Warehouse
from starloom.schemas import BOOLEAN, STRING, TIMESTAMP, schema
from starloom.scratch import materialize
from starloom.sources.tables import Batch
from starloom.streaming.runner import (
    StreamJob,
    split_landed_batch,
    stream_landed_records,
)

_REVIEW_COLUMNS = {
    "reviewer_id": STRING,
    "product_id": STRING,
    "unix_review_timestamp": TIMESTAMP,
}


class BufferedReviewProductJoin(StreamJob):
    """Buffers each review until its product arrives, with no timeout.

    Spark's stream-stream join would retain every review indefinitely in case another product row
    matched. Products are unique by key, so this job stores only products and unmatched reviews.
    """

    name = "reviews_await_products"

    PRODUCTS = schema(
        product_id=STRING, category=STRING, brand=STRING, product_arrived=TIMESTAMP
    )
    WAITING = schema(**_REVIEW_COLUMNS, ingestion_timestamp=TIMESTAMP)
    RELEASED = schema(
        **_REVIEW_COLUMNS,
        category=STRING,
        brand=STRING,
        released_at=TIMESTAMP,
        waited=BOOLEAN
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.products = warehouse.table(
            "arrived_products", self.PRODUCTS, ["product_id"]
        )
        self.waiting = warehouse.table("waiting_reviews", self.WAITING)
        self.released = warehouse.table("released_reviews", self.RELEASED)

    def source(self, *input_dirs: str) -> DataFrame:
        """Stream landed reviews and products from their two Parquet directories."""
        return stream_landed_records(self.spark, *input_dirs).drop(
            "reviewer_name", "review_summary"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Emit matched reviews. The buffer is updated last, so a retry finds the same rows."""
        reviews, products = split_landed_batch(batch_df)
        new_products_df = select_product_attributes(
            products, "ingestion_timestamp"
        ).withColumnRenamed("ingestion_timestamp", "product_arrived")
        self.products.insert_if_absent(new_products_df.select(*self.PRODUCTS.names))

        pending_df = self.waiting.read().unionByName(
            reviews.select(*self.WAITING.names)
        )
        joined_df = materialize(
            lookup_join(pending_df, self.products.read(), ["product_id"])
        )
        has_product = col("product_arrived").isNotNull()
        matched_df = joined_df.filter(has_product).withColumns(
            {
                "released_at": greatest("ingestion_timestamp", "product_arrived"),
                "waited": col("product_arrived") > col("ingestion_timestamp"),
            }
        )
        self.released.append(matched_df.select(*self.RELEASED.names), batch)
        self.waiting.replace(
            joined_df.filter(~has_product).select(*self.WAITING.names), batch
        )
