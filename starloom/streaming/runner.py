"""File sources and base classes for Structured Streaming jobs.

Reviews can arrive years late and duplicates can be arbitrarily far apart, so no watermark could
safely evict state. The jobs therefore store state in warehouse tables, where it can grow without
limit and be queried, and where a hot key can be split across tasks. Each table records the batches
it has applied, which turns Spark's at-least-once delivery into exactly-once results.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.plans.warehouse import Warehouse
from starloom.scratch import short_lived_scratch
from starloom.sources import feeds
from starloom.sources.tables import Batch


def stream_parquet(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def stream_landed_records(
    spark: SparkSession, review_dir: str, product_dir: str
) -> DataFrame:
    """Union landed reviews and products into one stream so they share batches and a checkpoint."""
    reviews = stream_parquet(spark, review_dir, schemas.LANDED_REVIEWS_SCHEMA)
    products = stream_parquet(spark, product_dir, schemas.LANDED_PRODUCTS_SCHEMA)
    products = products.drop("product_description", "related_products", "image_url")
    return reviews.withColumn("is_review", lit(True)).unionByName(
        products.withColumn("is_review", lit(False)), allowMissingColumns=True
    )


def split_landed_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from `stream_landed_records` into reviews and products."""
    return batch_df.filter("is_review"), batch_df.filter(~col("is_review"))


class StreamJob(ABC):
    """Base warehouse streaming job: `source` defines the input and `apply` handles each batch."""

    name: str

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def source(self, *input_dirs: str) -> DataFrame:
        """Return a streaming DataFrame over the input directories."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch to the tables. Must be idempotent, even after a partial failure."""

    def start(self, *input_dirs: str, interval: str | None = None) -> StreamingQuery:
        """Start, or resume from the progress saved inside the warehouse.

        The stream stops once it has caught up, unless `every` gives an interval like `10 minutes`.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source(*input_dirs)
            .writeStream.trigger(**trigger)
            .option(
                "checkpointLocation", f"{self.warehouse.location}/_streams/{self.name}"
            )
            .foreachBatch(self._handle)
            .start()
        )

    def catch_up(self, *input_dirs: str) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*input_dirs).awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            self.apply(batch_df, Batch(self.name, batch_id))


class CsvStreamJob(StreamJob):
    """Base streaming job over one directory of CSV files that share the same header.

    With `max_batch_bytes`, a backlog is split into several checkpointed micro-batches. A delivery
    may then span batches, and for a duplicate key the record in the older file takes precedence.
    """

    usual_header: Sequence[str]

    def __init__(
        self,
        warehouse: Warehouse,
        header: Sequence[str] | None = None,
        max_batch_bytes: int | None = None,
    ) -> None:
        super().__init__(warehouse)
        self.header = header or self.usual_header
        self.max_batch_bytes = max_batch_bytes

    def source(self, *input_dirs: str) -> DataFrame:
        """Stream the CSV records as string columns named by the configured header."""
        return feeds.stream_csv(
            self.spark, *input_dirs, self.header, self.max_batch_bytes
        )
