"""Streaming jobs that load the warehouse."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from starloom import schemas
from starloom.history.exports import deduplicate_exports
from starloom.operators.history import SCD2Dimension
from starloom.operators.keyed import last_per_key
from starloom.operators.repeats import split_duplicate_candidates
from starloom.plans.dimensions import (
    PRODUCTS,
    REVIEWER_SCD,
    select_product_attributes,
    sortable_reviewer_name,
)
from starloom.plans.fact import follow_landing, review_fact
from starloom.plans.ledger import Load
from starloom.plans.warehouse import Warehouse
from starloom.scratch import materialize, short_lived_scratch
from starloom.sentiment.keywords import Labeller, with_keyword_sentiment
from starloom.session import run_concurrently
from starloom.sources import feeds
from starloom.sources.tables import Batch, Table, Version
from starloom.streaming.runner import (
    CsvStreamJob,
    StreamJob,
    split_landed_batch,
    stream_landed_records,
)


class ReviewIngestion(CsvStreamJob):
    """Ingests review files as they arrive, deduplicating against the landing table's keys."""

    name = "review_ingestion"
    usual_header = schemas.RAW_REVIEW_COLUMNS

    def __init__(
        self,
        warehouse: Warehouse,
        header: Sequence[str] | None = None,
        labeller: Labeller = with_keyword_sentiment,
        max_batch_bytes: int | None = None,
    ) -> None:
        super().__init__(warehouse, header, max_batch_bytes)
        self.labeller = labeller

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Run the batch review load. It inserts only new keys, so retries are idempotent."""
        load = _batch_to_load(self.warehouse, batch)
        load.land_reviews(feeds.as_review_feed(batch_df, load.run_at), self.labeller)


class ProductIngestion(CsvStreamJob):
    """Ingests product files into the landing table as they arrive."""

    name = "product_ingestion"
    usual_header = schemas.RAW_PRODUCT_COLUMNS

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Run the batch product load. It inserts only new keys, so retries are idempotent."""
        load = _batch_to_load(self.warehouse, batch)
        load.land_products(feeds.as_product_feed(batch_df, load.run_at))


class ProductHistoryUpdate(CsvStreamJob):
    """Updates the SCD2 product history from partial exports; absent products are not expired.

    The files of one export must appear in the directory atomically, for example via a rename, and
    be processed in one micro-batch, so `max_batch_bytes` should not be used with this job.
    """

    name = "product_history"
    usual_header = schemas.RAW_PRODUCT_COLUMNS

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Merge all exports in the micro-batch at once, preserving intermediate versions."""
        exports_df = deduplicate_exports(feeds.as_product_feed(batch_df))
        updates_df = materialize(select_product_attributes(exports_df, "delivered_at"))
        merge_fn = partial(PRODUCTS.apply_sightings, seen_at="delivered_at")
        self.warehouse.dim_product.merge(updates_df, merge_fn, batch)


class StarRefresh(StreamJob):
    """Incrementally loads newly landed rows into both dimensions and then the fact table.

    A dimension version is valid from the ingestion time of its source row. Each reviewer's latest
    named review is kept as state, so a late-arriving review cannot restore an outdated name.
    """

    name = "star_refresh"

    NAMES = schemas.schema(
        reviewer_id=schemas.STRING,
        latest=schemas.schema(
            unix_review_timestamp=schemas.TIMESTAMP,
            product_id=schemas.STRING,
            reviewer_name=schemas.STRING,
        ),
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.names = warehouse.table(
            "latest_reviewer_names", self.NAMES, ["reviewer_id"]
        )

    def source(self, *input_dirs: str) -> DataFrame:
        """Stream landed reviews and products from their two Parquet directories."""
        return stream_landed_records(self.spark, *input_dirs)

    def catch_up_with_landing(self) -> None:
        """Take in what the warehouse's own landing tables have published since last time.

        Only complete versions are followed, so no row of a failed load reaches the star, and rows
        that were replaced in landing do. Each table remembers the last version that it took.
        """
        warehouse = self.warehouse
        reviews = warehouse.landed_reviews
        products = warehouse.landed_products
        reviews_version = reviews.version()
        dimension_updates = [
            (
                products,
                products.version(),
                self._update_products,
                [warehouse.dim_product],
            ),
            (
                reviews,
                reviews_version,
                self._update_reviewers,
                [warehouse.dim_reviewer, self.names],
            ),
        ]
        with short_lived_scratch(self.spark):
            run_concurrently(
                self.spark,
                *[partial(_process_new_rows, *args) for args in dimension_updates],
            )
            follow_landing(warehouse.fact, reviews, reviews_version)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Update both dimensions concurrently, then upsert into the fact table.

        A row may be delivered twice, so the input can contain duplicate keys.
        """
        reviews, products = split_landed_batch(batch_df)
        run_concurrently(
            self.spark,
            partial(self._update_products, products, batch),
            partial(self._update_reviewers, reviews, batch),
        )
        unique_df, duplicate_candidates_df = split_duplicate_candidates(
            review_fact(reviews), ["review_sk"]
        )
        deduplicated_df = last_per_key(
            duplicate_candidates_df, ["review_sk"], ["ingestion_timestamp"]
        )
        self.warehouse.fact.upsert(unique_df.unionByName(deduplicated_df), batch)

    def _update_products(self, products: DataFrame, batch: Batch) -> None:
        attributes_df = select_product_attributes(products, "ingestion_timestamp")
        updates_df = last_per_key(
            attributes_df, ["product_id"], ["ingestion_timestamp"]
        )
        self.warehouse.dim_product.merge(
            updates_df, partial(_apply_history_updates, PRODUCTS), batch
        )

    def _update_reviewers(self, reviews: DataFrame, batch: Batch) -> None:
        incoming_df = reviews.groupBy("reviewer_id").agg(
            F.max(sortable_reviewer_name()).alias("latest"),
            F.max("ingestion_timestamp").alias("ingestion_timestamp"),
        )
        joined_df = self.names.look_up(
            incoming_df, "left", col("latest").alias("remembered")
        )
        names_df = materialize(
            joined_df.withColumn("latest", greatest("latest", "remembered"))
        )
        updates_df = names_df.select(
            "reviewer_id", "latest.reviewer_name", "ingestion_timestamp"
        )
        merge_fn = partial(_apply_history_updates, REVIEWER_SCD)
        run_concurrently(
            self.spark,
            partial(self.warehouse.dim_reviewer.merge, updates_df, merge_fn, batch),
            partial(self.names.upsert, names_df.select(*self.NAMES.names), batch),
        )


class IntradayLoad:
    """Incrementally loads incoming CSV files into the star schema, several times a day.

    Unlike the daily run, it never rereads a file or rebuilds a table.
    """

    def __init__(self, reviews: ReviewIngestion, products: ProductIngestion) -> None:
        self.reviews = reviews
        self.products = products
        self.star = StarRefresh(reviews.warehouse)

    def catch_up(self, review_dir: str, product_dir: str) -> None:
        """Ingest new files from both directories, then load the new rows into the star schema."""
        run_concurrently(
            self.star.spark,
            partial(self.reviews.catch_up, review_dir),
            partial(self.products.catch_up, product_dir),
        )
        self.star.catch_up_with_landing()


def _batch_to_load(warehouse: Warehouse, batch: Batch) -> Load:
    return Load(
        warehouse, f"{batch.writer}.{batch.number}", datetime.now(timezone.utc), batch
    )


def _process_new_rows(
    landing: Table,
    landed: Version,
    update: Callable[[DataFrame, Batch], None],
    targets: Sequence[Table],
) -> None:
    """Call `update` with the rows up to version `landed` that any target has yet to process."""
    batch = Batch("landing", landed.number)
    last_processed = min(
        table.version().batches.get(batch.writer, 0) for table in targets
    )
    if last_processed < landed.number:
        update(
            (landing.changes(last_processed, landed) or landed).rows(landing.spark),
            batch,
        )


def _apply_history_updates(
    dimension: SCD2Dimension, history: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Apply one update per key, clamping its timestamp to fall after all stored versions."""
    min_valid_from = F.max(greatest("valid_from", "valid_to")) + lit(
        timedelta(microseconds=1)
    )
    lower_bounds_df = history.groupBy(dimension.key).agg(
        min_valid_from.alias("not_before")
    )
    updates_df = sightings.join(lower_bounds_df, dimension.key, "left").withColumn(
        "seen_at", greatest("ingestion_timestamp", "not_before")
    )
    return dimension.apply_sightings(history, updates_df, "seen_at")
