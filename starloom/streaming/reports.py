"""Streaming reports. Each micro-batch adds to the stored aggregates, however late its data is."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    rint,
    trunc,
)

from starloom import schemas
from starloom.functions.cells import parse_review_date, round_rating
from starloom.functions.dates import is_in_calendar, month_start
from starloom.functions.measures import mean_rating, sum_columns
from starloom.operators.keyed import first_per_key
from starloom.plans.cleaning import has_review_ids, review_key
from starloom.plans.dimensions import select_product_attributes
from starloom.plans.warehouse import Warehouse
from starloom.reports.star import Star
from starloom.schemas import (
    DATE,
    DOUBLE,
    FEED_ORDER,
    LONG,
    REVIEW_KEY,
    STRING,
    TIMESTAMP,
)
from starloom.scratch import materialize
from starloom.sentiment.keywords import NEGATIVE
from starloom.sources import feeds
from starloom.sources.tables import Batch, Table
from starloom.streaming.runner import CsvStreamJob, StreamJob, stream_parquet


class CategoryMonthRatings(CsvStreamJob):
    """Maintains the category-by-month report directly from raw reviews, ignoring duplicates."""

    name = "category_month_ratings"
    usual_header = schemas.RAW_REVIEW_COLUMNS

    SEEN = schemas.schema(
        reviewer_id=STRING, product_id=STRING, unix_review_timestamp=TIMESTAMP
    )
    # Raw ratings are unbounded, so they are scaled to whole tenths and summed as doubles.
    TOTALS = schemas.schema(
        month_start=DATE, category=STRING, review_count=LONG, rating_tenths=DOUBLE
    )

    def __init__(
        self,
        warehouse: Warehouse,
        landed_products: DataFrame,
        header: Sequence[str] | None = None,
    ) -> None:
        super().__init__(warehouse, header)
        self.products = select_product_attributes(landed_products)
        self.seen = warehouse.table(
            "category_month_seen_reviews", self.SEEN, REVIEW_KEY
        )
        self.totals = warehouse.table(
            self.name, self.TOTALS, ["month_start", "category"]
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Aggregate new reviews. Their keys are recorded last, so a retry finds the same rows."""
        reviews = (
            feeds.as_review_feed(batch_df)
            .filter(has_review_ids())
            .select(
                *FEED_ORDER,
                *review_key(),
                parse_review_date(col("reviewtime")).alias("date_sk"),
                rint(round_rating(col("overall")) * 10).alias("rating_tenths"),
            )
        )
        deduplicated_df = first_per_key(reviews, REVIEW_KEY, FEED_ORDER)
        new_reviews_df = materialize(self.seen.unseen(deduplicated_df))
        increments = Star(
            new_reviews_df.filter(is_in_calendar(col("date_sk"))), self.products
        ).totals(
            "category",
            [month_start("date_sk").alias("month_start")],
            [count("*").alias("review_count"), *sum_columns("rating_tenths")],
        )
        _merge_increments(self.totals, increments, batch)
        self.seen.append(new_reviews_df.select(*REVIEW_KEY), batch)

    def report(self) -> DataFrame:
        """Return the report as of the latest micro-batch."""
        return (
            self.totals.read()
            .withColumn("avg_rating", mean_rating())
            .drop("rating_tenths")
        )


class BrandSentimentAlerts(StreamJob):
    """Flags brands with a high share of negative reviews in a sliding window of whole weeks.

    A window starts every Monday. A late-arriving review updates the past windows it falls in, so
    it may raise or retract an alert.
    """

    name = "brand_sentiment_alerts"

    WINDOW_WEEKS = 4
    MIN_REVIEWS = 5
    MIN_NEGATIVE_SHARE = 0.25

    _COUNTS = {
        "brand": STRING,
        "window_start": DATE,
        "review_count": LONG,
        "negative_count": LONG,
    }

    def __init__(self, warehouse: Warehouse, landed_products: DataFrame) -> None:
        super().__init__(warehouse)
        self.products = landed_products
        self.windows = warehouse.table(
            "brand_sentiment_windows",
            schemas.schema(**self._COUNTS),
            ["brand", "window_start"],
        )
        self.alerts = warehouse.table(
            self.name, schemas.schema(**self._COUNTS, negative_share=DOUBLE)
        )

    def source(self, *input_dirs: str) -> DataFrame:
        """Stream landed reviews from a single Parquet directory."""
        return stream_parquet(self.spark, *input_dirs, schemas.LANDED_REVIEWS_SCHEMA)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Aggregate by week, add each week to the windows containing it, and recompute alerts."""
        weekly_df = Star.from_landing(batch_df, self.products).totals(
            "brand",
            [trunc("date_sk", "week").alias("week")],
            [
                count("*").alias("review_count"),
                count_if(col("sentiment") == NEGATIVE).alias("negative_count"),
            ],
        )
        window_starts = array(
            *[date_sub("week", 7 * offset) for offset in range(self.WINDOW_WEEKS)]
        )
        increments = weekly_df.withColumn("window_start", explode(window_starts)).drop(
            "week"
        )
        _merge_increments(self.windows, increments, batch)

        alerts_df = (
            self.windows.read()
            .filter(col("review_count") >= self.MIN_REVIEWS)
            .withColumn("negative_share", col("negative_count") / col("review_count"))
            .filter(col("negative_share") >= self.MIN_NEGATIVE_SHARE)
        )
        self.alerts.replace(alerts_df, batch)


def _merge_increments(target: Table, increments: DataFrame, batch: Batch) -> None:
    target.merge(increments, partial(_added_up, key=target.key), batch)


def _added_up(stored: DataFrame, increments: DataFrame, key: list[str]) -> DataFrame:
    measure_cols = [name for name in stored.columns if name not in key]
    return stored.unionByName(increments).groupBy(*key).agg(*sum_columns(*measure_cols))
