"""Streaming alerts for consecutive low ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from starloom.functions.measures import is_low_rating, is_valid_rating, sum_columns
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import top_n_per_key
from starloom.operators.ordered import OrderedGroups
from starloom.plans.warehouse import Warehouse
from starloom.schemas import INT, LANDED_REVIEWS_SCHEMA, LONG, STRING, TIMESTAMP, schema
from starloom.scratch import materialize
from starloom.sources.tables import Batch
from starloom.streaming.runner import StreamJob, stream_parquet

STREAK_LENGTH = 3

_ARRIVAL_ORDER = ["ingestion_timestamp", "unix_review_timestamp", "reviewer_id"]
_STREAK_KEY = ["product_id", "streak"]


class LowRatingStreakDetector(StreamJob):
    """Emits one alert per streak, when a product receives its third consecutive low rating.

    A keyed state function would process all reviews of the most reviewed product in one task. To
    avoid that skew, a streak's ID is the running count of preceding non-low ratings in the batch,
    computed across tasks. Streak 0 continues the streak left open by the previous batch.
    """

    name = "low_rating_streaks"

    # Per product: the open streak, with its length capped at STREAK_LENGTH, and the alert count.
    STATE = schema(
        product_id=STRING, length=INT, started_at=TIMESTAMP, alert_count=LONG
    )
    ALERTS = schema(
        product_id=STRING,
        alert_no=LONG,
        reviewer_id=STRING,
        unix_review_timestamp=TIMESTAMP,
        started_at=TIMESTAMP,
        alerted_at=TIMESTAMP,
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.state = warehouse.table("open_streaks", self.STATE, ["product_id"])
        self.alerts = warehouse.table("streak_alerts", self.ALERTS)

    def source(self, *input_dirs: str) -> DataFrame:
        """Stream landed reviews from one Parquet directory. Each load must appear atomically."""
        reviews = stream_parquet(self.spark, *input_dirs, LANDED_REVIEWS_SCHEMA)
        valid_df = reviews.filter(is_valid_rating(col("rating")))
        return valid_df.select(
            "product_id", *_ARRIVAL_ORDER, is_low_rating(col("rating")).alias("low")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Append new alerts. State is updated last, so a retry starts from the same state."""
        state_df = self.state.read()
        streaks_df = materialize(
            _extend_open_streaks(_aggregate_batch_streaks(batch_df), state_df)
        )
        self.alerts.append(_assign_alert_numbers(streaks_df, state_df), batch)
        self.state.merge(
            _get_trailing_streaks(batch_df, streaks_df), _merge_streak_state, batch
        )


def _aggregate_batch_streaks(batch_df: DataFrame) -> DataFrame:
    """Return one row per streak, with up to its first `STREAK_LENGTH` reviews in `opening`."""
    with_streak_ids = OrderedGroups.slicing_all(
        batch_df, ["product_id"], _ARRIVAL_ORDER
    ).with_preceding(sums={"streak": (~col("low")).cast("int")})
    first_reviews_df = top_n_per_key(
        with_streak_ids.rows.filter("low"), _STREAK_KEY, _ARRIVAL_ORDER, STREAK_LENGTH
    )
    sorted_reviews = sort_array(collect_list(struct(*_ARRIVAL_ORDER)))
    return first_reviews_df.groupBy(*_STREAK_KEY).agg(sorted_reviews.alias("opening"))


def _extend_open_streaks(streaks_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Extend the open streak with streak 0, and select any review that triggers an alert."""
    open_streaks_df = state_df.select(
        "product_id", lit(0).alias("streak"), "length", "started_at"
    )
    previous_length = coalesce("length", lit(0))
    return streaks_df.join(open_streaks_df, _STREAK_KEY, "left").select(
        *_STREAK_KEY,
        least(previous_length + size("opening"), lit(STREAK_LENGTH)).alias("length"),
        coalesce("started_at", col("opening")[0]["ingestion_timestamp"]).alias(
            "started_at"
        ),
        get("opening", STREAK_LENGTH - 1 - previous_length).alias("trigger"),
    )


def _assign_alert_numbers(streaks_df: DataFrame, state_df: DataFrame) -> DataFrame:
    triggered_df = streaks_df.filter(col("trigger").isNotNull())
    ordered_groups = OrderedGroups.slicing_all(triggered_df, ["product_id"], ["streak"])
    numbered_df = ordered_groups.numbered("place").rows
    return lookup_join(
        numbered_df, state_df.select("product_id", "alert_count"), ["product_id"]
    ).select(
        "product_id",
        (coalesce("alert_count", lit(0)) + col("place")).alias("alert_no"),
        "trigger.reviewer_id",
        "trigger.unix_review_timestamp",
        "started_at",
        col("trigger.ingestion_timestamp").alias("alerted_at"),
    )


def _get_trailing_streaks(batch_df: DataFrame, streaks_df: DataFrame) -> DataFrame:
    """Return each product's final streak in the batch; length 0 if its last rating is not low."""
    empty_streaks_df = batch_df.groupBy("product_id").agg(
        count_if(~col("low")).alias("streak"), lit(0).alias("length")
    )
    alert_count = col("trigger").isNotNull().cast("long")
    return _get_latest_streak(
        streaks_df.unionByName(empty_streaks_df, allowMissingColumns=True).withColumn(
            "alert_count", alert_count
        )
    )


def _merge_streak_state(stored: DataFrame, endings: DataFrame) -> DataFrame:
    return _get_latest_streak(
        stored.withColumn("streak", lit(0)).unionByName(
            endings.withColumn("streak", lit(1))
        )
    )


def _get_latest_streak(streaks_df: DataFrame) -> DataFrame:
    latest = F.max(struct("streak", "length", "started_at"))
    return (
        streaks_df.groupBy("product_id")
        .agg(latest.alias("latest"), *sum_columns("alert_count"))
        .select("product_id", "latest.length", "latest.started_at", "alert_count")
    )
