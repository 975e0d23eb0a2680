"""The review fact table, at a grain of one row per reviewer, product and review timestamp."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from starloom.functions.dates import date_key
from starloom.functions.keys import surrogate_key
from starloom.functions.measures import tenths
from starloom.operators.keyed import (
    ColumnDrift,
    SchemaDriftError,
    filter_after_high_water_mark,
)
from starloom.plans.cleaning import clean_reviews
from starloom.plans.landing import latest_delivery
from starloom.schemas import REVIEW_KEY
from starloom.sentiment.keywords import (
    Labeller,
    fill_unlabelled,
    with_keyword_sentiment,
)
from starloom.sources.tables import Batch, Table, Version


def review_fact(reviews: DataFrame) -> DataFrame:
    """Build fact rows from landed or staged reviews.

    The fact table references its dimensions by natural key, so building it needs no join or shuffle,
    and reviews of unknown products are kept.
    """
    return reviews.select(
        surrogate_key(*map(col, REVIEW_KEY)).alias("review_sk"),
        "reviewer_id",
        "product_id",
        date_key(col("review_timestamp")).alias("date_sk"),
        "review_summary",
        col("rating").cast("double"),
        fill_unlabelled(col("sentiment")).alias("sentiment"),
        "ingestion_timestamp",
    )


def follow_landing(fact: Table, landing: Table, until: Version | None = None) -> None:
    """Apply all landing table changes since the last processed version to the fact table.

    Progress is tracked by version rather than ingestion time, so no landed review is missed and
    label updates propagate too. Cost scales with the size of the changes: rows added to landing are
    already known to be new, so they are appended unless another writer has modified the fact table.
    """
    landing_version = until or landing.version()
    fact_version = fact.version()
    batch = Batch("landing", landing_version.number)
    if fact_version.includes(batch):
        return
    changes = landing.changes(
        fact_version.batches.get(batch.writer, 0), landing_version
    )
    if changes is None:
        fact.replace(review_fact(landing_version.rows(fact.spark)), batch)
    elif not fact_version.written_only_by(batch.writer):
        fact.upsert(review_fact(changes.rows(fact.spark)), batch)
    elif changes.patches:
        inserts, updates = map(review_fact, changes.parts(fact.spark))
        fact.upsert(updates, batch, new=inserts)
    else:
        fact.append(review_fact(changes.rows(fact.spark)), batch)


def load_fact(
    fact: Table, reviews: DataFrame, stamps: Mapping[str, Column] | None = None
) -> None:
    """Upsert reviews ingested after the fact table's high-water mark, or all on the initial load.

    Intended for unversioned sources with monotonically increasing ingestion times. The high-water
    mark is on ingestion time, so late-arriving reviews are loaded regardless of their review date.
    `stamps` are extra audit columns to write with each row, such as a run number.
    """
    fact.ensure()
    fact_version = fact.version()
    batch = Batch("high_water_mark", fact_version.number)
    if fact_version.written_only_by(batch.writer):
        # Each of these writes is strictly newer than the previous one, so the last holds the
        # high-water mark. A patch left over from compacting that write may hold only older rows.
        write_paths = (
            fact_version.paths
            if fact_version.is_compaction
            else fact_version.paths + fact_version.patches
        )
        fact_version = fact_version._replace(paths=write_paths[-1:], patches=[])
    new_reviews = filter_after_high_water_mark(
        reviews, fact_version.rows(fact.spark), "ingestion_timestamp"
    )
    if not new_reviews.isEmpty():
        fact.upsert(review_fact(new_reviews).withColumns(dict(stamps or {})), batch)


def apply_corrections(
    fact: Table, feed: DataFrame, labeller: Labeller = with_keyword_sentiment
) -> None:
    """Upsert resent, edited and new reviews into the fact table, using the latest record per key."""
    latest_reviews = latest_delivery(clean_reviews(feed), REVIEW_KEY)
    fact.upsert(review_fact(labeller(latest_reviews, "review_summary")))


def try_upsert_batch(fact: Table, batch_name: str, batch_df: DataFrame) -> DataFrame:
    """Upsert externally built fact rows, returning a status report instead of raising on schema drift.

    The report has one row per drifted column, or a single row if the batch was `accepted`, with
    the fact table's resulting row count and rating sum as control totals.
    """
    try:
        fact.upsert(batch_df)
        accepted, drifts = True, [(None, None, None)]
    except SchemaDriftError as error:
        accepted, drifts = False, error.drifts
    drift_structs = [
        struct(*[lit(value).cast("string") for value in drift]) for drift in drifts
    ]
    control_totals = fact.read().agg(
        count("*").alias("rows_after"),
        (coalesce(F.sum(tenths(col("rating"))), lit(0)) / 10).alias("rating_sum"),
    )
    return control_totals.select(
        lit(batch_name).alias("batch_name"),
        lit(accepted).alias("accepted"),
        inline(array(*drift_structs)).alias(*ColumnDrift._fields),
        "*",
    )
