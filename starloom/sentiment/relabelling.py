"""Update the sentiment labels of stored reviews: backfill missing ones or switch scorers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.text import has_text
from starloom.operators.sizing import repartition_if_small
from starloom.plans.fact import follow_landing
from starloom.plans.warehouse import Warehouse
from starloom.schemas import LANDED_REVIEWS_SCHEMA
from starloom.scratch import materialize, materialize_with_count
from starloom.sentiment.batches import TIME_LIMIT_SECONDS, Scorer, enrich_batched
from starloom.sentiment.keywords import Labeller, with_keyword_sentiment


def repair_labels(
    warehouse: Warehouse, labeller: Labeller = with_keyword_sentiment
) -> DataFrame:
    """Backfill labels for landed reviews with a headline but no label; return the updated rows.

    The new labels are propagated to the fact table if it exists.
    """
    landing_table = warehouse.landed_reviews
    unlabelled_df = landing_table.read().filter(
        col("sentiment").isNull() & has_text(col("review_summary"))
    )
    labelled_df = labeller(unlabelled_df, "review_summary").select(
        *unlabelled_df.columns
    )
    repaired_df, repaired_count = materialize_with_count(
        labelled_df.filter(col("sentiment").isNotNull())
    )
    if repaired_count:
        _write_labels(warehouse, repaired_df)
    return repaired_df


def relabel(
    warehouse: Warehouse,
    scorer: Scorer,
    time_limit: float = TIME_LIMIT_SECONDS,
    fallback_scorer: Scorer | None = None,
) -> DataFrame:
    """Recompute the label of every landed review and update the landing and fact tables.

    Reviews whose scorer calls timed out are stored as `timed_out_reviews` and returned. Only those
    are retried, with `fallback_scorer` if given. If the retry also fails, their label is null.
    """
    add_labels = partial(enrich_batched, column="review_summary", time_limit=time_limit)
    landed_df = warehouse.landed_reviews.read().withColumn(
        "old_sentiment", col("sentiment")
    )
    first_pass_df = materialize(
        add_labels(
            repartition_if_small(landed_df), scorer=scorer, timed_out_as="timed_out"
        )
    )
    timed_out_df = warehouse.store(
        "timed_out_reviews", first_pass_df.filter("timed_out")
    )
    labelled_df = first_pass_df.filter(~col("timed_out")).unionByName(
        add_labels(timed_out_df, scorer=fallback_scorer or scorer)
    )
    changed_df = labelled_df.filter(~col("sentiment").eqNullSafe(col("old_sentiment")))
    _write_labels(warehouse, changed_df.select(*LANDED_REVIEWS_SCHEMA.names))
    return timed_out_df


def _write_labels(warehouse: Warehouse, reviews_df: DataFrame) -> None:
    """Upsert the reviews into the landing table, then sync the fact table if it exists.

    If the job stops between the two writes, the next fact load picks up the labels.
    """
    warehouse.landed_reviews.upsert(reviews_df)
    if warehouse.fact.version().number:
        follow_landing(warehouse.fact, warehouse.landed_reviews)
