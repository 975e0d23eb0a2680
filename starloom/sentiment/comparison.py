"""Compare sentiment labels with star ratings and with each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.functions.cells import is_present
from starloom.functions.measures import is_valid_rating, stars, sum_columns
from starloom.operators.sizing import repartition_if_small
from starloom.sentiment.keywords import keyword_label, fill_unlabelled
from starloom.sentiment.polarity import Lexicon


def compute_rating_agreement(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the distribution of sentiment labels for each scorer and star rating."""
    rated_df = reviews.filter(is_valid_rating(col("rating"))).select(
        stars(col("rating")).alias("stars"),
        col("sentiment").alias("stored"),
        "review_summary",
    )
    labels = {
        "stored": col("stored"),
        "keyword": keyword_label(col("review_summary")),
        "polarity": col("sentiment"),
    }
    counts = (
        lexicon.score(repartition_if_small(rated_df), "review_summary")
        .groupBy(
            "stars",
            *[fill_unlabelled(label).alias(name) for name, label in labels.items()]
        )
        .agg(count("*").alias("review_count"))
        .unpivot(["stars", "review_count"], list(labels), "scorer", "sentiment")
        .groupBy("scorer", "stars", "sentiment")
        .agg(*sum_columns("review_count"))
    )
    group_total = F.sum("review_count").over(Window.partitionBy("scorer", "stars"))
    return counts.withColumn("review_share", col("review_count") / group_total)


def find_headline_body_conflicts(feed: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the feed lines whose headline and body have polarities of opposite sign.

    Bodies are long, so they are scored only when the headline has a non-zero polarity.
    """
    texts = feed.filter(is_present(col("summary")) & is_present(col("reviewtext")))
    candidates = (
        lexicon.score(
            repartition_if_small(texts.select("line_id", "summary", "reviewtext")),
            "summary",
        )
        .select("line_id", "reviewtext", col("polarity").alias("summary_polarity"))
        .filter(col("summary_polarity") != 0)
    )
    return (
        lexicon.score(candidates, "reviewtext")
        .filter(col("summary_polarity") * col("polarity") < 0)
        .select(
            "line_id",
            "summary_polarity",
            col("polarity").alias("body_polarity"),
            col("matched_words").alias("body_matches"),
        )
    )
