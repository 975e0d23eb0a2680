"""Sentiment jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, min_by, struct

from starloom.functions.cells import is_present, present
from starloom.operators.sizing import repartition_if_small
from starloom.plans.dimensions import select_product_attributes
from starloom.plans.fact import follow_landing, review_fact
from starloom.plans.warehouse import Warehouse
from starloom.schemas import REVIEW_KEY
from starloom.sentiment import batches, comparison, keywords, vocabulary
from starloom.sentiment.polarity import Lexicon
from starloom.sentiment.relabelling import relabel, repair_labels
from starloom.sources.dataset import scan_table, scan_tables

# Maximum headline length accepted by the default batch scorer.
MAX_HEADLINE_LENGTH = 400
# The lexicon scorer returns in milliseconds, so a short timeout is enough for a simulated hang.
SIMULATION_TIME_LIMIT_SECONDS = 3.0


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keyword counts and the sentiment label for the headline of every feed line."""
    positive, negative = keywords.count_keyword_hits(present(col("summary")))
    net_hits = col("positive_hits") - col("negative_hits")
    return (
        scan_table(spark, data_dir, "review_feed")
        .select(
            "line_id", positive.alias("positive_hits"), negative.alias("negative_hits")
        )
        .withColumn("sentiment", keywords.label_by_sign(net_hits))
    )


def polarity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexicon polarity and the sentiment label for the headline of every landed review."""
    reviews, lexicon_df = scan_tables(
        spark, data_dir, "landed_reviews", "sentiment_lexicon"
    )
    headlines = repartition_if_small(reviews.select(*REVIEW_KEY, "review_summary"))
    return Lexicon(lexicon_df).score(headlines, "review_summary").drop("review_summary")


def relabel_stored_reviews(
    spark: SparkSession,
    data_dir: str,
    time_limit: float = SIMULATION_TIME_LIMIT_SECONDS,
) -> DataFrame:
    """Relabel reviews with the lexicon batch scorer and return each fact row's old and new label.

    To simulate a timeout, the first attempt hangs on every batch containing the longest headline.
    """
    warehouse = Warehouse.scratch(spark, data_dir, "landed_reviews")
    follow_landing(warehouse.fact, warehouse.landed_reviews)
    old_fact = warehouse.fact.read()
    headline = col("review_summary")
    longest_first = struct(-length(headline), headline)
    (longest,) = (
        old_fact.filter(headline != "").agg(min_by(headline, longest_first)).first()
    )

    scorer = batches.make_lexicon_scorer(
        Lexicon(scan_table(spark, data_dir, "sentiment_lexicon"))
    )
    timed_out_df = relabel(
        warehouse, batches.with_simulated_hang(scorer, longest), time_limit, scorer
    )
    timeout_flags = review_fact(timed_out_df).select(
        "review_sk", lit(True).alias("timed_out")
    )
    return (
        old_fact.select("review_sk", col("sentiment").alias("old_sentiment"))
        .join(warehouse.fact.read().select("review_sk", "sentiment"), "review_sk")
        .join(timeout_flags, "review_sk", "left")
        .fillna({"timed_out": False})
    )


def batched_sentiment_scoring(
    spark: SparkSession, data_dir: str, scorer: batches.Scorer | None = None
) -> DataFrame:
    """Label the feed's headlines with a batch scorer and flag the batches that failed."""
    scorer = scorer or batches.with_length_limit(
        batches.keyword_scorer, MAX_HEADLINE_LENGTH
    )
    feed = scan_table(spark, data_dir, "review_feed")
    headlines = feed.withColumn("summary", present(col("summary")))
    return batches.score_deliveries(headlines, "summary", scorer)


def repair_failed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill labels left null by failed batches and return all stored labels."""
    warehouse = Warehouse.scratch(spark, data_dir, "landed_reviews")
    repaired_df = repair_labels(warehouse).select(
        *REVIEW_KEY, lit(True).alias("repaired")
    )
    stored_df = warehouse.landed_reviews.read().select(*REVIEW_KEY, "sentiment")
    return stored_df.join(repaired_df, REVIEW_KEY, "left").fillna({"repaired": False})


def sentiment_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored, keyword and lexicon labels with star ratings to help choose a scorer."""
    reviews, lexicon_df = scan_tables(
        spark, data_dir, "landed_reviews", "sentiment_lexicon"
    )
    return comparison.compute_rating_agreement(reviews, Lexicon(lexicon_df))


def headline_body_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose headline and body (dropped at ingestion) have opposite polarity."""
    feed, lexicon_df = scan_tables(spark, data_dir, "review_feed", "sentiment_lexicon")
    return comparison.find_headline_body_conflicts(feed, Lexicon(lexicon_df))


def brand_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five headline words most characteristic of each brand's low-rated reviews."""
    reviews, products = scan_tables(
        spark, data_dir, "landed_reviews", "landed_products"
    )
    return vocabulary.find_complaint_terms(reviews, select_product_attributes(products))


def learn_polarity_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive word polarities from star ratings and join those of the supplied lexicon."""
    reviews, lexicon_df = scan_tables(
        spark, data_dir, "landed_reviews", "sentiment_lexicon"
    )
    lexicon_polarities = lexicon_df.select(
        "word", col("polarity").alias("listed_polarity")
    )
    return vocabulary.compute_word_polarities(reviews).join(
        lexicon_polarities, "word", "left"
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams in review bodies using bounded memory."""
    feed = scan_table(spark, data_dir, "review_feed")
    return vocabulary.find_frequent_phrases(
        feed.filter(is_present(col("reviewtext"))), "reviewtext"
    )
