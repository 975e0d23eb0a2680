"""Machine learning jobs over a data directory. Models train on older rows and score newer ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from starloom.functions.dates import instant
from starloom.functions.measures import is_low_rating, is_valid_rating
from starloom.learning import recommender, segments, topics
from starloom.learning.classifier import TextClassifier
from starloom.learning.offsets import RatingModel
from starloom.plans.dimensions import select_product_attributes
from starloom.schemas import REVIEW_KEY
from starloom.scratch import new_scratch_path
from starloom.sentiment.keywords import NEGATIVE, NEUTRAL, POSITIVE
from starloom.sources.dataset import scan_table, scan_tables

REVIEW_HOLDOUT_START = datetime(2025, 1, 1)
PRODUCT_HOLDOUT_START = datetime(2024, 1, 1)


def learn_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = REVIEW_HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Train a sentiment classifier on older headlines and their star ratings, then label newer ones.

    The classifier is saved to `model_path`, so later loads can use it as their labeller.
    """
    rating = col("rating")
    rating_label = (
        when(rating >= 4, POSITIVE)
        .when(is_low_rating(rating), NEGATIVE)
        .otherwise(NEUTRAL)
    )
    headlines = (
        scan_table(spark, data_dir, "landed_reviews")
        .filter(col("review_summary").isNotNull())
        .select(
            *REVIEW_KEY,
            col("review_summary").alias("text"),
            when(is_valid_rating(rating), rating_label).alias("label"),
        )
    )
    train_df, holdout_df = _split_by_time(
        headlines, "unix_review_timestamp", held_out_from
    )
    classifier = TextClassifier.train(
        train_df.dropna(subset=["label"]), use_word_pairs=True
    )
    classifier.save(model_path or new_scratch_path(spark, "sentiment_scorer"))
    predictions = classifier.predict(
        holdout_df, "text", "predicted_label", default=NEUTRAL
    )
    return predictions.drop("text").withColumnRenamed("label", "true_label")


def predict_product_category(
    spark: SparkSession, data_dir: str, held_out_from: datetime = PRODUCT_HOLDOUT_START
) -> DataFrame:
    """Predict a category from the title and description of newer and uncategorized products."""
    products = scan_table(spark, data_dir, "landed_products").withColumns(
        {
            "text": concat_ws(" ", "product_title", "product_description"),
            "label": col("first_category"),
        }
    )
    is_training_row = col("label").isNotNull() & (
        col("ingestion_timestamp") < instant(held_out_from)
    )
    classifier = TextClassifier.train(products.filter(is_training_row), smoothing=0.1)
    holdout_df = products.filter(~is_training_row).select("product_id", "label", "text")
    predictions = classifier.predict(holdout_df, "text", "predicted_category")
    return predictions.drop("text").withColumnRenamed("label", "known_category")


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating, adjusted for reviewer bias."""
    model = RatingModel.fit(scan_table(spark, data_dir, "landed_reviews"))
    rating_sum = col("rating_tenths").cast("decimal(19,0)") / 10
    return model.products.select(
        "product_id",
        "review_count",
        rating_sum.cast("decimal(18,1)").alias("rating_sum"),
        (model.mean + col("product_offset")).alias("adjusted_rating"),
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, held_out_from: datetime = REVIEW_HOLDOUT_START
) -> DataFrame:
    """Return actual and predicted ratings for newer reviews, using a model fitted on older ones."""
    rated_reviews = scan_table(spark, data_dir, "landed_reviews").filter(
        is_valid_rating(col("rating"))
    )
    train_df, holdout_df = _split_by_time(
        rated_reviews, "unix_review_timestamp", held_out_from
    )
    model = RatingModel.fit(train_df, tolerance=0.05)
    return model.predict(holdout_df.select(*REVIEW_KEY, col("rating").cast("double")))


def recommend_products(
    spark: SparkSession, data_dir: str, held_out_from: datetime = REVIEW_HOLDOUT_START
) -> DataFrame:
    """Recommend ten products per reviewer, based on review history before `held_out_from`."""
    reviews = scan_table(spark, data_dir, "landed_reviews")
    train_df, _ = _split_by_time(reviews, "unix_review_timestamp", held_out_from)
    return recommender.recommend(train_df)


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reviewers into five segments by activity, mean rating and share of negative reviews."""
    return segments.assign_segments(
        segments.build_reviewer_profiles(scan_table(spark, data_dir, "landed_reviews"))
    )


def review_topics(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Extract topics from review bodies, with each topic's share and mean rating per category."""
    feed, products = scan_tables(spark, data_dir, "review_feed", "landed_products")
    return topics.topics_by_category(feed, select_product_attributes(products), count)


def _split_by_time(
    df: DataFrame, column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col(column) < instant(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
