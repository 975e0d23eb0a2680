"""Review vocabulary analysis: words associated with high and low ratings, and frequent phrases."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    posexplode_outer,
    spark_partition_id,
)

from starloom.functions.measures import (
    is_low_rating,
    is_valid_rating,
    rating_totals,
    sum_columns,
)
from starloom.functions.text import words
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import select_non_null, top_n_per_key
from starloom.operators.sizing import repartition_if_small
from starloom.schemas import REVIEW_KEY
from starloom.scratch import materialize_measured

# Per-partition sketches are merged into this many groups, so no single task merges them all.
NUM_SKETCHES = 512


def find_complaint_terms(
    reviews_df: DataFrame, products_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each brand's top headline words that occur more in low-rated reviews than others."""
    brands_df = select_non_null(products_df, "product_id", "brand")
    rated_df = _filter_rated_headlines(reviews_df).select(
        *REVIEW_KEY, "rating", "review_summary"
    )
    is_low = is_low_rating(col("rating"))
    word_counts_df = (
        lookup_join(rated_df, brands_df, ["product_id"], "inner")
        .select("brand", is_low.alias("low"), _explode_headline_words())
        .groupBy("brand", "word")
        .agg(
            count_if("low").alias("low_count"),
            count_if(~col("low")).alias("other_count"),
        )
        .filter((col("low_count") >= 2) & (col("low_count") > col("other_count")))
    )
    ranked_df = top_n_per_key(
        word_counts_df, ["brand"], [desc("low_count"), "word"], top_n
    )
    return ranked_df.select("brand", "rank_no", "word", "low_count", "other_count")


def compute_word_polarities(reviews_df: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Return each headline word's mean rating, rescaled from 1..5 stars to a polarity of -1..1."""
    centered_rating_sum = col("rating_tenths") - 30 * col("review_count")
    return (
        _filter_rated_headlines(reviews_df)
        .select("rating", _explode_headline_words())
        .groupBy("word")
        .agg(*rating_totals())
        .filter(col("review_count") >= min_reviews)
        .withColumn(
            "learned_polarity", centered_rating_sum / (20 * col("review_count"))
        )
        .drop("rating_tenths")
    )


def find_frequent_phrases(
    df: DataFrame, column: str, min_support: float = 0.002
) -> DataFrame:
    """Find bigrams with a relative frequency of at least `min_support`, in one fixed-memory pass.

    The input is aggregated into a fixed number of frequent-items sketches. A sketch with m counters
    has an error of at most 6/m of its total, and the errors add up proportionally. Sketches are
    sized for an error of a quarter of `min_support`, and the reporting threshold is three quarters
    of it. So no bigram that reaches `min_support` is missed, and none below half of it is reported.
    """
    num_counters = lit(math.ceil(24 / min_support))
    sketch = call_function("approx_top_k", col("phrase"), num_counters, num_counters)
    sketches_df, metrics = materialize_measured(
        repartition_if_small(df.select(column)).select(
            words(col(column)).alias("words")
        )
        # posexplode_outer stops Spark from tokenizing each text again to check that it has words.
        .select("words", posexplode_outer("words").alias("at", "word"))
        .filter(col("at") > 0)
        .select(concat_ws(" ", get("words", col("at") - 1), "word").alias("phrase"))
        .groupBy((spark_partition_id() % NUM_SKETCHES).alias("sketch_no"))
        .agg(sketch.alias("top"), count("*").alias("phrases")),
        total=F.sum("phrases"),
    )
    total_phrases = metrics["total"] or 0
    return (
        sketches_df.select(inline("top").alias("phrase", "approx_count"))
        .groupBy("phrase")
        .agg(
            *sum_columns("approx_count"),
            lit(total_phrases).cast("long").alias("total_phrases")
        )
        .filter(col("approx_count") >= 0.75 * min_support * total_phrases)
    )


def _filter_rated_headlines(reviews_df: DataFrame) -> DataFrame:
    return reviews_df.filter(
        is_valid_rating(col("rating")) & col("review_summary").isNotNull()
    )


def _explode_headline_words() -> Column:
    """Explode the headline into one row per distinct word."""
    return explode(array_distinct(words(col("review_summary")))).alias("word")
