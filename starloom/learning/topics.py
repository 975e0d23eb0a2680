"""Topic modelling of review bodies by clustering their sentences.

A review covers several topics, such as fit and delivery, but a sentence usually has one. Each topic
is seeded with an anchor word that has unusually strong co-occurrence associations. A mixture of word
distributions is then fitted by classification EM: count the words per topic, reassign each sentence
to its most likely topic, and repeat. Words and sentences stay in DataFrames, so the vocabulary is
never truncated.
"""

import json

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    explode_outer,
    first,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from starloom.functions.cells import present, round_rating
from starloom.functions.measures import (
    mean_rating,
    is_valid_rating,
    sum_columns,
    tenths,
)
from starloom.functions.text import has_text
from starloom.learning.bayes import DOC_COUNT_TERM, NaiveBayes
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import anti_join, first_per_key, top_n_per_key
from starloom.plans.cleaning import has_review_ids, review_key
from starloom.schemas import FEED_ORDER, REVIEW_KEY
from starloom.scratch import IterationCheckpointer, materialize, materialize_measured

SENTENCE_END_PATTERN = r"[.!?。]+"
# Matches words of three or more letters, excluding HTML entity names.
CONTENT_WORD_PATTERN = r"(?<![&\p{L}])\p{L}[\p{L}']{2,}"
# Topic assigned to reviews with no content words.
NO_TOPIC = 0
# Two words co-occur if they are at most this many positions apart among a sentence's content words.
COOCCURRENCE_WINDOW = 4
SMOOTHING = 0.1
# The fit has converged once an iteration reassigns at most this fraction of the sentences.
CONVERGENCE_THRESHOLD = 0.005
# Number of words in a topic's name. This does not affect the model.
TOPIC_NAME_WORDS = 6
_ALL_REVIEWS = -1


def topics_by_category(feed: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Aggregate reviews by category and topic, for up to `count` topics.

    Each review with a body counts toward every topic of its sentences, or `NO_TOPIC` if it has none.
    `review_share` is the topic's fraction of the category's reviews with a body, and `rating_gap`
    is the topic's mean rating minus the category's.
    """
    reviews = materialize(_tokenize_reviews(feed))
    sentences = reviews.select(
        "review_no", "product_id", "tenths", explode_outer("sentences")
    )
    sentences = sentences.withColumnRenamed("col", "terms").withColumn(
        "text_id", _digest("terms")
    )
    grouped_sentences = sentences.filter(isnotnull("terms")).groupBy("text_id", "terms")
    assignments = discover_topics(
        grouped_sentences.agg(F.count("*").alias("weight")), count
    )

    review_topics = collect_set(coalesce("label", lit(NO_TOPIC)))
    totals = (
        lookup_join(
            sentences.drop("terms"), assignments.select("text_id", "label"), ["text_id"]
        )
        .groupBy("review_no", "product_id", "tenths")
        .agg(explode(array_prepend(review_topics, _ALL_REVIEWS)).alias("topic_no"))
        .groupBy("product_id", "topic_no")
        .agg(
            F.count("*").alias("review_count"),
            F.count("tenths").alias("rated"),
            *sum_columns("tenths"),
        )
        .join(products, "product_id")
        .groupBy("category", "topic_no")
        .agg(*sum_columns("review_count", "rated", "tenths"))
        .withColumn("avg_rating", mean_rating("tenths", "rated"))
    )

    def category_baseline(column: str) -> Column:
        return first(column).over(Window.partitionBy("category").orderBy("topic_no"))

    topic_names = from_json(
        lit(json.dumps(get_topic_names(assignments))), "map<string, string>"
    )
    return totals.select(
        "category",
        "topic_no",
        coalesce(topic_names[col("topic_no").cast("string")], lit("")).alias(
            "topic_words"
        ),
        "review_count",
        (col("review_count") / category_baseline("review_count")).alias("review_share"),
        "avg_rating",
        (col("avg_rating") - category_baseline("avg_rating")).alias("rating_gap"),
    ).filter(col("topic_no") != _ALL_REVIEWS)


def discover_topics(sentences: DataFrame, count: int) -> DataFrame:
    """Add a topic `label` from 1 to `count` to rows of `text_id`, distinct `terms` and `weight`.

    The likelihood never decreases, so the loop terminates without an iteration limit.
    """
    sentences, metrics = materialize_measured(sentences, total=F.sum("weight"))
    total_weight = metrics["total"] or 0
    anchors = lit(_select_anchor_words(sentences, total_weight, count)).cast(
        "array<string>"
    )
    first_anchor = get(array_intersect(anchors, "terms"), 0)
    assignments = sentences.withColumn(
        "label", array_position(anchors, first_anchor).cast("int")
    )

    checkpointer = IterationCheckpointer(sentences.sparkSession)
    while True:
        with checkpointer.next():
            model = NaiveBayes.fit(assignments.filter(isnotnull("label")), SMOOTHING)
            previous_assignments = assignments.withColumnRenamed("label", "before")
            reassigned_weight = F.sum(
                when(~col("label").eqNullSafe(col("before")), col("weight"))
            )
            assignments, metrics = materialize_measured(
                previous_assignments.join(model.classify(sentences), "text_id"),
                moved=reassigned_weight,
            )
        assignments = assignments.drop("before")
        if (metrics["moved"] or 0) <= CONVERGENCE_THRESHOLD * total_weight:
            return assignments


def get_topic_names(assignments: DataFrame) -> dict[int, str]:
    """Name each topic by its most distinctive words: those frequent in it and rare elsewhere."""
    counts = NaiveBayes.fit(assignments, SMOOTHING).counts.filter(
        col("term") != DOC_COUNT_TERM
    )
    distinctiveness = col("count") ** 2 / F.sum("count").over(
        Window.partitionBy("term")
    )
    scored_terms = counts.withColumn("telling", distinctiveness)
    top_terms = top_n_per_key(
        scored_terms, ["label"], [desc("telling"), "term"], TOPIC_NAME_WORDS
    )
    ranked_terms = sort_array(collect_list(struct("rank_no", "term")))["term"]
    return dict(
        top_terms.groupBy("label").agg(array_join(ranked_terms, ", ")).collect()
    )


def _select_anchor_words(
    sentences: DataFrame, total_weight: int, count: int
) -> list[str]:
    """Select up to `count` words by association strength, skipping close neighbours of stronger words."""
    associations = materialize(_score_term_associations(sentences, total_weight))
    strength = struct(
        F.sum((col("tie") ** 2).cast("decimal(28,9)")).alias("sum"), "term"
    )
    term_stats = materialize(
        associations.groupBy("term").agg(
            strength.alias("strength"), F.max("tie").alias("closest")
        )
    )
    close_pairs = lookup_join(associations, term_stats, ["term"], "inner").filter(
        2 * col("tie") >= col("closest")
    )
    other_strengths = term_stats.select("term", "strength").toDF("other", "rival")
    is_stronger = col("rival") > col("strength")
    dominated_terms = lookup_join(
        close_pairs,
        other_strengths,
        ["other"],
        "left_semi",
        is_stronger,
        keys_as_in=associations,
    )
    anchors = anti_join(term_stats, dominated_terms.select("term").distinct(), ["term"])
    return [row["term"] for row in anchors.orderBy(desc("strength")).take(count)]


def _score_term_associations(sentences: DataFrame, total_weight: int) -> DataFrame:
    """Score how much more often `term` and `other` co-occur than expected, damped for frequent words."""
    occurrences = sentences.select("*", posexplode("terms").alias("at", "term"))
    term_counts = materialize(
        occurrences.groupBy("term").agg(F.sum("weight").cast("double").alias("alone"))
    )
    window_start = greatest(col("at") - COOCCURRENCE_WINDOW, lit(0))
    context_terms = F.slice(
        "terms", window_start + 1, col("at") - window_start + COOCCURRENCE_WINDOW + 1
    )
    pair_counts = materialize(
        occurrences.select("term", "weight", explode(context_terms).alias("other"))
        .groupBy("term", "other")
        .agg(F.sum("weight").alias("together"))
    )
    pair_stats = lookup_join(pair_counts, term_counts, ["term"], "inner")
    other_counts = term_counts.toDF("other", "also")
    pair_stats = lookup_join(
        pair_stats, other_counts, ["other"], "inner", keys_as_in=pair_counts
    )
    marginal_product = col("alone") * col("also")
    excess = greatest(
        col("together") - marginal_product / max(total_weight, 1), lit(0.0)
    )
    # Self-pairs score zero. They only ensure that words with no co-occurrences stay in the result.
    association = when(col("term") == col("other"), 0.0).otherwise(
        excess / marginal_product**0.35
    )
    return pair_stats.select("term", "other", association.alias("tie"))


def _tokenize_reviews(feed: DataFrame) -> DataFrame:
    """Deduplicate reviews (keeping the first), drop those with no body, and extract content words per sentence."""
    rating = round_rating(col("overall"))
    reviews = feed.filter(has_review_ids()).select(
        *review_key(),
        *FEED_ORDER,
        present(col("reviewtext")).alias("body"),
        when(is_valid_rating(rating), tenths(rating)).alias("tenths"),
    )
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    sentences = transform(
        split(lower("body"), SENTENCE_END_PATTERN),
        lambda text: array_except(
            regexp_extract_all(text, lit(CONTENT_WORD_PATTERN), 0), stop_words
        ),
    )
    deduplicated_reviews = first_per_key(reviews, REVIEW_KEY, FEED_ORDER).filter(
        has_text(col("body"))
    )
    return deduplicated_reviews.select(
        monotonically_increasing_id().alias("review_no"),
        "product_id",
        "tenths",
        F.filter(sentences, lambda terms: size(terms) > 0).alias("sentences"),
    )


def _digest(terms_col: str) -> Column:
    return unhex(md5(array_join(terms_col, " ")))
