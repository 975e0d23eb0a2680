"""The default scorer, which labels text by comparing positive and negative keyword counts."""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, get, lit, lower, signum, when

from starloom.functions.text import has_text

# Sets `sentiment` from the named text column, as `with_keyword_sentiment` and `Lexicon.score` do.
Labeller = Callable[[DataFrame, str], DataFrame]

POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
# Placeholder that staging assigns to reviews with no label.
UNLABELLED = "None"

# Positive and negative keywords are matched as substrings of the lower-cased text.
POSITIVE_KEYWORDS = (
    "great",
    "excellent",
    "amazing",
    "love",
    "good",
    "happy",
    "perfect",
    "nice",
    "best",
    "awesome",
    "recommend",
    "👍",
)
NEGATIVE_KEYWORDS = (
    "bad",
    "terrible",
    "horrible",
    "poor",
    "disappointed",
    "waste",
    "broken",
    "not good",
    "awful",
    "unhappy",
    "👎",
)


def count_keyword_hits(text: Column) -> tuple[Column, Column]:
    """Count the distinct positive and negative keywords in `text`; both are null if it is blank."""
    lowercased = when(has_text(text), lower(text))
    positive_hits, negative_hits = (
        reduce(add, [lowercased.contains(keyword).cast("int") for keyword in keywords])
        for keywords in (POSITIVE_KEYWORDS, NEGATIVE_KEYWORDS)
    )
    return positive_hits, negative_hits


def label_by_sign(score: Column) -> Column:
    """Map a score to Positive above zero, Negative below and Neutral at zero, preserving nulls."""
    return get(lit([NEGATIVE, NEUTRAL, POSITIVE]), signum(score).cast("int") + 1)


def keyword_label(text: Column) -> Column:
    """Return the keyword-based sentiment label, or null for blank text."""
    positive_hits, negative_hits = count_keyword_hits(text)
    return label_by_sign(positive_hits - negative_hits)


def with_keyword_sentiment(rows: DataFrame, column: str) -> DataFrame:
    """Set `sentiment` to the keyword label of a text column."""
    return rows.withColumn("sentiment", keyword_label(col(column)))


def fill_unlabelled(label: Column) -> Column:
    """Replace null with `UNLABELLED` so that it can be grouped and checked like other labels."""
    return coalesce(label, lit(UNLABELLED))


def sentiment_count_aggregates() -> list[Column]:
    """Return the `positive_count` and `negative_count` aggregate expressions over `sentiment`."""
    return [
        count_if(col("sentiment") == POSITIVE).alias("positive_count"),
        count_if(col("sentiment") == NEGATIVE).alias("negative_count"),
    ]
