"""Score text with a lexicon of word polarities, negators and intensifiers.

A word's score is its polarity times the preceding word's factor, clamped to [-1, 1]. A text's score
is the mean over words that have a polarity. Lexicon values have two decimal places, so scores are
stored as integers scaled by 10,000 and a mean exactly on a threshold is never mislabelled.
"""

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc,
    explode,
    first,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from starloom.functions.text import has_text, words
from starloom.operators.joins import lookup_join
from starloom.sentiment.keywords import NEGATIVE, NEUTRAL, POSITIVE

SCORE_SCALE = 10_000
DEFAULT_FACTOR = 100
# A text is Positive above a polarity of 0.6 and Negative below -0.6.
LABEL_THRESHOLD = 6_000
# Lexicons up to this size are inlined in the query plan as a literal to avoid a shuffle.
MAX_INLINE_WORDS = 20_000


class Lexicon:
    """A scorer built from rows of `word`, `polarity` and `factor`. Words must be unique."""

    def __init__(
        self, entries: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
    ) -> None:
        scaled_columns = [
            F.round(col(name) * 100).cast("int").alias(name)
            for name in ("polarity", "factor")
        ]
        self._entries = entries.filter(isnotnull("word")).select(
            "word", *scaled_columns
        )
        collected = self._entries.withColumn("hash", F.hash("word")).take(
            max_inline_words + 1
        )
        if len(collected) <= max_inline_words:
            self._buckets = _build_hash_table(collected)
            most_common = Counter(entry["word"] for entry in collected).most_common(1)
        else:
            self._buckets = None
            most_common = (
                self._entries.groupBy("word").count().orderBy(desc("count")).take(1)
            )
        for word, count in most_common:
            if count > 1:
                raise ValueError(f"The lexicon lists {word!r} {count} times")

    def as_mapping(self) -> dict[str, tuple[int | None, int | None]]:
        """Map each word to its polarity and factor, scaled by 100. Requires an inlined lexicon."""
        if self._buckets is None:
            raise ValueError(
                "This lexicon is too large to be held in memory; use `score`"
            )
        return {
            word: (polarity, factor)
            for word, polarity, factor in self._entries.collect()
        }

    def score(self, df: DataFrame, column: str) -> DataFrame:
        """Set `matched_words`, `polarity` and `sentiment` from a text column; nulls if blank."""
        add_totals = (
            self._tally_by_join if self._buckets is None else self._tally_in_place
        )
        is_non_blank = has_text(col(column))
        match_count = when(is_non_blank, coalesce("_tally.matched", lit(0)))
        total = when(is_non_blank, coalesce("_tally.total", lit(0)))
        total_threshold = match_count.cast("long") * LABEL_THRESHOLD
        output_columns = {
            "matched_words": match_count,
            "polarity": total
            / (greatest(match_count, lit(1)).cast("long") * SCORE_SCALE),
            "sentiment": when(total > total_threshold, POSITIVE)
            .when(total < -total_threshold, NEGATIVE)
            .when(is_non_blank, NEUTRAL),
        }
        return add_totals(df, column).withColumns(output_columns).drop("_tally")

    def _tally_in_place(self, df: DataFrame, column: str) -> DataFrame:
        def lookup_entry(word: Column) -> Column:
            bucket = get(self._buckets, pmod(F.hash(word), size(self._buckets)))
            return try_element_at(bucket, word)

        def accumulate(acc: Column, entry: Column) -> Column:
            score = _word_score(entry["polarity"], acc["factor"])
            updated = _tally(
                acc["matched"] + entry["polarity"].isNotNull().cast("int"),
                acc["total"] + coalesce(score, lit(0)),
                entry["factor"],
            )
            return when(entry.isNull() & acc["factor"].isNull(), acc).otherwise(updated)

        initial = _tally(lit(0), lit(0).cast("long"), lit(None).cast("int"))
        totals = aggregate(
            transform(words(col(column)), lookup_entry), initial, accumulate
        )
        # Wrap in a generator so the text is scored once, even if later filters use the result.
        return df.withColumn("_tally", explode(array(totals)))

    def _tally_by_join(self, df: DataFrame, column: str) -> DataFrame:
        """Score each distinct text once by joining its words to a lexicon too large to inline."""
        df = df.withColumn("_digest", sha2(column, 256))
        texts = df.groupBy("_digest").agg(words(first(column)).alias("words"))
        tokens = texts.select("*", posexplode("words").alias("at", "word")).select(
            "_digest", "word", get("words", col("at") - 1).alias("before")
        )
        polarities = self._entries.select("word", "polarity").dropna()
        factors = self._entries.select(col("word").alias("before"), "factor").dropna()
        matched_tokens = lookup_join(tokens, polarities, ["word"], "inner")
        totals = struct(
            F.count("*").cast("int").alias("matched"),
            F.sum(_word_score(col("polarity"), col("factor"))).alias("total"),
        )
        grouped = lookup_join(matched_tokens, factors, ["before"]).groupBy("_digest")
        return lookup_join(df, grouped.agg(totals.alias("_tally")), ["_digest"]).drop(
            "_digest"
        )


def _build_hash_table(entries: list) -> Column:
    """Build a constant array of hash buckets, since Spark would scan one large map linearly."""
    buckets: list[dict] = [{} for _ in range(len(entries) + 1)]
    for word, polarity, factor, word_hash in entries:
        buckets[word_hash % len(buckets)][word] = {
            "polarity": polarity,
            "factor": factor,
        }
    schema = "array<map<string, struct<polarity: int, factor: int>>>"
    return from_json(lit(json.dumps(buckets)), schema)


def _word_score(polarity: Column, factor: Column) -> Column:
    scaled = polarity * coalesce(factor, lit(DEFAULT_FACTOR))
    clamped = greatest(lit(-SCORE_SCALE), least(lit(SCORE_SCALE), scaled))
    return when(polarity.isNotNull(), clamped)


def _tally(match_count: Column, total: Column, factor: Column) -> Column:
    return struct(
        match_count.alias("matched"), total.alias("total"), factor.alias("factor")
    )
