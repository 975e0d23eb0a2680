"""Quality rules with cutoffs certified on labelled documents, using only built-in functions.

Implements "Learn then Test" (Angelopoulos et al., 2021). Each rule has a predefined grid of cutoffs
from level 0 (rejects nothing) to `NUM_CUTOFF_LEVELS`. For each stratum and level, an exact binomial
test checks the false rejection rate of all rules combined. The levels are nested, so testing them
in order needs no multiple-testing correction; a Bonferroni correction is applied across strata.
The guarantee holds for any cutoffs up to the last passing level. Within that range, each rule uses
the cutoff that best separates the labels, which avoids rejecting good documents unnecessarily.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    log,
    map_concat,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from starloom.llm.binomial import binomial_cdf
from starloom.llm.corpus import (
    document_key,
    filter_documents_by_key,
    nested_literal,
    text_or_empty,
)
from starloom.llm.quality_signals import text_signals
from starloom.operators.joins import lookup_join
from starloom.operators.sizing import repartition_if_small
from starloom.scratch import materialize, materialize_measured

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
NUM_CUTOFF_LEVELS = 100
_ALL_RULES = "*"


class Rule(NamedTuple):
    """A rule that rejects a text when the signal ratio `part / whole` exceeds a cutoff.

    The cutoffs decrease geometrically from 1 to `strictest`.
    """

    name: str
    part: str
    whole: str
    strictest: float

    def failing_level(self) -> Column:
        """Return the lowest level that rejects a document, or `NUM_CUTOFF_LEVELS + 1` if none."""
        fractional_level = (
            NUM_CUTOFF_LEVELS
            * log(try_divide(self.part, self.whole))
            / math.log(self.strictest)
        )
        return least(floor(fractional_level) + 1, lit(NUM_CUTOFF_LEVELS + 1)).cast(
            "int"
        )


RULES = (
    Rule("symbols", "n_symbols", "word_chars", 0.01),
    Rule("non_letters", "n_non_letters", "word_chars", 0.2),
    Rule("capitals", "n_capitals", "word_chars", 0.15),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.25),
    Rule("echoed_words", "n_echo_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class RiskControl:
    """Calibration target: with probability `confidence`, across all strata, the combined `rules`
    reject at most `max_false_rejection` of the distinct good texts that pass the base rules.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[Rule] = RULES

    def __post_init__(self) -> None:
        fractions = [
            self.max_false_rejection,
            self.confidence,
            *(r.strictest for r in self.rules),
        ]
        if not self.rules or not all(0 < fraction < 1 for fraction in fractions):
            raise ValueError(
                "Give at least one rule, and shares strictly between 0 and 1"
            )

    def failing_levels(self) -> Column:
        """Return a map from rule name to the lowest level that rejects a document."""
        entries = [(lit(rule.name), rule.failing_level()) for rule in self.rules]
        return create_map(*[column for entry in entries for column in entry])


def evaluate_document_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskControl = RiskControl(),
) -> DataFrame:
    """Return `doc_id`, quality signals, `base_failed`, `failed_rules` and `kept` per document.

    The base rules reject texts with fewer than 20 words (including null and empty texts) or with
    over 30% of their words in repeated windows. `labels` has `doc_id` and `quality` (1 for good, 0
    for bad); see `calibrate_cutoffs`. Null is treated as a regular stratum. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    signals_df = materialize(compute_document_signals(docs, stratum))
    return apply_cutoffs(signals_df, calibrate_cutoffs(signals_df, labels, risk), risk)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskControl = RiskControl(),
) -> DataFrame:
    """Return the rows that pass `evaluate_document_quality`, with all columns unchanged."""
    return filter_documents_by_key(
        docs, evaluate_document_quality(docs, labels, stratum, risk).filter("kept")
    )


def compute_document_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return `key`, `doc_id`, `stratum`, the `text_signals` counts and `base_failed`."""
    stratum_col = struct(col(stratum).alias("name")).alias("stratum")
    texts = repartition_if_small(
        docs.select(document_key(), stratum_col, text_or_empty().alias("text"))
    )
    signals = inline(array(text_signals(col("text"))))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return texts.select("key", "key.doc_id", "stratum", signals).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate_cutoffs(
    signals_df: DataFrame, labels: DataFrame, risk: RiskControl = RiskControl()
) -> DataFrame:
    """Select a `level` and `cutoff` per `stratum` and `rule`, with supporting statistics.

    The holdout set is every labelled document that passes the base rules. Duplicates count once,
    and are good if any of their labels is good; null labels are ignored. Strata with too few good
    texts to pass any test are `pooled`, and the guarantee then applies to the pool as a whole. If
    no level can be certified, or there are no labels, only the base rules reject documents.
    """
    rejection_counts = materialize(_count_holdout_rejections(signals_df, labels, risk))
    stratum_sizes = (
        rejection_counts.filter(col("rule") == _ALL_RULES)
        .groupBy("stratum")
        .agg(_sum("good"))
    )
    alpha = 1 - risk.confidence
    min_good_texts = math.log(alpha / max(stratum_sizes.count(), 1)) / math.log1p(
        -risk.max_false_rejection
    )
    is_pooled = col("good") < min_good_texts
    test_key = struct(
        is_pooled.alias("pooled"), when(~is_pooled, col("stratum")).alias("own")
    )
    stratum_tests, metrics = materialize_measured(
        stratum_sizes.select("stratum", test_key.alias("test")),
        alone=count("test.own"),
        pooled=count_if("test.pooled"),
    )
    test_count = max(metrics["alone"] + (metrics["pooled"] > 0), 1)

    cumulative_counts = _cumulative_rejections(
        rejection_counts.join(stratum_tests, "stratum")
    )
    best_levels = _select_best_levels(
        _filter_certified_levels(
            cumulative_counts, risk.max_false_rejection, alpha / test_count
        )
    )
    strictest_by_rule = nested_literal(
        {rule.name: rule.strictest for rule in risk.rules}, "map<string,double>"
    )
    cutoff = F.pow(
        strictest_by_rule[col("rule")], col("level") / NUM_CUTOFF_LEVELS
    ).alias("cutoff")
    return stratum_tests.join(best_levels, "test").select(
        "stratum",
        "test.pooled",
        "rule",
        "level",
        cutoff,
        "certified_level",
        "good_texts",
    )


def apply_cutoffs(
    signals_df: DataFrame, cutoffs: DataFrame, risk: RiskControl = RiskControl()
) -> DataFrame:
    """Add `failed_rules` and `kept`, using cutoffs calibrated on these or other documents."""
    level_by_rule = map_from_entries(collect_list(struct("rule", "level")))
    stratum_levels = materialize(
        cutoffs.groupBy("stratum").agg(level_by_rule.alias("levels"))
    )
    failed_rules = map_filter(
        risk.failing_levels(), lambda rule, level: level <= col("levels")[rule]
    )
    return (
        lookup_join(signals_df, stratum_levels, ["stratum"], spread_by=["key"])
        .withColumn("failed_rules", map_keys(failed_rules))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("levels")
    )


def _count_holdout_rejections(
    signals_df: DataFrame, labels: DataFrame, risk: RiskControl
) -> DataFrame:
    """Count `good` and `bad` texts first rejected at each level, per rule and for all combined."""
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("is_good")
    )
    levels = risk.failing_levels()
    levels_with_combined = map_concat(
        levels, create_map(lit(_ALL_RULES), array_min(map_values(levels)))
    )
    return (
        signals_df.filter(~col("base_failed"))
        .select(
            "doc_id",
            "stratum",
            "key.text_hash",
            map_entries(levels_with_combined).alias("levels"),
        )
        .join(doc_labels.filter(col("is_good").isNotNull()), "doc_id")
        .groupBy("stratum", "text_hash", "levels")
        .agg(bool_or("is_good").alias("is_good"))
        .select("stratum", "is_good", inline("levels").alias("rule", "level"))
        .groupBy("stratum", "rule", "level")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )


def _cumulative_rejections(rejection_counts: DataFrame) -> DataFrame:
    """Return cumulative `good` and `bad` rejections per test, rule and level (starting at 0).

    `good_texts` is the total number of good texts in the test.
    """

    def cumulative_count(label: str) -> Column:
        steps_up_to_level = F.filter(
            "steps", lambda step: step["level"] <= col("level")
        )
        return aggregate(
            steps_up_to_level[label], lit(0).cast("long"), lambda acc, x: acc + x
        ).alias(label)

    return (
        rejection_counts.groupBy("test", "rule", "level")
        .agg(_sum("good"), _sum("bad"))
        .groupBy("test", "rule")
        .agg(
            collect_list(struct("level", "good", "bad")).alias("steps"),
            F.sum("good").alias("good_texts"),
        )
        .withColumn("level", explode(sequence(lit(0), lit(NUM_CUTOFF_LEVELS))))
        .select(
            "test",
            "rule",
            "level",
            "good_texts",
            cumulative_count("good"),
            cumulative_count("bad"),
        )
    )


def _filter_certified_levels(
    cumulative_counts: DataFrame, max_false_rejection: float, alpha: float
) -> DataFrame:
    """Keep each rule's levels up to the strictest at which the combined rules pass the test."""
    p_value = binomial_cdf(col("good"), col("good_texts"), max_false_rejection)
    passing_level = when(
        (col("rule") == _ALL_RULES) & (p_value <= alpha), col("level")
    ).otherwise(0)
    return cumulative_counts.withColumn(
        "certified_level", F.max(passing_level).over(Window.partitionBy("test"))
    ).filter((col("rule") != _ALL_RULES) & (col("level") <= col("certified_level")))


def _select_best_levels(certified_levels: DataFrame) -> DataFrame:
    """Select each rule's level with the fewest misclassifications, taking the median of ties."""
    gain = col("bad") - col("good")
    tied_levels = sort_array(collect_list("level"))
    return (
        certified_levels.withColumn(
            "best", F.max(gain).over(Window.partitionBy("test", "rule"))
        )
        .filter(gain == col("best"))
        .groupBy("test", "rule", "certified_level", "good_texts")
        .agg(get(tied_levels, ((size(tied_levels) - 1) / 2).cast("int")).alias("level"))
    )


def _sum(column: str) -> Column:
    return F.sum(column).alias(column)
