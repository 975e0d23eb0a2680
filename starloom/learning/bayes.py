"""Multinomial naive Bayes with the model stored as a DataFrame, to scale to any vocabulary size."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    log1p,
    map_from_entries,
    struct,
    transform,
    when,
)

from starloom.operators.joins import lookup_join
from starloom.scratch import materialize, materialize_with_count

# Sentinel term added to every document, so its count is the number of training examples.
DOC_COUNT_TERM = "<text>"
# Log scores are summed as integer multiples of this unit, so summation order cannot change a label.
_FIXED_POINT_UNIT = 1e-9


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes classifier. `counts` holds the `count` of examples per `term` and `label`."""

    counts: DataFrame
    smoothing: float

    @classmethod
    def fit(cls, training_df: DataFrame, smoothing: float) -> "NaiveBayes":
        """Fit the model on rows of distinct `terms` and a `label`, weighted by `weight`."""
        terms_df = training_df.select("label", "weight", _explode_terms().alias("term"))
        counts_df = terms_df.groupBy("term", "label").agg(
            F.sum("weight").alias("count")
        )
        return cls(materialize(counts_df), smoothing)

    def classify(self, documents_df: DataFrame) -> DataFrame:
        """Predict the most likely `label` for each `text_id` from its distinct `terms`.

        Out-of-vocabulary terms are ignored and ties go to the smaller label. The result is empty
        if the model has no training examples. Only one row per label is collected to the driver.
        """
        doc_count = F.max(when(col("term") == DOC_COUNT_TERM, col("count")))
        label_totals = sorted(
            self.counts.groupBy("label").agg(F.sum("count"), doc_count).collect()
        )
        if not label_totals:
            null_label = (
                lit(None).cast(self.counts.schema["label"].dataType).alias("label")
            )
            return documents_df.select("text_id", null_label).limit(0)

        labels = lit([label for label, *_ in label_totals])
        log_lift = F.round(
            log1p(col("count") / self.smoothing) / _FIXED_POINT_UNIT
        ).cast("long")
        lifts_df, vocab_size = materialize_with_count(
            self.counts.groupBy("term")
            .agg(
                map_from_entries(collect_list(struct("label", log_lift))).alias("lifts")
            )
            .withColumn("lifts", transform(labels, lambda label: col("lifts")[label]))
        )
        scores = []
        for label_index, (_, term_count, doc_count) in enumerate(label_totals):
            log_prior = round(math.log(doc_count + self.smoothing) / _FIXED_POINT_UNIT)
            unseen_log_prob = round(
                -math.log(term_count / self.smoothing + vocab_size) / _FIXED_POINT_UNIT
            )
            scores.append(
                log_prior
                + F.sum(unseen_log_prob + coalesce(col("lifts")[label_index], lit(0)))
            )

        best_position = array_position("scores", array_max("scores")).cast("int")
        terms_df = documents_df.select("text_id", _explode_terms().alias("term"))
        return (
            lookup_join(terms_df, lifts_df, ["term"], "inner")
            .groupBy("text_id")
            .agg(array(*scores).alias("scores"))
            .select("text_id", element_at(labels, best_position).alias("label"))
        )


def _explode_terms() -> Column:
    return explode(array_prepend("terms", DOC_COUNT_TERM))
