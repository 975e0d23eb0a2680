"""A text classifier that trains in a single pass, with no minimum term frequency."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    when,
)

from starloom.functions.text import bigrams, words
from starloom.learning.bayes import NaiveBayes
from starloom.operators.joins import lookup_join
from starloom.operators.sizing import repartition_if_small
from starloom.scratch import materialize


@dataclass(frozen=True)
class TextClassifier:
    """Naive Bayes classifier over the distinct terms of each text.

    Training only aggregates counts, so the model does not depend on how the input is partitioned.
    """

    model: NaiveBayes
    use_word_pairs: bool

    @classmethod
    def train(
        cls, examples: DataFrame, smoothing: float = 1.0, use_word_pairs: bool = False
    ) -> "TextClassifier":
        """Train on rows of `text` and `label`. `use_word_pairs` adds bigrams to capture negation."""
        weighted_df = examples.groupBy("text", "label").agg(count("*").alias("weight"))
        return cls(
            NaiveBayes.fit(_with_terms(weighted_df, use_word_pairs), smoothing),
            use_word_pairs,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a classifier written by `save`."""
        smoothing, use_word_pairs = spark.read.parquet(f"{path}/settings").first()
        return cls(
            NaiveBayes(spark.read.parquet(f"{path}/counts"), smoothing), use_word_pairs
        )

    def save(self, path: str) -> None:
        """Save the classifier to a new directory."""
        counts = self.model.counts
        counts.write.parquet(f"{path}/counts")
        settings = {
            "smoothing": self.model.smoothing,
            "use_word_pairs": self.use_word_pairs,
        }
        setting_cols = [lit(value).alias(name) for name, value in settings.items()]
        counts.sparkSession.range(1, numPartitions=1).select(
            *setting_cols
        ).write.parquet(f"{path}/settings")

    def predict(
        self,
        df: DataFrame,
        column: str,
        output_col: str = "sentiment",
        default: str | None = None,
    ) -> DataFrame:
        """Set `output_col` to the predicted label of a text column.

        Null text gets a null label, and an untrained model predicts `default`. Each distinct text
        is scored once. With its default arguments, this method can be passed to a load as its
        labeller.
        """
        keyed_df = materialize(df.withColumn("_text_id", sha2(column, 256)))
        texts = (
            keyed_df.select("_text_id", column)
            .toDF("text_id", "text")
            .dropna()
            .distinct()
        )
        labels = self.model.classify(
            _with_terms(repartition_if_small(texts), self.use_word_pairs)
        )
        label = when(col(column).isNotNull(), coalesce("_label", lit(default)))
        passthrough_cols = [name for name in df.columns if name != output_col]
        labelled_df = lookup_join(
            keyed_df, labels.toDF("_text_id", "_label"), ["_text_id"]
        )
        return labelled_df.select(*passthrough_cols, label.alias(output_col))


def _with_terms(df: DataFrame, use_word_pairs: bool) -> DataFrame:
    terms = concat("words", bigrams(col("words"))) if use_word_pairs else col("words")
    tokenized_df = df.withColumn("words", words(coalesce("text", lit(""))))
    return tokenized_df.withColumn("terms", array_distinct(terms))
