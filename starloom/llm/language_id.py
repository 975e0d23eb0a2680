"""Language identification, trained on the corpus's own labelled documents.

Executors draw a bounded sample and compute its hashed features, and the model (`subword_model`) is
fitted to them. Each document's full text is then scored within its partition, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import to_record_batch, batch_by_size, iter_rows
from starloom.llm.corpus import nested_literal, text_or_empty
from starloom.llm.subword_model import SubwordModel, Subwords, tokenize_words, subwords
from starloom.llm.workers import ship_package
from starloom.operators.keyed import top_n_per_key
from starloom.operators.sizing import repartition_if_small

UNDETERMINED = "und"
# Every Nth sampled document is held out from training and used for calibration.
CALIBRATION_INTERVAL = 5
# In addition to its full text, each sampled document contributes one passage of each of these word
# counts, so that training and calibration also cover short texts.
PASSAGE_WORDS = (1, 2, 4, 12)
# Oversample by this factor first, because the distinct text count is approximate.
_OVERSAMPLING_FACTOR = 1.5
_HASH_RANGE = 2**53
_BATCH_ROWS = 1000

_EXAMPLE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "rank_no": pa.int32(),
        "buckets": pa.binary(),
        "counts": pa.binary(),
    }
)
_PREDICTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier. `model` is None if no `languages` were found in the training data."""

    languages: Sequence[str]
    model: SubwordModel | None

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_documents: int = 2400,
        precision: float = 0.99,
        epochs: int = 3,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on rows with a non-null `lang` and a `text` that contains a letter.

        Samples at most `max_documents` distinct texts by hash, with an equal quota per language, so
        duplicates carry no extra weight and results are deterministic. The rejection threshold is
        calibrated to reach `precision` on the accepted held-out texts and passages.
        """
        ship_package(labelled.sparkSession)
        examples = _sample_per_language(labelled, max_documents, seed).mapInArrow(
            _hash_examples, from_arrow_schema(_EXAMPLE_SCHEMA)
        )
        rows = sorted(examples.collect())
        languages = sorted({row.lang for row in rows})
        if not languages:
            return cls([], None)
        training, held_out = [], []
        for lang, rank_no, buckets, counts in rows:
            features = Subwords(
                np.frombuffer(buckets, np.int32), np.frombuffer(counts, np.float32)
            )
            split = training if rank_no % CALIBRATION_INTERVAL else held_out
            split.append((features, languages.index(lang)))
        model = SubwordModel.train(training, len(languages), epochs, seed)
        return cls(languages, model.calibrated(held_out, precision))

    def guess(self, text: str) -> tuple[str, float, bool]:
        """Return the most likely language, its calibrated probability and a rejection flag."""
        words = tokenize_words(text)
        if not words or self.model is None:
            return UNDETERMINED, 0.0, True
        probabilities = self.model.probabilities(subwords(words))
        score = float(probabilities.max())
        return (
            self.languages[probabilities.argmax()],
            score,
            score < self.model.min_score,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and `rejected` per document, using only `text`.

        Rejected predictions still include the language, and ties are broken by code point order.
        A text that is null or has no letters is rejected as `und` with score 0, as is every text
        if there is no model. Duplicate rows are kept, and empty input produces no rows.
        """
        ship_package(docs.sparkSession)
        broadcast_identifier = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            predictions = (
                (doc_id, *broadcast_identifier.value.guess(text))
                for doc_id, text in iter_rows(batches)
            )
            for rows in batch_by_size(predictions, lambda _: 1, _BATCH_ROWS):
                yield to_record_batch(rows, _PREDICTION_SCHEMA)

        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        return repartition_if_small(texts).mapInArrow(
            predict_batches, from_arrow_schema(_PREDICTION_SCHEMA)
        )


def _sample_per_language(
    labelled: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Sample distinct texts per language by lowest hash: `lang`, `text`, `lot` (hash), `rank_no`."""
    sample_hash = pmod(xxhash64(lit(seed), "text"), lit(_HASH_RANGE))
    eligible = labelled.select("lang", "text", sample_hash.alias("lot")).where(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    language_stats = eligible.groupBy("lang").agg(
        approx_count_distinct("lot"), F.min("lot")
    )
    language_stats = language_stats.take(max_documents + 1)
    if len(language_stats) > max_documents:
        raise ValueError(
            f"{max_documents} documents are fewer than one for each language"
        )
    quota = max_documents // max(len(language_stats), 1)
    thresholds = {
        lang: max(
            min_hash,
            int(_HASH_RANGE * min(_OVERSAMPLING_FACTOR * quota / max(num_texts, 1), 1)),
        )
        for lang, num_texts, min_hash in language_stats
    }
    candidates = eligible.where(
        col("lot") <= nested_literal(thresholds, "map<string,bigint>")[col("lang")]
    )
    return top_n_per_key(candidates.distinct(), ["lang"], ["lot", "text"], quota)


def _hash_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_examples() -> Iterator[tuple]:
        for lang, text, sample_hash, rank_no in iter_rows(batches):
            words = tokenize_words(text)
            starts = np.random.default_rng(sample_hash).integers(
                len(words), size=len(PASSAGE_WORDS)
            )
            passages = [
                words[start : start + length]
                for start, length in zip(starts, PASSAGE_WORDS)
            ]
            for buckets, counts in map(subwords, [words, *passages]):
                yield lang, rank_no, buckets.tobytes(), counts.tobytes()

    for rows in batch_by_size(iter_examples(), lambda _: 1, _BATCH_ROWS):
        yield to_record_batch(rows, _EXAMPLE_SCHEMA)
