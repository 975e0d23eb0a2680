"""Tests that the sharded Kneser-Ney model's perplexities match a reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import byte_grams, perplexity, queries
from starloom.llm.byte_grams import iter_ngram_chunks
from starloom.llm.kneser_ney import KneserNey
from starloom.llm.perplexity import (
    classify_by_perplexity,
    score_documents,
    filter_trusted_documents,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose, table
from tests.support import assert_same_rows, read_rows, supplied, collect_tuples

ORDER = 4
TRUSTED_DOCUMENTS = [(n, prose(n, 30), "en") for n in range(20)]
TRUSTED_DOCUMENTS += [
    (n, prose(n, 30, "да ни ко вер сту ля"), "ru") for n in range(20, 30)
]
TRUSTED_DOCUMENTS += [
    (30, "ab", None),
    (30, "ab", None),
    (31, None, "en"),
    (32, "", "de"),
]


def get_padded_ngrams(text, order):
    padded = b"\xfe" * (order - 1) + text.encode() + b"\xff"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


class ReferenceKneserNeyModel:
    """In-memory reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        counts = Counter(
            ngram for text in texts for ngram in get_padded_ngrams(text, ORDER)
        )
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(ORDER, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = [0, *self.estimate(Counter(counts.values()))]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(n):
        if n[1] and n[2] and n[3]:
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return discounts
        return [0.5, 1, 1.5]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (next_counts := self.following.get(ngram[:-1])):
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(freq, 3)] for freq in next_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text):
        probabilities = list(map(self.probability, get_padded_ngrams(text, ORDER)))
        return round(math.exp(-np.log(probabilities).mean()), 9)


@pytest.fixture(scope="module")
def model(spark):
    return KneserNey.train(documents(spark, TRUSTED_DOCUMENTS), ORDER)


@pytest.mark.parametrize("order", [1, 3, 7])
def test_chunks_contain_each_ngram_exactly_once(monkeypatch, order):
    monkeypatch.setattr(byte_grams, "CHUNK_BYTES", 16)
    texts = ["", "é", "x" * 15, "y" * 16, prose(0, 30), "\x00z"]
    ngrams_by_text = defaultdict(list)
    for chunk in iter_ngram_chunks((text.encode() for text in texts), order):
        for text_index, ngrams in zip(
            chunk.owners, np.split(chunk.grams, chunk.starts[1:])
        ):
            ngrams_by_text[text_index] += [
                ngram.to_bytes(order, "big") for ngram in ngrams.tolist()
            ]
    assert list(ngrams_by_text.values()) == [
        get_padded_ngrams(text, order) for text in texts
    ]


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark, model):
    contexts = [int.from_bytes(context, "big") for context in (b"ken", b"?en", b"???")]
    rows = [("en", context << 8 | byte) for context in contexts for byte in range(256)]
    scored_df = model.with_log_probability(
        table(spark, "language string, gram long", rows)
    )
    totals = Counter()
    for _, ngram, log_probability in scored_df.collect():
        totals[ngram >> 8] += math.exp(log_probability)
    assert list(totals.values()) == pytest.approx([1, 1, 1])


def test_perplexities_match_reference_across_multiple_blocks(spark, model, as_if_large):
    reference_models = {
        lang: ReferenceKneserNeyModel(
            [row[1] for row in TRUSTED_DOCUMENTS if row[2] == lang and row[1]]
        )
        for lang in ("en", "ru", None)
    }
    assert reference_models["en"].discounts[ORDER] != [0, 0.5, 1, 1.5]
    rows = [(n, prose(n, n), "en") for n in range(40)] + [(40, prose(1, 8000), "en")]
    rows += [
        (41, "ни верко", "ru"),
        (42, "#$% wrong", "ru"),
        (43, "abc", None),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = [
        (
            doc_id,
            (
                reference_models[lang].perplexity(text)
                if text and lang in reference_models
                else None
            ),
        )
        for doc_id, text, lang, *_ in rows
    ]
    scored_df = score_documents(documents(spark, rows), model, block_bytes=5000)
    assert_same_rows(collect_tuples(scored_df.select("doc_id", "perplexity")), expected)


def test_quantile_cutoff_is_computed_per_language(spark, model):
    rows = [(n, prose(n + 100, 60), "en") for n in range(12)]
    rows += [(n, "tied XQ copies", "en") for n in range(12, 18)] + [(18, "#$%&", "en")]
    rows += [(n, prose(n, 9), "ru") for n in range(20, 30)]
    rows += [(30, None, "en"), (31, "", "ru"), (32, "no model for this", "de")]
    results = classify_by_perplexity(
        documents(spark, rows), model, keep_quantile=0.8
    ).collect()
    for language, rank in [("en", 16), ("ru", 8)]:
        language_rows = [
            row for row in results if row.language == language and row.perplexity
        ]
        assert {row.cutoff for row in language_rows} == {
            sorted(row.perplexity for row in language_rows)[rank - 1]
        }
    dropped_ids = sorted(row.doc_id for row in results if not row.kept)
    assert len(results) == len(rows) and len(dropped_ids) == 5
    assert [doc_id for doc_id in dropped_ids if not 20 <= doc_id < 30] == [18, 30, 31]


@pytest.mark.parametrize("limit", [0, 100])
def test_filters_trusted_documents_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(perplexity, "MAX_BROADCAST_IDS", limit)
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, None),
        (None, 1, 0),
    ]
    labels_df = table(spark, "doc_id long, quality int, toxic int", rows)
    trusted_df = filter_trusted_documents(
        documents(spark, TRUSTED_DOCUMENTS), labels_df
    )
    assert sorted(row.doc_id for row in trusted_df.collect()) == [1, 5]


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        classify_by_perplexity(empty_df, KneserNey.train(empty_df, 2)).collect() == []
    )


def test_low_quality_documents_have_high_perplexity_on_supplied_dataset(spark):
    data_dir = supplied("sf0.01")
    kept_by_id = dict(
        collect_tuples(
            queries.document_perplexities(spark, data_dir).select("doc_id", "kept")
        )
    )
    confusion = Counter(
        (row["quality"], kept_by_id[row["doc_id"]])
        for row in read_rows(data_dir, "labels")
    )
    assert len(kept_by_id) == 1000
    assert confusion[1, False] < 0.03 * confusion[1, True]
    assert confusion[0, False] > 0.4 * (confusion[0, False] + confusion[0, True])
