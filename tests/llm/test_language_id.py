"""Tests for training the language identifier and rejecting low-confidence predictions."""

import zlib
from collections import Counter

import numpy as np
import pytest

from starloom.llm import queries, subword_model
from starloom.llm.language_id import LanguageIdentifier
from starloom.llm.subword_model import tokenize_words, subwords
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import read_rows, supplied, collect_tuples

# Synthetic languages. The first two share half their syllables, so single words can be ambiguous.
SYLLABLES = {
    "aa": "ta ri mo ken sal u pe dor",
    "bb": "ta ri mo ken zwi ök gla fru",
    "cc": "да ни ко вер сту ля",
}
TRAINING_ROWS = [
    (n, prose(n, 40, SYLLABLES[lang]), lang) for lang in SYLLABLES for n in range(400)
]
TRAINING_ROWS += [(n, "a third of all rows are this text", "aa") for n in range(600)]
TRAINING_ROWS += [
    (1, None, "no text"),
    (2, "1 + 1", "no letter"),
    (3, "no label", None),
]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(documents(spark, TRAINING_ROWS), max_documents=900)


def test_subwords_do_not_cross_word_boundaries():
    # The subwords of " ab " are "a", "b", " a", "ab", "b ", " ab", "ab " and " ab ".
    assert subwords(tokenize_words("AB, ab!")).counts.tolist() == [2] * 8
    assert all(map(np.array_equal, subwords(["ab", "c"]), subwords(["c", "ab"])))


def test_chunked_hashing_preserves_subword_counts(monkeypatch):
    words = prose(0, 100).split()
    expected = subwords(words)
    monkeypatch.setattr(subword_model, "_HASHED_WORDS", 7)
    assert all(map(np.array_equal, subwords(words), expected))


def test_rejection_is_calibrated_on_short_texts(identifier):
    cases = [(lang, n) for lang in SYLLABLES for n in range(1000, 1600)]
    predictions = [
        identifier.guess(prose(n, [1, 2, 4][n % 3], SYLLABLES[lang]))
        for lang, n in cases
    ]
    correct = np.array([pred[0] == lang for pred, (lang, _) in zip(predictions, cases)])
    _, scores, rejected = map(np.array, zip(*predictions))
    assert correct.mean() < correct[~rejected].mean() > 0.97
    assert 0 < rejected.mean() < 0.25
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.03)


def test_rejects_unknown_script(identifier):
    language, _, rejected = identifier.guess("これは学習していない言語の文です")
    assert language in SYLLABLES and rejected


def test_training_sample_is_independent_of_ids_and_row_order(spark, identifier):
    reordered_df = documents(
        spark, [(None, *row[1:]) for row in reversed(TRAINING_ROWS)]
    )
    retrained = LanguageIdentifier.fit(reordered_df, max_documents=900)
    assert retrained.languages == identifier.languages == list(SYLLABLES)
    assert np.array_equal(retrained.model.output, identifier.model.output)


def test_predict_handles_edge_cases_and_uses_full_text(spark, identifier):
    mostly_bb = f"{prose(0, 5000, SYLLABLES['aa'])} {prose(0, 80_000, SYLLABLES['bb'])}"
    rows = [(1, mostly_bb, "aa"), (2, "12 34 😀"), *EDGE_CASE_DOCUMENTS]
    predictions = collect_tuples(identifier.predict(documents(spark, rows)))
    assert Counter(pred[0] for pred in predictions) == Counter(row[0] for row in rows)
    assert {pred[0] for pred in predictions if pred[1:] == ("und", 0, True)} == {
        2,
        9001,
        9002,
        9003,
    }
    assert [pred[1] for pred in predictions if pred[0] == 1] == ["bb"]
    assert all(0 <= pred[2] <= 1 for pred in predictions)


def test_fit_on_empty_input_and_single_document(spark):
    untrained = LanguageIdentifier.fit(documents(spark, []))
    assert untrained.predict(documents(spark, [])).collect() == []
    assert untrained.guess("words") == ("und", 0, True)
    assert LanguageIdentifier.fit(documents(spark, [(1, "a", "xx")])).guess("b") == (
        "xx",
        1,
        False,
    )


def test_held_out_accuracy_on_supplied_dataset(spark):
    data_dir = supplied("sf0.01")
    ground_truth = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(data_dir, "documents")
    }
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(ground_truth)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
