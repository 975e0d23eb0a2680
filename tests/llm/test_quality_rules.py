"""Tests for text quality signals, the binomial test, and cutoff calibration."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from starloom.llm import queries
from starloom.llm.binomial import binomial_cdf
from starloom.llm.quality_rules import (
    RiskControl,
    Rule,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_document_quality,
    compute_document_signals,
)
from starloom.llm.statements import TEXT_SIGNALS_SQL
from starloom.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_match_sql,
    documents,
    collect_document_rows,
    prose,
    split_words,
    table,
)
from tests.support import plan, read_rows, supplied, collect_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def exact_binomial_cdf(successes, trials, probability=Fraction(1, 20)):
    counts = range(min(successes, trials) + 1)
    terms = (
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in counts
    )
    return float(sum(terms))


def compute_expected_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_text_with_symbols(seed, num_symbols):
    """Generate 40 five-letter words with a symbol ratio of `num_symbols / (200 + num_symbols)`."""
    rng = random.Random(seed)
    return (
        " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))
        + "#" * num_symbols
    )


def test_signals_match_reference_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "😀# ",
        "\r\n",
        "\xa0",
        "<|>\t",
        "\x0b",
        " ",
    ]
    texts = ["".join(rng.choices(fragments[: 4 + n % 8], k=n)) for n in range(150)]
    texts += [None, "", "x " * 8, "x " * 9, f"{prose(1, 60_000)} {prose(1, 30)}"]
    signals_df = compute_document_signals(documents(spark, enumerate(texts)))
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = sorted(collect_tuples(signals_df.select("doc_id", *signal_columns)))
    assert actual == [
        (n, *compute_expected_signals(text)) for n, text in enumerate(texts)
    ]
    assert not any(node in plan(signals_df) for node in ("Python", "Arrow", "Pandas"))


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (k, n) for n in (0, 1, 20, 21, 59, 400, 3000) for k in (0, 1, 7, 120, 150, 400)
    ]
    cases_df = table(spark, "k long, n long", [*cases, (50_000_000, 1_000_000_000)])
    *actual, large_n_cdf = [
        p for (p,) in cases_df.select(binomial_cdf(col("k"), col("n"), 0.05)).collect()
    ]
    assert actual == pytest.approx(
        [exact_binomial_cdf(*case) for case in cases], rel=1e-9, abs=0
    )
    assert large_n_cdf == pytest.approx(0.5, abs=1e-3)


def test_each_stratum_certifies_highest_level_passing_bonferroni_corrected_test(spark):
    # In the "code" stratum, good texts have up to 99 symbols. Bad texts have 40 and outnumber
    # them, so only the false rejection bound prevents lowering the cutoff to reject the bad ones.
    cases = [("code", n % 100, 1) for n in range(300)] + [("code", 40, 0)] * 400
    cases += [("prose", 0, 1)] * 100 + [("prose", 40, 0)] * 10
    cases += [("rare", 0, 1)] * 50 + [(None, 0, 1)] * 50
    rows = [
        (n, make_text_with_symbols(n, num_symbols), lang)
        for n, (lang, num_symbols, _) in enumerate(cases)
    ]
    labels_df = table(
        spark, LABEL_SCHEMA, [(n, case[2]) for n, case in enumerate(cases)]
    )
    risk_control = RiskControl(rules=[Rule("symbols", "n_symbols", "word_chars", 0.01)])
    signals_df = materialize(compute_document_signals(documents(spark, rows)))
    cutoffs = {
        row.stratum.name: row
        for row in calibrate_cutoffs(signals_df, labels_df, risk_control).collect()
    }

    def count_false_rejections(level):
        return sum(
            n % 100 / (200 + n % 100) > 0.01 ** (level / 100) for n in range(300)
        )

    passing = [
        level
        for level in range(101)
        if exact_binomial_cdf(count_false_rejections(level), 300) <= 0.05 / 3
    ]
    assert (
        cutoffs["code"].certified_level == max(passing)
        and cutoffs["code"].cutoff > 40 / 240
    )
    assert (
        cutoffs["prose"].certified_level == 100 and cutoffs["prose"].cutoff < 40 / 240
    )
    assert {name for name, row in cutoffs.items() if row.pooled} == {"rare", None}
    assert cutoffs["rare"].good_texts == 100


def test_calibration_deduplicates_texts(spark):
    rows = [(n, make_text_with_symbols(0, 0), "en") for n in range(200)] + [
        (200, make_text_with_symbols(1, 90), "en")
    ]
    labels_df = table(spark, LABEL_SCHEMA, [(n, int(n < 200)) for n in range(201)])
    assert all(
        row.kept
        for row in evaluate_document_quality(
            documents(spark, rows), labels_df
        ).collect()
    )


def test_drops_low_quality_rows_and_preserves_clean_rows(spark, as_if_large):
    clean = [(n, make_text_with_symbols(n, 0), "en", "web") for n in range(80)]
    clean += [clean[0], (None, make_text_with_symbols(80, 0), "en", None)]
    unlabelled_stratum = [(81, make_text_with_symbols(81, 90), "xx", "web")]
    symbol_heavy = [
        (82, make_text_with_symbols(82, 90), "en", "web"),
        (None, make_text_with_symbols(83, 90), "en", None),
    ]
    repetitive = [
        (84, "ten words that are said over and over and again " * 4, "en", "web")
    ]
    labels = [
        *[(n, 1) for n in range(80)],
        (1, 1),
        (2, 0),
        (82, 0),
        (81, None),
        (None, 1),
    ]
    docs_df = documents(
        spark,
        clean + unlabelled_stratum + symbol_heavy + repetitive + EDGE_CASE_DOCUMENTS,
    )
    filtered_df = drop_low_quality(docs_df, table(spark, LABEL_SCHEMA, labels))
    assert Counter(collect_document_rows(filtered_df)) == Counter(
        clean + unlabelled_stratum
    )


def test_empty_documents_or_labels(spark):
    empty_labels_df = table(spark, LABEL_SCHEMA, [])
    assert (
        evaluate_document_quality(documents(spark, []), empty_labels_df).collect() == []
    )
    result_df = evaluate_document_quality(
        documents(spark, [(1, make_text_with_symbols(1, 90)), (2, "")]), empty_labels_df
    )
    assert sorted(collect_tuples(result_df.select("doc_id", "kept"))) == [
        (1, True),
        (2, False),
    ]


def test_signals_match_sql_on_supplied_dataset(spark):
    data_dir = supplied("sf0.01")
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_columns_match_sql(result_df, TEXT_SIGNALS_SQL, data_dir)
    assert result_df.where("base_failed AND kept").isEmpty()


def test_false_rejection_bound_holds_on_held_out_labels(spark):
    data_dir = supplied("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").join(
        labels_df, "doc_id", "left_semi"
    )
    result_df = evaluate_document_quality(
        docs_df, labels_df.where("doc_id % 2 = 0")
    ).where("NOT base_failed")
    kept_by_id = dict(
        collect_tuples(result_df.where("doc_id % 2 = 1").select("doc_id", "kept"))
    )
    held_out_labels = [
        label
        for label in read_rows(data_dir, "labels")
        if label["doc_id"] in kept_by_id
    ]
    confusion = Counter(
        (label["quality"], kept_by_id[label["doc_id"]]) for label in held_out_labels
    )
    assert confusion[1, False] < 0.01 * confusion[1, True]
    assert confusion[0, True] < 0.1 * confusion[0, False]
