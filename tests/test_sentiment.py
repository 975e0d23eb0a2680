"""Test sentiment scorers and batch scoring using synthetic review summaries."""

from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from starloom import schemas
from starloom.plans.fact import review_fact
from starloom.sentiment import batches
from starloom.sentiment.keywords import with_keyword_sentiment
from starloom.sentiment.polarity import Lexicon
from starloom.sentiment.queries import relabel_stored_reviews
from starloom.sentiment.relabelling import repair_labels
from starloom.sources.dataset import scan_table
from tests import awkward
from tests.support import assert_same_rows, create_df, plan, supplied, collect_tuples


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_keyword_sentiment_labels(spark):
    cases = {
        "This product is AMAZING!": "Positive",
        "GREAT, love it, bad zip": "Positive",
        "gloves": "Positive",
        "badge 👎": "Negative",
        **dict.fromkeys(["not good", "unhappy", "good good bad", "It fits"], "Neutral"),
        **dict.fromkeys([None, "", "\t\N{NO-BREAK SPACE}"]),
    }
    assert (
        dict(collect_tuples(with_keyword_sentiment(texts(spark, cases), "text")))
        == cases
    )


def test_batch_scorer_matches_keyword_sentiment(spark):
    df = texts(spark, [None, *awkward.TEXTS])
    expected = collect_tuples(with_keyword_sentiment(df, "text"))
    for enrich in (batches.enrich_batched, batches.enrich_distinct):
        assert_same_rows(
            collect_tuples(enrich(df, "text", batches.keyword_scorer)), expected
        )


@pytest.mark.parametrize("max_inline_words", [100, 2])
def test_polarity_rules_with_small_and_large_lexicon(
    spark, awkward_dir, max_inline_words
):
    cases = {
        "Élégant": (1, 0.61, "Positive"),
        "good good good": (3, 0.6, "Neutral"),
        "poor": (1, -0.6, "Neutral"),
        "not... good": (1, -0.3, "Neutral"),
        "not so good": (1, 0.6, "Neutral"),
        "not very good": (1, 0.78, "Positive"),
        "very perfect": (1, 1.0, "Positive"),
        "awful bad": (2, -0.94, "Negative"),
        "plain nice fit": (1, 0.0, "Neutral"),
        "?": (0, 0.0, "Neutral"),
        "filler " * 50_000 + "bad": (1, -0.7, "Negative"),
        **dict.fromkeys([None, " "], (None, None, None)),
    }
    lexicon = Lexicon(
        scan_table(spark, awkward_dir, "sentiment_lexicon"), max_inline_words
    )
    scored_df = lexicon.score(texts(spark, cases), "text")
    assert {row[0]: row[1:] for row in collect_tuples(scored_df)} == cases
    assert ("Exchange" in plan(scored_df)) == (max_inline_words == 2)


def test_scorer_failure_affects_only_its_own_batch(spark):
    def scorer(batch):
        if "500" in batch:
            raise ConnectionError("the service is down")
        return [f"{len(batch)} texts"] * len(batch)

    df = spark.range(1001, numPartitions=1).selectExpr("string(id) AS text")
    labels = [
        row.sentiment for row in batches.enrich_batched(df, "text", scorer).collect()
    ]
    assert labels == ["500 texts"] * 500 + [None] * 500 + ["1 texts"]


def test_deliveries_are_scored_in_line_order(spark):
    lines = [(9, "NONE"), (2, "b"), (5, None), (1, "a"), (7, "c")]
    rows = [
        {"line_id": i, "delivered_at": datetime(2025, 1, 1), "summary": s}
        for i, s in lines
    ]
    feed_df = create_df(spark, schemas.REVIEW_FEED_SCHEMA, *rows)

    scored_df = batches.score_deliveries(
        feed_df, "summary", lambda batch: batch[::-1], batch_size=3
    )

    actual = sorted(
        collect_tuples(scored_df.select("line_id", "batch_no", "sentiment"))
    )
    assert actual == [(1, 1, ""), (2, 1, "b"), (5, 1, "a"), (7, 2, None), (9, 2, "c")]
    with pytest.raises(PythonException, match="returned 0 labels"):
        batches.score_deliveries(feed_df, "summary", lambda batch: []).collect()


def test_textblob_scorer_uses_exclusive_thresholds(monkeypatch):
    # Stub the optional textblob package so that each text is parsed as its polarity score.
    textblob_stub = SimpleNamespace(
        TextBlob=lambda text: SimpleNamespace(polarity=float(text)),
        __spec__="installed",
    )
    monkeypatch.setitem(batches.sys.modules, "textblob", textblob_stub)
    name, scorer = batches.get_default_scorer()
    assert name == "textblob"
    labels = scorer(["0.61", "0.6", "-0.6", "-0.61", " ", "fails"])
    assert labels == ["Positive", "Neutral", "Neutral", "Negative", "none", "none"]


@pytest.mark.parametrize("max_inline_words", [100, 1])
def test_lexicon_of_any_size_rejects_duplicate_words(spark, max_inline_words):
    rows = [{"word": "fine", "polarity": Decimal(value)} for value in ("0.9", "0.1")]
    with pytest.raises(ValueError, match="'fine' 2 times"):
        Lexicon(create_df(spark, schemas.LEXICON_SCHEMA, *rows), max_inline_words)


def test_scorer_timeout_affects_only_its_own_batch(spark):
    scorer = batches.with_simulated_hang(batches.keyword_scorer, "3")
    df = spark.range(6, numPartitions=1).selectExpr("string(id) AS text")
    scored_df = batches.enrich_batched(
        df, "text", scorer, 2, time_limit=1, timed_out_as="late"
    )
    scored_batch = [("Neutral", False)] * 2
    timed_out_batch = [(None, True)] * 2
    assert (
        collect_tuples(scored_df.drop("text"))
        == scored_batch + timed_out_batch + scored_batch
    )


@pytest.mark.parametrize("folder", ["sf0.01", "awkward"])
def test_relabelling_updates_fact_table_despite_scorer_timeouts(
    spark, awkward_dir, folder
):
    data_dir = awkward_dir if folder == "awkward" else supplied(folder)
    fact_df = review_fact(scan_table(spark, data_dir, "landed_reviews"))
    lexicon = Lexicon(scan_table(spark, data_dir, "sentiment_lexicon"))
    expected = lexicon.score(
        fact_df.withColumnRenamed("sentiment", "old"), "review_summary"
    ).collect()
    _, longest_summary = min(
        (-len(row.review_summary or ""), row.review_summary or "") for row in expected
    )

    rows = relabel_stored_reviews(spark, data_dir).collect()

    assert_same_rows(
        [row[:3] for row in rows],
        [(r.review_sk, r.old, r.sentiment or "None") for r in expected],
    )
    hanging_keys = {
        row.review_sk for row in expected if row.review_summary == longest_summary
    }
    timed_out_keys = {row.review_sk for row in rows if row.timed_out}
    assert hanging_keys <= timed_out_keys and len(timed_out_keys) <= 500 * len(
        hanging_keys
    )


def test_repair_backfills_only_missing_labels_and_is_idempotent(spark, warehouse):
    stored_reviews = [
        ("bad", None),
        ("nan", None),
        (" ", None),
        (None, None),
        ("bad", "mixed"),
    ]
    rows = [
        {
            "reviewer_id": f"R{index}",
            "product_id": "P1",
            "unix_review_timestamp": datetime(2025, 1, 1),
            "rating": Decimal(index),
            "review_summary": summary,
            "sentiment": label,
        }
        for index, (summary, label) in enumerate(stored_reviews)
    ]
    landing_table = warehouse.landed_reviews
    landing_table.append(create_df(spark, schemas.LANDED_REVIEWS_SCHEMA, *rows))
    rows_without_sentiment = collect_tuples(landing_table.read().drop("sentiment"))

    assert [repair_labels(warehouse).count() for _ in range(2)] == [2, 0]

    labels = [
        row.sentiment for row in landing_table.read().orderBy("reviewer_id").collect()
    ]
    assert labels == ["Negative", "Neutral", None, None, "mixed"]
    assert_same_rows(
        collect_tuples(landing_table.read().drop("sentiment")), rows_without_sentiment
    )
