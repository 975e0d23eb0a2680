"""Batched sentiment labelling with any Python scorer, such as a model or a service client.

A scorer runs on the executors, takes a list of texts and returns their labels in the same order.
If a call raises or times out, only that batch is left unlabelled. A call that returns the wrong
number of labels fails the job, because its labels can no longer be matched to reviews.
"""

import importlib.util
import logging
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, wait
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, ceil, col

from starloom import schemas
from starloom.operators.joins import lookup_join
from starloom.operators.ordered import OrderedGroups
from starloom.sentiment.keywords import (
    NEGATIVE,
    NEGATIVE_KEYWORDS,
    NEUTRAL,
    POSITIVE,
    POSITIVE_KEYWORDS,
)
from starloom.sentiment.polarity import (
    SCORE_SCALE,
    LABEL_THRESHOLD,
    DEFAULT_FACTOR,
    Lexicon,
)

# Pickle this module by value so that Python workers can run it without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Scorer = Callable[[list[str]], Sequence[str | None]]

BATCH_SIZE = 500
TIME_LIMIT_SECONDS = 30.0
NO_LABEL = "none"


def enrich_batched(
    rows: DataFrame,
    column: str,
    scorer: Scorer,
    batch_size: int = BATCH_SIZE,
    time_limit: float = TIME_LIMIT_SECONDS,
    timed_out_as: str | None = None,
) -> DataFrame:
    """Set `sentiment` from a text column, batching rows within each partition to avoid a shuffle.

    If `timed_out_as` is given, add a column of that name flagging rows whose batch timed out.
    """

    @arrow_udf("sentiment string, timed_out boolean")
    def score_udf(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            labels, timed_out = [], []
            for start in range(0, len(chunk), batch_size):
                result = _score_with_timeout(
                    scorer, chunk.slice(start, batch_size).to_pylist(), time_limit
                )
                labels += result.labels
                timed_out += [result.timed_out] * len(result.labels)
            fields = [pa.array(labels, pa.string()), pa.array(timed_out, pa.bool_())]
            yield pa.StructArray.from_arrays(fields, ["sentiment", "timed_out"])

    output_columns = {"sentiment": col("_answer.sentiment")}
    if timed_out_as:
        output_columns[timed_out_as] = col("_answer.timed_out")
    scored_df = rows.withColumn("_answer", score_udf.asNondeterministic()(column))
    return scored_df.withColumns(output_columns).drop("_answer")


def enrich_distinct(
    rows: DataFrame, column: str, scorer: Scorer, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Like `enrich_batched`, but deduplicate texts before scoring. Intended for slow scorers."""
    labels = enrich_batched(
        rows.select(column).dropna().distinct(), column, scorer, batch_size
    )
    return lookup_join(rows.drop("sentiment"), labels, [column])


def score_deliveries(
    feed: DataFrame,
    column: str,
    scorer: Scorer,
    batch_size: int = BATCH_SIZE,
    time_limit: float = TIME_LIMIT_SECONDS,
) -> DataFrame:
    """Label a feed in deterministic batches of consecutive lines from the same delivery.

    Returns `line_id`, `delivered_at`, `batch_no`, `batch_failed` and `sentiment`, so a failed
    batch can be identified and retried.
    """

    def score_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("line_id")
        result = _score_with_timeout(scorer, batch[column].to_pylist(), time_limit)
        return (
            batch.select(["line_id", "delivered_at", "batch_no"])
            .append_column("batch_failed", pa.repeat(result.failed, len(batch)))
            .append_column("sentiment", pa.array(result.labels, pa.string()))
        )

    lines = feed.select("line_id", "delivered_at", column)
    ordered_groups = OrderedGroups.slicing_all(lines, ["delivered_at"], ["line_id"])
    numbered_df = ordered_groups.numbered("place").rows
    output_schema = schemas.schema(
        line_id=schemas.LONG,
        delivered_at=schemas.TIMESTAMP,
        batch_no=schemas.LONG,
        batch_failed=schemas.BOOLEAN,
        sentiment=schemas.STRING,
    )
    batches = numbered_df.withColumn("batch_no", ceil(col("place") / batch_size)).drop(
        "place"
    )
    return batches.groupBy("delivered_at", "batch_no").applyInArrow(
        score_batch, output_schema
    )


def keyword_scorer(texts: list[str]) -> list[str]:
    """Label a batch of texts by their positive and negative keyword counts."""

    def net_keyword_hits(text: str) -> int:
        contains = text.lower().__contains__
        return sum(map(contains, POSITIVE_KEYWORDS)) - sum(
            map(contains, NEGATIVE_KEYWORDS)
        )

    return _label_texts(texts, net_keyword_hits, threshold=0)


def textblob_scorer(texts: list[str]) -> list[str]:
    """Label texts by TextBlob polarity. Requires the optional `textblob` package on executors."""
    from textblob import TextBlob

    def label_text(text: str) -> str:
        try:
            return _label_texts(
                [text], lambda t: TextBlob(t).polarity, LABEL_THRESHOLD / SCORE_SCALE
            )[0]
        except Exception as error:
            logging.getLogger(__name__).warning("A text stays unlabelled: %r", error)
            return NO_LABEL

    return list(map(label_text, texts))


def make_lexicon_scorer(lexicon: Lexicon) -> Scorer:
    """Create a batch scorer that produces the same labels as `Lexicon.score`."""
    entries = lexicon.as_mapping()

    def mean_score(text: str) -> float:
        normalized = (
            c if c.isalpha() or c.isdecimal() or c == "'" else " " for c in text.lower()
        )
        scores, factor = [], None
        for word in "".join(normalized).split():
            polarity, next_factor = entries.get(word, (None, None))
            if polarity is not None:
                scaled = polarity * (DEFAULT_FACTOR if factor is None else factor)
                scores.append(max(-SCORE_SCALE, min(SCORE_SCALE, scaled)))
            factor = next_factor
        return sum(scores) / max(len(scores), 1)

    return lambda texts: _label_texts(texts, mean_score, LABEL_THRESHOLD)


def get_default_scorer() -> tuple[str, Scorer]:
    """Return the default scorer's name and function: TextBlob if installed, otherwise keywords."""
    if importlib.util.find_spec("textblob"):
        return "textblob", textblob_scorer
    return "keyword", keyword_scorer


def with_length_limit(scorer: Scorer, max_length: int) -> Scorer:
    """Wrap `scorer` to reject a batch with any text over `max_length` rather than truncate it."""

    def limited_scorer(texts: list[str]) -> Sequence[str | None]:
        if max(map(len, texts)) > max_length:
            raise ValueError(f"A text is longer than {max_length} characters")
        return scorer(texts)

    return limited_scorer


def with_simulated_hang(scorer: Scorer, text: str | None) -> Scorer:
    """Wrap `scorer` to hang on any batch containing `text`, simulating an unresponsive service."""

    def hanging_scorer(texts: list[str]) -> Sequence[str | None]:
        if text in texts:
            threading.Event().wait()
        return scorer(texts)

    return hanging_scorer


class _ScorerResult(NamedTuple):
    labels: list[str | None]
    failed: bool = False
    timed_out: bool = False


def _score_with_timeout(
    scorer: Scorer, texts: list[str | None], time_limit: float
) -> _ScorerResult:
    """Score one batch on a daemon thread, which is left running if it times out."""
    future = Future()
    logger = logging.getLogger(__name__)

    def run_scorer() -> None:
        try:
            future.set_result(list(scorer([text or "" for text in texts])))
        except Exception as error:
            future.set_exception(error)

    threading.Thread(target=run_scorer, daemon=True).start()
    if not wait([future], time_limit).done:
        logger.warning(
            "%d texts stay unlabelled: no answer in %g seconds", len(texts), time_limit
        )
        return _ScorerResult([None] * len(texts), failed=True, timed_out=True)
    if (error := future.exception()) and not isinstance(error, ImportError):
        logger.warning("%d texts stay unlabelled: %r", len(texts), error)
        return _ScorerResult([None] * len(texts), failed=True)
    labels = future.result()
    if len(labels) != len(texts):
        raise ValueError(
            f"The scorer returned {len(labels)} labels for {len(texts)} texts"
        )
    return _ScorerResult(
        [None if (label or "").lower() == NO_LABEL else label for label in labels]
    )


def _label_texts(
    texts: list[str], score_fn: Callable[[str], float], threshold: float
) -> list[str]:
    def to_label(score: float) -> str:
        return (
            NEUTRAL if abs(score) <= threshold else POSITIVE if score > 0 else NEGATIVE
        )

    return [to_label(score_fn(text)) if _has_text(text) else NO_LABEL for text in texts]


def _has_text(text: str) -> bool:
    """Mirror the `has_text` column function; only Python treats ASCII separators as whitespace."""
    return any(not char.isspace() or "\x1c" <= char <= "\x1f" for char in text)
