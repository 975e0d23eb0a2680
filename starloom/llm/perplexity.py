"""Quality classification by document perplexity under a language model trained on trusted text.

Joining every n-gram in the corpus with the model would shuffle many times the corpus size. Instead,
each language's texts are compressed and hash-partitioned into blocks. Each block's distinct n-grams
are joined with the model's shards, and the resulting log probabilities are cogrouped with the
blocks. A task holds at most one block and its lookup results, regardless of corpus or model size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    isnotnull,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from starloom.llm.arrays import iter_values
from starloom.llm.byte_grams import NgramChunk, iter_ngram_chunks
from starloom.llm.corpus import text_or_empty
from starloom.llm.kneser_ney import KneserNey
from starloom.llm.workers import ship_package
from starloom.operators.joins import lookup_join
from starloom.operators.ordered import OrderedGroups
from starloom.scratch import materialize, materialize_with_count

BLOCK_BYTES = 16 * 2**20
# Broadcast up to this many trusted ids (32 MB); use a shuffle join above that.
MAX_BROADCAST_IDS = 4_000_000
# Maximum number of blocks that share one lookup request for the same n-gram.
_BLOCKS_PER_REQUEST = 1024
_BLOCK_KEY = ["language", "block"]


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that are labelled with `quality` 1 and not flagged as `toxic`."""
    trusted_labels = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    ids, count = materialize_with_count(trusted_labels.select("doc_id").distinct())
    return docs.join(
        broadcast(ids) if count <= MAX_BROADCAST_IDS else ids, "doc_id", "left_semi"
    )


def classify_by_perplexity(
    docs: DataFrame,
    model: KneserNey,
    keep_quantile: float = 0.9,
    language: str = "lang",
) -> DataFrame:
    """Return the output of `score_documents` with a per-language `cutoff` and a `kept` flag.

    The cutoff is the exact `keep_quantile` of the language's perplexities: the smallest one with at
    least this fraction at or below it. Ties at the cutoff are kept. Null and empty texts are never
    kept. Other texts in a language without a model are kept, as there is no score to filter on.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("The quantile must be above 0 and at most 1")
    scores = materialize(score_documents(docs, model, language))
    cutoffs = materialize(
        _compute_quantile_cutoffs(scores.filter(isnotnull("perplexity")), keep_quantile)
    )
    is_kept = coalesce(col("perplexity") <= col("cutoff"), col("n_bytes") > 0)
    return lookup_join(scores, cutoffs, ["language"]).withColumn("kept", is_kept)


def score_documents(
    docs: DataFrame,
    model: KneserNey,
    language: str = "lang",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `language` ('' for null), `n_bytes` and `perplexity` for each document.

    Perplexity is per byte, including the end-of-text marker, and is rounded to nine decimals so
    that duplicates tie. It is null for null or empty texts and for languages without a model.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    ship_package(docs.sparkSession)
    order = model.order

    def extract_distinct_ngrams(block: pa.Table) -> pa.Table:
        ngrams = pa.array([], pa.int64())
        for chunk in _iter_block_ngrams(block, order):
            ngrams = pa.chunked_array([ngrams, chunk.grams]).unique()
        key_columns = {
            name: pa.repeat(block[name][0], len(ngrams)) for name in _BLOCK_KEY
        }
        return pa.table({**key_columns, "gram": ngrams})

    blocks = _assign_blocks(docs, language, block_bytes)
    requests = (
        blocks.groupBy(*_BLOCK_KEY)
        .applyInArrow(extract_distinct_ngrams, "language string, block int, gram long")
        .groupBy("language", "gram", floor(col("block") / _BLOCKS_PER_REQUEST))
        .agg(collect_list("block").alias("blocks"))
        .select("language", "gram", "blocks")
    )
    ngram_scores = model.with_log_probability(requests).select(
        "language", explode("blocks").alias("block"), "gram", "log_probability"
    )
    doc_scores = (
        blocks.groupBy(*_BLOCK_KEY)
        .cogroup(ngram_scores.groupBy(*_BLOCK_KEY))
        .applyInArrow(
            lambda block, scores: _sum_block_log_probabilities(block, scores, order),
            "doc_id long, language string, n_bytes long, log_probability double",
        )
    )
    log_prob_per_byte = when(
        col("n_bytes") > 0, col("log_probability") / (col("n_bytes") + 1)
    )
    return doc_scores.withColumn(
        "perplexity", F.round(exp(-log_prob_per_byte), 9)
    ).drop("log_probability")


def _assign_blocks(docs: DataFrame, language: str, block_bytes: int) -> DataFrame:
    """Hash each document to a `block`, scaling the block count to its language's total size."""
    texts = docs.select(
        col("doc_id").cast("long"),
        text_or_empty(language).alias("language"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        text_or_empty().cast("binary").alias("text"),
    )
    num_blocks = ceil(F.sum(col("n_bytes") + 32) / block_bytes)
    block_counts = materialize(
        texts.groupBy("language").agg(num_blocks.alias("blocks"))
    )
    assigned = lookup_join(
        texts, block_counts, ["language"], spread_by=["doc_id"]
    ).select(
        *texts.columns,
        pmod(xxhash64("doc_id", "text"), "blocks").cast("int").alias("block"),
    )
    return assigned.mapInArrow(_compress_texts, assigned.schema)


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        compressed = pa.array(map(compress, iter_values(batch["text"])), pa.binary())
        yield batch.set_column(batch.column_names.index("text"), "text", compressed)


def _iter_block_ngrams(block: pa.Table, order: int) -> Iterator[NgramChunk]:
    decompress = zstandard.ZstdDecompressor().decompress
    return iter_ngram_chunks(map(decompress, iter_values(block["text"])), order)


def _sum_block_log_probabilities(
    block: pa.Table, ngram_scores: pa.Table, order: int
) -> pa.Table:
    ngrams = ngram_scores["gram"].combine_chunks()
    log_probabilities = ngram_scores["log_probability"].to_numpy()
    sums = np.zeros(block.num_rows)
    for chunk in _iter_block_ngrams(block, order):
        terms = log_probabilities[pc.index_in(chunk.grams, ngrams).to_numpy()]
        np.add.at(sums, chunk.owners, np.add.reduceat(terms, chunk.starts))
    sum_column = pa.array(sums, mask=np.isnan(sums))
    return block.select(["doc_id", "language", "n_bytes"]).append_column(
        "log_probability", sum_column
    )


def _compute_quantile_cutoffs(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute the exact `cutoff` for each language from distributed cumulative counts."""
    value_counts = scores.groupBy("language", "perplexity").count()
    ordered = OrderedGroups.slicing_all(value_counts, ["language"], ["perplexity"])
    cumulative_counts = ordered.with_preceding(sums={"below": col("count")}).rows
    totals = materialize(scores.groupBy("language").agg(F.count("*").alias("total")))
    return (
        lookup_join(
            cumulative_counts, totals, ["language"], "inner", keys_as_in=ordered.rows
        )
        .filter((col("below") + col("count")) / col("total") >= quantile)
        .groupBy("language")
        .agg(F.min("perplexity").alias("cutoff"))
    )
