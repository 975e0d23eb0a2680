"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), one per language.

The models are byte-level (see `byte_grams`) and count every n-gram in the trusted texts, without
pruning. They are stored in a table sharded by context, which is only joined, never collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    forall,
    get,
    least,
    lit,
    log,
    map_from_entries,
    map_values,
    shiftright,
    sort_array,
    struct,
    transform_values,
    try_divide,
    when,
)

from starloom.llm.arrays import batch_by_size, iter_values
from starloom.llm.byte_grams import MAX_ORDER, iter_ngram_chunks
from starloom.llm.corpus import text_or_empty
from starloom.llm.workers import ship_package
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import union_by_name
from starloom.operators.sizing import repartition_if_small
from starloom.scratch import materialize

# Discounts for counts of 1, 2 and 3+, used when there are too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# Approximate number of partial counts that a task pre-aggregates before emitting them.
_MAX_BUFFERED_COUNTS = 2**20


@dataclass(frozen=True)
class KneserNey:
    """`contexts` has one row per `language`, n-gram `length` and `context` seen in training.

    P(byte | context) = `shares`[byte] + `backoff` * P(byte | context without its first byte),
    with a uniform distribution over 256 bytes as the base case. `shares` has at most 256 entries.
    """

    contexts: DataFrame
    order: int

    @classmethod
    def train(
        cls, trusted_docs: DataFrame, order: int = 5, language: str = "lang"
    ) -> "KneserNey":
        """Train on every non-empty `text`, including duplicates. A null language becomes ''."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
        ship_package(trusted_docs.sparkSession)
        texts = trusted_docs.filter(col("text") != "").select(
            text_or_empty(language).alias("language"), col("text").cast("binary")
        )
        partial_counts = repartition_if_small(texts).mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "language string, gram long, count long",
        )
        counts = partial_counts.groupBy("language", "gram").agg(
            F.sum("count").alias("count")
        )
        return cls(
            materialize(
                _estimate_probabilities(_with_lower_orders(materialize(counts), order))
            ),
            order,
        )

    def with_log_probability(self, grams: DataFrame) -> DataFrame:
        """Add `log_probability` to rows of `language` and `gram`; null for unknown languages."""
        gram = col("gram")
        scored = grams.withColumns({"sum": lit(0.0), "scale": lit(1.0)})
        for length in range(self.order, 0, -1):
            known_contexts = self.contexts.filter(col("length") == length).drop(
                "length"
            )
            discounted_prob = coalesce(col("shares")[_last_byte(gram)], lit(0.0))
            # Every known language has the empty context, so only unknown languages fail to match.
            backoff = coalesce("backoff", lit(1.0 if length > 1 else None))
            scored = (
                scored.withColumn("context", _context(_suffix(gram, length)))
                .join(known_contexts, ["language", "context"], "left")
                .select(
                    *grams.columns,
                    (col("sum") + col("scale") * discounted_prob).alias("sum"),
                    (col("scale") * backoff).alias("scale"),
                )
            )
        probability = col("sum") + col("scale") / 256
        return scored.select(*grams.columns, log(probability).alias("log_probability"))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for chunk in iter_ngram_chunks(iter_values(texts), order):
                    grams, counts = pc.value_counts(chunk.grams).flatten()
                    languages = pa.repeat(language, len(grams))
                    yield pa.table(
                        {"language": languages, "gram": grams, "count": counts}
                    )

    for buffered_tables in batch_by_size(
        iter_partial_counts(), len, _MAX_BUFFERED_COUNTS
    ):
        grouped = pa.concat_tables(buffered_tables).group_by(
            ["language", "gram"], use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")]).select(
            ["language", "gram", "count_sum"]
        )
        yield from totals.rename_columns(["language", "gram", "count"]).to_batches()


def _with_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add n-grams of each lower `length` with continuation counts (distinct preceding bytes)."""
    levels = [counts.withColumn("length", lit(order))]
    for length in range(order - 1, 0, -1):
        by_suffix = levels[-1].groupBy(
            "language", _suffix(col("gram"), length).alias("gram")
        )
        levels.append(by_suffix.count().withColumn("length", lit(length)))
    return materialize(union_by_name(levels))


def _estimate_probabilities(counts: DataFrame) -> DataFrame:
    """Compute discounted probabilities per context; the removed mass becomes its backoff weight."""
    next_byte_counts = collect_list(struct(_last_byte(col("gram")), "count"))
    contexts = counts.groupBy(
        "language", "length", _context(col("gram")).alias("context")
    ).agg(
        map_from_entries(sort_array(next_byte_counts)).alias("counts"),
        F.sum("count").alias("total"),
    )

    def get_discount(count: Column) -> Column:
        return get("discounts", (least(count, lit(3)) - 1).cast("int"))

    discounted_probs = transform_values(
        "counts", lambda _, n: (n - get_discount(n)) / col("total")
    )
    total_discount = aggregate(
        map_values("counts"), lit(0.0), lambda acc, n: acc + get_discount(n)
    )
    join_keys = ["language", "length"]
    discounts = materialize(_compute_discounts(counts))
    backoff = total_discount / col("total")
    return lookup_join(
        contexts,
        discounts,
        join_keys,
        "inner",
        spread_by=["context"],
        keys_as_in=counts,
    ).select(
        *join_keys,
        "context",
        discounted_probs.alias("shares"),
        backoff.alias("backoff"),
    )


def _compute_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and length from the counts of counts 1 to 4."""
    count_of_counts = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    base_discount = try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = array(
        *[
            k
            - (k + 1)
            * base_discount
            * try_divide(count_of_counts[k + 1], count_of_counts[k])
            for k in (1, 2, 3)
        ]
    )
    all_positive = forall("estimates", lambda estimate: estimate > 0)
    discounts = when(all_positive, col("estimates")).otherwise(lit(FALLBACK_DISCOUNTS))
    return (
        counts.groupBy("language", "length")
        .agg(estimates.alias("estimates"))
        .select("language", "length", discounts.alias("discounts"))
    )


def _suffix(gram: Column, length: int) -> Column:
    return gram.bitwiseAND(256**length - 1)


def _context(gram: Column) -> Column:
    return shiftright(gram, 8)


def _last_byte(gram: Column) -> Column:
    return _suffix(gram, 1).cast("short")
