"""Mix sources to target weights by downsampling and upsampling whole documents.

A source with a sampling rate of 2.3 emits every document twice, plus a third copy with probability
0.3. These probabilities use dependent rounding (see `pivotal`), so each source is within one
document of its target, instead of deviating by the square root of its document count.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from starloom.llm.corpus import (
    WORD_PATTERN,
    document_key,
    nest_documents,
    nested_literal,
    text_or_empty,
    unnest_documents,
)
from starloom.llm.pivotal import FAN_IN, apply_dependent_rounding
from starloom.operators.joins import lookup_join
from starloom.operators.ordered import OrderedGroups
from starloom.operators.sizing import repartition_if_small
from starloom.scratch import materialize, materialize_measured

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using `default_weight` for unlisted and null sources."""
    weight_by_source = nested_literal(dict(weights), "map<string,double>")
    weight = coalesce(weight_by_source[col("source")], lit(default_weight))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order_by = [col("source").asc_nulls_last()]
        ordered = OrderedGroups.slicing_all(
            sources.withColumn("all", lit(0)), ["all"], order_by
        )
        cycle_index = pmod(col("place") - 1, lit(len(cycle))).cast("int")
        weight = get(nested_literal(list(cycle), "array<double>"), cycle_index)
        return (
            ordered.numbered("place")
            .rows.withColumn("weight", weight)
            .drop("all", "place")
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. A budget of `volume` times the total word count is split by source weight.

    Each target is capped at `max_repeats` times its source's size, and the excess is redistributed
    to the other sources by weight. For `unbiased` and `fan_in`, see `apply_dependent_rounding`.
    """

    weigh: WeightFunction
    volume: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    unbiased: bool = True
    fan_in: int = FAN_IN


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document: `doc_id`, `source`, `size` in words, `copies`, and its source's
    `source_size` and `target`.

    A null text has size 0, and a null source is treated as its own source. A source with no words
    or zero weight gets no copies. Rows with the same id, source and text are sampled together, as
    one document of their combined size. Other columns are ignored, and empty input produces no
    rows. The result is deterministic and does not depend on partitioning.
    """
    sizes = _document_sizes(docs)
    copy_counts = _assign_copy_counts(sizes, config).select(
        "key", "source_size", "target", "copies"
    )
    return sizes.join(copy_counts, "key").select(
        "key.doc_id", "key.source", "size", "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row, unchanged, the number of times given by `plan_mix`."""
    copy_counts = (
        _assign_copy_counts(_document_sizes(docs), config)
        .filter("copies > 0")
        .select("key", "copies")
    )
    with_copy_counts = nest_documents(docs, "source").join(copy_counts, "key")
    return unnest_documents(
        with_copy_counts.select("row", explode(sequence(lit(1), "copies")))
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` column to a DataFrame with one row per `source` and its `source_size`.

    Uses water-filling: the words per unit of weight are raised until no further source reaches its
    cap. Each iteration is a single aggregation, so this scales to any number of sources.
    """
    sources, metrics = materialize_measured(
        config.weigh(sources), words=F.sum("source_size")
    )
    budget = config.volume * (metrics["words"] or 0)
    cap = col("source_size") * float(config.max_repeats)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped
    return sources.withColumn(
        "target", least(col("weight") * words_per_weight, cap)
    ).drop("weight")


def _document_sizes(docs: DataFrame) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    texts = repartition_if_small(docs.select("doc_id", "source", "text"))
    return materialize(texts.select(document_key("source"), size.alias("size")))


def _assign_copy_counts(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of `copies` for each distinct `key`."""
    sources = sizes.groupBy("key.source").agg(
        F.sum("size").alias("source_size"), count("*").alias("group_items")
    )
    targets = (
        compute_source_targets(sources, config)
        .withColumn("group", struct("source"))
        .drop("source")
    )
    with_group = sizes.withColumn("group", struct("key.source"))
    key_weights = with_group.groupBy("key", "group").agg(F.sum("size").alias("weight"))
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    items = lookup_join(
        key_weights, targets, ["group"], "inner", keys_as_in=with_group
    ).withColumns({"whole": floor(rate), "chance": rate - floor(rate)})
    rounded = apply_dependent_rounding(
        items, config.seed, config.unbiased, config.fan_in
    )
    return rounded.withColumn(
        "copies", (col("whole") + col("chosen").cast("int")).cast("int")
    )
