"""Pseudonymize personal data with keyed surrogates, using only built-in functions.

Each distinct entity gets a realistic surrogate derived from a keyed hash. Candidates that collide
with a real value in the corpus or with another entity's surrogate are regenerated. As a result, an
entity is replaced consistently, distinct entities stay distinct, and no real value is reused.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    isnotnull,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from starloom.llm.corpus import document_key, nest_documents, unnest_documents
from starloom.llm.lookalikes import (
    generate_surrogate,
    interleave,
    normalize_entity,
    match_surface_format,
)
from starloom.llm.personal_data import split_on_mentions, find_mentions
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import anti_join, union_by_name
from starloom.operators.sizing import repartition_if_small
from starloom.scratch import materialize, materialize_with_count

# Retries lengthen surrogates until they are unique, except IP addresses, which can be exhausted.
MAX_ATTEMPTS = 100
_ENTITY_KEY = ["kind", "value"]


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    report_as: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Replace every personal data mention in `text`; see `personal_data` for what is detected.

    Surrogates are deterministic for a given corpus and `secret`. The secret appears in Spark query
    plans and the mentions are written to the scratch directory, so protect both like the corpus
    itself. If `report_as` is set, that column lists each document's `kind` and `surrogate` pairs in
    order. If `docs` contains `length_column`, it is updated to the length of each rewritten text.

    Texts without mentions (including null and empty texts) and all other columns are unchanged. All
    rows are preserved, including those with a null or duplicate id. `docs` is read twice.
    """
    texts = repartition_if_small(docs.select(document_key(), "text"))
    raw_mentions = texts.select(
        "key", posexplode(find_mentions(col("text"))).alias("at", "mention")
    )
    kind, surface = col("kind"), col("surface")
    mentions = materialize(
        raw_mentions.select("key", "at", "mention.*").withColumn(
            "value", normalize_entity(kind, surface)
        )
    )

    surrogate = match_surface_format(kind, surface, col("surrogate")).alias("surrogate")
    sorted_edits = sort_array(collect_set(struct("at", "lead", "kind", surrogate)))
    edits = materialize(
        lookup_join(mentions, assign_surrogates(mentions, secret), _ENTITY_KEY, "inner")
        .groupBy("key")
        .agg(sorted_edits.alias("edits"))
    )

    text = col("row.text")
    replacements = transform(
        "edits", lambda edit: concat(edit["lead"], edit["surrogate"])
    )
    rewritten_text = when(
        isnotnull("edits"), interleave(split_on_mentions(text), replacements)
    )
    # Use a sort-merge join: the edits grow with the corpus, so they must not be broadcast.
    edited_docs = (
        nest_documents(docs)
        .join(edits.hint("merge"), "key", "left")
        .withColumn("new", rewritten_text)
    )
    output_columns = {"text": coalesce("new", text)}
    if length_column in docs.columns:
        length = F.length("new").cast(docs.schema[length_column].dataType)
        output_columns[length_column] = coalesce(length, col("row")[length_column])
    if report_as:
        report = transform("edits", lambda edit: edit.dropFields("at", "lead"))
        output_columns[report_as] = coalesce(report, array())
    return unnest_documents(edited_docs, **output_columns)


def assign_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign each (`kind`, `value`) pair a unique `surrogate` that matches no real value."""
    entities = mentions.groupBy(*_ENTITY_KEY).agg(F.max("style").alias("style"))
    pending, remaining = materialize_with_count(entities)
    real_values = pending.select(col("value").alias("surrogate"))
    assigned_batches: list[DataFrame] = []
    for attempt in range(MAX_ATTEMPTS):
        candidate = generate_surrogate(
            *map(col, ("kind", "value", "style", "seed")), attempt
        )
        unique_candidates = (
            pending.withColumn(
                "seed", _keyed_hash(secret, lit(str(attempt)), *_ENTITY_KEY)
            )
            .select(struct(*_ENTITY_KEY).alias("entity"), candidate.alias("surrogate"))
            .groupBy("surrogate")
            .agg(F.min("entity").alias("entity"))
            .select("entity.*", "surrogate")
        )
        used_values = union_by_name(
            [real_values, *(batch.select("surrogate") for batch in assigned_batches)]
        )
        accepted, accepted_count = materialize_with_count(
            anti_join(unique_candidates, used_values, ["surrogate"])
        )
        assigned_batches.append(accepted)
        remaining -= accepted_count
        if not remaining:
            return union_by_name(assigned_batches)
        pending = materialize(anti_join(pending, accepted, _ENTITY_KEY))
    raise RuntimeError(f"No unused surrogate is left for {remaining} entities")


def _keyed_hash(secret: str, *parts: Column | str) -> Column:
    """Compute a nested, keyed SHA-256, so one entity's hash reveals nothing about another's."""
    inner_hash = sha2(concat_ws("\n", lit(secret), *parts), 256)
    return sha2(concat(lit(secret), inner_hash), 256)
