"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so a group of identical documents costs the same as
a single document. The Hamming distance search is exact; see `pigeonhole`.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from pyspark.sql.types import LongType, StructType
from xxhash import xxh64_intdigest

from starloom.llm.arrays import iter_values
from starloom.llm.corpus import (
    document_key,
    nest_documents,
    text_or_empty,
    unnest_documents,
)
from starloom.llm.pigeonhole import find_hamming_edges
from starloom.llm.workers import ship_package
from starloom.operators.graph import connected_components
from starloom.operators.joins import lookup_join
from starloom.operators.sizing import repartition_if_small
from starloom.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Small enough that the per-batch bit counts cannot overflow 16-bit counters.
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text, ignoring ASCII case.

    A bit is set if it is set in over half the XXH64 hashes of the space-joined shingles, including
    duplicates. A text shorter than `shingle_words` forms one shingle; a text with no words gives 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        hash_bytes = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8").view(
            np.uint8
        )
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each document.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest id in the connected component, and is null only if all its ids are null. Null
    and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_component_representatives(fingerprints, max_distance)
    return lookup_join(fingerprints, representatives, ["fingerprint"], "inner").select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id per component, with all columns unchanged."""
    representatives = _find_component_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representative_docs = nest_documents(docs).join(
        representatives.filter("leads"), col("key") == col("leader")
    )
    return unnest_documents(representative_docs.dropDuplicates(["leader"]))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    ship_package(docs.sparkSession)
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    schema = StructType([texts.schema["key"]]).add("fingerprint", LongType())
    return materialize(
        repartition_if_small(texts).mapInArrow(
            partial(_hash_texts, shingle_words), schema
        )
    )


def _hash_texts(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            fingerprint(text, shingle_words) for text in iter_values(batch["text"])
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _find_component_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct `fingerprint` to the key of its component's representative (`leader`).

    `leads` is true for the representative's own fingerprint.
    """
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = components.select(col("node").alias("fingerprint"), "component")
    members = materialize(distinct_fingerprints.join(members, "fingerprint"))
    component_min_keys = members.groupBy("component").agg(F.min("first").alias("best"))
    member_min_keys = lookup_join(
        members, component_min_keys, ["component"], "inner"
    ).select("fingerprint", "best")
    representative = coalesce("best", "first")
    return distinct_fingerprints.join(member_min_keys, "fingerprint", "left").select(
        "fingerprint",
        representative["key"].alias("leader"),
        (representative == col("first")).alias("leads"),
    )
