"""Duplicate key detection for large, mostly unique tables, without shuffling every key.

Only a 64-bit hash of each key is shuffled. A row whose hash occurs once is unique. The rest are
duplicate candidates whose keys are then compared exactly, so hash collisions do not affect results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from starloom.operators.joins import SkewAwareJoiner
from starloom.operators.keyed import select_non_null
from starloom.operators.sizing import is_broadcastable
from starloom.scratch import materialize_with_count


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a known unique key and candidates that include every duplicate."""
    hashed = df.withColumn("_hash", xxhash64(*keys))
    counts = hashed.groupBy("_hash").count()
    duplicate_hashes, count = materialize_with_count(
        counts.filter(col("count") > 1).select("_hash")
    )
    if not count:
        return df, df.limit(0)
    joiner = SkewAwareJoiner(hashed, ["_hash"])
    unique, candidates = (
        joiner.join(duplicate_hashes, how) for how in ("left_anti", "left_semi")
    )
    return unique.drop("_hash"), candidates.drop("_hash")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row `count`, ignoring keys that contain a null."""
    candidates = select_non_null(df, *keys)
    if not is_broadcastable(candidates):
        _, candidates = split_duplicate_candidates(candidates, keys)
    return candidates.groupBy(*keys).count().filter(col("count") > 1)
