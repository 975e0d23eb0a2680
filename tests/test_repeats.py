"""Test that duplicate key detection is exact even though its first pass compares only hashes."""

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from starloom.operators.repeats import find_duplicate_keys, split_duplicate_candidates
from tests.support import collect_tuples


def keys(spark):
    return spark.sql("SELECT explode(array('a', 'a', 'b', 'cc', NULL, NULL)) AS key")


def test_only_rows_sharing_a_key_are_duplicate_candidates(spark, either_size):
    unique_df, candidates_df = split_duplicate_candidates(keys(spark), ["key"])
    assert sorted(collect_tuples(unique_df)) == [("b",), ("cc",)]
    assert dict(collect_tuples(candidates_df.groupBy("key").count())) == {
        "a": 2,
        None: 2,
    }


def test_hash_collisions_are_not_reported_as_duplicates(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda key, *args: length(key).cast("long"))
    assert collect_tuples(find_duplicate_keys(keys(spark), ["key"])) == [("a", 2)]
