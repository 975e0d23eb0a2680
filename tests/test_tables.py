"""Test stored tables: atomic commits, keyed writes, schema enforcement and idempotent batches."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from starloom import schemas
from starloom.operators.keyed import ColumnDrift, SchemaDriftError
from starloom.sources.tables import Batch, Table, Version
from tests.support import configured, collect_tuples

LAYOUT = schemas.schema(key=schemas.STRING, value=schemas.INT)


@pytest.fixture
def table(warehouse):
    return warehouse.table("pairs", LAYOUT, ["key"])


@pytest.fixture
def pairs(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), LAYOUT
    ).coalesce(1)


def content(table):
    return sorted(collect_tuples(table.read()))


def test_missing_table_reads_as_empty_and_is_created_with_its_schema(warehouse, table):
    assert content(table) == []
    with pytest.raises(FileNotFoundError):
        warehouse.table("pairs").read()
    table.ensure()
    table.ensure()
    assert table.version().number == 1
    assert warehouse.table("pairs").read().schema == LAYOUT


def test_insert_keeps_existing_rows_and_upsert_overwrites_them(
    either_size, table, pairs
):
    table.replace(pairs(a=1, b=1))
    table.insert_if_absent(pairs(a=2, c=2))
    assert content(table) == [("a", 1), ("b", 1), ("c", 2)]
    table.upsert(pairs(a=None, d=3).select("value", "key"))
    assert content(table) == [("a", None), ("b", 1), ("c", 2), ("d", 3)]


def test_sparse_upserts_write_only_changed_rows(spark, as_if_large, table):
    def generate_rows(step, value):
        ids_df = spark.range(0, 40_000, step, numPartitions=8 if step == 1 else 1)
        return ids_df.selectExpr("md5(string(id)) AS key", f"{value} AS value")

    table.append(generate_rows(1, 0))
    base_files = set(table.read().inputFiles())
    table.upsert(generate_rows(100, 1))
    table.upsert(generate_rows(200, 2))

    assert base_files < set(table.read().inputFiles()) and not table.unused_folders()
    assert spark.read.parquet(*table.version().patches).count() == 600
    assert dict(collect_tuples(table.read().groupBy("value").count())) == {
        0: 39_600,
        1: 200,
        2: 200,
    }

    table.upsert(generate_rows(2, 3))
    assert table.version().is_compaction and not table.version().patches
    assert dict(collect_tuples(table.read().groupBy("value").count())) == {
        0: 20_000,
        3: 20_000,
    }


@pytest.mark.parametrize("resent", [0, 10])
def test_large_upserts_of_mostly_new_keys_do_not_rewrite_base_files(
    spark, table, resent
):
    def generate_rows(start, end, value):
        ids_df = spark.range(start, end, numPartitions=1)
        return ids_df.selectExpr("md5(string(id)) AS key", f"{value} AS value")

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        table.upsert(generate_rows(0, 2000, 0))
        base_files = set(table.read().inputFiles())
        table.upsert(generate_rows(2000 - resent, 4000, 1))
        table.upsert(
            generate_rows(4000, 6000, 2).union(
                generate_rows(2000 - resent // 2, 2000, 2)
            )
        )

    version = table.version()
    assert base_files < set(table.read().inputFiles())
    assert (
        version.patch_rows(spark).count() == resent
        and version.file_schema(spark) == LAYOUT
    )
    expected = {0: 2000 - resent, 1: 2000 + resent // 2, 2: 2000 + resent // 2}
    assert dict(collect_tuples(table.read().groupBy("value").count())) == expected


def test_merge_updates_only_changed_keys(either_size, table, pairs):
    def sum_by_key(existing_df, changes_df):
        return (
            existing_df.union(changes_df)
            .groupBy("key")
            .agg(F.sum("value").cast("int").alias("value"))
        )

    for changes_df in (pairs(a=1, b=1), pairs(b=1, c=1), pairs(b=1)):
        table.merge(changes_df, sum_by_key)
    assert content(table) == [("a", 1), ("b", 3), ("c", 1)]


@pytest.mark.parametrize("write", ["append", "replace", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, either_size, table, pairs, write):
    table.replace(pairs(a=1))
    value = when(col("id") == 99, raise_error("lost")).otherwise(0).cast("int")
    failing_df = spark.range(100).select(
        col("id").cast("string").alias("key"), value.alias("value")
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(failing_df)
    assert content(table) == [("a", 1)]


def test_reads_have_snapshot_isolation(table, pairs):
    table.replace(pairs(a=1))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert (collect_tuples(snapshot_df), content(table)) == ([("a", 1)], [("a", 2)])


def test_shallow_clone_does_not_modify_source(
    spark, as_if_large, tmp_path, table, pairs
):
    source_path = str(tmp_path / "source")
    pairs(a=1, b=1).write.parquet(source_path)
    table.start_from(Version(0, LAYOUT, paths=[source_path]))
    table.upsert(pairs(a=2))
    assert content(table) == [("a", 2), ("b", 1)]
    assert sorted(collect_tuples(spark.read.parquet(source_path))) == [
        ("a", 1),
        ("b", 1),
    ]
    with pytest.raises(FileExistsError):
        table.start_from(Version(0, LAYOUT, paths=[source_path]))


def test_schema_drift_is_rejected_before_writing(warehouse, table, pairs):
    table.replace(pairs(a=1))
    files_before = sorted(Path(table.location).rglob("*"))
    drifted_df = (
        pairs(b=2).select(lit(7).alias("key"), lit("x").alias("extra")).limit(0)
    )

    with pytest.raises(
        SchemaDriftError, match="key is string in the table but int"
    ) as exc_info:
        warehouse.table("pairs", drifted_df.schema, ["key"]).upsert(drifted_df)

    assert exc_info.value.drifts == [
        ColumnDrift("key", "string", "int"),
        ColumnDrift("value", "int", None),
        ColumnDrift("extra", None, "string"),
    ]
    assert sorted(Path(table.location).rglob("*")) == files_before


def test_batches_are_applied_exactly_once_per_writer(table, pairs):
    for writer, batch_id in [
        ("one", 0),
        ("one", 1),
        ("one", 1),
        ("one", 0),
        ("two", 0),
    ]:
        table.append(pairs(**{writer: batch_id}), Batch(writer, batch_id))
    table.replace(pairs(late=0), Batch("one", 1))
    table.upsert(pairs(late=0), Batch("two", 0))
    assert content(table) == [("one", 0), ("one", 1), ("two", 0)]


def test_concurrent_write_conflict_fails_later_commit(table, pairs):
    def merge_with_concurrent_append(existing_df, changes_df):
        table.append(pairs(fast=1))
        return changes_df

    with pytest.raises(FileExistsError):
        table.merge(pairs(slow=1), merge_with_concurrent_append)
    assert content(table) == [("fast", 1)]


def test_changes_are_tracked_across_compaction_but_not_replace(spark, table, pairs):
    table.append(pairs(a=1, b=1))
    start_version = table.version().number
    table.append(pairs(c=2, d=2), Batch("stream", 0))
    table.upsert(pairs(a=3, c=3))
    table.compact()
    assert len(table.read().inputFiles()) == 1 and table.version().includes(
        Batch("stream", 0)
    )
    table.upsert(pairs(a=4))

    added_df, changed_df = table.changes(start_version, table.version()).parts(spark)

    assert (collect_tuples(added_df), sorted(collect_tuples(changed_df))) == (
        [("d", 2)],
        [("a", 4), ("c", 3)],
    )
    table.replace(pairs(a=5))
    assert table.changes(start_version, table.version()) is None


def test_copied_folder_is_an_independent_table(
    spark, as_if_large, tmp_path, table, pairs
):
    table.append(pairs(a=1))
    table.append(pairs(b=1))
    table.upsert(pairs(b=2))
    copied_table = Table(spark, str(shutil.copytree(table.location, tmp_path / "copy")))
    assert content(copied_table) == [("a", 1), ("b", 2)]
    assert all("/copy/" in file for file in copied_table.read().inputFiles())
