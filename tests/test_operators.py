"""Test core operators for equivalence with native Spark and for partition balance under skew."""

import random
import time
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from starloom import schemas, scratch
from starloom.operators import temporal
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import filter_after_high_water_mark, top_n_per_key
from starloom.operators.ordered import OrderedGroups
from starloom.plans.dimensions import PRODUCTS, snapshot_products
from tests.support import assert_same_rows, configured, create_df, plan, collect_tuples

T1, T2, T3 = (datetime(2024, 1, day) for day in (10, 20, 30))


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield 30,000 rows, a third of them with key 0, using 16 shuffle partitions."""
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield spark.range(30_000).selectExpr(
            "IF(id % 3 = 0, 0, id % 1000) AS key", "id"
        )


def get_max_partition_fraction(df):
    return max(df.rdd.glom().map(len).collect()) / df.count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, skewed, how):
    lookup_df = spark.range(900).selectExpr("int(id % 600) AS key", "id AS value")
    expected = collect_tuples(skewed.join(lookup_df, "key", how))
    assert_same_rows(
        collect_tuples(lookup_join(skewed, lookup_df, ["key"], how)), expected
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    assert get_max_partition_fraction(skewed.join(lookup_df, "key")) > 0.33
    assert get_max_partition_fraction(lookup_join(skewed, lookup_df, ["key"])) < 0.15


@pytest.mark.parametrize(
    "groups", [OrderedGroups.slicing_all, OrderedGroups.slicing_hot]
)
def test_ordered_groups_match_window_functions_without_skew(skewed, groups):
    window = Window.partitionBy("key").orderBy(desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sparse_col = when(col("id") % 9000 == 0, -col("id"))
    expected_df = skewed.select(
        "*",
        coalesce(F.sum("id").over(preceding_window), lit(0)),
        F.max(sparse_col).over(preceding_window),
        row_number().over(window),
    )

    ordered = groups(skewed, ["key"], [desc("id")])
    result_df = (
        ordered.with_preceding({"sum": col("id")}, {"max": sparse_col})
        .numbered("place")
        .rows
    )

    assert_same_rows(collect_tuples(result_df), collect_tuples(expected_df))
    assert get_max_partition_fraction(result_df) < 0.25


def test_top_n_per_key_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = plan(top_n_per_key(skewed, ["key"], ["id"], 3)).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_high_water_mark_is_exclusive_and_reads_only_new_files(
    spark, as_if_large, tmp_path
):
    schema = schemas.schema(loaded=schemas.TIMESTAMP)
    for loaded_at in (T1, T2, T3):
        create_df(spark, schema, {"loaded": loaded_at}).write.parquet(
            str(tmp_path), mode="append"
        )
    source_df = spark.read.parquet(str(tmp_path))
    target_df = create_df(spark, schema, {"loaded": T2})

    new_df = filter_after_high_water_mark(source_df, target_df, "loaded")

    assert collect_tuples(new_df) == [(T3,)]
    scan = new_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1
    assert (
        filter_after_high_water_mark(source_df, target_df.limit(0), "loaded").count()
        == 3
    )
    assert collect_tuples(
        filter_after_high_water_mark(source_df.distinct(), target_df, "loaded")
    ) == [(T3,)]


@pytest.fixture
def history(spark, either_size):
    """Build the SCD Type 2 history of six products from three snapshots.

    Each snapshot entry is a (brand, price) pair, or None if the product is absent.
    """
    snapshots = {
        "same": [("X", 10), ("X", 10), ("X", 10)],
        "renamed": [("X", 10), ("Y", 10), ("Y", 10)],
        "repriced": [("X", 10), ("X", 12), ("X", 12)],
        "returning": [("X", 10), None, ("X", 11)],
        "unbranded": [(None, 10), (None, 10), ("X", 10)],
        "brief": [None, ("X", 10), None],
    }
    versions_df = create_df(spark, schemas.PRODUCT_VERSIONS_SCHEMA)
    for index, snapshot_time in [(0, T1), (1, T2), (2, T3), (2, T3)]:
        rows = [
            {
                "product_id": key,
                "brand": entries[index][0],
                "product_price": entries[index][1],
            }
            for key, entries in snapshots.items()
            if entries[index]
        ]
        source_df = create_df(spark, schemas.PRODUCT_VERSIONS_SCHEMA, *rows)
        versions_df = scratch.materialize(
            PRODUCTS.snapshot(versions_df, source_df, snapshot_time)
        )
    return versions_df


def test_snapshots_open_and_close_versions(history):
    columns = ["product_id", "brand", "product_price", "valid_from", "valid_to"]
    expected = [
        ("same", "X", 10.0, T1, None),
        ("renamed", "X", 10.0, T1, T2),
        ("renamed", "Y", 10.0, T2, None),
        ("repriced", "X", 10.0, T1, None),
        ("returning", "X", 10.0, T1, T2),
        ("returning", "X", 11.0, T3, None),
        ("unbranded", None, 10.0, T1, T3),
        ("unbranded", "X", 10.0, T3, None),
        ("brief", "X", 10.0, T2, T3),
    ]
    assert_same_rows(collect_tuples(history.select(*columns)), expected)
    assert history.select("scd_id").distinct().count() == len(expected)


def test_later_snapshots_of_large_history_write_only_changed_rows(
    spark, as_if_large, warehouse
):
    def create_products(first_id, rebranded_id):
        brand = when(col("id") == rebranded_id, "new").otherwise("old")
        empty_df = create_df(spark, schemas.LANDED_PRODUCTS_SCHEMA)
        products_df = spark.range(first_id, first_id + 5000).select(
            col("id").cast("string").alias("product_id"), brand.alias("product_brand")
        )
        return empty_df.unionByName(products_df, allowMissingColumns=True)

    table = warehouse.dim_product
    snapshot_products(table, create_products(0, -1), T1)
    for snapshot_time in (T2, T3):
        snapshot_products(table, create_products(1, 7), snapshot_time)

    patches_df = spark.read.parquet(*table.version().patches)
    assert sorted(
        collect_tuples(patches_df.select("product_id", "valid_from", "valid_to"))
    ) == [
        ("0", T1, T2),
        ("5000", T2, None),
        ("7", T1, T2),
        ("7", T2, None),
    ]
    assert table.read().count() == 5002


def test_temporal_joins_at_boundary_in_gap_and_before_first_version(spark, history):
    lookups = [
        ("renamed", T2.date()),
        ("returning", date(2024, 1, 25)),
        ("same", date(2020, 1, 1)),
    ]
    df = spark.createDataFrame(lookups, "product_id string, day date")
    join_args = (df, history, "product_id", "day", ["brand"])

    def collect_brands(joined_df):
        return [row.brand for row in joined_df.orderBy("product_id", "brand").collect()]

    assert collect_brands(temporal.point_in_time_join(*join_args)) == ["Y", None, None]
    assert collect_brands(
        temporal.point_in_time_join(*join_args, backdate_first=True)
    ) == ["Y", None, "X"]
    assert collect_brands(temporal.inclusive_join(*join_args)) == ["X", "Y", None, None]


def test_point_in_time_join_splits_long_timeline_into_blocks(spark, either_size):
    def timestamp_at(days):
        return T1 + timedelta(days)

    versions = [
        ("long", n, timestamp_at(3 * n), timestamp_at(3 * n + 2)) for n in range(400)
    ]
    versions += [("long", 400, timestamp_at(1200), None), ("short", 0, T1, None)]
    schema = "key string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    lookups = [
        (key, n, timestamp_at(n).date())
        for key in ("long", "short")
        for n in range(-200, 1500)
    ]
    df = spark.createDataFrame(lookups, "key string, n int, day date")
    history_df = spark.createDataFrame(versions, schema)

    joined_df = temporal.point_in_time_join(
        df, history_df, "key", "day", ["version"], backdate_first=True
    )

    def get_expected_version(key, n):
        if key == "short" or n < 0:
            return 0
        return 400 if n >= 1200 else None if n % 3 == 2 else n // 3

    assert_same_rows(
        collect_tuples(joined_df),
        [(key, n, day, get_expected_version(key, n)) for key, n, day in lookups],
    )
    assert "_in_block" in plan(joined_df)


def test_overlapping_versions_across_segments_match_brute_force(spark):
    rng = random.Random(3)
    starts = rng.sample(range(0, 24 * 900), 300)
    intervals = [
        (start, start + rng.choice([-5, 0, 7, 30, 100, 4000])) for start in starts
    ]
    intervals[0] = (24 * 800 + 0.5, None)
    versions = [
        ("hot", version, T1 + timedelta(hours=start), end and T1 + timedelta(hours=end))
        for version, (start, end) in enumerate(intervals)
    ]
    schema = "key string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    days = [T1 + timedelta(offset) for offset in range(-2, 1100)]
    df = spark.createDataFrame(
        [("hot", day.date()) for day in days], "key string, day date"
    )

    history_df = spark.createDataFrame(versions, schema)
    joined_df = temporal.point_in_time_join(df, history_df, "key", "day", ["version"])

    def get_expected_version(day):
        valid = [
            (start, n)
            for _, n, start, end in versions
            if start <= day < (end or datetime.max)
        ]
        return max(valid)[1] if valid else None

    assert_same_rows(
        collect_tuples(joined_df),
        [("hot", day.date(), get_expected_version(day)) for day in days],
    )


def test_hot_key_with_overlapping_versions_is_distributed_across_partitions(
    spark, skewed
):
    history_df = spark.range(100_000).selectExpr(
        "'hot' AS key",
        "id AS version",
        "timestampadd(DAY, id, TIMESTAMP_NTZ '1970-01-01') AS valid_from",
        "timestampadd(DAY, id + 1000, TIMESTAMP_NTZ '1970-01-01') AS valid_to",
    )
    timeline_df = temporal.build_timeline(history_df, "key", ["version"])
    is_correct = col("version") == least("from_day", lit(99_999))
    partition_counts = dict(
        collect_tuples(
            timeline_df.groupBy(spark_partition_id()).agg(count_if(is_correct))
        )
    )
    assert (
        sum(partition_counts.values()) == 100_999
        and max(partition_counts.values()) < 15_000
    )


def test_checkpointer_keeps_only_last_iteration_files(spark):
    checkpointer, files = scratch.IterationCheckpointer(spark), []
    for _ in range(3):
        with checkpointer.next():
            files += scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert [Path(file.removeprefix("file://")).exists() for file in files] == [
        False,
        False,
        True,
    ]


def test_scratch_uses_checkpoint_folder_and_scope_deletes_only_its_own_files(spark):
    def write_scratch_file():
        (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(file.removeprefix("file://"))

    outer_file = write_scratch_file()
    with scratch.short_lived_scratch(spark):
        scoped_file = write_scratch_file()
        assert scoped_file.exists()
    assert outer_file.is_relative_to(
        scratch.get_checkpoint_folder(spark).removeprefix("file:")
    )
    assert outer_file.exists() and not scoped_file.exists()


def test_metrics_are_computed_directly_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_MEASURE_WAIT_SECONDS", 0.01)
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(60) or {}))
    assert scratch.materialize_with_count(spark.range(7))[1] == 7
