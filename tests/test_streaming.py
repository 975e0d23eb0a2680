"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

import threading

import pytest
from pyspark.errors import StreamingQueryException

from starloom import sqlspec
from starloom.quality.stored import find_history_violations
from starloom.sources.dataset import scan_tables
from starloom.sources.tables import Table
from starloom.streaming import queries
from starloom.streaming.loads import StarRefresh
from starloom.streaming.replay import replay
from starloom.streaming.runner import StreamJob
from tests.support import assert_matches_sql

STREAMING_JOBS = [
    name
    for name, package in sqlspec.discover_sql_jobs().items()
    if package == "streaming"
]


def assert_stream_matches_sql(spark, name, data_dir, monkeypatch, waves):
    monkeypatch.setattr(
        queries, "replay", lambda *args, **kwargs: replay(*args, waves, **kwargs)
    )
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), sqlspec.statement(name), data_dir
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_single_batch_matches_sql(spark, awkward_dir, monkeypatch, name):
    assert_stream_matches_sql(spark, name, awkward_dir, monkeypatch, waves=1)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restart_after_every_write_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, monkeypatch, name
):
    """Fail the stream after each data write so every batch is retried while partially applied."""
    original_publish = Table._publish
    remaining_attempts = threading.Semaphore(60)

    def publish_then_fail(table, version):
        original_publish(table, version)
        if any(table.location in path for path in version.paths + version.patches):
            raise ConnectionError("stopped by the test")

    def with_restarts(catch_up):
        def run_until_complete(job, *folders):
            while remaining_attempts.acquire(blocking=False):
                try:
                    return catch_up(job, *folders)
                except (StreamingQueryException, ConnectionError) as error:
                    assert "stopped by the test" in str(error)
                    restarts.append(job.name)
            pytest.fail("The stream makes no progress")

        return run_until_complete

    restarts = []
    monkeypatch.setattr(Table, "_publish", publish_then_fail)
    for job_class, method_name in [
        (StreamJob, "catch_up"),
        (StarRefresh, "catch_up_with_landing"),
    ]:
        monkeypatch.setattr(
            job_class, method_name, with_restarts(getattr(job_class, method_name))
        )
    assert_stream_matches_sql(spark, name, awkward_dir, monkeypatch, waves=2)
    assert len(restarts) >= 2


def test_replay_preserves_order_and_keeps_equal_timestamps_together(spark, awkward_dir):
    (feed_df,) = scan_tables(spark, awkward_dir, "review_feed")
    snapshots = []

    def record_timestamps(input_dir):
        rows = (
            spark.read.option("recursiveFileLookup", True).parquet(input_dir).collect()
        )
        snapshots.append(sorted(row.delivered_at for row in rows))

    replay(record_timestamps, [feed_df], "delivered_at")

    first, second, final = snapshots
    assert final == sorted(row.delivered_at for row in feed_df.collect())
    assert 0 < len(first) < len(second) < len(final)
    for snapshot in (first, second):
        assert snapshot == [
            timestamp for timestamp in final if timestamp <= snapshot[-1]
        ]


def test_split_load_with_duplicate_rows_produces_valid_scd_histories(
    spark, warehouse, awkward_dir, tmp_path
):
    reviews_df, products_df = scan_tables(
        spark, awkward_dir, "landed_reviews", "landed_products"
    )
    before_cutoff = "unix_review_timestamp < '2024-03-01'"
    job = StarRefresh(warehouse)
    input_dirs = [f"{tmp_path}/reviews", f"{tmp_path}/products"]
    for batch_df in (
        reviews_df.filter(before_cutoff),
        reviews_df.filter(f"NOT {before_cutoff}"),
    ):
        for df, input_dir in zip((batch_df, products_df), input_dirs):
            df.union(df).write.parquet(input_dir, mode="append")
        job.catch_up(*input_dirs)

    assert warehouse.fact.read().count() == reviews_df.count()
    for table, source_df in (
        (warehouse.dim_reviewer, reviews_df),
        (warehouse.dim_product, products_df),
    ):
        history_df = table.read()
        assert find_history_violations(history_df, table.key).isEmpty()
        key_count = source_df.select(*table.key).distinct().count()
        assert history_df.filter("valid_to IS NULL").count() == key_count
