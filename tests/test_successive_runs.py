"""Test that the fact table matches the landing table and the ledger is accurate across runs.

The reviews are synthetic.
"""

from datetime import datetime

import duckdb
import pytest
from pyspark.sql.functions import lit
from starloom.plans import queries
from starloom.plans.fact import apply_corrections, follow_landing, review_fact
from starloom.plans.ledger import TOTALS, Load
from starloom.quality import queries as quality
from starloom.quality.stored import find_history_violations
from starloom.sources import feeds
from starloom.sources.tables import Table
from tests.support import assert_same_rows, plan, read_rows, collect_tuples, write_csv

SUNDAY, MONDAY, TUESDAY = (
    datetime(2025, *day, 4) for day in [(6, 29), (6, 30), (7, 1)]
)
REVIEW_HEADER = "reviewerid,asin,overall,unixreviewtime,summary,reviewtime"
PRODUCTS = "asin,brand,price"


def with_null_sentiment(df, _):
    return df.withColumn("sentiment", lit(None).cast("string"))


def review_feed(spark, folder, *lines):
    return feeds.scan_reviews(
        spark, write_csv(folder / "a.csv", REVIEW_HEADER, *lines), MONDAY
    )


def assert_fact_equals_landing(warehouse):
    expected_df = review_fact(warehouse.landed_reviews.read())
    assert_same_rows(collect_tuples(warehouse.fact.read()), collect_tuples(expected_df))


def test_run_ledger_reconciles_with_load_audit(spark, awkward_dir):
    audit = quality.load_audit(spark, awkward_dir).collect()
    run_times = [sorted(row.delivered_at for row in audit)[len(audit) // 2], TUESDAY]

    ledger = (
        queries.warehouse_run_ledger(spark, awkward_dir, run_times)
        .orderBy("run_at")
        .collect()
    )

    for entity in ("review", "product"):
        feed = f"{entity}s"
        entries, landing_table_name = [
            row for row in ledger if row.feed == feed
        ], f"landed_{feed}"
        landed_count = len(read_rows(awkward_dir, landing_table_name))
        for is_last, entry in enumerate(entries):
            feed_audit = [row for row in audit if row.feed == feed]
            run_counts = [
                row[2:]
                for row in feed_audit
                if (row.delivered_at >= run_times[0]) == is_last
            ]
            read, rejected, existing, duplicates, inserted = map(
                sum, zip(*run_counts, [0] * 5)
            )
            landed_count += inserted
            assert entry[2:6] == (read, rejected, existing + duplicates, inserted)
            assert entry.landed_rows == landed_count
            assert entry.fact_rows == (landed_count if feed == "reviews" else None)
        rejects_df = getattr(quality, f"{entity}_parse_rejects")(spark, awkward_dir)
        assert [entry.run_at for entry in entries] == run_times
        assert sum(entry.unreadable_cells for entry in entries) == rejects_df.count()
