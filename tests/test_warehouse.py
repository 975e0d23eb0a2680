"""Tests for CSV ingestion, the daily run and failure recovery, using synthetic reviews."""

from datetime import date, datetime
from pathlib import Path

import pytest

from starloom import cli, schemas, sqlspec
from starloom.plans import fact, queries, recovery
from starloom.plans.calendar import build_date_dimension, with_period_columns
from starloom.plans.daily_run import DailyRun, StepFailed, run_warehouse
from starloom.plans.warehouse import Warehouse
from starloom.reports import monthly
from starloom.reports.queries import sentiment_counts_by_brand
from starloom.reports.star import Star, denormalize_fact
from starloom.sources import feeds
from starloom.sources.dataset import WAREHOUSE_TABLE_NAMES, deliver_feed, scan_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    supplied,
    collect_tuples,
    write_csv,
)

MONDAY = datetime(2025, 6, 30, 4)
TUESDAY = datetime(2025, 7, 1, 4)
HEADER = "asin,reviewerid,overall,summary,unixreviewtime,reviewtime,unknown"


@pytest.fixture
def folders(tmp_path):
    reviews_dir = write_csv(
        tmp_path / "reviews" / "a.csv",
        HEADER,
        '0000000007,R1,5,"Great,\n""really""",1297468800,"02 12, 2011",x',
        '0000000007,R1,1,sent twice,1297468800,"02 12, 2011",x',
        '0000000007,R2,2,nan,1302000000,"04 5, 2011",x',
        "nan,R3,77,no product,0,,x",
    )
    write_csv(
        tmp_path / "reviews" / "b.csv",
        HEADER,
        "0000000007,R2,4,later file,1302000000,,x",
    )
    products_dir = write_csv(
        tmp_path / "products" / "a.csv",
        "asin,categories,brand,price",
        "0000000007,[['Shoes']],Acme,\"$1,299.50\"",
    )
    return reviews_dir, products_dir


def snapshot_tables(warehouse):
    return {
        name: sorted(map(repr, df.collect()))
        for name, df in warehouse.read_all().items()
    }


def test_missing_input_raises_file_not_found(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent.csv"):
        with pytest.raises(FileNotFoundError):
            feeds.scan_products(spark, str(path))


def test_initial_load_is_queryable_and_rerun_is_idempotent(spark, warehouse, folders):
    run_warehouse(spark, *folders, warehouse.location, MONDAY).register_views()

    sql_df = spark.sql("""SELECT year_number, month_name, category, avg(rating)
           FROM fact_review JOIN dim_date ON date_sk = date_day
           JOIN dim_product_scd2 USING (product_id) GROUP BY ALL ORDER BY ALL""")
    expected = [(2011, "April", "Shoes", 2.0), (2011, "February", "Shoes", 5.0)]
    star = Star.from_warehouse(warehouse)
    assert (
        collect_tuples(sql_df)
        == collect_tuples(monthly.compute_average_ratings(star, "category"))
        == expected
    )
    assert (
        collect_tuples(
            monthly.compute_average_ratings(star, "category", chronological=True)
        )
        == expected[::-1]
    )
    assert collect_tuples(sentiment_counts_by_brand(spark, warehouse.location)) == [
        ("Acme", 1, 0)
    ]
    assert warehouse.table("quality_report").read().count() == 48

    snapshot = snapshot_tables(warehouse)
    fact_version = warehouse.fact.version()
    run_warehouse(spark, *folders, warehouse.location, TUESDAY)
    assert (
        snapshot_tables(warehouse) == snapshot
        and warehouse.fact.version() == fact_version
    )


def test_failed_step_is_retried_once_and_restart_skips_finished_steps(
    warehouse, folders
):
    attempts = []

    class FlakyDailyRun(DailyRun):
        def stage_reviews(self):
            attempts.append(len(attempts) + 1)
            if len(attempts) < 4:
                raise OSError("the disk is full")
            super().stage_reviews()

    run = FlakyDailyRun(warehouse, *folders, MONDAY)
    with pytest.raises(StepFailed, match="stage_reviews"):
        run.execute()
    assert attempts == [1, 2]
    assert run.finished_steps() == ["land_products", "land_reviews", "stage_products"]
    assert warehouse.fact.version().number == 0

    FlakyDailyRun(warehouse, "gone by now", "gone by now", MONDAY).execute()
    assert attempts == [1, 2, 3, 4]
    assert warehouse.fact.read().count() == 2


def test_run_interrupted_twice_matches_uninterrupted_run(spark, awkward_dir):
    inputs = [
        deliver_feed(spark, awkward_dir, name)
        for name in ("review_feed", "product_feed")
    ]
    recovered, baseline = (
        Warehouse.scratch(spark, awkward_dir, *WAREHOUSE_TABLE_NAMES) for _ in range(2)
    )

    recovery.simulate_recovery(DailyRun(recovered, *inputs, TUESDAY))
    DailyRun(baseline, *inputs, TUESDAY).execute()

    assert snapshot_tables(recovered) == snapshot_tables(baseline)
    assert len(recovered.fact.unused_folders()) == 2
    expected_sql = sqlspec.statement("warehouse_daily_run")
    assert_matches_sql(denormalize_fact(recovered), expected_sql, awkward_dir)
    expected = []
    for name, table in baseline.core_tables().items():
        rows = [row.asDict() for row in table.read().collect()]
        keys = {tuple(row[column] for column in table.key) for row in rows}
        validity_bounds = [
            [row.get(column) for row in rows] for column in ("valid_from", "valid_to")
        ]
        expected.append(
            (
                name,
                len(rows),
                len(keys),
                *[timestamps.count(TUESDAY) for timestamps in validity_bounds],
            )
        )
    assert_same_rows(
        collect_tuples(recovery.collect_table_counts(recovered, TUESDAY)), expected
    )


def test_apply_corrections_is_idempotent(spark, warehouse, awkward_dir):
    fact.load_fact(warehouse.fact, scan_table(spark, awkward_dir, "landed_reviews"))
    for _ in range(2):
        fact.apply_corrections(
            warehouse.fact, scan_table(spark, awkward_dir, "review_feed")
        )
    expected_sql = sqlspec.statement("upsert_fact_corrections")
    assert_matches_sql(warehouse.fact.read(), expected_sql, awkward_dir)


def test_try_upsert_batch_reports_rejected_and_accepted_batches(
    spark, warehouse, awkward_dir
):
    batch_df = fact.review_fact(
        scan_table(spark, awkward_dir, "landed_reviews").filter("rating = 5")
    )
    row_count = batch_df.count()
    rejected_result = fact.try_upsert_batch(
        warehouse.fact, "short", batch_df.drop("rating")
    )
    accepted_result = fact.try_upsert_batch(warehouse.fact, "whole", batch_df)
    assert collect_tuples(rejected_result) == [
        ("short", False, "rating", "double", None, 0, 0.0)
    ]
    assert collect_tuples(accepted_result) == [
        ("whole", True, None, None, None, row_count, 5.0 * row_count)
    ]


def test_every_version_option_counts_review_once_per_product_version(spark):
    data_dir = supplied("sf0.001")
    warehouse = Warehouse.scratch(spark, data_dir, "product_versions")
    warehouse.fact.replace(queries.build_review_fact(spark, data_dir))
    star = Star.from_warehouse(warehouse, every_version=True)
    expected_sql = f"""SELECT category, month_start, review_count
        FROM ({sqlspec.statement("version_policy_comparison")}) WHERE policy = 'all'"""
    totals_df = monthly.compute_monthly_totals(star, "category").drop("rating_tenths")
    assert_matches_sql(totals_df, expected_sql, data_dir)


def test_period_columns_for_leap_day(spark):
    calendar_df = build_date_dimension(spark, date(2024, 2, 29), date(2024, 2, 29))
    assert calendar_df.columns == schemas.CALENDAR_SCHEMA.names
    expected = {
        "day_of_week": 4,
        "day_of_week_name": "Thursday",
        "day_of_year": 60,
        "week_start_date": date(2024, 2, 25),
        "iso_week_end_date": date(2024, 3, 3),
        "iso_week_of_year": 9,
        "month_end_date": date(2024, 2, 29),
        "quarter_end_date": date(2024, 3, 31),
        "year_start_date": date(2024, 1, 1),
        "prior_year_date_day": date(2023, 2, 28),
        "prior_year_over_year_date_day": date(2023, 3, 2),
        "prior_year_iso_week_start_date": date(2023, 2, 27),
        "prior_year_month_start_date": date(2023, 2, 1),
    }
    assert (
        with_period_columns(calendar_df).select(*expected).first().asDict() == expected
    )


def test_cli_run_sql_and_job_commands(spark, warehouse, folders, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.location]
    run_args = [
        "run",
        *warehouse_args,
        "--run-time",
        "2025-06-30T04:00",
        "--retry-delay",
        "0",
        "--keywords",
    ]
    assert (
        cli.main(
            [*run_args, "--reviews", folders[0], "--products", str(tmp_path / "none")]
        )
        == 1
    )
    assert cli.main([*run_args, "--reviews", folders[0], "--products", folders[1]]) == 0

    assert (
        cli.main(["sql", *warehouse_args, "SELECT max(product_price) FROM dim_product"])
        == 0
    )
    assert "1299.5" in capsys.readouterr().out
    output_path = str(tmp_path / "ranks")
    assert (
        cli.main(
            [
                "job",
                "rank_brands",
                "--data",
                warehouse.location,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(output_path)) == [("Acme", 1, 0, 1, 1)]
    assert cli.main(["jobs"]) == 0
    assert "rank_brands: All brands" in capsys.readouterr().out


def test_cli_follow_loads_reviews_with_sentiment(spark, warehouse, folders):
    path_args = [
        "--reviews",
        folders[0],
        "--products",
        folders[1],
        "--warehouse",
        warehouse.location,
    ]
    header_args = [
        "--review-header",
        HEADER,
        "--product-header",
        "asin,categories,brand,price",
    ]
    lexicon_args = ["--lexicon", f"{supplied('sf0.001')}/sentiment_lexicon.parquet"]
    assert cli.main(["follow", *path_args, *header_args, *lexicon_args]) == 0
    denormalized_df = denormalize_fact(warehouse).select("rating", "sentiment", "brand")
    assert sorted(collect_tuples(denormalized_df)) == [
        (2.0, "None", "Acme"),
        (5.0, "Positive", "Acme"),
    ]


def test_cli_sellers_loads_valid_files_and_reports_missing_column(
    spark, warehouse, folders, capsys
):
    write_csv(Path(folders[0], "other.csv"), "asin,stars", "P1,5")
    assert (
        cli.main(
            ["sellers", "--reviews", folders[0], "--warehouse", warehouse.location]
        )
        == 0
    )
    assert "missing_column" in capsys.readouterr().out
    assert warehouse.landed_reviews.read().count() == 2
