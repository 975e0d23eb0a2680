"""Test reports and audits on a small synthetic dataset against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starloom.quality import queries as quality
from starloom.reports import queries
from tests.support import assert_same_rows, collect_tuples, write_data_folder

EARLY = datetime(2023, 1, 1)
MOVED = datetime(2024, 3, 1)
LATE = datetime(2025, 1, 1)
MARCH, APRIL = date(2022, 3, 1), date(2022, 4, 1)


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row)) for row in values]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    reviews = rows(
        "reviewer_id product_id rating sentiment review_timestamp ingestion_timestamp",
        ("ann", "BOOT000001", Decimal(5), "Positive", MARCH, EARLY),
        ("bob", "BOOT000001", Decimal(2), "Negative", MARCH, LATE),
        ("ann", "CAP0000001", Decimal(4), "Positive", MARCH, EARLY),
        ("cem", "CAP0000001", Decimal(0), None, APRIL, EARLY),
        ("bob", "CAP0000001", Decimal(1), "Negative", None, EARLY),
        ("ann", "unknown", Decimal(3), "Neutral", MARCH, EARLY),
    )
    return write_data_folder(
        tmp_path_factory.mktemp("by_hand"),
        landed_reviews=[{**row, "unix_review_timestamp": EARLY} for row in reviews],
        landed_products=rows(
            "product_id first_category product_brand",
            ("BOOT000001", "Shoes", "Zenith"),
            ("CAP0000001", None, "Acme"),
        ),
        product_versions=rows(
            "product_id category valid_from valid_to",
            ("BOOT000001", "Shoes", EARLY, None),
            ("CAP0000001", "Shoes", EARLY, MOVED),
            ("CAP0000001", "Hats", MOVED, None),
        ),
        product_feed=rows(
            "line_id delivered_at asin categories",
            (
                1,
                EARLY,
                "BOOT000001",
                "[['Wear', 'Feet', '', 'x'], ['Wear', 'Caf\\xe9'], 7, 'y']",
            ),
            (2, EARLY, "CAP0000001", "['Wear', 3, 'Head']"),
            (3, LATE, "CAP0000001", "['Later']"),
            (4, LATE, "NEW0000001", "[['Toys']]"),
            (5, LATE, "nan", "[['Nothing']]"),
            (6, LATE, "NEW0000001", "{'Toys': 1}"),
        ),
    )


CASES = {
    queries.avg_rating_by_category_month: [
        (2022, "April", "Uncategorized", 0.0),
        (2022, "March", "Shoes", 3.5),
        (2022, "March", "Uncategorized", 4.0),
    ],
    queries.avg_rating_by_brand_month: [
        (2022, "April", "Acme", 0.0),
        (2022, "March", "Acme", 4.0),
        (2022, "March", "Zenith", 3.5),
    ],
    queries.sentiment_counts_by_brand: [("Acme", 1, 0), ("Zenith", 1, 1)],
    queries.sentiment_extremes: [
        ("Acme", 1, "Max Positive"),
        ("Zenith", 1, "Max Negative"),
    ],
    queries.report_restatements: [
        (MARCH, "Shoes", 2, 2, 4.5, 3.5, 1, 0, 1),
        (MARCH, "Hats", 0, 1, None, 4.0, 0, 1, 0),
        (APRIL, "Shoes", 1, 0, 0.0, None, 0, 0, 1),
        (APRIL, "Hats", 0, 1, None, 0.0, 0, 1, 0),
    ],
    queries.category_tree_ratings: [
        ("Wear", 1, 2, 5, 3, 2.4),
        ("Wear > Feet", 2, 1, 2, 2, 3.5),
        ("Wear > Café", 2, 1, 2, 2, 3.5),
        ("Toys", 1, 1, 0, 0, None),
    ],
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, folder, job):
    assert_same_rows(collect_tuples(job(spark, folder)), CASES[job])


def test_audit_rerun_keeps_one_row_per_delivery(spark, folder, warehouse):
    for _ in range(2):
        assert sorted(collect_tuples(quality.load_audit(spark, folder, warehouse))) == [
            ("products", EARLY, 2, 0, 2, 0, 0),
            ("products", LATE, 4, 1, 1, 1, 1),
        ]


def test_passing_and_quarantined_reviews_are_stored_intact(spark, folder, warehouse):
    quarantine_df = quality.quarantine_bad_reviews(spark, folder, warehouse)
    assert sorted(collect_tuples(quarantine_df.select("rating", "reasons"))) == [
        (0, "rating"),
        (1, "date"),
        (3, "id_format,orphan"),
    ]
    landed_df = spark.read.parquet(f"{folder}/landed_reviews.parquet")
    passing_df = warehouse.table("passing_reviews").read().select(*landed_df.columns)
    assert_same_rows(
        collect_tuples(passing_df),
        collect_tuples(landed_df.filter("rating IN (2, 4, 5)")),
    )
