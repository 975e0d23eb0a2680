"""Tests for warehouse table row and key counts, using synthetic data."""

from datetime import datetime

from starloom import schemas
from starloom.plans.recovery import collect_table_counts
from tests.support import create_df, plan, collect_tuples


def test_key_counts_are_exact_and_unique_keys_are_not_shuffled(
    spark, warehouse, as_if_large
):
    products = [{"product_id": key} for key in ("P1", "P1", "P1", "P2", None)]
    warehouse.landed_products.replace(
        create_df(spark, schemas.LANDED_PRODUCTS_SCHEMA, *products)
    )
    warehouse.fact.replace(
        create_df(spark, schemas.FACT_SCHEMA, {"review_sk": "a"}, {"review_sk": "b"})
    )

    counts_df = collect_table_counts(warehouse, datetime(2025, 7, 1, 4))

    assert "hashpartitioning(review_sk" not in plan(counts_df)
    counts = {name: table_counts for name, *table_counts in collect_tuples(counts_df)}
    assert counts.pop("landed_products") == [5, 2, 0, 0] and counts.pop("fact") == [
        2,
        2,
        0,
        0,
    ]
    assert list(counts.values()) == [[0, 0, 0, 0]] * 6
