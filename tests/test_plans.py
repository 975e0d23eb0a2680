"""Test the physical plans of the highest-volume queries."""

import pytest

from starloom.plans.cleaning import clean_products, clean_reviews
from starloom.plans.fact import review_fact
from starloom.reports.queries import avg_rating_by_brand_month
from starloom.sentiment.keywords import with_keyword_sentiment
from starloom.sources.dataset import scan_table
from starloom.sources.seller_files import review_records
from tests.support import configured, plan, supplied


def feed_to_fact(feed):
    return review_fact(with_keyword_sentiment(clean_reviews(feed), "review_summary"))


@pytest.mark.parametrize(
    "table, transform",
    [
        ("review_feed", feed_to_fact),
        ("product_feed", clean_products),
        ("review_files", review_records),
    ],
)
def test_cleaning_avoids_shuffles_and_python_udfs(spark, table, transform):
    plan_text = plan(transform(scan_table(spark, supplied("sf0.001"), table)))
    assert not any(node in plan_text for node in ("Exchange", "Python", "Arrow"))


def test_each_nested_column_is_parsed_once(spark):
    plan_text = plan(
        clean_products(scan_table(spark, supplied("sf0.001"), "product_feed"))
    )
    assert plan_text.count("from_json") == 2


def test_report_prunes_columns_pushes_down_filters_and_aggregates_before_join(
    spark, as_if_large
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan_text = plan(avg_rating_by_brand_month(spark, supplied("sf0.001")))
    assert (
        "struct<product_id:string,rating:decimal(2,1),review_timestamp:date>"
        in plan_text
    )
    assert "GreaterThanOrEqual(review_timestamp,2000-01-01)" in plan_text
    assert "IsNotNull(product_brand)" in plan_text
    assert "partial_count" in plan_text.split("SortMergeJoin")[1]
    assert "Broadcast" not in plan_text
