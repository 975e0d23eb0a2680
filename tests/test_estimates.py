"""Tests comparing sketch-based approximate reports with exact results."""

from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from math import inf

import pytest
import regex

from starloom.reports.queries import approx_distinct_reviewers, approx_price_quantiles
from starloom.sentiment.queries import approx_frequent_phrases
from tests import by_hand
from tests.support import read_rows, supplied


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request):
    if request.param == "supplied":
        return supplied("sf0.1")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


def iter_reviews_with_products(data_dir):
    products = {
        row["product_id"]: row for row in read_rows(data_dir, "landed_products")
    }
    for review in read_rows(data_dir, "landed_reviews"):
        if product := products.get(review["product_id"]):
            category = product["first_category"]
            yield review, product, "Uncategorized" if category is None else category


def test_approx_distinct_reviewers_within_error_bounds(spark, data_dir):
    groups = defaultdict(list)
    for review, _, category in iter_reviews_with_products(data_dir):
        review_date = review["review_timestamp"]
        if review_date and date(2000, 1, 1) <= review_date <= date(2030, 12, 30):
            for period in (f"{review_date:%Y-%m}", f"{review_date:%Y}", "all"):
                groups[category, period].append(review["reviewer_id"])

    rows = approx_distinct_reviewers(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        reviewers = groups[row[:2]]
        assert row.review_count == len(reviewers)
        assert row.approx_reviewers == pytest.approx(
            len(set(reviewers)), rel=0.04, abs=1
        )


def test_approx_price_quantiles_within_error_bounds(spark, data_dir):
    groups = defaultdict(list)
    for review, product, category in iter_reviews_with_products(data_dir):
        price = product["product_price"]
        if 1 <= review["rating"] <= 5 and price is not None and 0 <= price < inf:
            groups[category, int(review["rating"])].append(price)

    rows = sorted(approx_price_quantiles(spark, data_dir).collect())

    expected_keys = [
        (*group, percentile)
        for group in sorted(groups)
        for percentile in (10, 50, 90, 99)
    ]
    assert [row[:3] for row in rows] == expected_keys
    assert all(a.price <= b.price for a, b in pairwise(rows) if a[:2] == b[:2])
    for row in rows:
        prices, quantile = groups[row[:2]], row.percentile / 100
        assert row.review_count == len(prices) and row.price in prices
        assert (
            sum(price < row.price for price in prices)
            <= (quantile + 0.01) * len(prices) + 1
        )
        assert (
            sum(price <= row.price for price in prices)
            >= (quantile - 0.01) * len(prices) - 1
        )


def test_approx_frequent_phrases_within_error_bounds(spark, data_dir):
    counts = Counter()
    for record in read_rows(data_dir, "review_feed"):
        review_text = by_hand.present(record["reviewtext"]) or ""
        counts.update(
            map(
                " ".join,
                pairwise(regex.findall(r"[\p{L}\p{Nd}']+", review_text.lower())),
            )
        )
    total = counts.total()

    rows = approx_frequent_phrases(spark, data_dir).collect()

    reported = {row.phrase for row in rows}
    assert len(reported) == len(rows)
    assert reported >= {
        phrase for phrase, count in counts.items() if count >= 0.002 * total
    }
    for row in rows:
        assert row.total_phrases == total and counts[row.phrase] >= 0.001 * total
        assert abs(row.approx_count - counts[row.phrase]) <= 0.0005 * total
