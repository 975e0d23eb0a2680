"""Report queries that run against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions.dates import instant
from starloom.operators.sizing import filter_with_file_pruning
from starloom.plans.dimensions import select_product_attributes
from starloom.plans.warehouse import Warehouse
from starloom.reports import audience, brands, categories, monthly, products
from starloom.reports.category_tree import compute_category_tree_ratings
from starloom.reports.restatements import compute_restated_ratings
from starloom.reports.star import Star
from starloom.sources.dataset import scan_table, scan_tables


def avg_rating_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating per category and month (the main report)."""
    return monthly.compute_average_ratings(_build_star(spark, data_dir), "category")


def avg_rating_by_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating per brand and month."""
    return monthly.compute_average_ratings(_build_star(spark, data_dir), "brand")


def brand_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's monthly rating with prior months and a three-month moving average."""
    return monthly.compute_rating_trend(_build_star(spark, data_dir), "brand")


def incremental_brand_month_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the stored brand-month report, one incremental run per ingestion year."""
    reviews, landed_products = _scan_landed_tables(spark, data_dir)
    summary = monthly.BrandMonthSummary(Warehouse.scratch(spark))
    ingested_at = col("ingestion_timestamp")
    for (year,) in sorted(reviews.select(F.year(ingested_at)).distinct().collect()):
        bounds = datetime.min.replace(year=year), datetime.max.replace(year=year)
        new_reviews = filter_with_file_pruning(
            reviews, ingested_at.between(*map(instant, bounds))
        )
        summary.add(Star.from_landing(new_reviews, landed_products), run=year)
    return summary.read().withColumnRenamed("last_run", "last_run_year")


def sentiment_counts_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative reviews per brand, sorted by brand."""
    return brands.count_sentiment_by_brand(_build_star(spark, data_dir)).orderBy(
        "brand"
    )


def sentiment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand with the most positive reviews and the one with the most negative ones."""
    return brands.get_top_brands(
        brands.count_sentiment_by_brand(_build_star(spark, data_dir))
    )


def rank_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all brands by positive review count and by negative review count."""
    return brands.ranked_brands(
        brands.count_sentiment_by_brand(_build_star(spark, data_dir))
    )


def rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the dashboard table, with subtotals by category, brand and year."""
    subtotals = categories.rollup(_build_star(spark, data_dir))
    return Warehouse.scratch(spark).store("rating_rollup", subtotals)


def category_tree_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product, review and reviewer counts and average rating at every category level."""
    return compute_category_tree_ratings(
        *scan_tables(spark, data_dir, "product_feed", "landed_reviews")
    )


def report_restatements(
    spark: SparkSession,
    data_dir: str,
    old_at: datetime = datetime(2024, 1, 1, 4),
    new_at: datetime = datetime(2025, 7, 1, 4),
) -> DataFrame:
    """Compare the monthly category report as of two timestamps and break down changes by cause."""
    tables = scan_tables(spark, data_dir, "landed_reviews", "product_versions")
    return compute_restated_ratings(*tables, old_at, new_at)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per category by month, year and overall from stored sketches."""
    sketches = categories.build_monthly_reviewer_sketches(_build_star(spark, data_dir))
    stored_sketches = Warehouse.scratch(spark).store("audience_sketches", sketches)
    return categories.estimate_reviewers_by_period(stored_sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles of reviewed products by category and star rating."""
    return categories.estimate_price_quantiles(
        *_scan_reviews_and_attributes(spark, data_dir)
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by Bayesian average.

    Ratings of products with few reviews are shrunk toward the category mean.
    """
    return products.get_top_rated_products(
        *_scan_reviews_and_attributes(spark, data_dir)
    )


def product_running_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a product's cumulative and trailing 90-day rating just before each review."""
    return products.compute_running_ratings(
        scan_table(spark, data_dir, "landed_reviews")
    )


def price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by price quartile within each category."""
    return products.compute_price_bands(*_scan_reviews_and_attributes(spark, data_dir))


def sales_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sales rank with review volume and rating in each sales category."""
    return products.compute_rank_correlations(*_scan_landed_tables(spark, data_dir))


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top three reviews by helpfulness votes, which ingestion drops."""
    return products.get_most_helpful_reviews(scan_table(spark, data_dir, "review_feed"))


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per reviewer: activity, rating behaviour and favourite category."""
    return audience.build_reviewer_profiles(
        *_scan_reviews_and_attributes(spark, data_dir)
    )


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for reviewer cohorts defined by month of first review."""
    return audience.compute_cohort_retention(
        scan_table(spark, data_dir, "landed_reviews")
    )


def _scan_landed_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return scan_tables(spark, data_dir, "landed_reviews", "landed_products")


def _build_star(spark: SparkSession, data_dir: str) -> Star:
    return Star.from_landing(*_scan_landed_tables(spark, data_dir))


def _scan_reviews_and_attributes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    reviews, landed_products = _scan_landed_tables(spark, data_dir)
    return reviews, select_product_attributes(landed_products)
