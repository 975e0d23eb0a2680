"""Product-level reports. They include every rating from 1 to 5, regardless of review date."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    floor,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from starloom.functions.cells import parse_votes, present
from starloom.functions.measures import (
    is_valid_price,
    mean_rating,
    is_valid_rating,
    rating_totals,
    sum_columns,
    tenths,
)
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import select_non_null, first_per_key, top_n_per_key
from starloom.operators.ordered import OrderedGroups
from starloom.plans.cleaning import has_review_ids, review_key
from starloom.schemas import FEED_ORDER, REVIEW_KEY
from starloom.scratch import materialize


def compute_product_rating_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate valid ratings into `review_count` and `rating_tenths` per product."""
    rated_reviews = reviews.filter(is_valid_rating(col("rating")))
    return rated_reviews.groupBy("product_id").agg(*rating_totals())


def get_top_rated_products(
    reviews: DataFrame, products: DataFrame, limit: int = 10, prior_weight: int = 10
) -> DataFrame:
    """Return each category's top products by Bayesian average, with the category mean as prior."""
    categories = products.select("product_id", "category")
    product_totals = materialize(
        compute_product_rating_totals(reviews).join(categories, "product_id")
    )
    category_means = product_totals.groupBy("category").agg(
        mean_rating(F.sum("rating_tenths"), F.sum("review_count")).alias(
            "category_mean"
        )
    )
    smoothed_sum = col("rating_tenths") / 10 + prior_weight * col("category_mean")
    scored = lookup_join(
        product_totals, category_means, ["category"], "inner"
    ).withColumns(
        {
            "avg_rating": mean_rating(),
            "score": smoothed_sum / (col("review_count") + prior_weight),
        }
    )
    top_products = top_n_per_key(
        scored, ["category"], [F.round("score", 9).desc(), "product_id"], limit
    )
    return top_products.select(
        "category", "rank_no", "product_id", "review_count", "avg_rating", "score"
    )


def compute_running_ratings(
    reviews: DataFrame, lookback: timedelta = timedelta(days=90)
) -> DataFrame:
    """For each review, compute its product's mean prior rating, overall and within `lookback`.

    Each review emits an entry event at its timestamp and an exit event `lookback` later. Both
    means are derived from running sums of these events, which avoids rescanning a sliding window.
    """
    rated_reviews = reviews.filter(is_valid_rating(col("rating"))).select(
        *REVIEW_KEY, "rating"
    )
    review_time = col("unix_review_timestamp")
    is_entry = col("entered")
    events = array(
        struct(review_time.alias("at"), lit(True).alias("entered")),
        struct((review_time + lit(lookback)).alias("at"), lit(False).alias("entered")),
    )
    measures = {
        "count_in": is_entry.cast("long"),
        "count_out": (~is_entry).cast("long"),
        "tenths_in": when(is_entry, col("tenths")),
        "tenths_out": when(~is_entry, col("tenths")),
    }
    event_totals = (
        rated_reviews.select(
            "product_id", tenths(col("rating")).alias("tenths"), inline(events)
        )
        .groupBy("product_id", "at")
        .agg(*[F.sum(value).alias(f"{name}_now") for name, value in measures.items()])
    )
    cumulative = OrderedGroups.slicing_hot(
        event_totals, ["product_id"], ["at"]
    ).with_preceding(sums={name: col(f"{name}_now") for name in measures})
    recent_avg = mean_rating(
        col("tenths_in") - col("tenths_out"), col("count_in") - col("count_out")
    )
    prior_stats = cumulative.rows.filter(col("count_in_now") > 0).select(
        "product_id",
        col("at").alias("unix_review_timestamp"),
        col("count_in").alias("prior_count"),
        mean_rating("tenths_in", "count_in").alias("prior_avg"),
        recent_avg.alias("recent_avg"),
    )
    ratings = rated_reviews.withColumn("rating", col("rating").cast("double"))
    return lookup_join(
        ratings, prior_stats, ["product_id", "unix_review_timestamp"], "inner"
    )


def compute_price_bands(
    reviews: DataFrame, products: DataFrame, num_bands: int = 4
) -> DataFrame:
    """Aggregate products and ratings by exact price quantile per category; ties share a band."""
    priced_products = products.filter(is_valid_price(col("product_price")))
    per_price = (
        priced_products.join(
            compute_product_rating_totals(reviews), "product_id", "left"
        )
        .groupBy("category", "product_price")
        .agg(
            count("*").alias("product_count"),
            *sum_columns("review_count", "rating_tenths"),
        )
    )
    by_price = OrderedGroups.slicing_all(per_price, ["category"], ["product_price"])
    category_sizes = by_price.rows.groupBy("category").agg(
        F.sum("product_count").alias("size")
    )
    cumulative = by_price.with_preceding(sums={"cheaper": col("product_count")}).rows
    band = 1 + floor(num_bands * col("cheaper") / col("size")).cast("int")
    return (
        lookup_join(cumulative, category_sizes, ["category"], "inner")
        .groupBy("category", band.alias("price_band"))
        .agg(
            *sum_columns("product_count"),
            F.min("product_price").alias("min_price"),
            F.max("product_price").alias("max_price"),
            coalesce(F.sum("review_count"), lit(0)).alias("review_count"),
            mean_rating(F.sum("rating_tenths"), F.sum("review_count")).alias(
                "avg_rating"
            ),
        )
    )


def compute_rank_correlations(
    reviews: DataFrame, landed_products: DataFrame
) -> DataFrame:
    """Compute Spearman correlations of sales rank with review count and rating by sales category."""
    sales_ranks = select_non_null(
        landed_products, "product_id", "sales_category", "sales_rank"
    )
    variables = {
        "sales": col("sales_rank").cast("double"),
        "volume": col("review_count").cast("double"),
        "rating": F.round(mean_rating(), 9),
    }
    unpivoted = materialize(
        sales_ranks.join(compute_product_rating_totals(reviews), "product_id")
        .withColumns(variables)
        .unpivot(["sales_category", "product_id"], list(variables), "variable", "value")
    )
    rank_columns = [
        F.max(when(col("variable") == name, col("rank"))).alias(name)
        for name in variables
    ]
    return (
        _with_average_rank(unpivoted, ["sales_category", "variable"])
        .groupBy("sales_category", "product_id")
        .agg(*rank_columns)
        .groupBy("sales_category")
        .agg(
            count("*").alias("product_count"),
            _safe_correlation("sales", "volume").alias("volume_correlation"),
            _safe_correlation("sales", "rating").alias("rating_correlation"),
        )
    )


def get_most_helpful_reviews(feed: DataFrame, limit: int = 3) -> DataFrame:
    """Return each product's top reviews by helpful votes, deduplicated to the first delivery."""
    reviews = feed.filter(has_review_ids()).select(
        *review_key(),
        *FEED_ORDER,
        "helpful",
        present(col("summary")).alias("review_summary"),
    )
    helpful_votes, total_votes = parse_votes(col("helpful"))
    helpful_reviews = (
        first_per_key(reviews, REVIEW_KEY, FEED_ORDER)
        .withColumns({"helpful_votes": helpful_votes, "total_votes": total_votes})
        .filter(col("helpful_votes").between(1, col("total_votes")))
    )
    order_by = [desc("helpful_votes"), "total_votes", "line_id"]
    return top_n_per_key(helpful_reviews, ["product_id"], order_by, limit).select(
        "product_id",
        "rank_no",
        "line_id",
        "reviewer_id",
        "helpful_votes",
        "total_votes",
        "review_summary",
    )


def _with_average_rank(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the `rank` of each `value` within its group, assigning tied values their average rank."""
    value_counts = df.groupBy(*keys, "value").count()
    by_value = OrderedGroups.slicing_all(value_counts, keys, ["value"])
    cumulative = by_value.with_preceding(sums={"below": col("count")})
    average_rank = col("below") + (col("count") + 1) / 2
    ranks = cumulative.rows.select(*keys, "value", average_rank.alias("rank"))
    return lookup_join(df, ranks, [*keys, "value"], "inner")


def _safe_correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation, or null for a constant column, where `F.corr` would fail."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(
        both_vary, F.round(try_divide(covar_pop(left, right), stddev_product), 9)
    )
