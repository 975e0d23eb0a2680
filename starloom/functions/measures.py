"""Expressions for rating and price measures.

Ratings are summed as integer tenths of a star. Integer sums are exact, do not depend on the order
in which partitions are merged, and cannot overflow the way a sum of `decimal(2,1)` would.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, rint, try_divide


def is_valid_rating(rating: Column) -> Column:
    """Check whether the rating is between 1 and 5. Unknown ratings are stored as 0."""
    return rating.between(1, 5)


def is_low_rating(rating: Column) -> Column:
    """Check whether the rating is 2 stars or lower. Assumes the rating is valid."""
    return rating <= 2


def stars(rating: Column) -> Column:
    """Round the rating down to whole stars."""
    return floor(rating).cast("int")


def tenths(rating: Column) -> Column:
    """Convert the rating to integer tenths of a star."""
    return rint(rating.cast("double") * 10).cast("long")


def rating_totals() -> list[Column]:
    """Return expressions that aggregate `rating` into `review_count` and `rating_tenths`."""
    return [
        F.count("*").alias("review_count"),
        F.sum(tenths(col("rating"))).alias("rating_tenths"),
    ]


def sum_columns(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in column_names]


def mean_rating(
    total_tenths: Column | str = "rating_tenths", count: Column | str = "review_count"
) -> Column:
    """Compute the mean of `count` ratings that sum to `total_tenths`, or null if `count` is 0."""
    return try_divide(
        total_tenths, (col(count) if isinstance(count, str) else count) * 10
    )


def is_valid_price(price: Column) -> Column:
    """Check whether the price is finite and non-negative. Spark orders NaN above infinity."""
    return (price >= 0) & (price < math.inf)
