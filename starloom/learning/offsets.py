"""Baseline rating model: a global mean plus an offset (bias) per reviewer and per product.

The offsets minimize the squared error with L2 regularization of strength `penalty`. Given the
product offsets, each reviewer offset has a closed form. Substituting it leaves one linear system
over the products, which is solved by conjugate gradients. Alternating least squares would be
simpler, but converges very slowly when an active reviewer and a popular product share many reviews.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from starloom.functions.measures import is_valid_rating, rating_totals, sum_columns
from starloom.operators.joins import SkewAwareJoiner, lookup_join
from starloom.scratch import IterationCheckpointer, materialize, materialize_measured

RATING_MIDPOINT = 3.0


@dataclass(frozen=True)
class RatingModel:
    """The fitted mean, each product's `product_offset` and each reviewer's `reviewer_offset`."""

    mean: float
    products: DataFrame
    reviewers: DataFrame

    @classmethod
    def fit(
        cls, reviews: DataFrame, penalty: float = 5.0, tolerance: float = 5e-4
    ) -> "RatingModel":
        """Fit to all ratings from 1 to 5, iterating until every offset's error is within `tolerance`."""
        equations = _NormalEquations(reviews, penalty)
        products = equations.solve(tolerance)
        return cls(equations.mean, products, equations.reviewer_offsets(products))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_rating`, clamped to [1, 5]. Unseen reviewers and products get a zero offset."""
        product_offsets = self.products.select("product_id", "product_offset")
        joined_df = lookup_join(df, product_offsets, ["product_id"])
        joined_df = lookup_join(
            joined_df, self.reviewers, ["reviewer_id"], keys_as_in=df
        )
        offset_cols = ["product_offset", "reviewer_offset"]
        estimate = F.round(
            self.mean + col("product_offset") + col("reviewer_offset"), 6
        )
        clamped = greatest(lit(1.0), least(lit(5.0), estimate))
        return (
            joined_df.fillna(0.0, offset_cols)
            .withColumn("predicted_rating", clamped)
            .drop(*offset_cols)
        )


class _NormalEquations:
    """The normal equations in matrix-free form, stored as one row per reviewer-product pair."""

    def __init__(self, reviews: DataFrame, penalty: float) -> None:
        rated_reviews = reviews.filter(is_valid_rating(col("rating")))
        pair_totals, metrics = materialize_measured(
            rated_reviews.groupBy("reviewer_id", "product_id").agg(*rating_totals()),
            reviews=F.sum("review_count"),
            tenths=F.sum("rating_tenths"),
        )
        self.penalty = penalty
        self.mean = (
            metrics["tenths"] / (10 * metrics["reviews"])
            if metrics["reviews"]
            else RATING_MIDPOINT
        )
        self._by_product = SkewAwareJoiner(
            pair_totals, ["product_id"], spread_by=["reviewer_id"]
        )
        self._by_reviewer = SkewAwareJoiner(
            pair_totals, ["reviewer_id"], spread_by=["product_id"]
        )
        self._weight = F.sum("review_count") + penalty
        self._excess = F.sum("rating_tenths") / 10 - self.mean * F.sum("review_count")

    def solve(self, tolerance: float) -> DataFrame:
        """Solve the system and return each product's totals and `product_offset`.

        The system is diagonally dominant: each diagonal entry exceeds the sum of the other entries
        in its row by `margin`. The largest residual-to-margin ratio therefore bounds the error of
        every offset.
        """
        residual = col("residual")
        direction = col("direction")
        state, previous_norm = self._start(), None
        checkpointer = IterationCheckpointer(state.sparkSession)
        while True:
            error_bound, norm = state.agg(
                F.max(F.abs(residual) / col("margin")),
                F.sum(residual**2 / col("weight")),
            ).first()
            if error_bound is None or error_bound <= tolerance:
                return state.select(
                    "product_id", "review_count", "rating_tenths", "product_offset"
                )
            momentum = norm / previous_norm if previous_norm else 0.0
            state = state.withColumn(
                "direction", residual / col("weight") + momentum * direction
            )
            with checkpointer.next():
                state, metrics = materialize_measured(
                    self._with_image(state), curvature=F.sum(direction * col("image"))
                )
            step_size = norm / metrics["curvature"]
            previous_norm = norm
            updates = {
                "product_offset": col("product_offset") + step_size * direction,
                "residual": residual - step_size * col("image"),
            }
            state = state.withColumns(updates).drop("image")

    def reviewer_offsets(self, products: DataFrame) -> DataFrame:
        """Compute the optimal offset for each reviewer, given the product offsets."""
        residual_sum = self._excess - _review_weighted_sum("product_offset")
        return (
            self._by_product.join(
                products.select("product_id", "product_offset"), "inner"
            )
            .groupBy("reviewer_id")
            .agg((residual_sum / self._weight).alias("reviewer_offset"))
        )

    def _start(self) -> DataFrame:
        reviewers = self._by_reviewer.rows.groupBy("reviewer_id").agg(
            (self._excess / self._weight).alias("habit"),
            (self.penalty / self._weight).alias("stiffness"),
        )
        return materialize(
            self._by_reviewer.join(reviewers, "inner")
            .groupBy("product_id")
            .agg(
                *sum_columns("review_count", "rating_tenths"),
                self._weight.alias("weight"),
                (self.penalty + _review_weighted_sum("stiffness")).alias("margin"),
                (self._excess - _review_weighted_sum("habit")).alias("residual"),
                lit(0.0).alias("direction"),
                lit(0.0).alias("product_offset"),
            )
        )

    def _with_image(self, state: DataFrame) -> DataFrame:
        """Add `image`, the system matrix times `direction`, aggregating by reviewer and then by product."""
        reviewer_terms = (
            self._by_product.join(state.select("product_id", "direction"), "inner")
            .groupBy("reviewer_id")
            .agg((_review_weighted_sum("direction") / self._weight).alias("absorbed"))
        )
        product_terms = (
            self._by_reviewer.join(reviewer_terms, "inner")
            .groupBy("product_id")
            .agg(_review_weighted_sum("absorbed").alias("returned"))
        )
        matvec = col("weight") * col("direction") - col("returned")
        return (
            state.join(product_terms, "product_id")
            .withColumn("image", matvec)
            .drop("returned")
        )


def _review_weighted_sum(column: str) -> Column:
    """Sum the column, weighted by the review count of each reviewer-product pair."""
    return F.sum(col("review_count") * col(column))
