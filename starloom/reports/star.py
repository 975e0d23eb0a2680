"""Reporting view of the star schema: reviews within the calendar range, and their products."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starloom import schemas
from starloom.functions.dates import is_in_calendar
from starloom.functions.keys import pack_key, unpack_key
from starloom.functions.measures import sum_columns
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import select_non_null
from starloom.operators.temporal import get_current_versions
from starloom.plans.dimensions import select_product_attributes
from starloom.plans.fact import review_fact
from starloom.plans.warehouse import Warehouse


@dataclass(frozen=True)
class Star:
    """Fact rows with a non-null `date_sk`, and each product's `category` and `brand`."""

    reviews: DataFrame
    products: DataFrame

    @classmethod
    def from_landing(cls, reviews: DataFrame, products: DataFrame) -> "Star":
        """Create the view directly from landed rows, without building the warehouse tables."""
        dated_reviews = reviews.filter(is_in_calendar(col("review_timestamp")))
        return cls(review_fact(dated_reviews), select_product_attributes(products))

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, every_version: bool = False
    ) -> "Star":
        """Create the view from the warehouse tables, using each product's current version.

        With `every_version`, a review counts once per version, as in a plain join on `product_id`.
        """
        products = warehouse.dim_product.read()
        if not every_version:
            products = get_current_versions(
                products, "product_id", ["category", "brand"]
            )
        return cls(warehouse.fact.read().filter(col("date_sk").isNotNull()), products)

    def totals(
        self, attribute: str, periods: Sequence[Column], measures: Sequence[Column]
    ) -> DataFrame:
        """Aggregate additive `measures` by product attribute and `periods`.

        Products with a null attribute are excluded. Reviews are pre-aggregated before the join to
        avoid skew: even the most reviewed product contributes at most one row per period.
        """
        per_product = self.reviews.groupBy("product_id", *periods).agg(*measures)
        _, *column_names = per_product.columns
        return (
            per_product.join(
                select_non_null(self.products, "product_id", attribute), "product_id"
            )
            .groupBy(attribute, *column_names[: len(periods)])
            .agg(*sum_columns(*column_names[len(periods) :]))
        )

    def rows(
        self, review_columns: Sequence[str], attributes: Sequence[str]
    ) -> DataFrame:
        """Return one row per review with a matching product, for non-additive measures."""
        reviews = self.reviews.select("product_id", *review_columns)
        products = self.products.select("product_id", *attributes)
        return lookup_join(reviews, products, ["product_id"], "inner")


def denormalize_fact(warehouse: Warehouse) -> DataFrame:
    """Left join each fact row to its current category, brand and reviewer name, without fan-out."""
    fact = warehouse.fact.read()
    enriched = fact.withColumn("review_sk", pack_key(col("review_sk")))
    attributes = []
    for dimension, key, columns in (
        (warehouse.dim_product, "product_id", ["category", "brand"]),
        (warehouse.dim_reviewer, "reviewer_id", ["reviewer_name"]),
    ):
        current = get_current_versions(dimension.read(), key, columns)
        enriched = lookup_join(
            enriched, current, [key], spread_by=["review_sk"], keys_as_in=fact
        )
        attributes += columns
    enriched = enriched.withColumn("review_sk", unpack_key(col("review_sk")))
    return enriched.select(*schemas.FACT_SCHEMA.names, *attributes)
