"""Parse raw string columns into typed landing rows. Every transformation is narrow (no shuffle)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from starloom.functions import cells, literals
from starloom.functions.cells import is_present, present


def has_review_ids() -> Column:
    """Return whether a raw review has both a reviewer id and a product id."""
    return is_present(col("reviewerid")) & is_present(col("asin"))


def has_product_id() -> Column:
    """Return whether a raw product record has a product id."""
    return is_present(col("asin"))


def review_key() -> list[Column]:
    """Return the landing key columns of a raw review. Ids are not normalized."""
    return [
        col("reviewerid").alias("reviewer_id"),
        col("asin").alias("product_id"),
        cells.epoch_to_timestamp(col("unixreviewtime")).alias("unix_review_timestamp"),
    ]


def review_columns(unknown_rating: float = 0.0) -> list[Column]:
    """Return all landing columns of a raw review except the sentiment label."""
    return [
        *review_key(),
        present(col("reviewername")).alias("reviewer_name"),
        cells.coerce_rating(col("overall"), unknown_rating).alias("rating"),
        present(col("summary")).alias("review_summary"),
        cells.parse_review_date(col("reviewtime")).alias("review_timestamp"),
        col("delivered_at").alias("ingestion_timestamp"),
    ]


def clean_reviews(feed: DataFrame, unknown_rating: float = 0.0) -> DataFrame:
    """Return the reviews that have both ids as typed rows, with their `line_id`.

    Sentiment labelling is deferred to the load, so only retained reviews are scored. A rating that
    overflows the column type fails the job, even on a row that the load would have skipped.
    """
    has_overflow = has_review_ids() & cells.rating_overflows(col("overall"))
    message = concat(lit("A rating is too wide to be stored: "), "overall")
    is_valid = when(has_overflow, raise_error(message).cast("boolean")).otherwise(
        has_review_ids()
    )
    return feed.filter(is_valid).select("line_id", *review_columns(unknown_rating))


def clean_products(feed: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Return the products that have an id as typed rows, with the `keep` columns first.

    If the source already provides `sales_category`, `sales_rank` or `first_category`, that value
    is the fallback when none can be extracted from the nested field.
    """

    def get_optional_column(name: str) -> Column:
        return present(col(name)) if name in feed.columns else lit(None).cast("string")

    has_parsed_rank = col("_sales").isNotNull()
    fallback_rank = cells.parse_number(get_optional_column("sales_rank")).try_cast(
        "int"
    )
    first_category = literals.extract_first_category(col("categories"))
    return (
        feed.filter(has_product_id())
        .withColumn("_sales", literals.extract_sales_rank(col("salesrank")))
        .select(
            *keep,
            col("asin").alias("product_id"),
            get_optional_column("metadataid").alias("metadata_id"),
            get_optional_column("imurl").alias("image_url"),
            coalesce("_sales.category", get_optional_column("sales_category")).alias(
                "sales_category"
            ),
            when(has_parsed_rank, col("_sales.rank"))
            .otherwise(fallback_rank)
            .alias("sales_rank"),
            coalesce(first_category, get_optional_column("first_category")).alias(
                "first_category"
            ),
            get_optional_column("title").alias("product_title"),
            get_optional_column("description").alias("product_description"),
            cells.parse_price(col("price")).alias("product_price"),
            get_optional_column("related").alias("related_products"),
            get_optional_column("brand").alias("product_brand"),
            col("delivered_at").alias("ingestion_timestamp"),
        )
    )
