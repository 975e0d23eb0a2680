"""Declared columns, types and keys of the raw feeds and the warehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
RATING = DecimalType(2, 1)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


REVIEW_KEY = ["reviewer_id", "product_id", "unix_review_timestamp"]
PRODUCT_KEY = ["product_id"]
FEED_ORDER = ["delivered_at", "line_id"]

# Header names of the raw review and product CSV files.
RAW_REVIEW_COLUMNS = [
    "reviewerid",
    "asin",
    "reviewername",
    "helpful",
    "reviewtext",
    "overall",
    "summary",
    "unixreviewtime",
    "reviewtime",
]
RAW_PRODUCT_COLUMNS = [
    "metadataid",
    "asin",
    "salesrank",
    "imurl",
    "categories",
    "title",
    "description",
    "price",
    "related",
    "brand",
]
# A review file cannot be loaded without these columns.
REQUIRED_REVIEW_COLUMNS = ["reviewerid", "asin", "overall", "unixreviewtime"]
# Derived columns that a seller may already provide; their values are used as defaults.
DERIVED_PRODUCT_COLUMNS = ["sales_category", "sales_rank", "first_category"]

REVIEW_FEED_SCHEMA = schema(
    line_id=LONG, delivered_at=TIMESTAMP, **dict.fromkeys(RAW_REVIEW_COLUMNS, STRING)
)
PRODUCT_FEED_SCHEMA = schema(
    line_id=LONG, delivered_at=TIMESTAMP, **dict.fromkeys(RAW_PRODUCT_COLUMNS, STRING)
)
SELLER_FILES_SCHEMA = schema(file_id=LONG, delivered_at=TIMESTAMP, body=STRING)

LANDED_REVIEWS_SCHEMA = schema(
    reviewer_id=STRING,
    product_id=STRING,
    reviewer_name=STRING,
    rating=RATING,
    review_summary=STRING,
    sentiment=STRING,
    unix_review_timestamp=TIMESTAMP,
    review_timestamp=DATE,
    ingestion_timestamp=TIMESTAMP,
)
LANDED_PRODUCTS_SCHEMA = schema(
    product_id=STRING,
    metadata_id=STRING,
    image_url=STRING,
    sales_category=STRING,
    sales_rank=INT,
    first_category=STRING,
    product_title=STRING,
    product_description=STRING,
    product_price=DOUBLE,
    related_products=STRING,
    product_brand=STRING,
    ingestion_timestamp=TIMESTAMP,
)
STAGED_REVIEWS_SCHEMA = LANDED_REVIEWS_SCHEMA
STAGED_PRODUCTS_SCHEMA = StructType(
    [field for field in LANDED_PRODUCTS_SCHEMA if field.name != "metadata_id"]
)

PRODUCT_VERSIONS_SCHEMA = schema(
    scd_id=STRING,
    product_id=STRING,
    product_title=STRING,
    category=STRING,
    brand=STRING,
    product_price=DOUBLE,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    updated_at=TIMESTAMP,
)
REVIEWER_VERSIONS_SCHEMA = schema(
    scd_id=STRING,
    reviewer_id=STRING,
    reviewer_name=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    updated_at=TIMESTAMP,
)
CALENDAR_SCHEMA = schema(
    date_day=DATE,
    day_of_month=INT,
    month_of_year=INT,
    month_name=STRING,
    quarter_of_year=INT,
    year_number=INT,
)
FACT_SCHEMA = schema(
    review_sk=STRING,
    reviewer_id=STRING,
    product_id=STRING,
    date_sk=DATE,
    review_summary=STRING,
    rating=DOUBLE,
    sentiment=STRING,
    ingestion_timestamp=TIMESTAMP,
)
LEXICON_SCHEMA = schema(
    word=STRING, polarity=DecimalType(3, 2), factor=DecimalType(3, 2)
)
