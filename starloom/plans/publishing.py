"""Publish the star schema as plain Parquet folders that external tools can read directly."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import FileSystem
from starloom.plans.warehouse import Warehouse
from starloom.session import run_concurrently

# Maps each published table name to its source table in the warehouse.
PUBLISHED_TABLES = {
    "dim_date": "calendar",
    "dim_product_scd2": "dim_product",
    "dim_reviewer_scd2": "dim_reviewer",
    "fact_review": "fact",
}

# The four standard reports in Spark SQL. Reviews are pre-aggregated per product before the join to
# the current product version. Ratings are summed as integer tenths to keep the averages exact.
STANDARD_REPORTS_SQL = """
WITH open_products AS (
    SELECT product_id, max_by(struct(category, brand), valid_from) AS version
    FROM dim_product_scd2
    WHERE valid_to IS NULL
    GROUP BY product_id
), product_months AS (
    SELECT product_id, year_number, month_name, count(*) AS reviews,
        sum(bigint(rint(rating * 10))) AS tenths,
        count_if(sentiment = 'Positive') AS positives, count_if(sentiment = 'Negative') AS negatives
    FROM fact_review JOIN dim_date ON date_sk = date_day
    GROUP BY ALL
), totals AS (
    SELECT version.category, version.brand, product_months.*
    FROM product_months JOIN open_products USING (product_id)
), brands AS (
    SELECT brand, sum(positives) AS positives, sum(negatives) AS negatives
    FROM totals
    WHERE brand IS NOT NULL
    GROUP BY brand
)
SELECT 'avg_rating_by_category_month' AS report, year_number, month_name, category,
    string(NULL) AS brand, string(NULL) AS count_type,
    sum(tenths) / (10 * sum(reviews)) AS avg_rating,
    bigint(NULL) AS positive_count, bigint(NULL) AS negative_count, bigint(NULL) AS count_value
FROM totals
GROUP BY year_number, month_name, category
UNION ALL
SELECT 'avg_rating_by_brand_month', year_number, month_name, NULL, brand, NULL,
    sum(tenths) / (10 * sum(reviews)), NULL, NULL, NULL
FROM totals
WHERE brand IS NOT NULL
GROUP BY year_number, month_name, brand
UNION ALL
SELECT 'sentiment_counts_by_brand', NULL, NULL, NULL, brand, NULL, NULL, positives, negatives, NULL
FROM brands
UNION ALL (
    SELECT 'sentiment_extremes', NULL, NULL, NULL, brand, 'Max Positive', NULL, NULL, NULL,
        positives
    FROM brands ORDER BY positives DESC, brand LIMIT 1
)
UNION ALL (
    SELECT 'sentiment_extremes', NULL, NULL, NULL, brand, 'Max Negative', NULL, NULL, NULL,
        negatives
    FROM brands ORDER BY negatives DESC, brand LIMIT 1
)
"""


def publish(warehouse: Warehouse, publish_dir: str) -> None:
    """Write the four star schema tables to `publish_dir/<table>`, replacing any previous copies.

    All tables are written to a temporary folder and then renamed into place. On storage with
    atomic folder renames, a table may be briefly missing but is never partially written. Nothing
    is deleted: previous copies move to `publish_dir/_retired` for a retention policy to clean up.
    """
    fs = FileSystem(warehouse.spark, publish_dir)
    publish_id = uuid.uuid4().hex
    temp_dir = f"{publish_dir}/_drafts"
    archive_dir = f"{publish_dir}/_retired"
    tables = warehouse.read_all()
    write_tasks = [
        partial(tables[source].write.parquet, f"{temp_dir}/{name}-{publish_id}")
        for name, source in PUBLISHED_TABLES.items()
    ]
    run_concurrently(warehouse.spark, *write_tasks)
    for name in PUBLISHED_TABLES:
        if fs.exists(f"{publish_dir}/{name}"):
            fs.make_folder(archive_dir)
            fs.rename(f"{publish_dir}/{name}", f"{archive_dir}/{name}-{publish_id}")
        fs.rename(f"{temp_dir}/{name}-{publish_id}", f"{publish_dir}/{name}")


def query_published(spark: SparkSession, publish_dir: str, query: str) -> DataFrame:
    """Run a SQL query against the published tables, reading only their Parquet files."""
    tables = {
        name: spark.read.parquet(f"{publish_dir}/{name}") for name in PUBLISHED_TABLES
    }
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {{{name}}})" for name in PUBLISHED_TABLES
    )
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM ({escaped_query})", **tables)
