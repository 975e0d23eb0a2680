"""The set of stored tables that make up one warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.operators.history import with_current_flag
from starloom.plans.calendar import with_period_columns
from starloom.schemas import PRODUCT_KEY, REVIEW_KEY
from starloom.scratch import new_scratch_path
from starloom.sources.dataset import WAREHOUSE_TABLE_NAMES, locate_table
from starloom.sources.tables import Table

CORE_TABLES = (
    "landed_reviews",
    "landed_products",
    "staged_reviews",
    "staged_products",
    "dim_product",
    "dim_reviewer",
    "calendar",
    "fact",
)
HISTORY_TABLES = ("dim_product", "dim_reviewer")
# Audit metadata written by loads and runs.
AUDIT_TABLES = (
    "review_loads",
    "product_loads",
    "review_rejects",
    "product_rejects",
    "run_ledger",
    "quality_report",
)

# Additional view names for SQL queries, following dbt naming conventions.
SQL_ALIASES = {
    "processed_reviews_data": "landed_reviews",
    "processed_metadata_category": "landed_products",
    "stg_reviews_data": "staged_reviews",
    "stg_metadata_category": "staged_products",
    "dim_product_scd2": "dim_product",
    "dim_reviewer_scd2": "dim_reviewer",
    "fact_review": "fact",
}


class Warehouse:
    """The tables stored under `location`. Each is created on its first write."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.landed_reviews = self.table(
            "landed_reviews", schemas.LANDED_REVIEWS_SCHEMA, REVIEW_KEY
        )
        self.landed_products = self.table(
            "landed_products", schemas.LANDED_PRODUCTS_SCHEMA, PRODUCT_KEY
        )
        self.staged_reviews = self.table(
            "staged_reviews", schemas.STAGED_REVIEWS_SCHEMA, REVIEW_KEY
        )
        self.staged_products = self.table(
            "staged_products", schemas.STAGED_PRODUCTS_SCHEMA, PRODUCT_KEY
        )
        self.dim_product = self.table(
            "dim_product", schemas.PRODUCT_VERSIONS_SCHEMA, PRODUCT_KEY
        )
        self.dim_reviewer = self.table(
            "dim_reviewer", schemas.REVIEWER_VERSIONS_SCHEMA, ["reviewer_id"]
        )
        self.calendar = self.table("calendar", schemas.CALENDAR_SCHEMA, ["date_day"])
        self.fact = self.table("fact", schemas.FACT_SCHEMA, ["review_sk"])
        self.review_file_outcomes = self.table("review_file_outcomes", key=["file_id"])

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str = "", *seed_tables: str
    ) -> "Warehouse":
        """Create a temporary, application-scoped warehouse with `seed_tables` from `data_dir`."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        for name in seed_tables:
            warehouse.core_tables()[WAREHOUSE_TABLE_NAMES[name]].start_from(
                locate_table(spark, data_dir, name)
            )
        return warehouse

    def table(
        self, name: str, schema: StructType | None = None, key: Sequence[str] = ()
    ) -> Table:
        """Return a handle to any table in this warehouse, such as a stored report."""
        return Table(self.spark, f"{self.location}/{name}", schema, key)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table with `df` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def core_tables(self) -> dict[str, Table]:
        """Return the landing, staging and star schema tables, keyed by name."""
        return {name: getattr(self, name) for name in CORE_TABLES}

    def read_all(self) -> dict[str, DataFrame]:
        """Read every core table, adding `is_current` to the two SCD2 dimensions."""
        dfs = {name: table.read() for name, table in self.core_tables().items()}
        return {
            **dfs,
            **{name: with_current_flag(dfs[name]) for name in HISTORY_TABLES},
        }

    def register_views(self) -> None:
        """Register the current snapshot of the core and audit tables as temp views for `spark.sql`.

        `dim_date` is the calendar with its week, period and prior-year columns.
        """
        views = self.read_all()
        views |= {alias: views[name] for alias, name in SQL_ALIASES.items()}
        views["dim_date"] = with_period_columns(views["calendar"])
        views |= {
            name: self.table(name).read() for name in AUDIT_TABLES if self._holds(name)
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _holds(self, name: str) -> bool:
        return self.table(name).version().number > 0
