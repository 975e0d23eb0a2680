"""Monthly rating reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starloom import schemas
from starloom.functions.dates import month_name, month_number, month_start
from starloom.functions.measures import mean_rating, rating_totals, sum_columns
from starloom.plans.warehouse import Warehouse
from starloom.reports.star import Star
from starloom.sources.tables import Batch


def compute_monthly_totals(star: Star, attribute: str) -> DataFrame:
    """Aggregate `review_count` and `rating_tenths` by `category` or `brand`, and `month_start`."""
    return star.totals(
        attribute, [month_start("date_sk").alias("month_start")], rating_totals()
    )


def compute_average_ratings(
    star: Star, attribute: str, chronological: bool = False
) -> DataFrame:
    """Compute the mean rating by year, month and `category` or `brand`, sorted in that order.

    Months sort alphabetically (April first) unless `chronological` is set.
    """
    year = F.year("month_start")
    month = month_name("month_start")
    return (
        compute_monthly_totals(star, attribute)
        .withColumns(
            {"year_number": year, "month_name": month, "avg_rating": mean_rating()}
        )
        .orderBy(
            "year_number", "month_start" if chronological else "month_name", attribute
        )
        .select("year_number", "month_name", attribute, "avg_rating")
    )


def compute_rating_trend(star: Star, attribute: str) -> DataFrame:
    """Compute monthly mean ratings with prior-month, prior-year and trailing three-month means.

    Each window partition holds at most one row per calendar month.
    """
    month_window = Window.partitionBy(attribute).orderBy("month")

    def mean_over(start_offset: int, end_offset: int) -> Column:
        frame = month_window.rangeBetween(start_offset, end_offset)
        return mean_rating(
            F.sum("rating_tenths").over(frame), F.sum("review_count").over(frame)
        )

    return (
        compute_monthly_totals(star, attribute)
        .withColumn("month", month_number("month_start"))
        .select(
            attribute,
            "month_start",
            "review_count",
            mean_rating().alias("avg_rating"),
            mean_over(-1, -1).alias("prior_month_avg"),
            mean_over(-12, -12).alias("prior_year_avg"),
            mean_over(-2, 0).alias("trailing_avg"),
        )
    )


class BrandMonthSummary:
    """A brand-by-month summary table that is updated incrementally from new loads.

    It stores counts and sums rather than means, so late-arriving reviews update past months exactly.
    """

    LAYOUT = schemas.schema(
        brand=schemas.STRING,
        month_start=schemas.DATE,
        review_count=schemas.LONG,
        rating_tenths=schemas.LONG,
        runs_touched=schemas.INT,
        last_run=schemas.INT,
    )

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table(
            "brand_month_ratings", self.LAYOUT, ["brand", "month_start"]
        )

    def add(self, new_loads: Star, run: int) -> None:
        """Merge in one run's reviews. Run numbers must increase; replaying a run is a no-op."""
        increments = compute_monthly_totals(new_loads, "brand").withColumns(
            {"runs_touched": lit(1), "last_run": lit(run)}
        )
        self.table.merge(increments, self._combine, Batch("runs", run))

    def read(self) -> DataFrame:
        """Return the report, including how many runs updated each row and the latest such run."""
        return self.table.read().select(
            *self.table.key,
            "review_count",
            mean_rating().alias("avg_rating"),
            "runs_touched",
            "last_run",
        )

    def _combine(self, existing: DataFrame, increments: DataFrame) -> DataFrame:
        return (
            existing.unionByName(increments)
            .groupBy(*self.table.key)
            .agg(
                *sum_columns("review_count", "rating_tenths"),
                F.sum("runs_touched").cast("int").alias("runs_touched"),
                F.max("last_run").alias("last_run"),
            )
        )
