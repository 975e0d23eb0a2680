"""The date dimension: one row per day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_format,
    date_sub,
    dayofmonth,
    dayofweek,
    dayofyear,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
    year,
)

from starloom.functions.dates import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    day,
    month_name,
)


def build_date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START_DATE,
    end_date: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Build the stored date dimension columns for each day from `start_date` to `end_date` inclusive."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    date_day = date_add(day(start_date), col("id").cast("int"))
    return days.select(
        date_day.alias("date_day"),
        dayofmonth(date_day).alias("day_of_month"),
        month(date_day).alias("month_of_year"),
        month_name(date_day).alias("month_name"),
        quarter(date_day).alias("quarter_of_year"),
        year(date_day).alias("year_number"),
    )


def with_period_columns(calendar: DataFrame) -> DataFrame:
    """Add the weekday, week, period and prior-year columns that dashboards group and compare by.

    Non-ISO weeks start on Sunday and ISO weeks on Monday; a Sunday's `week_of_year` is the ISO week
    number of the following Monday. Prior-year weeks are offset by 364 days, which preserves the
    weekday, while prior-year days and months are offset by one calendar year.
    """
    date_day = col("date_day")
    prior_year_date = add_months(date_day, -12)
    prior_year_same_weekday = date_sub(date_day, 364)
    prior_year_columns = {
        "date_day": prior_year_date,
        "over_year_date_day": prior_year_same_weekday,
        **_week_columns(prior_year_same_weekday),
        **_period_columns(prior_year_date, "month", 1),
    }
    return calendar.withColumns(
        {
            "prior_date_day": date_sub(date_day, 1),
            "next_date_day": date_add(date_day, 1),
            "day_of_week": weekday(date_day) + 1,
            "day_of_week_name": date_format(date_day, "EEEE"),
            "day_of_week_name_short": date_format(date_day, "EEE"),
            "day_of_year": dayofyear(date_day),
            "month_name_short": date_format(date_day, "MMM"),
            **_week_columns(date_day),
            **_period_columns(date_day, "month", 1),
            **_period_columns(date_day, "quarter", 3),
            **_period_columns(date_day, "year", 12),
            **{
                f"prior_year_{name}": value
                for name, value in prior_year_columns.items()
            },
        }
    )


def _week_columns(date_col: Column) -> dict[str, Column]:
    sunday = date_sub(date_col, dayofweek(date_col) - 1)
    monday = trunc(date_col, "week")
    return {
        "week_start_date": sunday,
        "week_end_date": date_add(sunday, 6),
        "week_of_year": weekofyear(date_add(sunday, 1)),
        "iso_week_start_date": monday,
        "iso_week_end_date": date_add(monday, 6),
        "iso_week_of_year": weekofyear(date_col),
    }


def _period_columns(date_col: Column, unit: str, months: int) -> dict[str, Column]:
    start = trunc(date_col, unit)
    end = date_sub(add_months(start, months), 1)
    return {f"{unit}_start_date": start, f"{unit}_end_date": end}
