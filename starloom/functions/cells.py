"""Parse typed values from raw string cells. Invalid input yields null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    translate,
    when,
)

from starloom.functions.dates import unknown_timestamp
from starloom.schemas import RATING

# Strings that spreadsheet and DataFrame exports use to represent missing values.
MISSING_MARKERS = (
    "",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NULL",
    "null",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

NUMBER_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+"
DATE_PATTERN = r"\A(\d{1,2}) +(\d{1,2}), +(?!0000)(\d{4})\z"
VOTES_PATTERN = r"\A\[ *(\d{1,9}) *, *(\d{1,9}) *\]\z"

# Larger values are milliseconds or invalid data rather than seconds.
MAX_EPOCH_SECONDS = 9e9


def present(cell: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return when(~cell.isin(*MISSING_MARKERS), cell)


def is_present(cell: Column) -> Column:
    """Check whether the cell is neither null nor a missing-value marker."""
    return cell.isNotNull() & ~cell.isin(*MISSING_MARKERS)


def parse_number(cell: Column, limit: float = math.inf) -> Column:
    """Parse a decimal number whose absolute value is below `limit`.

    The regex rejects input that a plain cast would accept, such as `2f`, `inf` and hexadecimal.
    """
    value = cell.try_cast("double")
    return when(
        cell.rlike(rf"\A\s*{NUMBER_PATTERN}\s*\z") & (F.abs(value) < limit), value
    )


def rating_overflows(cell: Column) -> Column:
    """Check whether the absolute value rounds to 10 or more, overflowing the rating type."""
    return coalesce(F.abs(parse_number(cell)) >= 9.95, lit(False))


def round_rating(cell: Column, unknown: float = 0.0) -> Column:
    """Round the rating half-even to one decimal, defaulting to `unknown` if it is not numeric."""
    return bround(coalesce(parse_number(cell), lit(unknown)), 1)


def coerce_rating(cell: Column, unknown: float = 0.0) -> Column:
    """Round the rating and cast it to its storage type, returning null on overflow."""
    return round_rating(cell, unknown).try_cast(RATING)


def parse_epoch(cell: Column) -> Column:
    """Parse Unix epoch seconds, truncating any fraction toward zero."""
    return parse_number(cell, MAX_EPOCH_SECONDS).cast("long")


def epoch_to_timestamp(cell: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, defaulting to 1970-01-01 for invalid input."""
    return timestamp_add(
        "SECOND", coalesce(parse_epoch(cell), lit(0)), unknown_timestamp()
    )


def parse_review_date(cell: Column) -> Column:
    """Parse a date formatted like `07 4, 2021`, returning null if it is invalid."""
    iso_date = regexp_replace(cell, DATE_PATTERN, "$3-$1-$2")
    return when(cell.rlike(DATE_PATTERN), iso_date.try_cast("date"))


def parse_price(cell: Column) -> Column:
    """Parse a price after stripping dollar signs and commas. Price ranges yield null."""
    return parse_number(translate(cell, "$,", ""))


def parse_votes(cell: Column) -> tuple[Column, Column]:
    """Parse a `[helpful, total]` cell into its two vote counts."""
    helpful, total = (
        regexp_extract(cell, VOTES_PATTERN, group).try_cast("int") for group in (1, 2)
    )
    return helpful, total
