"""Brand rankings by review sentiment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, min_by, struct, when

from starloom.operators.ordered import OrderedGroups
from starloom.reports.star import Star
from starloom.sentiment.keywords import sentiment_count_aggregates

SENTIMENT_CLASSES = ("positive", "negative")


def count_sentiment_by_brand(star: Star) -> DataFrame:
    """Return `positive_count` and `negative_count` for each brand with reviews."""
    return star.totals("brand", [], sentiment_count_aggregates())


def get_top_brands(counts: DataFrame) -> DataFrame:
    """Return the brands with the most positive and most negative reviews, breaking ties by name.

    A single aggregation finds both, which avoids a sort and a second scan.
    """
    top_brand_aggregates = [
        min_by(
            struct(
                "brand",
                col(f"{sentiment}_count").alias("count_value"),
                lit(f"Max {sentiment.title()}").alias("count_type"),
            ),
            struct(-col(f"{sentiment}_count"), "brand"),
        )
        for sentiment in SENTIMENT_CLASSES
    ]
    return (
        counts.agg(array(*top_brand_aggregates).alias("winners"))
        .select(inline("winners"))
        .dropna()
    )


def ranked_brands(counts: DataFrame) -> DataFrame:
    """Rank brands by each sentiment count using distributed row numbering; break ties by name."""
    count_columns = [f"{sentiment}_count" for sentiment in SENTIMENT_CLASSES]
    unpivoted = counts.unpivot("brand", count_columns, "list", "count")
    by_sentiment = OrderedGroups.slicing_all(
        unpivoted, ["list"], [desc("count"), "brand"]
    )
    ranked = by_sentiment.numbered("place").rows

    def pivot_value(sentiment: str, column: str) -> Column:
        return F.max(when(col("list") == f"{sentiment}_count", col(column)))

    return ranked.groupBy("brand").agg(
        *[
            pivot_value(sentiment, "count").alias(f"{sentiment}_count")
            for sentiment in SENTIMENT_CLASSES
        ],
        *[
            pivot_value(sentiment, "place").alias(f"rn_{sentiment}")
            for sentiment in SENTIMENT_CLASSES
        ],
    )
