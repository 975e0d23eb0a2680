"""Audit tables: rows read, rejected and inserted per load, and star schema changes per run.

Every table is keyed by load or run, so a rerun overwrites its own rows.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, inline, isnull, lit, when

from starloom.functions.dates import instant
from starloom.functions.measures import sum_columns
from starloom.operators.keyed import union_by_name
from starloom.plans import landing
from starloom.plans.cleaning import has_product_id, has_review_ids
from starloom.plans.warehouse import Warehouse
from starloom.quality import deliveries
from starloom.scratch import materialize_measured
from starloom.sentiment.keywords import Labeller
from starloom.session import run_concurrently
from starloom.sources.tables import Batch

TOTALS = (
    "rows_read",
    "rows_rejected",
    "rows_skipped",
    "rows_inserted",
    "unreadable_cells",
)
# The SCD2 dimension that each feed populates.
_HISTORY_TABLE_BY_FEED = {"reviews": "dim_reviewer", "products": "dim_product"}


class Load(NamedTuple):
    """A single warehouse load. Retries reuse the same `name`, which becomes part of a path."""

    warehouse: Warehouse
    name: str
    run_at: datetime
    batch: Batch | None = None

    def land_reviews(self, feed_df: DataFrame, labeller: Labeller) -> None:
        """Land the review feed and record the load in `review_loads` and `review_rejects`."""
        land_fn = partial(landing.land_reviews, labeller=labeller)
        self._land(
            "review",
            land_fn,
            feed_df,
            has_review_ids(),
            deliveries.unparseable_review_cells(),
        )

    def land_products(self, feed_df: DataFrame) -> None:
        """Land the product feed and record the load in `product_loads` and `product_rejects`."""
        parse_errors = deliveries.unparseable_product_cells()
        self._land(
            "product", landing.land_products, feed_df, has_product_id(), parse_errors
        )

    def _land(
        self,
        entity: str,
        land_fn: Callable,
        feed_df: DataFrame,
        has_ids: Column,
        parse_errors: Column,
    ) -> None:
        """Land a feed and write its audit records, which happens only if the load succeeds.

        Inserted rows are counted from the landing table, so a load that failed after writing
        them still reports them on retry.
        """
        spark = self.warehouse.spark
        table = self.warehouse.core_tables()[f"landed_{entity}s"]
        row_errors = when(has_ids, parse_errors)
        audit_fn = partial(
            materialize_measured,
            feed_df.select(row_errors.alias("cells")),
            read=F.count("*"),
            rejected=count_if(isnull("cells")),
            cells=F.sum(array_size("cells")),
        )
        _, (audit_df, metrics) = run_concurrently(
            spark, partial(land_fn, table, feed_df, label=self.name), audit_fn
        )

        audit_columns = [
            lit(self.name).alias("load"),
            instant(self.run_at).alias("run_at"),
        ]
        rows_read, rows_rejected, error_count = (
            lit(metrics[name] or 0) for name in ("read", "rejected", "cells")
        )
        counts = (
            rows_read,
            rows_rejected,
            rows_read - rows_rejected - F.count("*"),
            F.count("*"),
            error_count,
        )
        totals_df = table.appended_as(self.name).agg(
            *audit_columns,
            *[count.cast("long").alias(name) for name, count in zip(TOTALS, counts)],
        )
        rejects_df = audit_df.select(*audit_columns, inline("cells"))
        rejects_df = rejects_df.withColumn("line_id", col("line_id").cast("string"))
        outputs = {f"{entity}_rejects": rejects_df, f"{entity}_loads": totals_df}
        run_concurrently(
            spark, *[partial(self._store, *output) for output in outputs.items()]
        )

    def _store(self, table_name: str, df: DataFrame) -> None:
        self.warehouse.table(table_name, key=["load"]).upsert(df, self.batch)


def record_run(load: Load, versions_before: Mapping[str, int]) -> None:
    """Upsert one `run_ledger` row per feed with the run's load totals and resulting table counts.

    `versions_before` maps each SCD2 dimension to its table version at the start of the run.
    """
    warehouse = load.warehouse
    run_at = instant(load.run_at)
    tables = warehouse.core_tables()

    def get_version_changes(history_df: DataFrame, sign: int) -> DataFrame:
        is_opened = col("valid_from") == run_at
        is_closed = col("valid_to") == run_at
        return history_df.filter(is_opened | is_closed).select(
            when(is_opened, sign).alias("versions_opened"),
            when(is_closed, sign).alias("versions_closed"),
        )

    metric_dfs = [
        warehouse.fact.read().select(
            lit("reviews").alias("feed"), _literal_one("fact_rows")
        )
    ]
    for feed_name, dim_name in _HISTORY_TABLE_BY_FEED.items():
        loads_df = warehouse.table(f"{feed_name.removesuffix('s')}_loads").read()
        previous_df = (
            tables[dim_name].version(versions_before[dim_name]).rows(warehouse.spark)
        )
        feed_metric_dfs = [
            loads_df.filter(col("load") == load.name).select(*TOTALS),
            tables[f"landed_{feed_name}"].read().select(_literal_one("landed_rows")),
            get_version_changes(tables[dim_name].read(), 1),
            get_version_changes(previous_df.distinct(), -1),
        ]
        metric_dfs += [df.withColumn("feed", lit(feed_name)) for df in feed_metric_dfs]

    count_columns = [*TOTALS, "landed_rows", "versions_opened", "versions_closed"]
    ledger_df = (
        union_by_name(metric_dfs, fill_missing=True)
        .groupBy(run_at.alias("run_at"), "feed")
        .agg(*sum_columns(*count_columns, "fact_rows"))
    )
    warehouse.table("run_ledger", key=["run_at", "feed"]).upsert(
        ledger_df.fillna(0, count_columns)
    )


def _literal_one(name: str) -> Column:
    return lit(1).alias(name)
