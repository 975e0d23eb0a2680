"""Recovery simulation: inject failures at critical steps, restart the run and count table rows."""

from copy import copy
from dataclasses import replace
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
)

from starloom.functions.dates import instant
from starloom.operators.keyed import union_by_name
from starloom.operators.repeats import find_duplicate_keys
from starloom.plans.daily_run import DailyRun, StepFailed
from starloom.plans.warehouse import HISTORY_TABLES, Warehouse
from starloom.scratch import new_scratch_path
from starloom.sources.tables import Table


class _FailBeforeCommitTable(Table):
    """A table whose writes fail after the data files are written but before they are committed."""

    def _write(self, df: DataFrame, label: str) -> list[str]:
        super()._write(df, label)
        raise InterruptedError(f"The write to {self.location} was stopped by the drill")


def simulate_recovery(run: DailyRun) -> None:
    """Complete `run` in three attempts, each resuming only from persisted state.

    The first lands the reviews but finds no product files. The second fails while writing the
    fact table. The third runs without an injected failure.
    """
    spark = run.warehouse.spark
    fact_table = run.warehouse.fact
    run_without_products = replace(
        run, product_folder=new_scratch_path(spark, "undelivered")
    )
    _run_until_injected_failure(run_without_products, "land_products")

    failing_warehouse = copy(run.warehouse)
    failing_warehouse.fact = _FailBeforeCommitTable(
        spark, fact_table.location, fact_table.schema, fact_table.key
    )
    _run_until_injected_failure(replace(run, warehouse=failing_warehouse), "load_fact")

    run.execute()


def collect_table_counts(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Count each core table's rows, distinct keys and SCD2 versions opened or closed by a run."""

    def count_table(name: str, table: Table) -> DataFrame:
        if name in HISTORY_TABLES:
            counts_df = _count_history_rows(table.read(), table.key, run_time)
        else:
            counts_df = _count_rows_and_keys(table.read(), table.key)
        return counts_df.select(lit(name).alias("table_name"), "*")

    return union_by_name(
        [count_table(name, table) for name, table in warehouse.core_tables().items()]
    )


def _count_history_rows(
    history_df: DataFrame, key: list[str], run_time: datetime
) -> DataFrame:
    return history_df.agg(
        count("*").alias("row_count"),
        count_distinct(*key).alias("key_count"),
        count_if(col("valid_from") == instant(run_time)).alias("opened_rows"),
        count_if(col("valid_to") == instant(run_time)).alias("closed_rows"),
    )


def _count_rows_and_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Count rows and distinct keys.

    Keys are expected to be unique, so it is cheapest to count them all and subtract duplicates.
    """
    has_key = reduce(and_, map(isnotnull, key))
    row_flags_df = df.select(lit(1).alias("row"), has_key.cast("long").alias("keys"))
    duplicate_adjustments_df = find_duplicate_keys(df, key).select(
        (1 - col("count")).alias("keys")
    )
    zero = lit(0).cast("long")
    return union_by_name(
        [row_flags_df, duplicate_adjustments_df], fill_missing=True
    ).agg(
        count("row").alias("row_count"),
        coalesce(F.sum("keys"), zero).alias("key_count"),
        zero.alias("opened_rows"),
        zero.alias("closed_rows"),
    )


def _run_until_injected_failure(run: DailyRun, failing_step: str) -> None:
    """Execute a run set up to fail at `failing_step`, re-raising a failure at any other step."""
    try:
        run.execute()
    except StepFailed as error:
        if error.step != failing_step:
            raise
