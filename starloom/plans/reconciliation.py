"""Reconcile the stored fact table against a full rebuild from landing and repair mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, struct, when

from starloom.functions.keys import pack_key, unpack_key
from starloom.plans.fact import review_fact
from starloom.plans.warehouse import Warehouse
from starloom.schemas import FACT_SCHEMA

_VALUE_COLUMNS = [name for name in FACT_SCHEMA.names if name != "review_sk"]


def fact_differences(actual_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return one row per `review_sk` that is `missing`, `surplus` or `stale` in the stored fact.

    `changed_columns` lists the columns that differ in a stale row. `built` holds the expected row.
    """
    actual, expected = col("held"), col("built")
    join_key = pack_key(col("review_sk")).alias("key")
    values = struct(*_VALUE_COLUMNS)
    joined_df = actual_df.select(join_key, values.alias("held")).join(
        expected_df.select(join_key, values.alias("built")), "key", "full"
    )
    review_sk = unpack_key(col("key")).alias("review_sk")
    expected_row = struct(
        review_sk, *[expected[name].alias(name) for name in _VALUE_COLUMNS]
    )
    diff_type = (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "surplus")
        .otherwise("stale")
    )
    changed_columns = [
        when(~actual[name].eqNullSafe(expected[name]), name) for name in _VALUE_COLUMNS
    ]
    return joined_df.filter(~actual.eqNullSafe(expected)).select(
        review_sk,
        *[
            coalesce(expected, actual)[name].alias(name)
            for name in ("reviewer_id", "product_id")
        ],
        diff_type.alias("problem"),
        when(diff_type == "stale", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        when(expected.isNotNull(), expected_row).alias("built"),
    )


def reconcile_fact(warehouse: Warehouse) -> DataFrame:
    """Save the differences to `fact_differences`, then update the fact to match a full rebuild.

    Returns the differences. Missing and stale rows are upserted; only surplus rows trigger a full
    overwrite. In both cases the previous version stays readable until the new one is committed.
    """
    actual_df = warehouse.fact.read()
    expected_df = review_fact(warehouse.landed_reviews.read())
    diff_df = warehouse.store(
        "fact_differences", fact_differences(actual_df, expected_df)
    )
    if diff_df.filter(col("problem") == "surplus").isEmpty():
        warehouse.fact.upsert(diff_df.select("built.*"))
    else:
        # The matching rows plus the repaired rows equal the full rebuild, so no join is needed.
        warehouse.fact.replace(expected_df)
    return diff_df.drop("built")
