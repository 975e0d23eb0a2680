"""Test that each data quality check passes, fails and reports the offending values."""

import pytest
from pyspark.sql.functions import lit

from starloom.quality import checks, queries, stored
from starloom.quality.suite import check_warehouse
from starloom.sources.dataset import scan_table
from starloom.sources.tables import Version
from tests.support import assert_same_rows, plan, collect_tuples

CASES = [
    (checks.not_null("rows", "id")[0], {None: 2}),
    (checks.unique("rows", "id"), {"b": 3}),
    (checks.id_format("rows", "id"), {"b": 3}),
    (checks.accepted_values("rows", "id", ["B000000001", "B"]), {"b": 3}),
    (checks.relationship("rows", "id", "parents", "key"), {"b": 3}),
    (checks.between("rows", "size", 1, 5), {"0": 1, "6": 1}),
    (checks.at_least("rows", "size", 1), {"0": 1}),
    (checks.column_type("rows", "size", "double"), {"int": 1}),
]


@pytest.mark.parametrize(
    "check, offenders", CASES, ids=[check.name for check, _ in CASES]
)
def test_check_fails_on_invalid_rows_and_passes_on_valid_rows(spark, check, offenders):
    values = [
        ("B000000001", 1),
        ("b", 5),
        ("b", 0),
        ("b", 6),
        (None, None),
        (None, None),
    ]
    parents_df = spark.createDataFrame([("B000000001",)] * 2 + [(None,)], "key string")
    invalid_tables = {
        "rows": spark.createDataFrame(values, "id string, size int"),
        "parents": parents_df,
    }
    valid_tables = {
        **invalid_tables,
        "rows": spark.createDataFrame([("B000000001", 1.0)], "id string, size double"),
    }
    expected_failures = (
        len(offenders) if check.name == "unique" else sum(offenders.values())
    )

    assert check.violations(invalid_tables).count() == expected_failures
    assert collect_tuples(checks.run_checks(invalid_tables, [check]))[0][3:] == (
        expected_failures,
        False,
    )
    failure_rows = checks.list_failures(invalid_tables, [check]).collect()
    assert {row.offending_value: row.row_count for row in failure_rows} == offenders
    assert sum(row.failures for row in failure_rows) == expected_failures
    assert collect_tuples(checks.run_checks(valid_tables, [check]))[0][3:] == (0, True)


def test_low_cardinality_relationship_check_shares_scan_with_row_checks(
    spark, tmp_path
):
    values = [(1, 3), (1, None), (2, 0), (2, 0), (2, 4), (None, None)]
    spark.createDataFrame(values, "day int, size int").write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    days_df = spark.createDataFrame([(1,), (1,), (None,)], "key int")
    quality_checks = [
        *checks.not_null("rows", "day", "size"),
        checks.at_least("rows", "size", 0),
        checks.relationship("rows", "day", "days", "key", few_values=True),
    ]

    report_df = checks.run_checks({"rows": df, "days": days_df}, quality_checks)

    assert plan(report_df).count("FileScan") == 1
    assert sorted(row[1:4] for row in collect_tuples(report_df)) == [
        ("day", "not_null", 1),
        ("day", "relationship", 3),
        ("size", "at_least", 0),
        ("size", "not_null", 2),
    ]
    empty_input_report_df = checks.run_checks(
        {"rows": df.limit(0), "days": days_df}, quality_checks
    )
    assert [row[3:] for row in collect_tuples(empty_input_report_df)] == [(0, True)] * 4


def test_failure_details_sum_to_report_totals(spark, awkward_dir):
    failed_checks_df = (
        queries.quality_report(spark, awkward_dir).filter("NOT passed").drop("passed")
    )
    details_df = queries.quality_failures(spark, awkward_dir)
    totals_df = details_df.groupBy("table_name", "column_name", "check_name").sum(
        "failures"
    )
    assert failed_checks_df.count() > 5
    assert_same_rows(collect_tuples(totals_df), collect_tuples(failed_checks_df))


def test_string_price_column_raises_type_error(spark, awkward_dir):
    history_df = scan_table(spark, awkward_dir, "product_versions")
    with pytest.raises(TypeError, match="stored as string"):
        stored.find_invalid_product_versions(
            history_df.withColumn("product_price", lit("1"))
        )


@pytest.mark.parametrize("types", [["float"], ["double", "string"]])
def test_file_with_wrong_column_type_fails_type_check(
    spark, warehouse, awkward_dir, tmp_path, types
):
    history_df = scan_table(spark, awkward_dir, "product_versions")
    paths = [str(tmp_path / f"as {data_type}") for data_type in types]
    for data_type, path in zip(types, paths):
        history_df.withColumn("product_price", lit(-1).cast(data_type)).write.parquet(
            path
        )
    warehouse.dim_product.start_from(Version(0, history_df.schema, paths=paths))

    report_df = check_warehouse(warehouse).filter("column_name = 'product_price'")

    failures = dict(collect_tuples(report_df.select("check_name", "failures")))
    assert failures == {"column_type": 1, "at_least": len(types) * history_df.count()}


def test_unique_check_on_large_column_avoids_shuffling_values(spark, as_if_large):
    check = checks.unique("rows", "key")
    unique_df = spark.range(500).selectExpr("md5(string(id)) key")
    assert "hashpartitioning(key" not in plan(check.violations({"rows": unique_df}))

    duplicates_df = spark.range(2).selectExpr("'repeated' AS key")
    assert collect_tuples(
        check.violations({"rows": unique_df.union(duplicates_df)})
    ) == [("repeated", 2)]
