"""Data quality check types. Each can list its violations, and many can be counted in one scan.

Nulls fail only `not_null`. All other checks ignore them.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.keys import is_product_id
from starloom.operators.joins import lookup_join
from starloom.operators.keyed import union_by_name
from starloom.operators.repeats import find_duplicate_keys

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A named assertion about one column of one table."""

    table: str
    column: str
    name: str

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the violations. An empty result means the check passed."""

    def offending_values(self, tables: Tables) -> DataFrame:
        """Return each value that fails the check, with its row `count`."""
        return self.violations(tables).groupBy(self.column).count()

    def failures(self) -> Column:
        """Return the number of failures that a row of `offending_values` represents."""
        return col("count")

    def labels(self) -> list[Column]:
        """Return the columns that identify this check in a report."""
        return [
            lit(self.table).alias("table_name"),
            lit(self.column).alias("column_name"),
            lit(self.name).alias("check_name"),
        ]


@dataclass(frozen=True)
class RowCheck(Check):
    """A check evaluated independently for each row."""

    holds: Callable[[Column], Column]

    def fails(self) -> Column:
        """Return a predicate that is true for a violating row, and false or null otherwise."""
        return ~self.holds(col(self.column))

    def violations(self, tables: Tables) -> DataFrame:
        """Return the failing rows with all their columns."""
        return tables[self.table].filter(self.fails())


@dataclass(frozen=True)
class UniqueCheck(Check):
    """A check that a column has no duplicate values."""

    def violations(self, tables: Tables) -> DataFrame:
        """Return each duplicate value with its `count`."""
        return find_duplicate_keys(
            tables[self.table].select(self.column).dropna(), [self.column]
        )

    def offending_values(self, tables: Tables) -> DataFrame:
        """Return the violations, which are already aggregated by value."""
        return self.violations(tables)

    def failures(self) -> Column:
        """Count each duplicate value as one failure, regardless of its row count."""
        return lit(1).cast("long")


@dataclass(frozen=True)
class RelationshipCheck(Check):
    """A referential integrity check: every value must exist in a column of the parent table.

    Set `few_values` for a low-cardinality column, such as a date, to check it in the same scan as
    its table's row checks.
    """

    parent: str
    parent_column: str
    few_values: bool = False

    def violations(self, tables: Tables) -> DataFrame:
        """Return the orphan rows with all their columns."""
        child_df = tables[self.table].filter(col(self.column).isNotNull())
        return lookup_join(
            child_df, self._parent_keys(tables), [self.column], "left_anti"
        )

    def offending_values(self, tables: Tables) -> DataFrame:
        """Count rows per orphan value, aggregating before the join to shuffle only distinct values."""
        counts_df = (
            tables[self.table].select(self.column).dropna().groupBy(self.column).count()
        )
        return counts_df.join(self._parent_keys(tables), self.column, "left_anti")

    def count_beside(self, tables: Tables, row_checks: Sequence[RowCheck]) -> DataFrame:
        """Return labels and `failures` for this check and its table's `row_checks` in one scan."""
        failure_counts = array(
            *[count_if(check.fails()) for check in row_checks]
        ).alias("_failing")
        non_null_count = F.count(self.column).alias("_filled")
        value_counts_df = (
            tables[self.table].groupBy(self.column).agg(non_null_count, failure_counts)
        )
        parent_keys_df = self._parent_keys(tables).withColumn("_known", lit(True))
        counts = [
            (check, col("_failing")[index]) for index, check in enumerate(row_checks)
        ]
        counts.append((self, when(isnull("_known"), col("_filled"))))
        totals = [(check, F.sum(count)) for check, count in counts]
        return _aggregate_failures(
            value_counts_df.join(parent_keys_df, self.column, "left"), totals
        )

    def _parent_keys(self, tables: Tables) -> DataFrame:
        return (
            tables[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )


@dataclass(frozen=True)
class TypeCheck(Check):
    """A check that a column is stored with the expected data type."""

    expected: str

    def violations(self, tables: Tables) -> DataFrame:
        """Return one row with the stored type if it differs from the expected type."""
        df = tables[self.table]
        stored_type = self._stored_type(df)
        mismatch_df = df.sparkSession.range(
            int(stored_type != self.expected), numPartitions=1
        )
        return mismatch_df.select(lit(stored_type).alias(self.column))

    def _stored_type(self, df: DataFrame) -> str:
        """Return the column type from the Parquet file footers rather than the read schema."""
        if paths := [unquote(uri) for uri in df.inputFiles()]:
            try:
                df = df.sparkSession.read.option("mergeSchema", True).parquet(*paths)
            except (Py4JJavaError, PySparkException) as error:
                if "CANNOT_MERGE" not in str(error):
                    raise
                return "mixed"
        return dict(df.dtypes).get(self.column, "absent")


def not_null(table: str, *columns: str) -> list[RowCheck]:
    """Build a not-null check for each column."""
    return [RowCheck(table, column, "not_null", isnotnull) for column in columns]


def between(table: str, column: str, min_value: float, max_value: float) -> RowCheck:
    """Build a check that values are between `min_value` and `max_value`, inclusive."""
    return RowCheck(
        table, column, "between", lambda value: value.between(min_value, max_value)
    )


def at_least(table: str, column: str, min_value: float) -> RowCheck:
    """Build a check that values are greater than or equal to `min_value`."""
    return RowCheck(table, column, "at_least", lambda value: value >= min_value)


def accepted_values(table: str, column: str, values: Sequence) -> RowCheck:
    """Build a check that each value exactly matches one of `values`."""
    return RowCheck(table, column, "accepted_values", lambda value: value.isin(*values))


def id_format(table: str, column: str) -> RowCheck:
    """Build a check that values are well-formed product IDs."""
    return RowCheck(table, column, "id_format", is_product_id)


def unique(table: str, column: str) -> UniqueCheck:
    """Build a check that values are unique."""
    return UniqueCheck(table, column, "unique")


def relationship(
    table: str,
    column: str,
    parent_table: str,
    parent_column: str,
    few_values: bool = False,
) -> RelationshipCheck:
    """Build a check that values exist in `parent_column` of `parent_table`."""
    return RelationshipCheck(
        table, column, "relationship", parent_table, parent_column, few_values
    )


def column_type(table: str, column: str, expected_type: str) -> TypeCheck:
    """Build a check that the column has the given Spark SQL type."""
    return TypeCheck(table, column, "column_type", expected_type)


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its `failures` count and `passed` flag.

    A table's row checks share a single scan, along with at most one `few_values` relationship check.
    """
    row_checks_by_table = defaultdict(list)
    other_checks = []
    for check in checks:
        (
            row_checks_by_table[check.table]
            if isinstance(check, RowCheck)
            else other_checks
        ).append(check)
    results = []
    for check in other_checks:
        if (
            isinstance(check, RelationshipCheck)
            and check.few_values
            and check.table in row_checks_by_table
        ):
            results.append(
                check.count_beside(tables, row_checks_by_table.pop(check.table))
            )
        else:
            total = F.sum(check.failures())
            results.append(
                _aggregate_failures(check.offending_values(tables), [(check, total)])
            )
    for table, row_checks in row_checks_by_table.items():
        totals = [(check, count_if(check.fails())) for check in row_checks]
        results.append(_aggregate_failures(tables[table], totals))
    return union_by_name(results).withColumn("passed", col("failures") == 0)


def _aggregate_failures(
    df: DataFrame, totals: Sequence[tuple[Check, Column]]
) -> DataFrame:
    """Return one row per check, with its aggregate over `df` as `failures`."""
    result_structs = [
        struct(*check.labels(), coalesce(total, lit(0)).alias("failures"))
        for check, total in totals
    ]
    return df.agg(array(*result_structs).alias("all")).select(inline("all"))


def list_failures(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return each `offending_value` of each check, with its `row_count`.

    The `failures` column sums to the totals reported by `run_checks`.
    """
    failure_structs_by_table = defaultdict(list)
    results = []
    for check in checks:
        failure_columns = [
            *check.labels(),
            col(check.column).cast("string").alias("offending_value"),
        ]
        if isinstance(check, RowCheck):
            failure_structs_by_table[check.table].append(
                when(check.fails(), struct(*failure_columns))
            )
        else:
            count_columns = [
                check.failures().alias("failures"),
                col("count").alias("row_count"),
            ]
            results.append(
                check.offending_values(tables).select(*failure_columns, *count_columns)
            )
    for table, failure_structs in failure_structs_by_table.items():
        failures_df = (
            tables[table]
            .select(inline(array(*failure_structs)))
            .dropna(subset=["check_name"])
        )
        count_columns = [F.count("*").alias(name) for name in ("failures", "row_count")]
        results.append(failures_df.groupBy(*failures_df.columns).agg(*count_columns))
    return union_by_name(results)


def failed_row_checks(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per check it fails, with that check's labels."""
    failure_structs = [when(check.fails(), struct(*check.labels())) for check in checks]
    return df.select("*", inline(array(*failure_structs))).filter(
        col("check_name").isNotNull()
    )
