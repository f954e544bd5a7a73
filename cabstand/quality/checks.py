"""Declarative data quality checks that work on any table.

A suite's row-level checks share one scan and shuffle no input rows. Each uniqueness check adds one
aggregation over its column. Every check yields a `metric` and an `outcome`: pass, warn or fail.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from cabstand.errors import MissingTablesError
from cabstand.functions.conditions import is_true
from cabstand.operators.frames import (
    explode_records,
    create_literal_df,
    lowercase_columns,
    alias_columns,
    union_all,
)
from cabstand.schemas import TEXT, build_schema

PASS, WARN, FAIL = "pass", "warn", "fail"
WHOLE_TABLE = "*"

TYPE_FAMILIES = {
    "integer": IntegralType,
    "decimal": DecimalType,
    "numeric": NumericType,
    "text": (StringType, VarcharType, CharType),
    "timestamp": (TimestampType, TimestampNTZType),
    "any": DataType,
}


def check_required_columns(
    schema: StructType | None, required: Mapping[str, str]
) -> dict[str, str]:
    """Map each required column to table_missing, column_missing, wrong_type or ok, ignoring case."""
    if schema is None:
        return dict.fromkeys(required, "table_missing")
    actual_types = {field.name.lower(): field.dataType for field in schema}

    def check_column(name: str, family: str) -> str:
        if name not in actual_types:
            return "column_missing"
        return (
            "ok"
            if isinstance(actual_types[name], TYPE_FAMILIES[family])
            else "wrong_type"
        )

    return {
        name: check_column(name.lower(), family) for name, family in required.items()
    }


@dataclass(frozen=True)
class Check:
    """Base class for count-based checks. By default, a nonzero count reports `severity`."""

    name: ClassVar[str]
    column: str = WHOLE_TABLE
    severity: str = FAIL

    def metric(self, schema: StructType) -> Column:
        """Return the aggregate expression that computes the check's count."""
        raise NotImplementedError

    def applies_to(self, schema: StructType) -> bool:
        """Return whether the check is table-level or its column exists in the schema."""
        return self.column == WHOLE_TABLE or self.column in schema.names

    def passes(self, metric: Column) -> Column:
        """Return the pass condition for the metric."""
        return metric == 0

    def result(self, metric: Column) -> dict[str, Column]:
        """Build the columns of the check's report row. A null metric doesn't pass."""
        return {
            "check_name": F.lit(self.name),
            "column_name": F.lit(self.column),
            "metric": metric.cast("bigint"),
            "outcome": F.when(self.passes(metric), PASS).otherwise(self.severity),
        }


class RowCountCheck(Check):
    """Check that the table is not empty."""

    name = "row_count"

    def metric(self, schema: StructType) -> Column:
        return F.count("*")

    def passes(self, metric: Column) -> Column:
        return metric > 0


@dataclass(frozen=True, kw_only=True)
class SchemaCheck(Check):
    """Check that required columns exist and match their type family. Extra columns are allowed."""

    name = "schema"
    required: Mapping[str, str]

    def metric(self, schema: StructType) -> Column:
        findings = check_required_columns(schema, self.required).values()
        return F.lit(sum(finding != "ok" for finding in findings))


class NotNullCheck(Check):
    """Check that a column has no nulls. NaN also counts as missing in floating-point columns."""

    name = "missing_count"

    def metric(self, schema: StructType) -> Column:
        is_float = isinstance(schema[self.column].dataType, (FloatType, DoubleType))
        is_null = F.isnull(self.column)
        return F.count_if(is_null | F.isnan(self.column) if is_float else is_null)


@dataclass(frozen=True, kw_only=True)
class RangeCheck(Check):
    """Check that a column's non-null values are numbers between `low` and `high`, inclusive."""

    name = "invalid_count"
    low: float
    high: float

    def metric(self, schema: StructType) -> Column:
        value = F.col(self.column)
        if not isinstance(schema[self.column].dataType, NumericType):
            value = value.cast("string").try_cast("double")
        return F.count(self.column) - F.count_if(value.between(self.low, self.high))


@dataclass(frozen=True, kw_only=True)
class ConditionCheck(Check):
    """Check that a SQL condition is true for every row where the column is not null."""

    name = "invalid_count"
    condition: str

    def metric(self, schema: StructType) -> Column:
        return F.count_if(F.isnotnull(self.column) & ~is_true(F.expr(self.condition)))


class UniqueCheck(Check):
    """Check that non-null values are unique. The metric counts duplicated values, not rows."""

    name = "duplicate_count"

    def measure(self, df: DataFrame) -> DataFrame:
        """Count the duplicated values and return the check's report row."""
        grouped = df.filter(F.isnotnull(self.column)).groupBy(
            F.col(self.column).alias("value")
        )
        return grouped.count().agg(
            *alias_columns(self.result(F.count_if(F.col("count") > 1)))
        )


def run_row_checks(
    df: DataFrame, checks: Sequence[Check], per: Sequence[str] = ()
) -> DataFrame:
    """Evaluate checks in one aggregation, over the whole table or grouped by the `per` columns."""
    schema = df.schema
    metrics = {
        f"metric_{index}": (
            check.metric(schema) if check.applies_to(schema) else F.lit(None)
        )
        for index, check in enumerate(checks)
    }
    results = [check.result(F.col(metric)) for check, metric in zip(checks, metrics)]
    return (
        df.groupBy(*per)
        .agg(*alias_columns(metrics))
        .select(*per, explode_records(*results))
    )


def run_suite(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check. A missing column gives a null metric; other checks still run."""
    df = lowercase_columns(df)
    unique_checks = [
        c for c in checks if isinstance(c, UniqueCheck) and c.applies_to(df.schema)
    ]
    row_checks = [check for check in checks if check not in unique_checks]
    results = [check.measure(df) for check in unique_checks]
    return union_all(
        [run_row_checks(df, row_checks), *results] if row_checks else results
    )


def run_suites(
    tables: Mapping[str, DataFrame], suites: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Run each table's suite. If tables are missing, fail fast with an error listing them all."""
    if missing := suites.keys() - tables.keys():
        raise MissingTablesError(missing)
    return union_all(
        run_suite(tables[name], checks).select(F.lit(name).alias("table_name"), "*")
        for name, checks in suites.items()
    )


def check_schemas(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    table_names: Iterable[str],
    required: Mapping[str, str],
) -> DataFrame:
    """Return a finding per table and required column, including missing tables. Reads no data."""
    schemas = {
        name: tables[name].schema if name in tables else None for name in table_names
    }
    findings = [
        (name, column, required[column], finding, PASS if finding == "ok" else FAIL)
        for name, schema in schemas.items()
        for column, finding in check_required_columns(schema, required).items()
    ]
    columns = ("table_name", "column_name", "expected_type", "finding", "outcome")
    return create_literal_df(
        spark, findings, build_schema(**dict.fromkeys(columns, TEXT))
    )
