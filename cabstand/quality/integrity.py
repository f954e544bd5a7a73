"""Find violations of the star schema's unique, not-null, foreign key and domain constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.clock import has_time_key
from cabstand.functions.conditions import any_null, any_of, concat_matching_names
from cabstand.functions.numbers import fits_int32, overflows_money
from cabstand.operators.bitmaps import build_membership_filter
from cabstand.operators.concurrency import map_concurrently
from cabstand.operators.frames import explode_records, create_literal_df, union_all
from cabstand.operators.joins import KeySet
from cabstand.schemas import (
    AMOUNTS,
    DIMENSION_KEYS,
    FOREIGN_KEYS,
    MAX_LABEL_LENGTH,
    TEXT,
    TIME,
    TRIP_KEYS,
    TIMESTAMP_NTZ,
    ZONE,
    ZONE_LABELS,
    Star,
    get_foreign_keys,
    build_schema,
)

Domains = Mapping[str, Mapping[str, str]]

# The declared type that each column's values must fit, by table.
DOMAINS = {
    "yellow_trips": {
        **dict.fromkeys(TRIP_KEYS, "int32"),
        **dict.fromkeys(AMOUNTS, "money"),
    },
    "zone_lookup": dict.fromkeys(("borough", "zone", "service_zone"), "length"),
    ZONE: dict.fromkeys(ZONE_LABELS, "length"),
}


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate integer keys: `key_value`, `row_count` and `version_count` (distinct rows).

    Null keys are not duplicates. Only the key column is shuffled in full; whole rows are compared
    only for the duplicate keys.
    """
    duplicate_keys = KeySet(
        df.groupBy(F.col(key).alias("key")).count().filter("count > 1"), "key"
    )
    return (
        duplicate_keys.keep(df, key)
        .groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
    )


def find_duplicate_dimension_keys(star: Star) -> DataFrame:
    """Run `find_duplicate_keys` on all four dimensions, adding a `table_name` column."""

    def check_dimension(name: str) -> DataFrame:
        duplicates = find_duplicate_keys(star[name], DIMENSION_KEYS[name])
        return duplicates.select(F.lit(name).alias("table_name"), "*")

    return union_all(
        map_concurrently(star[TIME].sparkSession, check_dimension, DIMENSION_KEYS)
    )


def find_null_key_rows(
    df: DataFrame, keys: Sequence[str] = tuple(FOREIGN_KEYS)
) -> DataFrame:
    """Return rows where a required key is null, listing those key columns in `null_keys`."""
    null_keys = concat_matching_names({key: F.isnull(key) for key in keys})
    return df.filter(any_null(*keys)).withColumn("null_keys", null_keys)


class DimensionKeys:
    """Key membership filters for all four dimensions, used to check facts without a shuffle."""

    def __init__(self, dimensions: Star):
        key_filters = map_concurrently(
            dimensions[TIME].sparkSession,
            lambda name: build_membership_filter(
                dimensions[name], DIMENSION_KEYS[name]
            ),
            DIMENSION_KEYS,
        )
        self._keys = dict(zip(DIMENSION_KEYS, key_filters))

    def flag_orphans(self, facts: DataFrame) -> DataFrame:
        """Add `<key>_orphan` per foreign key: true if it is non-null and not in its dimension."""
        for name, key_filter in self._keys.items():
            flags = {f"{key}_orphan": key for key in get_foreign_keys(name)}
            orphan_flags = {
                flag: F.isnotnull(key) & ~F.col(flag) for flag, key in flags.items()
            }
            facts = key_filter.flag(facts, flags).withColumns(orphan_flags)
        return facts


def find_orphan_facts(facts: DataFrame, dimensions: Star) -> DataFrame:
    """Return fact rows with an orphaned foreign key, listing those key columns in `orphan_keys`."""
    flags = {key: F.col(f"{key}_orphan") for key in FOREIGN_KEYS}
    orphans = (
        DimensionKeys(dimensions).flag_orphans(facts).filter(any_of(flags.values()))
    )
    return orphans.select(
        *facts.columns, concat_matching_names(flags).alias("orphan_keys")
    )


def _exceeds_type_limit(df: DataFrame, column: str, rule: str) -> Column:
    value = F.col(column)
    if rule == "money":
        return overflows_money(value)
    if rule == "length":
        return F.length(value) > MAX_LABEL_LENGTH
    if rule == "int32":
        is_timestamp = df.schema[column].dataType == TIMESTAMP_NTZ
        return ~(has_time_key(value) if is_timestamp else fits_int32(value))
    raise ValueError(f"unknown rule {rule!r} for column {column}")


def find_oversized_values(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return values too large for their type: `column_name`, `rule`, `value` and `row` as JSON."""
    conditions = {
        column: _exceeds_type_limit(df, column, rule) for column, rule in rules.items()
    }
    findings = [
        {
            "column_name": F.lit(column),
            "rule": F.lit(rules[column]),
            "value": F.when(is_oversized, F.col(column).cast("string")),
        }
        for column, is_oversized in conditions.items()
    ]
    row_json = F.to_json(
        F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    invalid_df = df.filter(any_of(conditions.values()))
    return invalid_df.select(explode_records(*findings), row_json.alias("row")).filter(
        "value IS NOT NULL"
    )


def find_domain_violations(
    tables: Mapping[str, DataFrame], domains: Domains = DOMAINS
) -> DataFrame:
    """Run `find_oversized_values` on each table in `domains`, adding a `table_name` column."""
    return union_all(
        find_oversized_values(tables[name], rules).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, rules in domains.items()
    )


def count_domain_violations(
    violations: DataFrame, domains: Domains = DOMAINS
) -> DataFrame:
    """Return the `violation_count` of every checked column, including zero counts."""
    schema = build_schema(table_name=TEXT, column_name=TEXT, rule=TEXT)
    checked_columns = [
        (name, *entry) for name, rules in domains.items() for entry in rules.items()
    ]
    return (
        create_literal_df(violations.sparkSession, checked_columns, schema)
        .unionByName(violations, allowMissingColumns=True)
        .groupBy(schema.names)
        .agg(F.count("value").alias("violation_count"))
    )
