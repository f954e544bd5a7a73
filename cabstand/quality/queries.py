"""Data quality and audit queries. Each takes a SparkSession and a dataset directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabstand.quality import audits, checks, integrity, reversals, suites
from cabstand.quality.cleaning import CleanedTrips
from cabstand.schemas import DIMENSION_KEYS, FACT, FOREIGN_KEYS
from cabstand.sources.dataset import (
    read_existing_tables,
    read_star,
    read_table,
    read_trips,
    read_zone_lookup,
)
from cabstand.sources.filesystem import create_scratch_folder
from cabstand.sources.tables import Table

TRIP_TABLES = ("yellow_trips", "yellow_trips_early", "absent_trips")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 36 daily checks on the five star tables, reporting pass, warn or fail for each."""
    return checks.run_suites(
        read_existing_tables(spark, data_dir, suites.STAR_SUITES), suites.STAR_SUITES
    )


def schema_checks(
    spark: SparkSession, data_dir: str, names: Sequence[str] = TRIP_TABLES
) -> DataFrame:
    """Check that the trip tables exist and have the columns and types that the loads require."""
    tables = read_existing_tables(spark, data_dir, names)
    return checks.check_schemas(spark, tables, names, suites.REQUIRED_TRIP_COLUMNS)


def raw_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each monthly file for missing and invalid values."""
    return suites.run_file_checks(
        read_trips(spark, data_dir), read_zone_lookup(spark, data_dir)
    )


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate dimension keys and the number of distinct row versions of each."""
    return integrity.find_duplicate_dimension_keys(
        read_star(spark, data_dir, DIMENSION_KEYS)
    )


def null_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows where any of the six foreign keys is null."""
    violations = integrity.find_null_key_rows(read_table(spark, data_dir, FACT))
    return violations.select(*FOREIGN_KEYS, "total_amount", "null_keys")


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a foreign key that has no match in its dimension."""
    star = read_star(spark, data_dir)
    return integrity.find_orphan_facts(star[FACT], star).select(
        *FOREIGN_KEYS, "total_amount", "orphan_keys"
    )


def oversized_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value too large for the star schema's types, with its column and row."""
    tables = {name: read_table(spark, data_dir, name) for name in integrity.DOMAINS}
    return integrity.find_domain_violations(tables)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the oversized values to a scratch table and count them per checked column."""
    violations_table = Table(spark, create_scratch_folder(spark, "oversized"))
    return integrity.count_domain_violations(
        violations_table.replace(oversized_values(spark, data_dir))
    )


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that are duplicated within a file or across files."""
    duplicates = audits.find_duplicates(read_trips(spark, data_dir))
    return duplicates.select(
        *reversals.RIDE_KEYS, "total_amount", "copies", "file_count", "first_file"
    )


def late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's trips by the lag between pickup month and file month."""
    return audits.summarize_late_arrivals(read_trips(spark, data_dir))


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per vendor, fact rows whose total differs from the sum of their other amounts."""
    return audits.reconcile_totals(read_table(spark, data_dir, FACT))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refund with the source file of the charge that it reverses, if any."""
    return reversals.match_refunds(read_trips(spark, data_dir))


def reissued_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added, removed or corrected in reissued files."""
    early_trips = read_table(spark, data_dir, "yellow_trips_early")
    return audits.diff_file_versions(early_trips, read_trips(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for the numeric columns of every monthly file."""
    return audits.profile_columns(read_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned copy of the trips and count each file's rows by verdict."""
    cleaned = CleanedTrips(spark, create_scratch_folder(spark, "cleaned"))
    cleaned.write(read_trips(spark, data_dir), read_zone_lookup(spark, data_dir))
    return cleaned.account()
