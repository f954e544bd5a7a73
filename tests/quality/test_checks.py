import json
from datetime import datetime
from math import nan

import pytest
from pyspark.sql import functions as F

from cabstand.errors import MissingTablesError
from cabstand.operators.frames import create_literal_df
from cabstand.quality import audits, integrity
from cabstand.quality.checks import (
    WARN,
    RangeCheck,
    NotNullCheck,
    RowCountCheck,
    ConditionCheck,
    UniqueCheck,
    check_schemas,
    run_suite,
    run_suites,
)
from cabstand.quality.cleaning import CleanedTrips
from cabstand.quality.reversals import match_refunds
from cabstand.quality.suites import STAR_SUITES
from cabstand.schemas import (
    DROPOFF,
    FACT,
    INT,
    PICKUP,
    TEXT,
    TIME,
    VENDOR,
    ZONE,
    build_schema,
)
from cabstand.sources.dataset import read_star
from tests.helpers import collect_sorted_rows, trip, make_trips_df, make_zones_df


def test_run_suite_reports_counts_and_outcomes_for_any_table(spark):
    rows = zip(["a", "a", "a", "b", None, None], [0, 1, 12, 13, None, 5])
    checks = [
        RowCountCheck(),
        UniqueCheck("label", WARN),
        UniqueCheck("month"),
        NotNullCheck("label"),
        RangeCheck("month", low=1, high=12),
        ConditionCheck("label", condition="label = 'a'"),
    ]
    df = create_literal_df(spark, rows, build_schema(Label=TEXT, month=INT))
    assert collect_sorted_rows(run_suite(df, checks)) == [
        ("duplicate_count", "label", 1, "warn"),
        ("duplicate_count", "month", 0, "pass"),
        ("invalid_count", "label", 1, "fail"),
        ("invalid_count", "month", 2, "fail"),
        ("missing_count", "label", 2, "fail"),
        ("row_count", "*", 6, "pass"),
    ]


def test_missing_and_mistyped_columns_fail_without_stopping_other_checks(
    spark, awkward_dir
):
    star = dict(read_star(spark, awkward_dir))
    star[TIME] = star[TIME].drop("id_time", "seconde").withColumn("month", F.lit("May"))
    star[FACT] = star[FACT].withColumns(
        {"id_zone_dropoff": F.lit("any"), "id_vendor": F.lit(1)}
    )
    report = {
        row[:3]: row[3:] for row in collect_sorted_rows(run_suites(star, STAR_SUITES))
    }
    assert len(report) == 36
    assert report[TIME, "schema", "*"] == (3, "fail")
    assert report[TIME, "duplicate_count", "id_time"] == (None, "fail")
    assert report[TIME, "invalid_count", "month"] == (star[TIME].count(), "fail")
    assert report[FACT, "schema", "*"] == (0, "pass")


def test_run_suites_fails_fast_and_lists_all_missing_tables(spark, awkward_dir):
    star = read_star(spark, awkward_dir, STAR_SUITES.keys() - {VENDOR, ZONE})
    with pytest.raises(MissingTablesError) as exc_info:
        run_suites(star, STAR_SUITES)
    assert exc_info.value.names == [VENDOR, ZONE]


def test_schema_checks_ignore_case_type_width_and_time_zone(spark):
    df = spark.sql(
        "SELECT 1S AS VendorID, current_timestamp() AS Seen, 1.5 AS fare, 'x' AS tip"
    )
    required_types = {
        "vendorid": "integer",
        "seen": "timestamp",
        "fare": "numeric",
        "tip": "numeric",
    }
    findings = check_schemas(spark, {"trips": df}, ["trips"], required_types).filter(
        "outcome = 'fail'"
    )
    assert collect_sorted_rows(findings, "column_name", "finding") == [
        ("tip", "wrong_type")
    ]


def test_oversized_values_are_reported_with_column_and_row(spark):
    overflow_trip = trip(
        datetime(2038, 1, 19, 3, 14, 7),
        seconds=1,
        extra=1e8,
        tip_amount=nan,
        vendorid=9,
    )
    trips = make_trips_df(spark, trip(), overflow_trip)
    violations = integrity.find_oversized_values(
        trips, integrity.DOMAINS["yellow_trips"]
    )
    expected = [("extra", "money", "1.0E8"), (DROPOFF, "int32", "2038-01-19 03:14:08")]
    assert collect_sorted_rows(violations.drop("row")) == expected
    assert json.loads(violations.first().row)[PICKUP] == "2038-01-19 03:14:07.000000"


def test_duplicates_match_on_nan_null_and_signed_zero_but_not_hash_collisions(spark):
    signed_zeros = [("b", 0.0), ("a", -0.0), ("b", 0.0)]
    duplicates = [
        trip(source_file=name, extra=zero, tip_amount=nan)
        for name, zero in signed_zeros
    ]
    hash_collisions = [trip(mta_tax=None, extra=5.0), trip(mta_tax=5.0, extra=None)]
    duplicate_groups = audits.find_duplicates(
        make_trips_df(spark, *duplicates, *hash_collisions)
    )
    assert collect_sorted_rows(
        duplicate_groups, "copies", "file_count", "first_file"
    ) == [(3, 2, "a")]


def test_refunds_are_matched_to_charges_by_rank(spark):
    refunds = [trip(source_file=name, total_amount=-10.0) for name in "cbbbd"]
    charges = [trip(source_file=name) for name in "eaae"]
    null_key_trips = [
        trip(source_file="f", vendorid=None, total_amount=amount)
        for amount in (1.0, -1.0)
    ]
    matched_df = match_refunds(
        make_trips_df(spark, *refunds, *charges, *null_key_trips)
    )
    expected = [
        ("b", "a"),
        ("b", "a"),
        ("b", "e"),
        ("c", "e"),
        ("d", None),
        ("f", None),
    ]
    assert collect_sorted_rows(matched_df, "refund_file", "charge_file") == expected


def test_cleaning_is_lossless_and_idempotent(spark, tmp_path):
    valid_trips = [
        trip(),
        trip(source_file="other"),
        trip(total_amount=-5.0, seconds=0),
    ]
    rejected_trips = [
        trip(),
        trip(),
        trip(seconds=-1),
        trip(payment_type=9),
        *[trip(vendorid=None)] * 2,
    ]
    cleaned = CleanedTrips(spark, str(tmp_path))
    cleaned.write(
        make_trips_df(spark, *valid_trips, *rejected_trips), make_zones_df(spark)
    )
    assert collect_sorted_rows(cleaned.clean()) == collect_sorted_rows(
        make_trips_df(spark, *valid_trips)
    )
    assert collect_sorted_rows(
        cleaned.quarantine().drop("verdict")
    ) == collect_sorted_rows(make_trips_df(spark, *rejected_trips))
    cleaned.write(cleaned.clean(), make_zones_df(spark))
    assert collect_sorted_rows(cleaned.clean()) == collect_sorted_rows(
        make_trips_df(spark, *valid_trips)
    )
    assert cleaned.quarantine().isEmpty()
