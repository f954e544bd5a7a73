from datetime import datetime
from decimal import Decimal

import pytest

from cabstand.errors import ConstraintViolation
from cabstand.operators.frames import create_literal_df
from cabstand.plans import dimensions
from cabstand.plans.csv_conversion import convert_csv_to_parquet
from cabstand.plans.end_to_end import Lake
from cabstand.plans.maintenance import cascade_delete
from cabstand.quality.integrity import find_orphan_facts
from cabstand.schemas import ZONE
from cabstand.sources.dataset import DECLARED_SCHEMAS
from cabstand.sources.star_store import StarStore
from cabstand.sources.tables import Table
from tests.helpers import (
    INJECTED_FAILURE_MESSAGE,
    monthly_file_name,
    collect_sorted_rows,
    trip,
    make_trips_df,
    make_zones_df,
)

BAD_TRIPS = {
    "null_key": trip(vendorid=None),
    "unknown_payment": trip(payment_type=6, vendorid=7),
    "unknown_zone": trip(dolocationid=999),
    "time_overflow": trip(datetime(2038, 1, 19, 3, 14, 8)),
    "amount_overflow": trip(tip_amount=1e8),
}
ZONE_HEADER = "LocationID,Borough,Zone,service_zone\n"


@pytest.fixture
def store(spark, tmp_path):
    return StarStore(spark, str(tmp_path / "star"))


@pytest.fixture
def trips(spark):
    return make_trips_df(spark, trip(), trip(), *BAD_TRIPS.values())


def collect_star_tables(store):
    tables = {**store.read(), "quarantine": store.quarantine.read()}
    return {name: collect_sorted_rows(df) for name, df in tables.items()}


def fail(*_args, **_kwargs):
    raise OSError(INJECTED_FAILURE_MESSAGE)


def test_load_zone_file_is_idempotent_and_parses_null_tokens(store, tmp_path):
    (tmp_path / "zones.csv").write_text(
        ZONE_HEADER + '1,N/A,"a ""b"", c",\n2,nan, NA,null\n'
    )
    for _ in range(2):
        dimensions.load_zone_file(store.dimensions[ZONE], str(tmp_path / "zones.csv"))
    expected = [(1, None, 'a "b", c', None), (2, "nan", " NA", None)]
    assert collect_sorted_rows(store.dimensions[ZONE].read()) == expected


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("1,a,b,c", "repeated_id"),
        (",a,b,c", "null_id"),
        (f"2,a,{'x' * 256},c", "label_too_long"),
    ],
    ids=["repeated", "null", "long"],
)
def test_zone_file_is_rejected_if_any_row_is_invalid(store, tmp_path, line, rule):
    (tmp_path / "zones.csv").write_text(f"{ZONE_HEADER}1,a,b,c\n{line}\n")
    with pytest.raises(ConstraintViolation, match=rule):
        dimensions.load_zone_file(store.dimensions[ZONE], str(tmp_path / "zones.csv"))
    assert not store.dimensions[ZONE].exists()


def test_csv_to_parquet_conversion_is_idempotent(spark, tmp_path):
    lines = [
        ("a.csv", 1, "VendorID,extra"),
        ("a.csv", 2, " 2 ,$5"),
        ("a.csv", 3, "cut"),
    ]
    lines_df = create_literal_df(spark, lines, DECLARED_SCHEMAS["trip_csv_lines"])
    for _ in range(2):
        convert_csv_to_parquet(lines_df, str(tmp_path))
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/trips").read(), "vendorid", "extra"
    ) == [(2, None)]
    rejected_df = Table(spark, f"{tmp_path}/rejected_lines").read()
    assert collect_sorted_rows(rejected_df) == [(*lines[2], "field_count")]


@pytest.mark.parametrize(
    "stopped_at", ["load_warehouse", "load_star", "check", "report"]
)
def test_rerun_after_failure_at_any_stage_produces_same_metrics(
    spark, trips, tmp_path, stopped_at
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Lake, stopped_at, fail)
        Lake(spark, str(tmp_path)).run(trips, make_zones_df(spark))
    lake = Lake(spark, str(tmp_path))
    metrics_df = lake.run(trips, make_zones_df(spark))
    assert collect_sorted_rows(metrics_df, "trip_count", "revenue") == [
        (2, Decimal(20))
    ]
    assert lake.quality_report.read().count() == 36
    assert lake.landing.missing([monthly_file_name("2024-01")]) == []
