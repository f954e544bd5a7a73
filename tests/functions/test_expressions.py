import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan, nextafter

import pytest
from pyspark.sql import functions as F

from cabstand.functions import clock, filenames, labels, numbers, parsing
from cabstand.operators.frames import create_literal_df
from cabstand.schemas import (
    DOUBLE,
    INT,
    LONG,
    MONEY_TOTAL,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)

MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def apply(spark):
    def evaluate(expression, data_type, values):
        df = create_literal_df(
            spark, [(value,) for value in values], build_schema(value=data_type)
        )
        return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def test_time_keys_round_half_to_even(apply):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(seconds=seconds)
        for seconds in (0.5, 1.5, 59.7)
    ]
    timestamps += [
        datetime(1970, 1, 1) - timedelta(seconds=seconds) for seconds in (0.5, 1.5)
    ]
    expected = [1704067200, 1704067202, 1704067260, 0, -2, None]
    assert apply(clock.time_key, TIMESTAMP_NTZ, [*timestamps, None]) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(apply, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    assert apply(clock.time_key, TIMESTAMP_NTZ, [dst_gap_time]) == [1710037800]
    assert apply(clock.hour_start, TIMESTAMP_NTZ, [dst_gap_time]) == [
        datetime(2024, 3, 10, 2)
    ]
    assert apply(clock.epoch_micros, TIMESTAMP_NTZ, [dst_gap_time]) == [
        1710037800_000_001
    ]
    assert apply(clock.from_epoch_micros, LONG, [1710037800_000_001]) == [dst_gap_time]


def test_timestamp_bounds_match_int32_key_range(apply):
    min_ts = clock.MIN_KEY_TIMESTAMP
    max_ts = clock.MAX_KEY_TIMESTAMP
    boundaries = [min_ts - MICROSECOND, min_ts, max_ts, max_ts + MICROSECOND]
    assert apply(clock.time_key, TIMESTAMP_NTZ, boundaries) == [
        -(2**31) - 1,
        -(2**31),
        2**31 - 1,
        2**31,
    ]
    assert apply(clock.has_time_key, TIMESTAMP_NTZ, boundaries) == [
        False,
        True,
        True,
        False,
    ]


def test_year_end_dates_can_fall_in_iso_week_one(apply):
    def to_calendar_array(key):
        return F.array(*clock.calendar_parts(key).values())

    expected = [[2024, 12, 30, 0, 0, 0, 1, 4], [1969, 12, 31, 23, 59, 59, 1, 4]]
    assert apply(to_calendar_array, LONG, [1735516800, -1]) == expected


def test_key_weekday_handles_negative_and_large_keys(apply):
    assert apply(clock.key_weekday, LONG, [0, -1, 1735516800, 604800 * 2**43]) == [
        4,
        3,
        1,
        4,
    ]


def test_to_money_rounds_shortest_decimal_repr_half_up(apply):
    rng = random.Random(0)
    amounts = [1.005, -0.125, 2.675]
    amounts += [rng.randrange(-(10**10), 10**10) / 1000 for _ in range(2000)]
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in amounts
    ]
    assert apply(numbers.to_money, DOUBLE, amounts) == expected


def test_money_overflow_check_matches_decimal_range(apply):
    amounts = [
        nextafter(numbers.MONEY_OVERFLOW, 0),
        numbers.MONEY_OVERFLOW,
        -1e8,
        inf,
        nan,
    ]
    assert apply(numbers.to_money, DOUBLE, amounts) == [
        Decimal("99999999.99"),
        *[None] * 4,
    ]
    assert apply(numbers.overflows_money, DOUBLE, amounts) == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_two_decimals_rounds_binary_value_half_to_even(apply):
    values = [
        0.125,
        0.375,
        2.675,
        1234567.891,
        *(step / 1000 for step in range(-3000, 3000, 5)),
    ]
    assert apply(numbers.two_decimals, DOUBLE, values) == [
        f"{value:.2f}" for value in values
    ]


def test_dollars_have_separators_and_round_half_to_even(apply):
    amounts = [Decimal("1234567.50"), Decimal("1234568.50"), Decimal("-1000.49"), None]
    expected = ["1,234,568$", "1,234,568$", "-1,000$", None]
    assert apply(numbers.dollars_text, MONEY_TOTAL, amounts) == expected


def test_non_finite_and_non_numeric_values_become_null(apply):
    assert apply(numbers.finite_or_null, TEXT, ["1.5", "NaN", "-inf", "x"]) == [
        1.5,
        *[None] * 3,
    ]


def test_labels_are_null_for_unmapped_values(apply):
    assert apply(labels.month_label, INT, [0, 2, 12, 13, None]) == [
        None,
        "Fév",
        "Déc",
        None,
        None,
    ]
    assert apply(labels.weekday_label, INT, [-1, 1, 7, 8]) == [None, "Lun", "Dim", None]
    assert apply(labels.hour_label, INT, [-1, 0, 23, 24]) == [None, "0h", "23h", None]


def test_vendor_name_defaults_to_unknown(apply):
    expected = ["VeriFone Inc.", "Unknown Vendor", "Unknown Vendor"]
    assert apply(labels.vendor_name, LONG, [2, 2**32 + 1, None]) == expected


def test_file_month_requires_exact_file_name_pattern(apply):
    valid_name = "yellow_tripdata_2024-09.parquet"
    invalid_names = [
        valid_name.upper(),
        f"{valid_name}\n",
        f"x/{valid_name}",
        valid_name.replace("09", "9"),
    ]
    months = apply(filenames.file_month, TEXT, [valid_name, *invalid_names])
    assert months == [date(2024, 9, 1), *[None] * 4]


def test_paths_are_decoded_and_made_relative(apply):
    uris = ["file:/lake/a%20b/c+d%25.csv", "file:///lake/x", "hdfs://host:8020/lake/é"]
    relative_paths = apply(
        lambda uri: filenames.relative_path(uri, "/lake"), TEXT, uris
    )
    assert relative_paths == ["a b/c+d%.csv", "x", "é"]


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            parsing.parse_integer,
            {"+007": 7, "-1": -1},
            ["1.0", "", "1 ", "9" * 19, "٣"],
        ),
        (
            parsing.parse_number,
            {".5": 0.5, "5.": 5, "-1E+2": -100},
            ["1e999", "NaN", "1d", "."],
        ),
        (
            parsing.parse_timestamp,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2025-02-29 10:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01",
                "2024-01-01T10:00:00",
            ],
        ),
    ],
)
def test_fields_are_parsed_strictly(apply, parse, accepted, refused):
    assert apply(parse, TEXT, [*accepted, *refused]) == [
        *accepted.values(),
        *[None] * len(refused),
    ]
