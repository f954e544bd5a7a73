"""A small synthetic dataset with edge-case values in every column."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cabstand.schemas import (
    AMOUNTS,
    DOUBLE,
    DROPOFF,
    LONG,
    PICKUP,
    TRIP_SCHEMA,
    build_schema,
)
from cabstand.sources.dataset import DECLARED_SCHEMAS

EPOCH = datetime(1970, 1, 1)
MONTHS = ["2023-12", "2024-01", "2024-08", "2024-10", "2024-11", "2025-01"]
FILES = [f"yellow_tripdata_{month}.parquet" for month in MONTHS]
EDGE_CASE_FILES = [
    "",
    "007",
    "Yellow_Tripdata_2024-08.PARQUET",
    "a/b=c %41+{x}[1]*é.parquet",
    "n" * 300,
]
EDGE_CASE_FILES += [
    "yellow_tripdata_2024-13.parquet",
    "yellow_tripdata_2024-02.parquet\n",
    "_hidden",
]
TIMES = [
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 30, 23, 50),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
]
EDGE_CASE_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(1901, 12, 13, 20, 45, 51, 500_000),
    datetime(1900, 1, 1),
    datetime(2024, 1, 31, 23, 59, 59, 500_000),
    datetime(2038, 1, 19, 3, 14, 7, 499_999),
    datetime(2038, 1, 19, 3, 14, 7, 500_000),
    datetime(2087, 5, 17),
]
EDGE_CASE_AMOUNTS = [
    None,
    nan,
    inf,
    -inf,
    -0.0,
    1.005,
    -0.125,
    2.675,
    99999999.994,
    99999999.995,
    1e19,
]
LABELS = ["Alder", "alder", "Alder ", "Caf\u00e9", "Cafe\u0301", "\U0001f695", "\uff21"]
LABELS += ['a "b", c', '"', "x\ny", "x\r\ny", "x\ry", "back\\slash", "\t"]
EDGE_CASE_LABELS = [None, "", "N/A", "NaN", "null", " NA", "\U0001f695" * 255]
KEYS = [
    -(2**31),
    -86401,
    -1,
    0,
    1704067199,
    1704067200,
    1710037800,
    1735603200,
    2**31 - 1,
]
CSV_HEADERS = [
    "VendorID, tpep_pickup_datetime ,TOTAL_AMOUNT,total_amount",
    "payment_type,tpep_dropoff_datetime,Airport_fee,",
]
CSV_INTEGERS = [
    "1",
    " +007 ",
    "-9223372036854775808",
    "9223372036854775808",
    "1.0",
    "",
    "٣",
    "\t2",
]
CSV_NUMBERS = [
    "5",
    ".5",
    "5.",
    "-1.5E+2",
    "1e999",
    "NaN",
    "$5",
    "1d",
    "0x10",
    "inf",
    ".",
    " 2.675",
]
CSV_TIMES = [
    "2024-03-10 02:30:00",
    " 2024-02-29 10:00:00",
    "2025-02-29 10:00:00",
    "2024-02-29 24:00:00",
    "2024-2-29 10:00:00",
    "2024-02-29T10:00:00",
    "2024-12-31 23:59:60",
    "0000-01-01 00:00:00",
]

_BASE_COLUMN_TYPES = {
    field.name: field.dataType for field in TRIP_SCHEMA if field.name != "airport_fee"
}
_COLUMN_TYPE_OVERRIDES = {
    "passenger_count": DOUBLE,
    "ratecodeid": LONG,
    "booking_fee": DOUBLE,
}
LEGACY_TRIP_SCHEMA = build_schema(**_BASE_COLUMN_TYPES | _COLUMN_TYPE_OVERRIDES)


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values, edge_cases, edge_case_rate=0.08):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def trip(self) -> dict:
        offsets = [0, 0.5, 1.5, 600, 600.000001, 1200, 3600, 7 * 86_400]
        start = self.choice(TIMES) + timedelta(seconds=self.choice(offsets))
        duration = self.mostly(
            [60, 600, 601.5, 1200, 3600], [-5, 0, 0.5, 10_800, 200_000], 0.2
        )
        trip = {
            "source_file": self.mostly(FILES[1:], EDGE_CASE_FILES, 0.2),
            "vendorid": self.mostly([1, 2, 2], [None, 7, -1, 2**40]),
            PICKUP: self.mostly([start], EDGE_CASE_TIMES),
            DROPOFF: self.mostly(
                [start + timedelta(seconds=duration)], EDGE_CASE_TIMES
            ),
            "passenger_count": self.mostly([1, 2], [None, 0, -3]),
            "trip_distance": self.mostly(
                [0.5, 2.0, 11.0], [None, nan, inf, 0.0, -0.0, 1e5]
            ),
            "ratecodeid": self.mostly([1, 1, 2], [None, 99]),
            "store_and_fwd_flag": self.mostly(["N"], [None, "", "N ", "n"], 0.3),
            "pulocationid": self.mostly(
                [1, 1, 1, 2, 3, 4, 5], [None, 0, 999, -(2**35)]
            ),
            "dolocationid": self.mostly([1, 2, 3, 4, 5, 6], [None, 998, 2**35]),
            "payment_type": self.mostly([0, 1, 1, 2, 3, 4, 5], [None, -1, 7, 2**33]),
            **{
                amount: self.mostly([0.5, 12.3], EDGE_CASE_AMOUNTS, 0.03)
                for amount in AMOUNTS
            },
        }
        return trip | {
            "total_amount": self.mostly(
                [0.0, 10.0, 25.5, 25.5], EDGE_CASE_AMOUNTS, 0.15
            )
        }

    def trips(self) -> list[dict]:
        rows = [self.trip() for _ in range(500)]
        for original in rows[:40]:
            total = original["total_amount"]
            for _ in range(self.randrange(1, 7)):
                signed_total = None if total is None else self.choice([total, -total])
                file_name = self.choice(FILES[1:4])
                rows.append(
                    original | {"source_file": file_name, "total_amount": signed_total}
                )
        return rows

    def early_trips(self, trips: list[dict]) -> list[dict]:
        reissued = [
            trip
            for trip in trips
            if trip["source_file"] in (FILES[1], EDGE_CASE_FILES[3])
        ]
        rows = self.choices(reissued, k=len(reissued))
        rows += [
            self.trip() | {"source_file": self.choice(FILES[:2])} for _ in range(40)
        ]
        fees = self.choices([None, 1.5], k=len(rows))
        return [
            row | {"booking_fee": fee, "passenger_count": 1.5}
            for row, fee in zip(rows, fees)
        ]

    def calendar(self, key: int | None) -> dict:
        timestamp = EPOCH + timedelta(seconds=key if key in KEYS else 0)
        correct_parts = {
            "year": timestamp.year,
            "month": timestamp.month,
            "day": timestamp.day,
            "hour": timestamp.hour,
            "minute": timestamp.minute,
            "seconde": timestamp.second,
            "week": timestamp.isocalendar().week,
            "trimester": (timestamp.month + 2) // 3,
        }
        noisy_parts = {
            name: self.mostly([value], [None, 0, 7, 32], 0.1)
            for name, value in correct_parts.items()
        }
        return {"id_time": key, **noisy_parts}

    def fact(self) -> dict:
        amounts = [Decimal(text) for text in ("0.00", "0.50", "2.50", "-2.50", "12.25")]
        return {
            "id_vendor": self.mostly([1, 2, 3, 4], [None, 9]),
            "id_time_pickup": self.mostly(KEYS, [None, 5, 2**31, 2**62]),
            "id_time_dropoff": self.mostly(KEYS, [None, 5, 2**31, 2**62]),
            "id_zone_pickup": self.mostly(range(1, 20), [None, 99]),
            "id_zone_dropoff": self.mostly(range(1, 20), [None, 99]),
            "id_payment_type": self.mostly([1, 2, 3, 7], [None, 0]),
            **{
                name: self.mostly(amounts, [None, Decimal("99999999.99")])
                for name in AMOUNTS
            },
        }

    def zone(self, edge_case_labels: list) -> dict:
        columns = ("borough", "zone", "name_zone", "service_zone")
        return dict.fromkeys(columns, self.mostly(LABELS, edge_case_labels, 0.4))

    def csv_lines(self) -> list[dict]:
        lines = [
            ("no_header.csv", 2, "1,2,3,4"),
            ("one.csv", 1, "extra"),
            ("one.csv", 2, ""),
        ]
        for index, header in enumerate(CSV_HEADERS):
            value_pools = (CSV_INTEGERS, CSV_TIMES, CSV_NUMBERS, CSV_NUMBERS)
            texts = [
                ",".join(self.choice(pool) for pool in value_pools) for _ in range(60)
            ]
            texts = [
                header,
                *texts,
                header,
                "",
                ",,,",
                "1,2",
                "9" * 5000 + "x,,,",
                "1," * 3000,
            ]
            lines += [
                (f"{index}.csv", line_no, text)
                for line_no, text in enumerate(texts, start=1)
            ]
        return [
            dict(zip(("source_file", "line_no", "line_text"), line)) for line in lines
        ]


def build_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    trips = rng.trips()
    facts = [rng.fact() for _ in range(400)]
    lookup = [
        {"locationid": zone, **rng.zone(EDGE_CASE_LABELS)} for zone in range(1, 26)
    ]
    zones = [row | {"id_zone": row["locationid"]} for row in lookup[:15]]
    zones += [
        {"id_zone": zone, **rng.zone(["y" * 256])}
        for zone in (None, 0, 1, 2, 16, 17, 19)
    ]
    time_keys = [*KEYS, 0, 0, -1, None, 77, 77, 2**31, 2**62]
    vendors = [
        (1, "One"),
        (2, "Two"),
        (2, "two"),
        (3, "One"),
        (4, None),
        (None, "Nobody"),
    ]
    payments = [
        (1, "Card"),
        (2, "Cash"),
        (2, "Cash"),
        (3, None),
        (7, "Card"),
        (None, "None"),
    ]
    publish_times = [
        datetime(2024, 10, 2),
        datetime(2024, 11, 1),
        datetime(2025, 1, 9),
        None,
    ]
    deletes = [
        {"id_vendor": 3, "id_zone": 2},
        {"id_vendor": 9},
        {"id_time": 5},
        {"id_time": -1},
    ]
    deletes += [{"id_time": -1}, {"id_payment_type": 2}, {"id_payment_type": 0}, {}]
    object_keys = [
        FILES[1],
        f"sub/{FILES[2]}",
        FILES[3].upper(),
        "yellow_tripdata_0000-01.parquet",
    ]
    return {
        "yellow_trips": trips,
        "yellow_trips_early": rng.early_trips(trips),
        "trip_csv_lines": rng.csv_lines(),
        "zone_lookup": lookup,
        "published_files": [
            {"file_name": name, "published_at": publish_times[index % 4]}
            for index, name in enumerate(
                [*FILES, "yellow_tripdata_2024-12.parquet", *EDGE_CASE_FILES]
            )
        ],
        "landed_objects": [
            {"object_key": key, "size_bytes": size, "modified_at": EPOCH}
            for size, key in enumerate(
                [*object_keys, ".parquet", "x.parquet/", *EDGE_CASE_FILES[4:]]
            )
        ],
        "fact_yellow_taxi": facts + facts[:30],
        "dimension_time": [rng.calendar(key) for key in time_keys],
        "dimension_zone": zones,
        "dimension_vendor": [
            {"id_vendor": key, "vendor_name": name} for key, name in vendors
        ],
        "dimension_payment": [
            {"id_payment_type": key, "payment_method": m} for key, m in payments
        ],
        "dimension_deletes": [
            {"request_id": index, **row} for index, row in enumerate(deletes)
        ],
    }


def write_dataset(output_dir: Path, seed: int = 0, empty: bool = False) -> str:
    """Write the tables as Parquet (schema only if `empty`) and return the directory path."""
    schemas = DECLARED_SCHEMAS | {"yellow_trips_early": LEGACY_TRIP_SCHEMA}
    for name, rows in build_tables(seed).items():
        table = pa.Table.from_pylist(
            [] if empty else rows, to_arrow_schema(schemas[name])
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
