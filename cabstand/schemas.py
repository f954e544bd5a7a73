"""Table names, column names and data types for the raw inputs and the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
MAX_LABEL_LENGTH = 255


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, followed by nullable `columns` in the given order."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


# Raw input

SOURCE_FILE = "source_file"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TRIP_KEYS = (
    "vendorid",
    PICKUP,
    DROPOFF,
    "pulocationid",
    "dolocationid",
    "payment_type",
)
AMOUNTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

TRIP_KEY_TYPES = {
    key: TIMESTAMP_NTZ if key in (PICKUP, DROPOFF) else LONG for key in TRIP_KEYS
}
CORE_TRIP_SCHEMA = build_schema(
    source_file=TEXT, **TRIP_KEY_TYPES, **dict.fromkeys(AMOUNTS, DOUBLE)
)
TRIP_SCHEMA = build_schema(
    source_file=TEXT,
    vendorid=LONG,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    ratecodeid=INT,
    store_and_fwd_flag=TEXT,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=LONG,
    **dict.fromkeys(AMOUNTS, DOUBLE),
)
ZONE_LOOKUP_SCHEMA = build_schema(
    locationid=LONG, borough=TEXT, zone=TEXT, service_zone=TEXT
)

# Star schema

FACT = "fact_yellow_taxi"
VENDOR = "dimension_vendor"
TIME = "dimension_time"
ZONE = "dimension_zone"
PAYMENT = "dimension_payment"

Star = Mapping[str, DataFrame]

CALENDAR_PARTS = (
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "seconde",
    "week",
    "trimester",
)
ZONE_LABELS = ("borough", "name_zone", "service_zone")
DIMENSION_KEYS = {
    VENDOR: "id_vendor",
    TIME: "id_time",
    ZONE: "id_zone",
    PAYMENT: "id_payment_type",
}
FOREIGN_KEYS = {
    "id_vendor": VENDOR,
    "id_time_pickup": TIME,
    "id_time_dropoff": TIME,
    "id_zone_pickup": ZONE,
    "id_zone_dropoff": ZONE,
    "id_payment_type": PAYMENT,
}
STAR_SCHEMAS = {
    VENDOR: build_schema(id_vendor=LONG, vendor_name=TEXT),
    TIME: build_schema(id_time=LONG, **dict.fromkeys(CALENDAR_PARTS, INT)),
    ZONE: build_schema(id_zone=LONG, **dict.fromkeys(ZONE_LABELS, TEXT)),
    PAYMENT: build_schema(id_payment_type=LONG, payment_method=TEXT),
    FACT: build_schema(
        **dict.fromkeys(FOREIGN_KEYS, LONG), **dict.fromkeys(AMOUNTS, MONEY)
    ),
}


def get_foreign_keys(dimension: str) -> list[str]:
    """Return the fact table's foreign key columns that reference `dimension`."""
    return [key for key, target in FOREIGN_KEYS.items() if target == dimension]
