"""Data quality check suites for the star tables and the monthly files."""

from pyspark.sql import DataFrame

from cabstand.functions.labels import PAYMENT_METHODS
from cabstand.operators.joins import KeySet
from cabstand.quality.checks import (
    WARN,
    RangeCheck,
    NotNullCheck,
    RowCountCheck,
    ConditionCheck,
    SchemaCheck,
    UniqueCheck,
    run_row_checks,
)
from cabstand.schemas import (
    AMOUNTS,
    CALENDAR_PARTS,
    DROPOFF,
    FACT,
    FOREIGN_KEYS,
    PAYMENT,
    PICKUP,
    SOURCE_FILE,
    TIME,
    TRIP_KEYS,
    VENDOR,
    ZONE,
    ZONE_LABELS,
)

# The 36 daily checks.
STAR_SUITES = {
    VENDOR: (
        RowCountCheck(),
        SchemaCheck(required={"id_vendor": "integer", "vendor_name": "text"}),
        UniqueCheck("id_vendor"),
        UniqueCheck("vendor_name", WARN),
        NotNullCheck("id_vendor"),
        NotNullCheck("vendor_name"),
    ),
    TIME: (
        RowCountCheck(),
        SchemaCheck(required=dict.fromkeys(("id_time", *CALENDAR_PARTS), "integer")),
        UniqueCheck("id_time"),
        NotNullCheck("id_time"),
        NotNullCheck("year"),
        NotNullCheck("month"),
        NotNullCheck("day"),
        NotNullCheck("week"),
        NotNullCheck("trimester"),
        RangeCheck("month", low=1, high=12),
        RangeCheck("day", low=1, high=31),
    ),
    ZONE: (
        RowCountCheck(),
        SchemaCheck(
            required={"id_zone": "integer", **dict.fromkeys(ZONE_LABELS, "text")}
        ),
        UniqueCheck("id_zone"),
        NotNullCheck("id_zone"),
        NotNullCheck("borough", WARN),
        NotNullCheck("name_zone"),
        NotNullCheck("service_zone", WARN),
    ),
    PAYMENT: (
        RowCountCheck(),
        SchemaCheck(required={"id_payment_type": "integer", "payment_method": "text"}),
        UniqueCheck("id_payment_type"),
        UniqueCheck("payment_method", WARN),
        NotNullCheck("id_payment_type"),
        NotNullCheck("payment_method", WARN),
    ),
    FACT: (
        RowCountCheck(),
        SchemaCheck(
            required={
                **dict.fromkeys(FOREIGN_KEYS, "integer"),
                "id_zone_dropoff": "any",
                **dict.fromkeys(AMOUNTS, "decimal"),
            }
        ),
        NotNullCheck("id_time_pickup"),
        NotNullCheck("id_time_dropoff"),
        NotNullCheck("id_zone_pickup"),
        NotNullCheck("id_zone_dropoff"),
    ),
}

REQUIRED_TRIP_COLUMNS = {
    **dict.fromkeys(("vendorid", "pulocationid", "dolocationid"), "integer"),
    **dict.fromkeys(("payment_type", "passenger_count"), "integer"),
    **dict.fromkeys((PICKUP, DROPOFF), "timestamp"),
    **dict.fromkeys(AMOUNTS, "numeric"),
}

MONTHLY_FILE_CHECKS = (
    *[NotNullCheck(key) for key in TRIP_KEYS],
    NotNullCheck("total_amount", WARN),
    RangeCheck("payment_type", low=min(PAYMENT_METHODS), high=max(PAYMENT_METHODS)),
    ConditionCheck("pulocationid", condition="pickup_zone_known"),
    ConditionCheck("dolocationid", condition="dropoff_zone_known"),
)


def run_file_checks(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Run the monthly checks per source file, covering all files in a single scan."""
    flags = {"pickup_zone_known": "pulocationid", "dropoff_zone_known": "dolocationid"}
    flagged_df = KeySet(zone_lookup, "locationid").flag(trips, flags)
    return run_row_checks(flagged_df, MONTHLY_FILE_CHECKS, per=[SOURCE_FILE])
