"""Clean trips for analysis and quarantine every rejected row with its rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.conditions import any_null
from cabstand.functions.labels import is_standard_payment
from cabstand.functions.numbers import is_finite
from cabstand.operators.frames import conform_to_schema
from cabstand.operators.joins import KeySet
from cabstand.operators.repeats import repeat_rows
from cabstand.schemas import DROPOFF, PICKUP, SOURCE_FILE, TEXT, TRIP_KEYS, build_schema
from cabstand.sources.tables import SlicedTable

KEPT = "kept"
REJECTION_REASONS = ("missing", "unknown_code", "bad_times", "repeat")


def classify_trips(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Add a `verdict` column: the first of the `REJECTION_REASONS` that applies, else 'kept'.

    Among otherwise valid exact duplicates, one row is kept and the rest are marked 'repeat'. To
    avoid skew, duplicates are counted and re-expanded, so no single task handles a huge group.
    """
    counts_df = trips.groupBy(trips.columns).agg(F.count("*").alias("copies"))
    numbered_df = repeat_rows(counts_df, "copies", number="copy_number")
    flags = {"pickup_zone_known": "pulocationid", "dropoff_zone_known": "dolocationid"}
    flagged_df = KeySet(zone_lookup, "locationid").flag(numbered_df, flags)
    zones_known = F.col("pickup_zone_known") & F.col("dropoff_zone_known")
    verdict = (
        F.when(
            any_null(*TRIP_KEYS, "total_amount") | ~is_finite(F.col("total_amount")),
            "missing",
        )
        .when(
            ~is_standard_payment(F.col("payment_type")) | ~zones_known, "unknown_code"
        )
        .when(F.col(DROPOFF) < F.col(PICKUP), "bad_times")
        .when(F.col("copy_number") > 0, "repeat")
        .otherwise(KEPT)
    )
    return flagged_df.select(*trips.columns, verdict.alias("verdict"))


class CleanedTrips:
    """Clean and quarantined trips, partitioned by verdict and overwritten in a single write."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SlicedTable(spark, path, key="verdict")

    def write(self, trips: DataFrame, zone_lookup: DataFrame) -> None:
        """Classify the trips and overwrite the table."""
        self.table.replace(classify_trips(trips, zone_lookup))

    def clean(self) -> DataFrame:
        """Return the valid trips, without the `verdict` column."""
        return self.table.read([KEPT]).drop("verdict")

    def quarantine(self) -> DataFrame:
        """Return the rejected trips, with the rejection reason in `verdict`."""
        return self.table.read(REJECTION_REASONS)

    def account(self) -> DataFrame:
        """Return the stored `row_count` per source file and verdict."""
        stored_df = conform_to_schema(
            self.table.read(), build_schema(source_file=TEXT, verdict=TEXT)
        )
        return stored_df.groupBy(SOURCE_FILE, "verdict").agg(
            F.count("*").alias("row_count")
        )
