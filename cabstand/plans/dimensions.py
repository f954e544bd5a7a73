"""Build and load the four dimensions. Merges only insert missing keys and return the new rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.errors import ConstraintViolation
from cabstand.functions import labels
from cabstand.functions.clock import calendar_parts, time_key
from cabstand.functions.conditions import any_of
from cabstand.functions.numbers import fits_int32
from cabstand.operators import joins
from cabstand.operators.bitmaps import find_missing_keys
from cabstand.operators.frames import create_literal_df, alias_columns
from cabstand.operators.joins import broadcast_if_small, estimate_size_in_bytes
from cabstand.schemas import (
    DROPOFF,
    MAX_LABEL_LENGTH,
    PAYMENT,
    PICKUP,
    STAR_SCHEMAS,
    ZONE_LABELS,
)
from cabstand.sources.tables import Table
from cabstand.sources.text_files import read_zone_lookup_csv


def build_payment_rows(spark: SparkSession) -> DataFrame:
    """Build dimension rows for the six standard payment codes."""
    return create_literal_df(
        spark, labels.PAYMENT_METHODS.items(), STAR_SCHEMAS[PAYMENT]
    )


def build_zone_rows(
    lookup: DataFrame, null_tokens: Sequence[str] = labels.MISSING_TOKENS
) -> DataFrame:
    """Map the zone lookup to the dimension's columns, converting missing-value tokens to null."""
    renamed = lookup.withColumnsRenamed({"locationid": "id_zone", "zone": "name_zone"})
    cleaned_labels = {
        label: labels.null_if_missing_token(F.col(label), null_tokens)
        for label in ZONE_LABELS
    }
    return renamed.select("id_zone", *alias_columns(cleaned_labels))


def build_vendor_rows(vendor_ids: DataFrame) -> DataFrame:
    """Build dimension rows from a single column of distinct vendor ids."""
    return vendor_ids.toDF("id_vendor").withColumn(
        "vendor_name", labels.vendor_name(F.col("id_vendor"))
    )


def build_time_rows(time_keys: DataFrame) -> DataFrame:
    """Build dimension rows from a single column of distinct time keys."""
    return time_keys.toDF("id_time").withColumns(calendar_parts(F.col("id_time")))


def extract_time_keys(trips: DataFrame) -> DataFrame:
    """Extract pickup and dropoff time keys that fit in int32 in one scan, keeping duplicates."""
    time_keys = F.explode(F.array(time_key(F.col(PICKUP)), time_key(F.col(DROPOFF))))
    return trips.select(time_keys.alias("id_time")).filter(fits_int32(F.col("id_time")))


def merge_vendors(dimension: Table, trips: DataFrame) -> DataFrame:
    """Insert new vendors found in the trips, ignoring null ids."""
    missing_ids = find_missing_keys(
        trips.select("vendorid"), dimension.read().select("id_vendor")
    )
    return dimension.append(build_vendor_rows(missing_ids))


def merge_times(dimension: Table, trips: DataFrame) -> DataFrame:
    """Insert new pickup and dropoff time keys. Calendar columns are computed after the shuffle."""
    incoming_keys = extract_time_keys(trips)
    existing_keys = dimension.read().select("id_time")
    if estimate_size_in_bytes(existing_keys) > joins.BROADCAST_BYTES:
        # Compare only the time buckets present in the trips. Keys span 2,048 buckets of ~24 days.
        bucket = F.shiftright("id_time", 21)
        existing_keys = existing_keys.filter(
            bucket.isin(
                [b for (b,) in incoming_keys.select(bucket).distinct().collect()]
            )
        )
    return dimension.append(
        build_time_rows(find_missing_keys(incoming_keys, existing_keys))
    )


def merge_zones(dimension: Table, lookup: DataFrame) -> DataFrame:
    """Insert new zones from the lookup, which must have unique ids."""
    return _insert_new_members(dimension, build_zone_rows(lookup), "id_zone")


def merge_payments(dimension: Table) -> DataFrame:
    """Insert any missing standard payment codes."""
    return _insert_new_members(
        dimension, build_payment_rows(dimension.spark), "id_payment_type"
    )


def validate_zones(lookup: DataFrame) -> None:
    """Raise `ConstraintViolation` if an id is null or duplicated, or a label is too long."""
    label_too_long = any_of(F.length(label) > MAX_LABEL_LENGTH for label in ZONE_LABELS)
    violation_counts = (
        build_zone_rows(lookup)
        .groupBy("id_zone")
        .agg(F.count("*").alias("rows"), F.count_if(label_too_long).alias("too_long"))
        .agg(
            F.sum(F.when(F.isnull("id_zone"), F.col("rows"))).alias("null_id"),
            F.count_if(F.isnotnull("id_zone") & (F.col("rows") > 1)).alias(
                "repeated_id"
            ),
            F.sum("too_long").alias("label_too_long"),
        )
        .first()
    )
    if any(violation_counts):
        raise ConstraintViolation("zone file", violation_counts.asDict())


def load_zone_file(dimension: Table, path: str) -> DataFrame:
    """Validate the zone CSV and insert its new zones atomically."""
    lookup = read_zone_lookup_csv(dimension.spark, path)
    validate_zones(lookup)
    return merge_zones(dimension, lookup)


def compare_zones(stored_zones: DataFrame, lookup: DataFrame) -> DataFrame:
    """Diff a new lookup against the stored zones: `added`, `retired`, `same` or `differs` per id."""
    label_struct = F.struct(*ZONE_LABELS)
    incoming = build_zone_rows(lookup).select("id_zone", label_struct.alias("offered"))
    existing = stored_zones.filter("id_zone IS NOT NULL").select(
        "id_zone", label_struct.alias("held")
    )
    status = (
        F.when(F.count("held") == 0, "added")
        .when(F.count("offered") == 0, "retired")
        .when(F.bool_and(F.col("held").eqNullSafe(F.col("offered"))), "same")
        .otherwise("differs")
    )
    return (
        existing.join(incoming, "id_zone", "full")
        .groupBy("id_zone")
        .agg(
            status.alias("status"),
            F.count("*").alias("rows_after"),
            F.max("offered.name_zone").alias("lookup_name"),
        )
    )


def _insert_new_members(
    dimension: Table, members: DataFrame, join_key: str
) -> DataFrame:
    new_members = members.join(
        broadcast_if_small(dimension.read().select(join_key)), join_key, "left_anti"
    )
    # Rebalance so that a small result is written as a single file, making the append atomic.
    return dimension.append(new_members.hint("rebalance"))
