"""Run the load jobs on a dataset folder using scratch storage.

Each query takes a Spark session and the dataset folder, runs its job against new stores in the
shared scratch folder and reports what was written. The source dataset is never modified.
"""

import logging
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.errors import ConstraintViolation, RefusedInput
from cabstand.functions.numbers import money_sum
from cabstand.operators.frames import create_literal_df, source_files, union_all
from cabstand.operators.joins import KeySet
from cabstand.plans import csv_conversion, dimensions, maintenance
from cabstand.plans.end_to_end import Lake
from cabstand.plans.recovery import reprocess_quarantine
from cabstand.schemas import (
    BOOLEAN,
    FACT,
    INT,
    LONG,
    PAYMENT,
    PICKUP,
    SOURCE_FILE,
    TIME,
    TRIP_KEYS,
    VENDOR,
    ZONE,
    build_schema,
)
from cabstand.sources.dataset import read_star, read_table, read_trips, read_zone_lookup
from cabstand.sources.filesystem import create_scratch_folder
from cabstand.sources.objects import build_parquet_manifest
from cabstand.sources.star_store import StarStore
from cabstand.sources.tables import SlicedTable, Table

log = logging.getLogger(__name__)

BACKFILL_AS_OF = date(2025, 1, 9)
MONTHLY_RUN_DATES = (
    date(2024, 10, 1),
    date(2024, 11, 1),
    date(2024, 12, 1),
    date(2025, 1, 1),
    date(2025, 2, 1),
    date(2025, 3, 1),
)
NAMED_FILE = "yellow_tripdata_2024-08.parquet"


def _create_landing_table(spark: SparkSession) -> SlicedTable:
    return SlicedTable(spark, f"{create_scratch_folder(spark, 'lake')}/landing")


def _create_star_store(spark: SparkSession) -> StarStore:
    return StarStore(spark, f"{create_scratch_folder(spark, 'lake')}/star")


def _copy_star_tables(spark: SparkSession, data_dir: str, *names: str) -> StarStore:
    store = _create_star_store(spark)
    store.replace(read_star(spark, data_dir, names))
    return store


def _union_with_added_flag(
    existing_rows: DataFrame, added_rows: DataFrame
) -> DataFrame:
    flagged_existing = existing_rows.withColumn("added", F.lit(False))
    return flagged_existing.unionByName(added_rows.withColumn("added", F.lit(True)))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing store's Parquet objects with their source months."""
    return build_parquet_manifest(read_table(spark, data_dir, "landed_objects"))


def csv_trips_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV trips to typed Parquet, writing rejected lines to a separate table."""
    lines = read_table(spark, data_dir, "trip_csv_lines")
    return csv_conversion.convert_csv_to_parquet(
        lines, create_scratch_folder(spark, "converted")
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV lines with their rejection reasons, for reporting to the data provider."""
    _, rejected_lines = csv_conversion.parse_csv_lines(
        read_table(spark, data_dir, "trip_csv_lines")
    )
    return rejected_lines


def files_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the monthly files; return revenue by vendor and payment method."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    return lake.run(read_trips(spark, data_dir), read_zone_lookup(spark, data_dir))


def time_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge trip times into a copy of the time dimension and return the inserted rows."""
    dimension = _copy_star_tables(spark, data_dir, TIME).dimensions[TIME]
    return dimensions.merge_times(dimension, read_trips(spark, data_dir))


def vendor_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the trips' new vendors into a copy of the vendor dimension and return all its rows."""
    dimension = _copy_star_tables(spark, data_dir, VENDOR).dimensions[VENDOR]
    existing_rows = dimension.read()
    return _union_with_added_flag(
        existing_rows, dimensions.merge_vendors(dimension, read_trips(spark, data_dir))
    )


def zone_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the lookup's new zones into a copy of the zone dimension and return the diff."""
    dimension = _copy_star_tables(spark, data_dir, ZONE).dimensions[ZONE]
    existing_rows = dimension.read()
    lookup = read_zone_lookup(spark, data_dir)
    dimensions.merge_zones(dimension, lookup)
    return dimensions.compare_zones(existing_rows, lookup)


def payment_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a copy of the payment dimension and return each member with its trip count."""
    dimension = _copy_star_tables(spark, data_dir, PAYMENT).dimensions[PAYMENT]
    existing_rows = dimension.read()
    members = _union_with_added_flag(
        existing_rows, dimensions.merge_payments(dimension)
    )
    trip_counts = read_trips(spark, data_dir).groupBy("payment_type").count()
    joined = members.join(
        trip_counts, F.col("id_payment_type") == F.col("payment_type"), "left"
    )
    return joined.select(
        *members.columns, F.coalesce("count", F.lit(0)).alias("trip_count")
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete the requested vendor, time and zone members and return the remaining facts."""
    target = _create_star_store(spark)
    requests = read_table(spark, data_dir, "dimension_deletes")
    tables = read_star(spark, data_dir, [FACT, *maintenance.CASCADE_DIMENSIONS])
    maintenance.cascade_delete(tables, requests, target)
    return target.read_facts()


def set_null_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested payment types, set references to null, and return all facts."""
    tables = read_star(spark, data_dir, [FACT, PAYMENT])
    requests = read_table(spark, data_dir, "dimension_deletes")
    result = maintenance.set_null_delete(
        tables, requests, _create_star_store(spark), allow_null=True
    )
    return result.facts.drop(SOURCE_FILE)


def time_dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired time dimension and return the keys that had incorrect or duplicate rows."""
    return maintenance.repair_time_dimension(
        read_table(spark, data_dir, TIME), _create_star_store(spark)
    )


def time_dimension_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension without unreferenced keys and return the pruned keys."""
    tables = read_star(spark, data_dir, [FACT, TIME])
    return maintenance.prune_time_dimension(
        tables[TIME], tables[FACT], _create_star_store(spark)
    )
