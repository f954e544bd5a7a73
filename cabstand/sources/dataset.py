"""Readers for a dataset directory, which stores each table as Parquet under `<name>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.concurrency import map_concurrently
from cabstand.schemas import (
    DIMENSION_KEYS,
    LONG,
    STAR_SCHEMAS,
    TEXT,
    TRIP_SCHEMA,
    TIMESTAMP_NTZ,
    ZONE_LOOKUP_SCHEMA,
    Star,
    build_schema,
)
from cabstand.sources import filesystem

DECLARED_SCHEMAS = {
    "yellow_trips": TRIP_SCHEMA,
    "zone_lookup": ZONE_LOOKUP_SCHEMA,
    "trip_csv_lines": build_schema(source_file=TEXT, line_no=LONG, line_text=TEXT),
    "published_files": build_schema(file_name=TEXT, published_at=TIMESTAMP_NTZ),
    "landed_objects": build_schema(
        object_key=TEXT, size_bytes=LONG, modified_at=TIMESTAMP_NTZ
    ),
    "dimension_deletes": build_schema(
        request_id=LONG, **dict.fromkeys(DIMENSION_KEYS.values(), LONG)
    ),
    **STAR_SCHEMAS,
}


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    schema = DECLARED_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(_table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip records from the publisher's monthly files."""
    return read_table(spark, data_dir, "yellow_trips")


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the publisher's zone lookup table."""
    return read_table(spark, data_dir, "zone_lookup")


def read_star(
    spark: SparkSession, data_dir: str, names: Iterable[str] = STAR_SCHEMAS
) -> Star:
    """Read the star schema tables, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_existing_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named tables with their stored schemas, skipping any that don't exist."""
    existing_names = [
        name for name in names if filesystem.exists(spark, _table_path(data_dir, name))
    ]
    tables = map_concurrently(
        spark,
        lambda name: spark.read.parquet(_table_path(data_dir, name)),
        existing_names,
    )
    return dict(zip(existing_names, tables))
