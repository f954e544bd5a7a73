"""Convert trips delivered as unquoted CSV text to typed Parquet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.parsing import PARSERS
from cabstand.operators.concurrency import run_concurrently
from cabstand.operators.frames import alias_columns
from cabstand.operators.joins import prepare_lookup_side
from cabstand.schemas import AMOUNTS, DOUBLE, SOURCE_FILE, TRIP_KEY_TYPES
from cabstand.sources.tables import Table

COLUMN_TYPES = {**TRIP_KEY_TYPES, **dict.fromkeys(AMOUNTS, DOUBLE)}


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header field count (`width`) and zero-based column indexes (-1 if absent)."""
    header_names = F.transform(
        F.split("line_text", ","), lambda name: F.lower(F.trim(name))
    )
    positions = {
        name: (F.array_position("names", name) - 1).cast("int") for name in COLUMN_TYPES
    }
    return (
        lines.filter("line_no = 1")
        .select(SOURCE_FILE, header_names.alias("names"))
        .select(SOURCE_FILE, F.size("names").alias("width"), *alias_columns(positions))
    )


def parse_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse (`source_file`, `line_no`, `line_text`) rows into typed trips and rejected lines.

    Line 1 of each file is its header, with column names in any case and order. A line is rejected
    if its file has no header or its field count differs from the header's. Malformed fields become
    null. Headers are joined to the lines, so a file never has to be processed by a single task.
    """
    data_lines = lines.filter("line_no <> 1").join(
        prepare_lookup_side(_parse_headers(lines)), SOURCE_FILE, "left"
    )
    comma_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit(","))
    )
    is_well_formed = F.col("width").eqNullSafe(comma_count + 1)
    trips = (
        data_lines.filter(is_well_formed)
        .withColumn("fields", F.split("line_text", ","))
        .withColumns({name: F.trim(F.get("fields", name)) for name in COLUMN_TYPES})
        .withColumns(
            {
                name: PARSERS[data_type](F.col(name))
                for name, data_type in COLUMN_TYPES.items()
            }
        )
        .select(SOURCE_FILE, "line_no", *COLUMN_TYPES)
    )
    reason = (
        F.when(F.isnull("width"), "no_header").otherwise("field_count").alias("reason")
    )
    return trips, data_lines.filter(~is_well_formed).select(
        SOURCE_FILE, "line_no", "line_text", reason
    )


def convert_csv_to_parquet(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `trips` and `rejected_lines` under `output_dir` and return the stored trips."""
    spark = lines.sparkSession
    trips, rejected_lines = parse_csv_lines(lines)
    stored_trips, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/trips").replace(trips),
        lambda: Table(spark, f"{output_dir}/rejected_lines").replace(rejected_lines),
    )
    return stored_trips
