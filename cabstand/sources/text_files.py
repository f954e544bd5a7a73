"""Readers for text sources: the zone lookup CSV and the raw lines of trip CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions.filenames import relative_path
from cabstand.operators.joins import prepare_lookup_side
from cabstand.schemas import SOURCE_FILE, ZONE_LOOKUP_SCHEMA
from cabstand.sources.filesystem import absolute_path, materialize


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the publisher's zone lookup CSV, failing on a header mismatch or malformed record.

    Text is unchanged. Spark only preserves CRLF inside quoted fields if `lineSep` is set to CRLF.
    """
    header = spark.read.text(path, lineSep="\n").first()
    return spark.read.csv(
        path,
        ZONE_LOOKUP_SCHEMA,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        lineSep="\r\n" if header and header.value.endswith("\r") else None,
        mode="FAILFAST",
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all .csv files under a folder as `source_file`, `line_no` (1-based) and `line_text`.

    Large files are split into blocks and read in parallel. Lines are numbered within each block,
    so only the per-block counts need an ordered cumulative sum.
    """
    raw_df = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    source_file = relative_path(
        F.col("_metadata.file_path"), absolute_path(spark, folder)
    )
    block_keys = [SOURCE_FILE, "block_start"]
    # Materialize the positions before using them twice, so a task retry can't change them.
    lines_df = materialize(
        raw_df.select(
            source_file.alias(SOURCE_FILE),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    block_stats_df = lines_df.groupBy(block_keys).agg(
        F.count("*").alias("size"), F.min("position").alias("first")
    )
    file_window = Window.partitionBy(SOURCE_FILE).orderBy("block_start")
    lines_before = F.sum("size").over(file_window) - F.col("size")
    offsets_df = block_stats_df.select(
        *block_keys, (lines_before + 1 - F.col("first")).alias("shift")
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return lines_df.join(prepare_lookup_side(offsets_df), block_keys).select(
        SOURCE_FILE, line_no, "line_text"
    )
