"""Helpers for reading a folder as a stream and processing all available micro-batches.

Trips can arrive months late or have timestamps years in the future, so any watermark would drop
valid rows, while Spark's state would grow unbounded without one. These jobs merge each batch into a
stored table instead. Spark replays interrupted batches; the batch tag makes replays idempotent.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.schemas import SOURCE_FILE
from cabstand.sources import filesystem
from cabstand.sources.tables import LOAD_FOLDER_PATTERN, SlicedTable


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, regardless of file age.

    In a landing store, only loads already committed at call time are included. A row filter would
    not work, because Spark never revisits a file and its load may commit later. Versions already
    superseded aren't opened, so a corrupt file only blocks the stream until it is replaced.
    """
    table = SlicedTable(spark, folder)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    entry_names = {
        path.rpartition("/")[2] for path in filesystem.glob(spark, f"{folder}/*")
    }
    if all_loads := {
        name for name in entry_names if re.fullmatch(LOAD_FOLDER_PATTERN, name)
    }:
        committed_loads = {path.rpartition("/")[2] for path in table.loads()}
        included_names = sorted(entry_names - all_loads | committed_loads) or [
            "load-none"
        ]
        escaped_names = (
            filesystem.escape_glob(name).replace(",", "\\,") for name in included_names
        )
        folder = f"{folder}/{{{','.join(escaped_names)}}}"
    parquet_glob = "*.[pP][aA][rR][qQ][uU][eE][tT]"
    stream_df = reader.parquet(
        folder, recursiveFileLookup=True, pathGlobFilter=parquet_glob
    )
    if stale_suffixes := [path.rpartition("/load-")[2] for path in table.superseded()]:
        stale_path_pattern = f"/load-({'|'.join(map(re.escape, stale_suffixes))})/"
        stream_df = stream_df.filter(
            ~F.col("_metadata.file_path").rlike(stale_path_pattern)
        )
    return stream_df


def read_stream_with_source_file(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Call `read_parquet_stream` and fill null `source_file` values with the slice or file name."""
    stream_df = read_parquet_stream(spark, folder, schema, files_per_batch)
    if SOURCE_FILE not in schema.names:
        return stream_df
    slice_name = F.regexp_extract("_metadata.file_path", r"/slice=([^/]*)/[^/]*\z", 1)
    fallback_name = F.coalesce(F.nullif(slice_name, F.lit("")), "_metadata.file_name")
    return stream_df.withColumn(SOURCE_FILE, F.coalesce(SOURCE_FILE, fallback_name))


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Pass each new batch and its tag to `process_batch`, then stop. Replays reuse the same tag."""

    def process_with_tag(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with each new checkpoint, so add its query ID to make the tag unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"batch-{batch_id:08d}-{query_id}")

    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).trigger(availableNow=True)
    writer.foreachBatch(process_with_tag).start().awaitTermination()
