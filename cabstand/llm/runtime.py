"""Spark helpers for corpus operators: size-bounded Arrow blocks and shared-storage checkpoints."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.arrays import flatten, find_run_offsets
from cabstand.operators.tasks import ship_library
from cabstand.sources.filesystem import materialize

Batches = Iterator[pa.RecordBatch]

# This block size keeps a task's working arrays small and mostly within the CPU cache.
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 10
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def select_id_and_bytes(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` as bytes, avoiding name collisions with other columns."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        to_utf8_bytes("text").alias("text"),
    )


def iter_block_slices(
    offsets: np.ndarray, max_size: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield slices that split rows into bounded blocks. A row over `max_size` gets its own block."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + (max_rows or num_rows))
        yield slice(start, stop)
        start = stop


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int = BLOCK_BYTES,
    max_rows: int | None = None,
) -> Batches:
    """Split batches into blocks bounded by the byte size of one binary column."""
    for batch in batches:
        for row_slice in iter_block_slices(
            flatten(batch[column])[1], max_bytes, max_rows
        ):
            yield batch[row_slice]


def split_batches_by_key(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Split batches wherever any key changes. Keys must be non-null integer columns."""
    for batch in batches:
        for start, stop in pairwise(
            find_run_offsets(*(batch[key].to_numpy() for key in keys))
        ):
            yield batch[start:stop]


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by an integer key so that no key spans two batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_blocks(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF to non-null binary columns, one block at a time."""
    ship_library(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        offsets = sum(flatten(array)[1] for array in arrays)
        slices = iter_block_slices(offsets, BLOCK_BYTES, BLOCK_ROWS)
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in slices]
        )

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, result_type)(*columns)


def checkpoint_rows(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files.

    Otherwise the shuffle files remain until the JVM runs garbage collection, and a multi-step job
    needs disk space for all of its steps at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
