"""Expand rows with a count column back into individual rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.frames import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def repeat_rows(df: DataFrame, count_col: str, number: str | None = None) -> DataFrame:
    """Repeat each row `count_col` times, adding a 0-based index column named `number` if given.

    Each row's first chunk of copies is generated in its current partition. Additional chunks are
    repartitioned before exploding, so a row with a very large count doesn't expand in one task.
    """
    num_copies = F.col(count_col)
    chunk_start = F.col("_first")
    # Both a chunk and the list of chunks are arrays; a square-root chunk size keeps both small.
    chunk_size = F.greatest(F.lit(COPIES_PER_CHUNK), F.ceil(F.sqrt(num_copies)))
    num_partitions = get_shuffle_partitions(df)
    first_chunks = df.filter(num_copies > 0).withColumn(
        "_first", F.lit(0).cast("bigint")
    )
    extra_starts = F.when(
        num_copies > chunk_size, F.sequence(chunk_size, num_copies - 1, chunk_size)
    )
    extra_chunks = df.withColumn("_first", F.explode(extra_starts)).repartition(
        num_partitions
    )
    copy_index = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + chunk_size, num_copies) - 1)
    )
    chunks = first_chunks.unionByName(extra_chunks)
    return chunks.withColumn(number or "_copy", copy_index).drop(
        count_col, "_first", "_copy"
    )
