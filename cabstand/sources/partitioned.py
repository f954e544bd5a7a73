"""Write partitioned Parquet with memory usage that is independent of the row count.

By default, Spark first sorts each task's rows by the partition column, buffering them uncompressed.
This module uses concurrent writers instead, with one open file and one buffered row group per
partition value. If a task would need too many writers, `rebalance_if_needed` shuffles the rows by
the partition column first.
"""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.joins import estimate_size_in_bytes

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Together, these cap a task's buffered row groups at 512 MB.
MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 16 * 1024 * 1024
# Inputs up to this on-disk size can be sorted in one task, so the distinct count is skipped.
SORTABLE_BYTES = 16 * 1024 * 1024

_active_write_counts = Counter()
_previous_settings = {}
_active_writes_lock = threading.Lock()


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers until the session's last write ends, unless a limit is already set.

    Spark reads this setting only from the session, at both planning and execution time. Writes are
    reference-counted so that one doesn't restore the setting while another is still running. Zero
    is treated as unset: it is Spark's default, and appears when a config is read and reapplied.
    """
    jvm_session = spark._jsparkSession
    with _active_writes_lock:
        session_limit = spark.conf.get(OPEN_FILES_SETTING, None)
        should_override = (
            jvm_session in _active_write_counts or int(session_limit or 0) <= 0
        )
        if should_override:
            _previous_settings.setdefault(jvm_session, session_limit)
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _active_write_counts[jvm_session] += 1
    try:
        yield
    finally:
        if should_override:
            with _active_writes_lock:
                _active_write_counts[jvm_session] -= 1
                if not _active_write_counts[jvm_session]:
                    del _active_write_counts[jvm_session]
                    if (previous_limit := _previous_settings.pop(jvm_session)) is None:
                        spark.conf.unset(OPEN_FILES_SETTING)
                    else:
                        spark.conf.set(OPEN_FILES_SETTING, previous_limit)


def rebalance_if_needed(
    rows: DataFrame, partition_col: str, num_values: int | None = None
) -> DataFrame:
    """Rebalance by `partition_col` only if a task would reach the open file limit.

    Adaptive query execution splits skewed values across tasks. If `num_values`, the total number
    of distinct values, is known and below the limit, the per-task count is skipped.
    """
    session_limit = int(rows.sparkSession.conf.get(OPEN_FILES_SETTING, "0"))
    limit = session_limit if session_limit > 0 else MAX_OPEN_FILES
    if (num_values is not None and num_values < limit) or estimate_size_in_bytes(
        rows
    ) <= SORTABLE_BYTES:
        return rows
    task_values_df = (
        rows.select(F.spark_partition_id(), partition_col)
        .toDF("task", "value")
        .distinct()
    )
    tasks_at_limit_df = (
        task_values_df.groupBy("task").count().filter(F.col("count") >= limit)
    )
    return (
        rows if tasks_at_limit_df.isEmpty() else rows.hint("rebalance", partition_col)
    )


def write_partitioned(
    rows: DataFrame, folder: str, partition_col: str, **options: str
) -> None:
    """Append rows to `folder/<partition_col>=<value>` without a shuffle.

    A task that reaches `MAX_OPEN_FILES` values sorts its remaining rows and may spill to disk.
    """
    writer = rows.write.options(**options).option("parquet.block.size", ROW_GROUP_BYTES)
    with _enable_concurrent_writers(rows.sparkSession):
        writer.parquet(folder, "append", partition_col)
