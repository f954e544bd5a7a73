"""Helpers for any file system that Spark supports: local disk, HDFS or an object store."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"can't create folder {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and host, so that it resolves identically on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path within its file system, without scheme or host."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().getPath()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return sorted paths matching a glob. Meant for directories; Spark lists data files itself."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = filesystem.globStatus(hadoop_path) or []
    return sorted(matches[index].getPath().toString() for index in range(len(matches)))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory shared by all executors and deleted on application exit."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cabstand-")
        sc.setCheckpointDir(checkpoint_dir)
    folder = f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the context exits."""
    folder = create_scratch_folder(spark, prefix)
    try:
        yield folder
    finally:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
        filesystem.delete(hadoop_path, True)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to an empty directory (by default a new scratch one) and read it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    folder = folder or create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
