"""Run this library's Python code on Spark executors."""

import shutil
import threading
import weakref
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import TypeVar

from pyspark import SparkFiles
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per Spark application."""
    package = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it came from an archive already shipped by spark-submit.
        if package.is_dir() and spark.sparkContext not in _shipped_contexts:
            base_name = str(
                Path(SparkFiles.getRootDirectory(), "library", f"{package.name}-tasks")
            )
            archive = shutil.make_archive(
                base_name, "zip", package.parent, package.name
            )
            spark.sparkContext.addPyFile(archive)
            _shipped_contexts.add(spark.sparkContext)


def map_on_executors(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `func` to each item, typically a file path, in a single Spark job.

    Results are collected to the driver in input order, so they must be small.
    """
    if not items:
        return []
    ship_library(spark)
    num_partitions = min(len(items), spark.sparkContext.defaultParallelism)
    return spark.sparkContext.parallelize(items, num_partitions).map(func).collect()
