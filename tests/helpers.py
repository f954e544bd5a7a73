"""Helpers for building small test inputs and comparing results."""

import json
import math
import tempfile
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.frames import conform_to_schema, create_literal_df
from cabstand.schemas import AMOUNTS, DROPOFF, PICKUP, TRIP_SCHEMA, ZONE_LOOKUP_SCHEMA

NOON = datetime(2024, 1, 10, 12)
INJECTED_FAILURE_MESSAGE = "failure made up for the test"


def monthly_file_name(month: str) -> str:
    return f"yellow_tripdata_{month}.parquet"


def trip(pickup: datetime | None = NOON, seconds: float = 600, **overrides) -> dict:
    """Build a valid warehouse trip record, then apply any column overrides."""
    defaults = {
        "source_file": monthly_file_name("2024-01"),
        "vendorid": 1,
        PICKUP: pickup,
        DROPOFF: (pickup or NOON) + timedelta(seconds=seconds),
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        **dict.fromkeys(AMOUNTS, 1.0),
    }
    return defaults | {"total_amount": 10.0} | overrides


def make_df(spark, schema, *records: dict) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    rows = [[record.get(name) for name in schema.names] for record in records]
    return create_literal_df(spark, rows, schema)


def make_trips_df(spark, *trips: dict) -> DataFrame:
    return make_df(spark, TRIP_SCHEMA, *trips)


def generate_trips_df(spark, num_rows: int, files: int = 3) -> DataFrame:
    """Generate valid trips in one partition, with row index as distance and round-robin files."""
    constant_cols = {name: F.lit(value) for name, value in trip().items()}
    file_name = F.format_string("file_%d.parquet", F.col("id") % files)
    per_row_cols = {
        "source_file": file_name,
        "trip_distance": F.col("id"),
        "vendorid": F.col("id") % 5,
    }
    return conform_to_schema(
        spark.range(num_rows, numPartitions=1).withColumns(
            constant_cols | per_row_cols
        ),
        TRIP_SCHEMA,
    )


def make_zones_df(spark, *zone_ids: int) -> DataFrame:
    zones = [(zone, "North", f"Zone {zone}", "Boro") for zone in zone_ids or (1, 2, 3)]
    return create_literal_df(spark, zones, ZONE_LOOKUP_SCHEMA)


def _row_sort_key(row: tuple) -> list:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return [
        non_floats,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
    ]


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = _table_to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return _table_to_tuples(run_sql(query, data_dir))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    """Assert that `actual` matches the query's columns, types and rows, ignoring row order."""
    expected = run_sql(query, data_dir)
    columns = [
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    ]
    assert columns[0] == columns[1], f"{columns[0]} != {columns[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        *(
            sorted(_table_to_tuples(table), key=_row_sort_key)
            for table in (actual, expected)
        )
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_task_metrics(spark, action: Callable[[], object]) -> list[dict]:
    """Run an action and return the metrics of each of its tasks."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", attempt_id, log_uri, conf
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "log").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks read from files."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def collect_writer_metrics(
    spark, action: Callable[[], object], min_rows: int = 1_000
) -> list[dict]:
    """Run an action and return the metrics of tasks that wrote at least `min_rows` rows."""
    tasks = collect_task_metrics(spark, action)
    return [
        task for task in tasks if task["Output Metrics"]["Records Written"] >= min_rows
    ]


def measure_peak_writer_memory(
    spark, action: Callable[[], object], min_rows: int = 1_000
) -> int:
    """Run an action and return peak execution memory (bytes) of tasks writing >= `min_rows`."""
    return max(
        task["Peak Execution Memory"]
        for task in collect_writer_metrics(spark, action, min_rows)
    )


def get_peak_heap_memory(tasks: list[dict]) -> int:
    """Return the peak on-heap execution memory of any task, in bytes.

    Includes the fallback sort that a writer performs when it reaches its open-file limit.
    """
    return max(task["Peak On Heap Execution Memory"] for task in tasks)


def inject_failure(df: DataFrame, condition: str = "true") -> DataFrame:
    """Make the task fail when it evaluates `total_amount` for a row matching `condition`."""
    total = F.when(
        F.expr(condition), F.raise_error(F.lit(INJECTED_FAILURE_MESSAGE))
    ).otherwise(F.col("total_amount"))
    return df.withColumn("total_amount", total)


def get_file_mtimes(directory) -> dict[Path, int]:
    """Map each file to its modification time, to verify that nothing was written or touched."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def write_parquet(path: Path, **columns: list | pa.Array) -> Path:
    """Write a single Parquet file, as an upstream publisher would deliver it."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return path
