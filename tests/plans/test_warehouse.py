import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cabstand.plans.end_to_end import Lake
from cabstand.sources.tables import SlicedTable
from tests.helpers import (
    generate_trips_df,
    collect_sorted_rows,
    count_rows_read,
    trip,
)


@pytest.fixture
def store(tmp_path):
    return tmp_path / "the store"


@pytest.fixture
def warehouse(spark, tmp_path):
    return SlicedTable(spark, str(tmp_path / "warehouse"))


def test_warehouse_load_reads_landed_rows_once(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "the lake"))
    source_path = str(tmp_path / "source")
    generate_trips_df(spark, 300).write.parquet(source_path)
    trips = spark.read.parquet(source_path)
    # Landing scans the source twice: once to list its files and once to write them.
    assert count_rows_read(spark, lambda: lake.land(trips)) == 2 * 300
    assert count_rows_read(spark, lake.load_warehouse) == 300
    assert collect_sorted_rows(lake.warehouse.read()) == collect_sorted_rows(trips)
