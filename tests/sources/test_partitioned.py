import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cabstand.plans.maintenance import cascade_delete
from cabstand.sources import partitioned
from cabstand.sources.partitioned import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    write_partitioned,
)
from cabstand.sources.tables import SlicedTable
from tests.helpers import (
    INJECTED_FAILURE_MESSAGE,
    inject_failure,
    get_peak_heap_memory,
    generate_trips_df,
    collect_writer_metrics,
    collect_sorted_rows,
)


def test_no_rows_lost_or_duplicated_when_partitions_exceed_max_open_files(
    spark, tmp_path
):
    table = SlicedTable(spark, str(tmp_path))
    num_files = MAX_OPEN_FILES + 8
    trips = generate_trips_df(spark, 10 * num_files, num_files)
    table.publish(trips)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(trips)
    for name, partition_dir in table.editions().items():
        assert pq.read_table(partition_dir)["source_file"].to_pylist() == [name] * 10


def test_open_file_is_flushed_when_row_group_is_full(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "ROW_GROUP_BYTES", 64 * 1024)
    write_partitioned(generate_trips_df(spark, 30_000), str(tmp_path), "source_file")
    row_group_counts = [
        pq.read_metadata(file).num_row_groups for file in tmp_path.glob("*/part-*")
    ]
    assert len(row_group_counts) == 3 and min(row_group_counts) > 1


def test_write_restores_session_config(spark, tmp_path):
    session = spark.newSession()
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write_partitioned(
            inject_failure(generate_trips_df(session, 3)),
            str(tmp_path / "a"),
            "source_file",
        )
    assert session.conf.get(OPEN_FILES_SETTING, None) is None
    session.conf.set(OPEN_FILES_SETTING, "2")
    write_partitioned(generate_trips_df(session, 3), str(tmp_path / "b"), "source_file")
    assert session.conf.get(OPEN_FILES_SETTING) == "2"


def test_config_is_not_restored_while_another_write_is_active(spark, tmp_path):
    with partitioned._enable_concurrent_writers(spark):
        write_partitioned(generate_trips_df(spark, 3), str(tmp_path), "source_file")
        assert spark.conf.get(OPEN_FILES_SETTING) == str(MAX_OPEN_FILES)
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_explicit_default_config_is_restored_only_after_last_write(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(OPEN_FILES_SETTING, "0")
    with partitioned._enable_concurrent_writers(session):
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            write_partitioned(
                inject_failure(generate_trips_df(session, 3)),
                str(tmp_path),
                "source_file",
            )
        assert session.conf.get(OPEN_FILES_SETTING) == str(MAX_OPEN_FILES)
    assert session.conf.get(OPEN_FILES_SETTING, None) == "0"


@pytest.fixture
def task_per_union_side(settings):
    settings({"spark.sql.unionOutputPartitioning": "false"})


@pytest.mark.usefixtures("task_per_union_side")
@pytest.mark.parametrize("write", [SlicedTable.publish, SlicedTable.replace])
def test_writing_many_interleaved_files_avoids_sort_and_splits_skewed_partition(
    spark, settings, tmp_path, write
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    table = SlicedTable(spark, str(tmp_path))
    large_file_df = generate_trips_df(spark, 50_000, files=1)
    trips = (
        generate_trips_df(spark, 120_000, MAX_OPEN_FILES + 8)
        .union(large_file_df)
        .union(large_file_df)
    )
    assert trips.rdd.getNumPartitions() == 3
    table.publish(generate_trips_df(spark, 2))
    writer_metrics = collect_writer_metrics(spark, lambda: write(table, trips))
    assert get_peak_heap_memory(writer_metrics) == 0
    assert (
        max(task["Output Metrics"]["Records Written"] for task in writer_metrics)
        < 100_000
    )
    columns = "source_file", "trip_distance"
    assert collect_sorted_rows(table.read(), *columns) == collect_sorted_rows(
        trips, *columns
    )


@pytest.mark.usefixtures("task_per_union_side")
def test_writing_many_prepartitioned_files_avoids_sort_and_shuffle(spark, tmp_path):
    table = SlicedTable(spark, str(tmp_path))
    left_df = generate_trips_df(spark, 110_000, MAX_OPEN_FILES - 1)
    right_df = left_df.withColumn(
        "source_file", F.concat(F.lit("other_"), "source_file")
    )
    writer_metrics = collect_writer_metrics(
        spark, lambda: table.publish(left_df.union(right_df))
    )
    assert get_peak_heap_memory(writer_metrics) == 0
    assert [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in writer_metrics
    ] == [0, 0]
    assert len(table.editions()) == 2 * (MAX_OPEN_FILES - 1)
