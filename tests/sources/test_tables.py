from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cabstand.errors import ColumnCollisionError
from cabstand.schemas import TRIP_SCHEMA
from cabstand.sources import filesystem
from cabstand.sources.tables import SlicedTable, Table, slice_id
from tests.awkward import EDGE_CASE_FILES
from tests.helpers import (
    INJECTED_FAILURE_MESSAGE,
    inject_failure,
    get_file_mtimes,
    collect_sorted_rows,
    trip,
    make_trips_df,
)


def totals(spark, **totals_by_file):
    rows = [
        trip(source_file=name, total_amount=total)
        for name, total in totals_by_file.items()
    ]
    return make_trips_df(spark, *rows)


def read_table_rows(table, *read_args):
    return collect_sorted_rows(table.read(*read_args), "source_file", "total_amount")


def test_replace_from_same_table_preserves_existing_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), TRIP_SCHEMA)
    assert table.read().isEmpty()
    table.append(totals(spark, a=1.0))
    table.append(totals(spark, b=2.0))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("total_amount", F.col("total_amount") * 10))
    assert read_table_rows(table) == [("a", 10.0), ("b", 20.0)]
    assert collect_sorted_rows(snapshot_df, "total_amount") == [(1.0,), (2.0,)]
    assert table.superseded() == table.loads()[:1]


def test_snapshots_before_and_after_append_are_isolated_in_one_query(spark, tmp_path):
    table = Table(spark, str(tmp_path), TRIP_SCHEMA)
    table.append(totals(spark, a=1.0))
    snapshot_df = table.read()
    table.append(totals(spark, b=2.0))
    assert collect_sorted_rows(
        snapshot_df.groupBy().count().union(table.read().groupBy().count())
    ) == [(1,), (2,)]


def test_appends_over_limit_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cabstand.sources.tables.MAX_APPENDS", 2)
    table = Table(spark, str(tmp_path), TRIP_SCHEMA)
    for name in "abcde":
        assert collect_sorted_rows(
            table.append(totals(spark, **{name: 1.0})), "source_file"
        ) == [(name,)]
    assert read_table_rows(table) == [(name, 1.0) for name in "abcde"]
    assert len(table.loads()) == 2


def test_reading_unwritten_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


@pytest.mark.parametrize("kind", [Table, SlicedTable])
def test_failed_replace_leaves_table_unchanged(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path))
    table.replace(totals(spark, a=1.0))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace(
            inject_failure(
                totals(spark, a=2.0, b=3.0).repartition(2), "source_file = 'b'"
            )
        )
    assert read_table_rows(table) == [("a", 1.0)]
    table.replace(totals(spark, b=4.0))
    assert read_table_rows(table) == [("b", 4.0)]
    assert len(table.superseded()) == 2


def test_uncommitted_load_is_ignored(spark, tmp_path):
    table = SlicedTable(spark, str(tmp_path))
    table.publish(totals(spark, a=1.0))
    table.publish(totals(spark, a=2.0, b=2.0), tag="second")
    assert table.has_load("second")
    max(tmp_path.glob("load-*/_SUCCESS")).unlink()
    assert read_table_rows(table) == [("a", 1.0)]
    assert table.missing(["a", "b"]) == ["b"]
    assert not table.has_load("second")


def test_publish_replaces_only_target_slices_without_modifying_existing_files(
    spark, tmp_path
):
    table = SlicedTable(spark, str(tmp_path))
    table.publish(totals(spark, a=1.0, b=1.0, c=1.0))
    mtimes_before = get_file_mtimes(tmp_path)
    table.publish(totals(spark, b=2.0), names=["c", "d"])
    assert read_table_rows(table) == [("a", 1.0), ("b", 2.0)]
    assert table.missing("abcde") == ["e"]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert [Path(folder).name for folder in table.superseded()] == [
        "slice=b",
        "slice=c",
    ]


def test_slices_with_edge_case_names_can_be_read_individually(spark, tmp_path):
    table = SlicedTable(spark, str(tmp_path / "with space"))
    table.publish(totals(spark, **dict.fromkeys(EDGE_CASE_FILES, 1.0)))
    for name in EDGE_CASE_FILES:
        assert read_table_rows(table, [name]) == [(name, 1.0)]
        assert (
            spark.read.parquet(table.editions()[slice_id(name)]).columns
            == TRIP_SCHEMA.names
        )


def test_publish_raises_on_partition_column_collision(spark, tmp_path):
    with pytest.raises(ColumnCollisionError):
        SlicedTable(spark, str(tmp_path)).publish(
            totals(spark).withColumn("Slice", F.lit(1))
        )


def test_scratch_folders_are_created_in_shared_checkpoint_dir(spark):
    first_dir, second_dir = (
        filesystem.create_scratch_folder(spark, "work") for _ in range(2)
    )
    checkpoint_dir = spark.conf.get(filesystem.CHECKPOINT_SETTING, None)
    assert first_dir != second_dir
    assert second_dir.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(filesystem, "CHECKPOINT_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        filesystem.create_scratch_folder(spark, "work")
