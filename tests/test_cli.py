from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cabstand import cli
from cabstand.plans.end_to_end import Lake
from cabstand.schemas import FACT
from tests.helpers import monthly_file_name, collect_sorted_rows, trip, make_trips_df


@pytest.fixture
def call(spark, tmp_path_factory):
    """Run a CLI command and return its output as a DataFrame, or None if it wrote no output."""

    def run_command(*args):
        output_path = tmp_path_factory.mktemp("command") / "result"
        assert cli.main(["--output", str(output_path), *map(str, args)]) == 0
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run_command


@pytest.fixture
def deliver(spark, tmp_path):
    def write_monthly_file(month, *trips):
        trips_df = make_trips_df(spark, *trips).withColumnRenamed(
            "vendorid", "VendorID"
        )
        pq.write_table(
            trips_df.drop("source_file").toArrow(),
            tmp_path / "source" / monthly_file_name(month),
        )

    return write_monthly_file


@pytest.fixture
def inputs(tmp_path, deliver):
    """Write two monthly files and a zone lookup; return the lake path and the --source and --zones arguments."""
    (tmp_path / "source").mkdir()
    deliver("2024-01", trip(), trip(vendorid=2, payment_type=2))
    deliver(
        "2024-02",
        trip(datetime(2024, 2, 1)),
        trip(datetime(2024, 2, 2), payment_type=9),
    )
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,a,b,c\n2,d,e,f\n"
    )
    return (
        tmp_path / "lake",
        ["--source", tmp_path / "source"],
        ["--zones", tmp_path / "zones.csv"],
    )


def test_pipeline_stages_run_as_separate_commands(spark, call, inputs, deliver):
    lake_dir, source_args, zones_args = inputs
    assert cli.main(["check", str(lake_dir)]) == 1
    assert cli.main(["load-warehouse", str(lake_dir)]) == 1
    latest_df = call(
        "land", lake_dir, *source_args, "--months", "latest", "--as-of", "2024-02-15"
    )
    assert collect_sorted_rows(latest_df, "name", "row_count") == [
        (monthly_file_name("2024-01"), 2)
    ]
    backfill_df = call(
        "land", lake_dir, *source_args, "--months", "backfill", "--as-of", "2024-02-15"
    )
    assert collect_sorted_rows(backfill_df, "status") == [("held",), ("landed",)]
    assert call("manifest", lake_dir / "landing").count() == 2
    assert (
        collect_sorted_rows(call("load-warehouse", lake_dir), "status", "row_count")
        == [("loaded", 2)] * 2
    )
    assert (
        cli.main(list(map(str, ["load-star", lake_dir, *zones_args, "--strict"]))) == 1
    )
    assert (
        collect_sorted_rows(call("reconcile", lake_dir), "balanced") == [(False,)] * 2
    )
    assert (FACT, 3) in collect_sorted_rows(call("load-star", lake_dir, *zones_args))
    assert collect_sorted_rows(call("reconcile", lake_dir), "rejects", "balanced") == [
        (0, True),
        (1, True),
    ]
    assert (
        collect_sorted_rows(call("check", lake_dir, "--strict"), "outcome")
        == [("pass",)] * 36
    )
    deliver("2024-02", trip(total_amount=1000.0))
    call(
        "reissue",
        lake_dir,
        *source_args,
        *zones_args,
        "--file",
        monthly_file_name("2024-02"),
    )
    assert call("superseded", lake_dir).count() == 4
    assert collect_sorted_rows(
        call("refresh", lake_dir), "trip_count", "revenue_text"
    ) == [(3, "1,020$")]
    assert collect_sorted_rows(
        call("preview", lake_dir, FACT, "--rows", 1), "table_rows"
    ) == [(3,)]
    assert (
        collect_sorted_rows(call("sync", lake_dir, *zones_args), "action")
        == [("unchanged",)] * 2
    )
    assert (FACT, 3, 0, 3) in collect_sorted_rows(
        call("recover", lake_dir, *zones_args)
    )
    call("register", lake_dir, "from_command_line")
    assert spark.table(f"from_command_line.{FACT}").count() == 3


def test_summarize_clean_and_train_commands(call, inputs, tmp_path):
    lake_dir, source_args, zones_args = inputs
    call("run", lake_dir, *source_args, *zones_args)
    assert collect_sorted_rows(
        call("summarize", lake_dir).filter("rolled_up = 15"), "trip_count"
    ) == [(3,)]
    verdict_counts = collect_sorted_rows(
        call("clean", lake_dir, *zones_args), "verdict", "row_count"
    )
    assert verdict_counts == [("kept", 1), ("kept", 2), ("unknown_code", 1)]
    for model in ("demand", "duration"):
        evaluation_df = call(
            "train", lake_dir, model, tmp_path / model, "--cutoff", "2024-02-01"
        )
        assert collect_sorted_rows(evaluation_df, "held_out_rows") == [(2,)]


def test_stream_commands(spark, call, inputs, tmp_path):
    lake_dir, source_args, zones_args = inputs
    call("run", lake_dir, *source_args, *zones_args)
    make_trips_df(spark, *[trip(datetime(2025, 5, 5))] * 3).write.parquet(
        str(tmp_path / "trips")
    )
    Lake(spark, str(lake_dir)).star.read_facts().write.parquet(str(tmp_path / "facts"))
    assert (2025, 5, 2, 3) in collect_sorted_rows(
        call("stream", lake_dir, "star", tmp_path / "trips")
    )
    assert collect_sorted_rows(
        call("stream", lake_dir, "spells", tmp_path / "trips"), "trip_count"
    ) == [(3,)]
    assert (
        collect_sorted_rows(
            call("stream", lake_dir, "keys", tmp_path / "facts"), "outcome"
        )
        == [("pass",)] * 6
    )


def test_load_star_uses_data_from_streaming_ingestion(call, inputs):
    lake_dir, source_args, zones_args = inputs
    call("stream", lake_dir, "ingest", source_args[1])
    assert (FACT, 3) in collect_sorted_rows(call("load-star", lake_dir, *zones_args))


def test_failed_check_exits_nonzero_only_in_strict_mode(spark, tmp_path):
    Lake(spark, str(tmp_path)).star.create()
    assert cli.main(["check", str(tmp_path)]) == 0
    assert cli.main(["check", str(tmp_path), "--strict"]) == 1


def test_csv_files_are_converted(call, tmp_path):
    (tmp_path / "a.csv").write_text("VendorID,extra\n1,2\n3\n")
    assert collect_sorted_rows(
        call("convert-csv", tmp_path, tmp_path / "converted")
    ) == [("a.csv", 1)]
