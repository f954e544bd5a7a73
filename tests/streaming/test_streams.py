import os
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cabstand.plans.end_to_end import Lake
from cabstand.plans.maintenance import cascade_delete
from cabstand.plans.transfers import ingest_folder
from cabstand.quality.integrity import find_orphan_facts
from cabstand.reports.dashboard import (
    revenue_by_vendor_and_payment,
    with_cancellation_rate,
)
from cabstand.reports.view import build_trip_view
from cabstand.schemas import FACT, FOREIGN_KEYS, PICKUP
from cabstand.sources.dataset import read_star, read_trips
from cabstand.sources.tables import SlicedTable
from cabstand.streaming.facts import KeyMonitor, LiveTakings
from cabstand.streaming.loads import ingest
from cabstand.streaming.runs import (
    process_available_batches,
    read_stream_with_source_file,
)
from cabstand.streaming.zones import BusySpells, ZoneDemand
from tests.helpers import (
    INJECTED_FAILURE_MESSAGE,
    collect_sorted_rows,
    trip,
    make_trips_df,
    write_parquet,
    make_zones_df,
)

MINUTE = timedelta(minutes=1)


@pytest.fixture
def follow(spark, tmp_path):
    """Stream a DataFrame in three micro-batches, failing after the second is written, then restarting."""

    def run_with_restart(job_factory, df):
        input_dir = str(tmp_path / "arrivals")
        batch_tags = []
        df.repartition(3).write.parquet(input_dir)
        stream_df = read_stream_with_source_file(
            spark, input_dir, df.schema, files_per_batch=1
        )

        def process_batch(batch_df, tag):
            job_factory().absorb(batch_df, tag)
            batch_tags.append(tag)
            if len(batch_tags) == 2:
                raise OSError(INJECTED_FAILURE_MESSAGE)

        with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
            process_available_batches(
                stream_df, str(tmp_path / "checkpoint"), process_batch
            )
        process_available_batches(
            stream_df, str(tmp_path / "checkpoint"), process_batch
        )
        assert [batch_tags.index(tag) for tag in batch_tags] == [0, 1, 1, 3]
        return job_factory()

    return run_with_restart


def expected_sessions(pickups):
    sessions = []
    for zone, pickup_time in sorted(pickups):
        if (
            sessions
            and sessions[-1][0] == zone
            and pickup_time - sessions[-1][2] <= 10 * MINUTE
        ):
            sessions[-1] = (zone, sessions[-1][1], pickup_time, sessions[-1][3] + 1)
        else:
            sessions.append((zone, pickup_time, pickup_time, 1))
    return sessions


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def run_ingest(lake: Lake) -> list[str]:
    return ingest(lake.landing.path, lake.warehouse, f"{lake.root}/checkpoint")


def vendors(table: SlicedTable) -> list[tuple]:
    return collect_sorted_rows(table.read(), "source_file", "vendorid")


def land(lake: Lake, vendor_id: int, *source_files: str) -> Path:
    """Publish two trips per source file to the landing table and return the load's commit marker."""
    trips = [trip(source_file=name, vendorid=vendor_id) for name in source_files]
    lake.landing.publish(make_trips_df(lake.spark, *trips * 2))
    return max(Path(lake.root).glob("landing/*/_SUCCESS"))


def test_files_are_ingested_exactly_once_including_late_arrivals(
    lake, tmp_path, monkeypatch
):
    monkeypatch.delattr("cabstand.streaming.loads.load_warehouse")
    land(lake, 1, "new")
    assert [run_ingest(lake) for _ in range(2)] == [["new"], []]
    late_file = write_parquet(tmp_path / "landing/a, {b}/old.PARQUET", VendorID=[7])
    os.utime(late_file, (0, 0))
    assert [run_ingest(lake) for _ in range(2)] == [["a, {b}/old.PARQUET"], []]
    assert vendors(lake.warehouse) == [
        ("a, {b}/old.PARQUET", 7),
        ("new", 1),
        ("new", 1),
    ]


def test_superseded_and_uncommitted_versions_are_not_ingested(lake):
    commit_markers = [
        land(lake, vendor_id, *source_files)
        for vendor_id, source_files in enumerate(["aB", "aB", "B"])
    ]
    commit_markers[0].unlink()
    run_ingest(lake)
    assert vendors(lake.warehouse) == [("B", 2)] * 2 + [("a", 1)] * 2


def test_warehouse_matches_landing_after_retries_late_commits_and_republishing(
    spark, lake
):
    land(lake, 1, "a").unlink()
    assert run_ingest(lake) == []
    land(lake, 1, "a")
    late_commit_marker = land(lake, 2, "b")
    late_commit_marker.unlink()
    assert run_ingest(lake) == ["a"]
    late_commit_marker.touch()
    land(lake, 3, "a")
    write_parquet(
        Path(lake.landing.path, "_c.parquet"), **{k: [v] for k, v in trip().items()}
    )
    assert run_ingest(lake) == ["a", "b", "_c.parquet"]
    assert (
        vendors(lake.warehouse)[:4]
        == vendors(lake.landing)
        == [("a", 3)] * 2 + [("b", 2)] * 2
    )
    assert lake.load_warehouse().loaded == []
    lake.load_star(make_zones_df(spark))
    assert lake.star.read_facts().count() == 5


def test_ingestion_recovers_after_corrupt_file_is_replaced(lake, tmp_path):
    # Deliberately corrupted for the test.
    write_parquet(tmp_path / "source/a.parquet", vendorid=[1]).write_text("plain text")
    ingest_folder(str(tmp_path / "source"), lake.landing)
    with pytest.raises(StreamingQueryException):
        run_ingest(lake)
    write_parquet(tmp_path / "source/a.parquet", vendorid=[1])
    ingest_folder(str(tmp_path / "source"), lake.landing)
    assert run_ingest(lake) == ["a.parquet"]
    assert vendors(lake.warehouse) == [("a.parquet", 1)]


def test_streaming_revenue_matches_batch_result(
    spark, follow, awkward_dir_as_if_huge, tmp_path
):
    star = read_star(spark, awkward_dir_as_if_huge)
    aggregator = follow(
        lambda: LiveTakings(spark, str(tmp_path / "result"), star), star[FACT]
    )
    expected_df = with_cancellation_rate(
        revenue_by_vendor_and_payment(build_trip_view(star))
    )
    assert collect_sorted_rows(aggregator.read()) == collect_sorted_rows(expected_df)


def test_foreign_key_monitor_records_every_batch_despite_failures(
    spark, follow, awkward_dir, tmp_path
):
    star = read_star(spark, awkward_dir)
    monitor = follow(
        lambda: KeyMonitor(spark, str(tmp_path / "result"), star), star[FACT]
    )
    facts = star[FACT].collect()
    orphan_keys = ",".join(
        row.orphan_keys for row in find_orphan_facts(star[FACT], star).collect()
    )
    assert collect_sorted_rows(monitor.read()) == sorted(
        (
            key,
            len(facts),
            sum(fact[key] is None for fact in facts),
            orphan_keys.count(key),
            "fail",
        )
        for key in FOREIGN_KEYS
    )
    assert monitor.batches.read().count() == 3 * len(FOREIGN_KEYS)


def test_each_pickup_is_counted_in_two_sliding_windows(
    spark, follow, awkward_dir, tmp_path
):
    trips_df = read_trips(spark, awkward_dir)
    aggregator = follow(lambda: ZoneDemand(spark, str(tmp_path / "result")), trips_df)
    expected = Counter(
        (
            zone,
            pickup_time.replace(
                minute=pickup_time.minute // 30 * 30, second=0, microsecond=0
            )
            - offset,
        )
        for zone, pickup_time in collect_sorted_rows(
            trips_df.select("pulocationid", PICKUP).dropna()
        )
        for offset in (0 * MINUTE, 30 * MINUTE)
    )
    assert {
        row[:2]: row[2] for row in collect_sorted_rows(aggregator.read())
    } == expected


def test_streams_with_separate_checkpoints_aggregate_into_one_table(spark, tmp_path):
    aggregator = ZoneDemand(spark, str(tmp_path / "result"))
    trips_df = make_trips_df(spark, trip())
    for fleet in ("north", "south"):
        trips_df.write.parquet(str(tmp_path / fleet))
        stream_df = read_stream_with_source_file(
            spark, str(tmp_path / fleet), trips_df.schema
        )
        process_available_batches(
            stream_df, str(tmp_path / f"{fleet}-checkpoint"), aggregator.absorb
        )
    assert collect_sorted_rows(aggregator.read(), "trip_count") == [(2,), (2,)]


def test_sessions_match_reference_implementation(spark, follow, tmp_path):
    rng = random.Random(0)
    pickup_times = [
        datetime(2024, 2, 29, 12) + rng.randrange(1440) * MINUTE for _ in range(500)
    ]
    pickups = [(rng.choice([1, 1, 2]), pickup_time) for pickup_time in pickup_times]
    pickups += [
        (3, datetime(1969, 12, 31, 23, 50) + step * 10 * MINUTE) for step in range(3)
    ]
    pickups += [(3, datetime(1970, 1, 1, 0, 20, 0, 1)), (3, datetime(2087, 1, 1))]
    trips = [trip(pickup_time, pulocationid=zone) for zone, pickup_time in pickups]
    trips += [trip(None), trip(pulocationid=None)]
    sessionizer = follow(
        lambda: BusySpells(spark, str(tmp_path / "result")),
        make_trips_df(spark, *trips),
    )
    expected = expected_sessions(pickups)
    assert collect_sorted_rows(sessionizer.read(min_pickups=1)) == expected
    assert collect_sorted_rows(sessionizer.read()) == [
        session for session in expected if session[3] >= 3
    ]


def test_sessions_are_preserved_when_gap_spans_entire_month(spark, tmp_path):
    sessionizer = BusySpells(spark, str(tmp_path), gap=timedelta(days=20))
    for zone in (1, 2):
        sessionizer.absorb(
            make_trips_df(spark, trip(datetime(2024, 1, 15), pulocationid=zone)),
            str(zone),
        )
    assert collect_sorted_rows(sessionizer.read(min_pickups=1), "pulocationid") == [
        (1,),
        (2,),
    ]


def test_late_pickup_merges_sessions_across_months_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    sessionizer = BusySpells(spark, str(tmp_path), gap=timedelta(days=20))
    days = [datetime(2024, 1, 10) + timedelta(days=20 * step) for step in range(8)]
    sessionizer.absorb(
        make_trips_df(spark, *map(trip, [datetime(2020, 1, 1), *days[:5], *days[6:]])),
        "1",
    )
    unaffected_path = sessionizer.table.editions()["202001"]
    assert sessionizer.read(min_pickups=2).count() == 2
    sessionizer.absorb(make_trips_df(spark, trip(days[5])), "2")
    assert collect_sorted_rows(sessionizer.read(min_pickups=2)) == [
        (1, days[0], days[-1], 8)
    ]
    assert sessionizer.table.editions()["202001"] == unaffected_path
