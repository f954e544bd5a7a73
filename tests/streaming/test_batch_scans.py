import pytest

from cabstand.schemas import DROPOFF, TIME, TRIP_SCHEMA, VENDOR
from cabstand.sources.star_store import StarStore
from cabstand.streaming.loads import StarSchemaLoader
from cabstand.streaming.runs import (
    process_available_batches,
    read_stream_with_source_file,
)
from tests.helpers import (
    generate_trips_df,
    collect_sorted_rows,
    count_rows_read,
    trip,
    make_trips_df,
    make_zones_df,
)


@pytest.fixture
def feed(spark, tmp_path):
    return StarSchemaLoader(
        StarStore(spark, str(tmp_path / "star")), make_zones_df(spark)
    )


def test_batch_is_scanned_once_each_for_dimensions_rejects_and_facts(
    spark, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr("cabstand.sources.partitioned.SORTABLE_BYTES", 0)
    input_dir = str(tmp_path / "arrivals")
    checkpoint_dir = str(tmp_path / "checkpoint")
    generate_trips_df(spark, 300).write.parquet(input_dir)
    stream_df = read_stream_with_source_file(spark, input_dir, TRIP_SCHEMA)
    assert (
        count_rows_read(
            spark,
            lambda: process_available_batches(stream_df, checkpoint_dir, feed.absorb),
        )
        == 3 * 300
    )
    assert collect_sorted_rows(feed.store.read()[VENDOR], "id_vendor") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    tag = feed.store.facts.loads()[0].rpartition(".")[2]
    assert (
        count_rows_read(spark, lambda: feed.absorb(spark.read.parquet(input_dir), tag))
        == 0
    )


@pytest.mark.parametrize(
    ("trips", "vendors", "seconds", "facts"),
    [
        ([], [], 0, 0),
        ([trip(vendorid=None)], [], 2, 0),
        ([trip(None, vendorid=7, **{DROPOFF: None})], [7], 0, 0),
        ([trip(), trip(), trip(source_file=None, vendorid=2)], [1, 2], 2, 3),
        (
            [trip(vendorid=vendor_id) for vendor_id in (-1, 2, 2**40, None)],
            [-1, 2, 2**40],
            2,
            3,
        ),
    ],
    ids=["empty", "no vendor", "no times", "copies and no file", "ids of any size"],
)
def test_edge_case_batches_load_all_dimension_members_and_rows(
    spark, feed, trips, vendors, seconds, facts
):
    feed.absorb(make_trips_df(spark, *trips), "batch")
    star = feed.store.read()
    assert collect_sorted_rows(star[VENDOR], "id_vendor") == [
        (vendor_id,) for vendor_id in vendors
    ]
    assert star[TIME].count() == seconds
    assert feed.store.read_facts().count() == facts
    assert feed.store.quarantine.read().count() == len(trips) - facts
