import pytest

from cabstand.plans import dimensions
from cabstand.plans.end_to_end import Lake
from cabstand.plans.sync import sync_files
from cabstand.quality.integrity import find_orphan_facts
from tests.helpers import (
    INJECTED_FAILURE_MESSAGE,
    get_file_mtimes,
    collect_sorted_rows,
    trip,
    make_trips_df,
    make_zones_df,
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def fail(*_args, **_kwargs):
    raise OSError(INJECTED_FAILURE_MESSAGE)


def test_republished_file_syncs_to_star_schema_after_failed_run(spark, lake):
    def sync():
        return sync_files(
            lake.landing.path, lake.warehouse, lake.star, make_zones_df(spark)
        )

    lake.landing.publish(
        make_trips_df(spark, trip(source_file="A"), trip(None, source_file="b"))
    )
    assert sync() == {"A": "added", "b": "added"}
    lake.landing.publish(make_trips_df(spark, trip(source_file="b", total_amount=99.0)))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(lake.star.quarantine, "publish", fail)
        sync()
    assert sync() == {"A": "unchanged", "b": "replaced"}
    assert collect_sorted_rows(
        lake.star.facts.read(), "source_file", "total_amount"
    ) == [("A", 10), ("b", 99)]
    assert lake.star.quarantine.read().isEmpty()
    mtimes_before = get_file_mtimes(lake.warehouse.path) | get_file_mtimes(
        lake.star.facts.path
    )
    assert set(sync().values()) == {"unchanged"}
    assert (
        get_file_mtimes(lake.warehouse.path) | get_file_mtimes(lake.star.facts.path)
        == mtimes_before
    )
