import pytest

from cabstand.errors import ConstraintViolation
from cabstand.operators.frames import conform_to_schema
from cabstand.plans import maintenance
from cabstand.plans.dimensions import build_time_rows
from cabstand.quality.integrity import find_orphan_facts
from cabstand.schemas import DIMENSION_KEYS, FACT, PAYMENT, TIME, VENDOR, ZONE
from cabstand.sources.dataset import DECLARED_SCHEMAS, read_star, read_table
from cabstand.sources.star_store import StarStore
from tests.awkward import KEYS
from tests.helpers import (
    INJECTED_FAILURE_MESSAGE,
    get_file_mtimes,
    get_physical_plan,
    collect_sorted_rows,
    trip,
)


@pytest.fixture
def store(spark, tmp_path, awkward_dir):
    store = StarStore(spark, str(tmp_path))
    store.replace(read_star(spark, awkward_dir))
    return store


@pytest.fixture
def requests(spark, awkward_dir):
    return read_table(spark, awkward_dir, "dimension_deletes")


def test_cascade_delete_recovers_in_place_from_failure_after_fact_write(
    store, requests
):
    def raise_injected_failure(_df):
        raise OSError(INJECTED_FAILURE_MESSAGE)

    before = store.read()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(store.dimensions[ZONE], "replace", raise_injected_failure)
        maintenance.cascade_delete(before, requests, store)
    maintenance.cascade_delete(store.read(), requests, store)
    after = store.read()
    for name, deleted_key in {VENDOR: 3, TIME: -1, ZONE: 2}.items():
        expected_df = before[name].filter(
            f"NOT {DIMENSION_KEYS[name]} <=> {deleted_key}"
        )
        assert collect_sorted_rows(after[name]) == collect_sorted_rows(expected_df)
    references_deleted_key = "id_vendor = 3 OR -1 IN (id_time_pickup, id_time_dropoff)"
    references_deleted_key += " OR 2 IN (id_zone_pickup, id_zone_dropoff)"
    assert collect_sorted_rows(after[FACT]) == collect_sorted_rows(
        before[FACT].filter(f"({references_deleted_key}) IS NOT TRUE")
    )


def test_cascade_delete_avoids_fact_shuffle_when_time_keys_exceed_broadcast_limit(
    spark, sample_dir, tmp_path, monkeypatch
):
    for threshold_name, value in {
        "TINY_BYTES": 0,
        "LISTED_KEYS": 0,
        "BROADCAST_ROWS": 100,
    }.items():
        monkeypatch.setattr(f"cabstand.operators.joins.{threshold_name}", value)
    time_df = build_time_rows(spark.range(50_000))
    delete_requests = conform_to_schema(time_df, DECLARED_SCHEMAS["dimension_deletes"])
    target = StarStore(spark, str(tmp_path))
    plans = []
    monkeypatch.setattr(
        target.facts, "replace", lambda df: plans.append(get_physical_plan(df))
    )
    maintenance.cascade_delete(
        {**read_star(spark, sample_dir), TIME: time_df}, delete_requests, target
    )
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_referenced_payment_type_is_deleted_only_if_nulls_are_allowed(store, requests):
    mtimes_before = get_file_mtimes(store.path)
    before = store.read()
    with pytest.raises(ConstraintViolation):
        maintenance.set_null_delete(before, requests, store)
    assert get_file_mtimes(store.path) == mtimes_before
    outcome = maintenance.set_null_delete(before, requests, store, allow_null=True)
    after = store.read()
    expected_null_count = (
        before[FACT].filter("id_payment_type IS NULL OR id_payment_type = 2").count()
    )
    assert after[FACT].count() == before[FACT].count()
    assert after[FACT].filter("id_payment_type IS NULL").count() == expected_null_count
    assert collect_sorted_rows(after[PAYMENT], "id_payment_type") == [
        (None,),
        (1,),
        (3,),
        (7,),
    ]
    assert outcome.lacking == expected_null_count


def test_repair_time_dimension_is_idempotent(store):
    assert not maintenance.repair_time_dimension(store.read()[TIME], store).isEmpty()
    assert collect_sorted_rows(store.read()[TIME], "id_time") == [
        (key,) for key in sorted([*KEYS, 77])
    ]
    assert maintenance.repair_time_dimension(store.read()[TIME], store).isEmpty()
    assert collect_sorted_rows(store.invalid_times.read(), "id_time") == [
        (None,),
        (2**31,),
        (2**62,),
    ]


def test_pruning_preserves_referenced_rows_and_creates_no_orphans(store):
    before = store.read()
    assert collect_sorted_rows(
        maintenance.prune_time_dimension(before[TIME], before[FACT], store)
    ) == [(77, 2)]
    after = store.read()
    assert collect_sorted_rows(after[TIME]) == collect_sorted_rows(
        before[TIME].filter("id_time <> 77")
    )
    assert collect_sorted_rows(
        find_orphan_facts(after[FACT], after)
    ) == collect_sorted_rows(find_orphan_facts(before[FACT], before))
