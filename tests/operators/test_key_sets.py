import random

import pytest

from cabstand.operators import joins
from cabstand.operators.bitmaps import KeyBitmap, find_missing_keys
from cabstand.operators.frames import create_literal_df
from cabstand.operators.joins import KeySet, broadcast_if_small
from cabstand.schemas import LONG, build_schema
from cabstand.sources.filesystem import materialize
from tests.helpers import get_physical_plan, collect_sorted_rows

BOUNDARY_KEYS = [
    None,
    -(2**63),
    -1025,
    -1024,
    -65,
    -64,
    -1,
    0,
    63,
    64,
    1023,
    1024,
    2**63 - 1,
]
JOIN_STRATEGY_OVERRIDES = {
    "no join": {},
    "BroadcastHashJoin": {"LISTED_KEYS": 0},
    "SortMergeJoin": {"LISTED_KEYS": 0, "TINY_BYTES": 0, "BROADCAST_ROWS": 0},
}


def keys(spark, values):
    return create_literal_df(
        spark, [(value,) for value in values], build_schema(key=LONG)
    )


@pytest.mark.parametrize("way", JOIN_STRATEGY_OVERRIDES)
def test_key_set_returns_same_rows_for_every_join_strategy(spark, monkeypatch, way):
    for threshold_name, value in JOIN_STRATEGY_OVERRIDES[way].items():
        monkeypatch.setattr(joins, threshold_name, value)
    key_set = KeySet(keys(spark, [None, 1, 1, -(2**63)]), "key")
    df = keys(spark, [None, 1, 1, 2, -(2**63)])
    flagged_df = key_set.flag(df, {"known": "key"})
    assert collect_sorted_rows(flagged_df) == [
        (None, False),
        (-(2**63), True),
        (1, True),
        (1, True),
        (2, False),
    ]
    assert collect_sorted_rows(key_set.keep(df, "key")) == [(-(2**63),), (1,), (1,)]
    assert collect_sorted_rows(key_set.drop(df, ["key"])) == [(None,), (2,)]
    assert (
        way in get_physical_plan(flagged_df)
        if JOIN_STRATEGY_OVERRIDES[way]
        else "Join" not in get_physical_plan(flagged_df)
    )


def test_empty_key_set_matches_no_rows(spark):
    assert (
        KeySet(keys(spark, [None]), "key")
        .keep(keys(spark, BOUNDARY_KEYS), "key")
        .isEmpty()
    )


def test_small_file_over_row_limit_is_not_broadcast(spark):
    small_file_df = materialize(spark.range(joins.BROADCAST_ROWS + 1))
    assert joins.estimate_size_in_bytes(small_file_df) < 10 * 1024 * 1024
    assert "Broadcast" not in get_physical_plan(
        spark.range(10**9).join(broadcast_if_small(small_file_df), "id")
    )


@pytest.mark.parametrize("seed", range(3))
def test_bitmaps_match_python_sets(spark, seed):
    rng = random.Random(seed)
    key_pool = BOUNDARY_KEYS + list(range(-200, 2200, 7))
    lookup_keys = BOUNDARY_KEYS + rng.choices(key_pool, k=300)
    existing_keys = rng.choices(key_pool, k=300)
    expected_missing = [
        (key,) for key in sorted(set(lookup_keys) - set(existing_keys) - {None})
    ]
    assert (
        collect_sorted_rows(
            find_missing_keys(keys(spark, lookup_keys), keys(spark, existing_keys))
        )
        == expected_missing
    )
    flagged_df = KeyBitmap.of(keys(spark, existing_keys), "key").flag(
        keys(spark, lookup_keys), {"known": "key"}
    )
    assert flagged_df.count() == len(lookup_keys)
    assert dict(collect_sorted_rows(flagged_df)) == {
        key: key is not None and key in existing_keys for key in lookup_keys
    }
