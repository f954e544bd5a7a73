import re

import pytest
from pyspark.sql import functions as F

from cabstand.operators.frames import union_all
from cabstand.plans.dimensions import build_time_rows
from cabstand.reports import queries
from cabstand.reports.time_join import TimeIndex, join_times
from cabstand.sources.filesystem import materialize
from tests.helpers import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def times(spark):
    """Build a time dimension with gaps, invalid and null values, and keys occurring 2-4 times."""
    valid_df = build_time_rows(spark.range(-1500, 1500).filter("id % 11 <> 0"))
    corrupted_hour = F.expr(
        "CASE id_time % 97 WHEN 1 THEN NULL WHEN 2 THEN 99 ELSE hour END"
    )
    duplicate_dfs = [
        valid_df.filter(f"id_time % {step} = 0") for step in (50, 350, 700)
    ]
    invalid_keys_df = valid_df.filter("id_time = 1").withColumn(
        "id_time", F.explode(F.lit([None, 2**40]))
    )
    return materialize(
        union_all(
            [
                valid_df.withColumn("hour", corrupted_hour),
                *duplicate_dfs,
                invalid_keys_df,
            ]
        )
    )


@pytest.fixture(scope="module")
def facts(spark):
    """Build a skewed fact table where a third of the rows share one pickup time key."""
    pickup_expr = (
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 100 > 1 THEN id % 3100 - 1550 END"
    )
    dropoff_expr = f"if(id % 101 = 0, {2**40}, id * 7 % 3100 - 1550)"
    key_exprs = [
        f"{pickup_expr} AS id_time_pickup",
        f"{dropoff_expr} AS id_time_dropoff",
    ]
    return materialize(
        spark.range(0, 9000, numPartitions=8).selectExpr("id", *key_exprs)
    )


@pytest.mark.parametrize("few_irregular_rows", [True, False])
def test_time_index_join_matches_plain_join(
    facts, times, monkeypatch, few_irregular_rows
):
    monkeypatch.setattr(
        "cabstand.reports.time_join.is_small", lambda _: few_irregular_rows
    )
    expected_df = join_times(facts, times)
    assert collect_sorted_rows(
        TimeIndex(times).join(facts), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_time_index_join_does_not_shuffle_facts(facts, times, monkeypatch):
    monkeypatch.setattr("cabstand.operators.joins.TINY_BYTES", 0)
    assert "hashpartitioning" not in get_physical_plan(TimeIndex(times).join(facts))


def test_shuffle_join_uses_aqe_skew_handling_for_hot_time_key(
    facts, times, nothing_is_small, settings
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = join_times(facts, times)
    joined_df.collect()
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[id_time_pickup", get_physical_plan(joined_df)
    )


def test_salting_hot_time_key_preserves_join_results(
    facts, times, request, monkeypatch
):
    unsalted_df = join_times(facts, times)
    expected = collect_sorted_rows(unsalted_df)
    request.getfixturevalue("nothing_is_small")
    monkeypatch.setattr("cabstand.operators.joins.SKEW_BYTES", 0)
    for salted_df in (join_times(facts, times), TimeIndex(times).join(facts)):
        assert "_salt" in get_physical_plan(salted_df)
        assert collect_sorted_rows(salted_df, *unsalted_df.columns) == expected


def test_reports_apply_predicate_pushdown_and_column_pruning(
    spark, sample_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(queries.zero_amount_trips(spark, sample_dir))
    assert "EqualTo(total_amount,0.00)" in plan
    assert "tip_amount" not in plan
    assert "name_zone" not in get_physical_plan(
        queries.dashboard_kpis(spark, sample_dir)
    )
