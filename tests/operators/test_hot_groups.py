import random
from math import ceil

import pytest
from pyspark.sql import functions as F

from cabstand.operators.frames import create_literal_df
from cabstand.operators.joins import KeySet
from cabstand.operators.ordered import (
    exact_percentiles,
    with_preceding_aggregate,
    with_range_bucket,
)
from cabstand.operators.repeats import COPIES_PER_CHUNK, repeat_rows
from cabstand.schemas import LONG, build_schema
from cabstand.sources.filesystem import materialize
from tests.helpers import collect_sorted_rows


def skewed_events() -> list[tuple[int, int, int]]:
    """Generate skewed events: most share one group key and about a third share one timestamp."""
    rng = random.Random(0)
    events = [(4, 0, 1)]
    for group in rng.choices([1, 2, 3], [20, 4, 1], k=900):
        timestamp = rng.choice(
            [500, rng.randrange(1000), rng.randrange(-(10**15), 10**15)]
        )
        events.append((group, timestamp, rng.randrange(-9, 9)))
    return events


def test_running_aggregates_match_brute_force(spark):
    events = skewed_events()
    df = create_literal_df(
        spark, events, build_schema(group=LONG, instant=LONG, value=LONG)
    )
    for spark_agg, python_agg in ((F.sum, sum), (F.max, max)):
        result = with_preceding_aggregate(
            df, ["group"], "instant", "value", spark_agg, {"n": F.count("*")}
        )
        expected = []
        for group, timestamp in sorted({event[:2] for event in events}):
            preceding_values = [
                v for g, ts, v in events if g == group and ts < timestamp
            ]
            current_values = [
                v for g, ts, v in events if g == group and ts == timestamp
            ]
            preceding_agg = python_agg(preceding_values) if preceding_values else None
            expected.append(
                (
                    group,
                    timestamp,
                    python_agg(current_values),
                    len(current_values),
                    preceding_agg,
                )
            )
        assert collect_sorted_rows(result) == expected


def test_exact_percentiles_match_nearest_rank(spark):
    events = skewed_events()
    df = create_literal_df(
        spark, events, build_schema(group=LONG, instant=LONG, value=LONG)
    )
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = []
    for group in (1, 2, 3, 4):
        values = sorted(ts for g, ts, _ in events if g == group)
        percentile_values = [
            values[ceil(len(values) * percent / 100) - 1]
            for percent in percentiles.values()
        ]
        expected.append((group, len(values), sum(values), *percentile_values))
    assert (
        collect_sorted_rows(exact_percentiles(df, ["group"], "instant", percentiles))
        == expected
    )


def test_ordered_results_do_not_rescan_input_files(spark):
    df = materialize(
        spark.range(50).selectExpr("id % 2 AS group", "id AS instant", "1 AS value")
    )
    running_sums = with_preceding_aggregate(
        df, ["group"], "instant", "value", F.sum, {}
    )
    medians = exact_percentiles(df, ["group"], "instant", {"p50": 50})
    assert set(df.inputFiles()).isdisjoint(
        running_sums.inputFiles() + medians.inputFiles()
    )


@pytest.mark.parametrize("hot, members", [("4", 20_000), ("NULL", 10_000)])
def test_shuffle_join_distributes_hot_key_without_aqe(
    spark, nothing_is_small, monkeypatch, settings, hot, members
):
    monkeypatch.setattr("cabstand.operators.joins.SKEW_BYTES", 0)
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS key"
    )
    flagged_df = KeySet(spark.range(0, 30_000, 2), "id").flag(df, {"known": "key"})
    partition_stats = flagged_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if("known")
    )
    _, row_counts, match_counts = zip(*partition_stats.collect())
    assert (sum(row_counts), sum(match_counts)) == (30_000, members)
    assert max(row_counts) < 30_000 / 6


def test_range_buckets_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, id, id * 1000000000) AS value"
    )
    bucket_sizes = [
        size
        for _, size in with_range_bucket(skewed_df, "value")
        .groupBy("_range")
        .count()
        .collect()
    ]
    assert max(bucket_sizes) < 30_000 / 10


def test_repeat_rows_distributes_large_repeat_count_across_partitions(spark):
    large_count = 30 * COPIES_PER_CHUNK + 1
    counts = {1: large_count, 2: COPIES_PER_CHUNK, 3: 1, 4: 0}
    counts_df = create_literal_df(
        spark, counts.items(), build_schema(row=LONG, copies=LONG)
    )
    repeated_df = repeat_rows(counts_df, "copies", number="number")
    summary = repeated_df.groupBy("row").agg(
        F.count("*"), F.count_distinct("number"), F.max("number")
    )
    assert collect_sorted_rows(summary) == [
        (row, n, n, n - 1) for row, n in counts.items() if n
    ]
    partition_sizes = repeated_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < large_count / 4
