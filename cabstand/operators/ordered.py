"""Exact running aggregates and quantiles for groups too large for one task.

A window function sorts each group in a single task. These operators instead split the ordering
column into range buckets of roughly equal size. A small table of per-bucket totals provides the
aggregate preceding each bucket, so buckets can be processed in parallel. Bucket boundaries affect
only performance, never results.

The input is scanned once, pre-aggregated by value and materialized for all later passes.
"""

from collections.abc import Callable, Mapping, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.conditions import any_of
from cabstand.operators.frames import alias_columns, get_shuffle_partitions
from cabstand.operators.joins import prepare_lookup_side
from cabstand.sources.filesystem import materialize

RANGES_PER_TASK = 4
# More buckets would make the quantile summaries that tasks exchange too large.
MAX_RANGES = 2_048


def with_range_bucket(df: DataFrame, column: str) -> DataFrame:
    """Add `_range`, the ascending, approximate quantile bucket of a non-null numeric column."""
    num_buckets = min(RANGES_PER_TASK * get_shuffle_partitions(df), MAX_RANGES)
    boundaries = df.approxQuantile(
        column, [i / num_buckets for i in range(num_buckets)], 0.5 / num_buckets
    )
    splits = [-inf, *sorted(set(boundaries) or [0.0]), inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="_range").transform(df)


def with_preceding_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key and `order_col`, aggregating strictly earlier values as `preceding`.

    `agg_func` must be applicable to its own partial results, like `sum` or `max`. It also combines
    `value_col` across events tied on `order_col`; `extra_aggs` are computed over those same events.
    """
    bucket_keys = [*keys, "_range"]
    value_agg = agg_func(value_col).alias(value_col)
    aggregated_df = materialize(
        events.groupBy(*keys, order_col).agg(value_agg, *alias_columns(extra_aggs))
    )
    bucketed_df = with_range_bucket(aggregated_df, order_col)

    def aggregate_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_func(value_col).over(window)

    # Seed each bucket with a row aggregating all earlier buckets. Its null `order_col` sorts first.
    seed_df = (
        bucketed_df.groupBy(bucket_keys)
        .agg(value_agg)
        .withColumn(value_col, aggregate_preceding(keys, "_range"))
    )
    return (
        bucketed_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumn("preceding", aggregate_preceding(bucket_keys, order_col))
        .filter(F.isnotnull(order_col))
        .drop("_range")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute `row_count`, `value_sum` and each named nearest-rank percentile per key.

    Keys and values must be non-null. Per-bucket counts locate the bucket containing each
    percentile, so only that bucket's distinct values are sorted.
    """
    value_counts = materialize(df.groupBy(*keys, value_col).count())
    bucket_keys = [*keys, "_range"]
    bucketed_df = with_range_bucket(value_counts, value_col)
    key_window = Window.partitionBy(*keys)
    ranks = {
        name: F.expr(f"(row_count * {p} + 99) DIV 100")
        for name, p in percentiles.items()
    }
    offset = F.col("_below")
    bucket_size = F.col("_size")
    target_buckets = (
        bucketed_df.groupBy(bucket_keys)
        .agg(
            F.sum("count").alias("_size"),
            F.sum(F.col(value_col) * F.col("count")).alias("value_sum"),
        )
        .withColumns(
            {
                "_below": F.sum(bucket_size).over(key_window.orderBy("_range"))
                - bucket_size,
                "row_count": F.sum(bucket_size).over(key_window),
                "value_sum": F.sum("value_sum").over(key_window),
            }
        )
        .filter(
            any_of(
                rank.between(offset + 1, offset + bucket_size)
                for rank in ranks.values()
            )
        )
    )
    cumulative_count = offset + F.sum("count").over(
        Window.partitionBy(bucket_keys).orderBy(value_col)
    )
    candidates = {
        name: F.when(F.col("_reached") >= rank, F.col(value_col))
        for name, rank in ranks.items()
    }
    return (
        bucketed_df.join(prepare_lookup_side(target_buckets), bucket_keys)
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys, "row_count", "value_sum")
        .agg(*[F.min(candidate).alias(name) for name, candidate in candidates.items()])
    )
