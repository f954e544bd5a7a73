"""Trip data audits: duplicates, late arrivals, file version diffs, reconciliation and profiling.

Rows are compared by grouping rather than by joining. Grouping treats null as equal to null, NaN to
NaN and 0 to -0, and partial aggregation collapses duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.filenames import file_month
from cabstand.functions.numbers import is_finite
from cabstand.operators.concurrency import map_concurrently
from cabstand.operators.frames import filter_by_source_files, source_files
from cabstand.schemas import AMOUNTS, MONEY, PICKUP, SOURCE_FILE, TRIP_KEYS

PROFILED_COLUMNS = ("passenger_count", "trip_distance", *AMOUNTS)


def find_duplicates(trips: DataFrame) -> DataFrame:
    """Return duplicate groups, ignoring `source_file`, with `copies`, `file_count`, `first_file`.

    Uses one scan and one shuffle, with duplicates partially aggregated on the map side.
    """
    return (
        trips.groupBy([name for name in trips.columns if name != SOURCE_FILE])
        .agg(
            F.count("*").alias("copies"),
            F.size(F.collect_set(SOURCE_FILE)).cast("bigint").alias("file_count"),
            F.min(SOURCE_FILE).alias("first_file"),
        )
        .filter("copies > 1")
    )


def summarize_late_arrivals(trips: DataFrame) -> DataFrame:
    """Return each monthly file's trip count and share by lag from pickup month to file month."""
    pickup_month = F.trunc(F.col(PICKUP).cast("date"), "month").alias("pickup_month")
    counts = (
        trips.filter(F.isnotnull(PICKUP)).groupBy(SOURCE_FILE, pickup_month).count()
    )
    file_date = file_month(F.col(SOURCE_FILE))
    trip_date = F.col("pickup_month")
    lag = (
        (F.year(file_date) - F.year(trip_date)) * 12
        + F.month(file_date)
        - F.month(trip_date)
    )
    return counts.select(
        SOURCE_FILE,
        lag.alias("lag_months"),
        F.col("count").alias("trip_count"),
        (F.col("count") / F.sum("count").over(Window.partitionBy(SOURCE_FILE))).alias(
            "share"
        ),
    ).filter("lag_months IS NOT NULL")


def diff_file_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return trips whose row count differs between file versions: `old_count` and `new_count`."""
    old_files, new_files = map_concurrently(
        old_df.sparkSession, source_files, [old_df, new_df]
    )
    common_files = sorted(set(old_files) & set(new_files))
    keys = (SOURCE_FILE, *TRIP_KEYS, "total_amount")
    is_new = F.col("is_new")
    before = filter_by_source_files(old_df, common_files).select(
        *keys, F.lit(False).alias("is_new")
    )
    after = filter_by_source_files(new_df, common_files).select(
        *keys, F.lit(True).alias("is_new")
    )
    return (
        before.unionByName(after)
        .groupBy(*keys)
        .agg(
            F.count_if(~is_new).alias("old_count"),
            F.count_if(is_new).alias("new_count"),
        )
        .filter("old_count <> new_count")
    )


def reconcile_totals(facts: DataFrame) -> DataFrame:
    """Summarize mismatches between `total_amount` and the sum of the other amounts, per vendor."""
    gap = F.col("total_amount")
    for amount in AMOUNTS:
        if amount != "total_amount":
            gap -= F.coalesce(amount, F.lit(0).cast(MONEY))
    is_mismatch = F.col("gap") != 0
    surcharge_omitted = is_mismatch & (F.col("gap") == -F.col("congestion_surcharge"))
    return (
        facts.filter("total_amount IS NOT NULL")
        .withColumn("gap", gap)
        .groupBy("id_vendor")
        .agg(
            F.count("*").alias("checked_count"),
            F.count_if(is_mismatch).alias("mismatch_count"),
            F.count_if(surcharge_omitted).alias("surcharge_omitted_count"),
            F.sum("gap").cast("decimal(24,2)").alias("net_gap"),
            F.max(F.abs("gap")).cast("decimal(24,2)").alias("largest_gap"),
        )
    )


def profile_columns(
    trips: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute exact statistics per file and numeric column.

    A single scan counts each distinct value, and every statistic is derived from those counts.
    All except `null_count` and `non_finite_count` use finite values only.
    """
    numeric_df = trips.select(
        SOURCE_FILE, *[F.col(name).cast("double") for name in columns]
    )
    value_counts = (
        numeric_df.unpivot(SOURCE_FILE, list(columns), "column_name", "value")
        .groupBy(SOURCE_FILE, "column_name", "value")
        .count()
    )
    value, row_count = F.col("value"), F.col("count")
    finite_value = F.when(is_finite(value), value)

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return value_counts.groupBy(SOURCE_FILE, "column_name").agg(
        count_where(value.isNull()).alias("null_count"),
        count_where(~is_finite(value)).alias("non_finite_count"),
        count_where(finite_value < 0).alias("negative_count"),
        F.count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.try_divide(
            F.sum(finite_value * row_count), count_where(is_finite(value))
        ).alias("mean_value"),
    )
