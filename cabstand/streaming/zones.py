"""Live demand per pickup zone, from a stream of trips.

Both tables are partitioned by month. A batch rewrites only the affected partitions, whose size
is bounded by the number of zones and the time range, regardless of trip volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.analytics.demand import filter_valid_pickups
from cabstand.functions.clock import epoch_micros
from cabstand.reports.dashboard import is_cancelled
from cabstand.schemas import LONG, PICKUP, TIMESTAMP_NTZ, build_schema
from cabstand.sources.tables import SlicedTable

SESSION_GAP = timedelta(minutes=10)
MIN_SESSION_PICKUPS = 3


def _month_key(timestamp: Column) -> Column:
    """Return the month as a yyyyMM integer, e.g. 202403."""
    day = timestamp.cast("date")
    return F.year(day) * 100 + F.month(day)


def _collect_month_keys(
    df: DataFrame, time_col: str, margin: timedelta = timedelta()
) -> set[int]:
    """Collect the keys of all months within `margin` of any timestamp in `time_col`."""
    bounds = _month_key(F.col(time_col) - F.lit(margin)), _month_key(
        F.col(time_col) + F.lit(margin)
    )
    month_ranges = df.select(*bounds).toDF("first", "last").distinct().collect()
    candidate_keys = {
        key for first, last in month_ranges for key in range(first, last + 1)
    }
    return {key for key in candidate_keys if 1 <= key % 100 <= 12}


class ZoneDemand:
    """Count pickups and cancellations per zone in one-hour windows sliding every 30 minutes."""

    def __init__(self, spark: SparkSession, path: str):
        key_schema = build_schema(pulocationid=LONG, window_start=TIMESTAMP_NTZ)
        schema = build_schema(key_schema, trip_count=LONG, cancelled_count=LONG)
        self.table = SlicedTable(spark, path, schema, key="month")

    def absorb(self, trips: DataFrame, tag: str) -> None:
        """Add a batch's pickups to the window counts. No-op if `tag` is already loaded."""
        if self.table.has_load(tag):
            return
        window_start = F.col("window_start")
        batch_counts = filter_valid_pickups(trips).select(
            "pulocationid",
            F.window(PICKUP, "1 hour", "30 minutes")["start"].alias("window_start"),
            F.lit(1).alias("trip_count"),
            F.when(is_cancelled(), 1).otherwise(0).alias("cancelled_count"),
        )
        updated = (
            batch_counts.unionByName(
                self.table.read(
                    map(str, _collect_month_keys(batch_counts, "window_start"))
                )
            )
            .groupBy("pulocationid", window_start)
            .agg(
                *[F.sum(name).alias(name) for name in ("trip_count", "cancelled_count")]
            )
        )
        self.table.publish(
            updated.withColumn("month", _month_key(window_start)), tag=tag
        )

    def read(self) -> DataFrame:
        """Return all windows with at least one pickup."""
        return self.table.read()


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each zone's sessions that overlap or are at most `gap` apart."""
    zone_window = Window.partitionBy("pulocationid").orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        F.col("first_pickup") > previous_end + F.lit(gap)
    )
    return (
        sessions.withColumn("opening", F.when(is_new_session, F.col("first_pickup")))
        .withColumn("opened", F.max("opening").over(zone_window))
        .groupBy("pulocationid", F.col("opened").alias("first_pickup"))
        .agg(
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
        )
    )


class BusySpells:
    """Group each zone's pickups into sessions, with at most `gap` between consecutive pickups.

    Short sessions are stored too, because a late-arriving pickup may extend or merge them.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        self.gap = gap
        schema = build_schema(
            pulocationid=LONG,
            first_pickup=TIMESTAMP_NTZ,
            last_pickup=TIMESTAMP_NTZ,
            trip_count=LONG,
        )
        self.table = SlicedTable(spark, path, schema, key="month")

    def absorb(self, trips: DataFrame, tag: str) -> None:
        """Merge a batch's pickups into the stored sessions. No-op if `tag` is already loaded."""
        if self.table.has_load(tag):
            return
        pickups = filter_valid_pickups(trips)
        # Pickups in the same gap-sized time bucket always share a session. Pre-aggregating limits
        # the window function's input to one row per zone and bucket, even for hot zones.
        bucket = F.floor(
            epoch_micros(F.col(PICKUP)) / (self.gap // timedelta(microseconds=1))
        )
        batch_sessions = pickups.groupBy("pulocationid", bucket.alias("slot")).agg(
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            F.count("*").alias("trip_count"),
        )
        months = [str(month) for month in self._affected_months(pickups)]
        merged = merge_sessions(
            batch_sessions.drop("slot").unionByName(self.table.read(months)), self.gap
        )
        self.table.publish(
            merged.withColumn("month", _month_key(F.col("first_pickup"))), months, tag
        )

    def read(self, min_pickups: int = MIN_SESSION_PICKUPS) -> DataFrame:
        """Return the current sessions with at least `min_pickups` pickups, including open ones."""
        return self.table.read().filter(F.col("trip_count") >= min_pickups)

    def _affected_months(self, pickups: DataFrame) -> set[int]:
        """Return months within `gap` of a pickup and start months of sessions overlapping them."""
        batch_months = _collect_month_keys(pickups, PICKUP, self.gap)
        start_month = _month_key(F.col("first_pickup"))
        end_month = _month_key(F.col("last_pickup"))
        overlaps_batch = F.exists(
            F.lit(sorted(batch_months)).cast("array<int>"),
            lambda m: m.between(start_month, end_month),
        )
        overlapping_sessions = self.table.read().filter(
            (start_month < end_month) & overlaps_batch
        )
        return batch_months | _collect_month_keys(overlapping_sessions, "first_pickup")
