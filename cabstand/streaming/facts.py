"""Incremental aggregates and data quality checks for a fact stream with static dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.frames import explode_records, create_literal_df
from cabstand.operators.joins import is_small
from cabstand.quality.checks import FAIL, PASS
from cabstand.quality.integrity import DimensionKeys
from cabstand.reports.dashboard import (
    revenue_rollup_aggregates,
    revenue_by_vendor_and_payment,
    with_cancellation_rate,
)
from cabstand.reports.time_join import TimeIndex
from cabstand.reports.view import star_join
from cabstand.schemas import (
    FACT,
    FOREIGN_KEYS,
    LONG,
    MONEY_TOTAL,
    TEXT,
    TIME,
    Star,
    build_schema,
)
from cabstand.sources.tables import SlicedTable, Table

KEY_COUNT_COLUMNS = ("row_count", "missing_count", "orphan_count")


class LiveTakings:
    """Maintains running trip, cancellation and revenue totals per vendor and payment method."""

    def __init__(self, spark: SparkSession, path: str, dimensions: Star):
        self.dimensions = dimensions
        self.time_index = (
            None if is_small(dimensions[TIME]) else TimeIndex(dimensions[TIME])
        )
        group_schema = build_schema(vendor_name=TEXT, payment_method=TEXT)
        schema = build_schema(
            group_schema, trip_count=LONG, cancelled_count=LONG, revenue=MONEY_TOTAL
        )
        self.table = Table(spark, path, schema)

    def absorb(self, facts_df: DataFrame, batch_tag: str) -> None:
        """Merge a batch into the stored totals, skipping batches that are already committed."""
        if self.table.has_load(batch_tag):
            return
        trips_df = star_join({**self.dimensions, FACT: facts_df}, self.time_index)
        batch_totals_df = revenue_by_vendor_and_payment(trips_df)
        grouped = batch_totals_df.unionByName(self.table.read()).groupBy(
            "vendor_name", "payment_method"
        )
        self.table.replace(grouped.agg(*revenue_rollup_aggregates()), batch_tag)

    def read(self) -> DataFrame:
        """Return the current totals with their cancellation rates."""
        return with_cancellation_rate(self.table.read())


class KeyMonitor:
    """Checks each batch for null and orphaned foreign keys. Failures don't stop the stream."""

    def __init__(self, spark: SparkSession, path: str, dimensions: Star):
        self.keys = DimensionKeys(dimensions)
        self.counts_schema = build_schema(
            column_name=TEXT, **dict.fromkeys(KEY_COUNT_COLUMNS, LONG)
        )
        table_schema = build_schema(self.counts_schema, outcome=TEXT, batch=TEXT)
        self.batches = SlicedTable(spark, path, table_schema, key="batch")

    def absorb(self, facts_df: DataFrame, batch_tag: str) -> None:
        """Write a batch's results for the six foreign keys, overwriting any previous attempt."""
        key_metrics = [
            {
                "column_name": F.lit(key),
                "row_count": F.count("*"),
                "missing_count": F.count_if(F.isnull(key)),
                "orphan_count": F.count_if(f"{key}_orphan"),
            }
            for key in FOREIGN_KEYS
        ]
        counts_df = self.keys.flag_orphans(facts_df).agg(explode_records(*key_metrics))
        self.batches.publish(
            _add_outcome_column(counts_df).withColumn("batch", F.lit(batch_tag))
        )

    def read(self) -> DataFrame:
        """Return the results for the six foreign keys, aggregated over all processed batches."""
        zero_counts = [(key, 0, 0, 0) for key in FOREIGN_KEYS]
        return _add_outcome_column(
            create_literal_df(self.batches.spark, zero_counts, self.counts_schema)
            .unionByName(self.batches.read().select(self.counts_schema.names))
            .groupBy("column_name")
            .agg(*[F.sum(name).alias(name) for name in KEY_COUNT_COLUMNS])
        )


def _add_outcome_column(counts_df: DataFrame) -> DataFrame:
    violation_count = F.col("missing_count") + F.col("orphan_count")
    return counts_df.withColumn(
        "outcome", F.when(violation_count > 0, FAIL).otherwise(PASS)
    )
