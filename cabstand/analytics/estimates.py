"""Approximate aggregations whose memory usage is independent of the number of trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cabstand.analytics.flows import count_trips_by_route
from cabstand.functions.clock import time_key
from cabstand.functions.numbers import is_finite
from cabstand.schemas import DROPOFF, LONG, PICKUP, SOURCE_FILE, TEXT, build_schema
from cabstand.sources.tables import Table

# 2**15 registers take 16 KB per file and give a standard error of about 0.6%.
SKETCH_BITS = 15
# The maximum rank error of a quantile is the row count divided by this value.
QUANTILE_ACCURACY = 1_000
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
FREQUENT_ROUTE_ONE_IN = 1_000


class TimeKeySketches:
    """Persisted HyperLogLog sketches of each file's time keys, for sizing the time dimension."""

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(source_file=TEXT, time_count=LONG, sketch=BinaryType())
        self.table = Table(spark, path, schema)

    def add_files(self, trips: DataFrame) -> None:
        """Upsert a sketch per file without rereading old trips. The input must hold whole files."""
        time_keys = F.explode(
            F.array(time_key(F.col(PICKUP)), time_key(F.col(DROPOFF)))
        )
        sketches = (
            trips.select(SOURCE_FILE, time_keys.alias("key"))
            .groupBy(SOURCE_FILE)
            .agg(
                F.count("key").alias("time_count"),
                F.hll_sketch_agg("key", SKETCH_BITS).alias("sketch"),
                F.lit(True).alias("is_new"),
            )
        )
        all_versions = sketches.unionByName(
            self.table.read().withColumn("is_new", F.lit(False))
        )
        latest_values = [
            F.max_by(name, "is_new").alias(name) for name in ("time_count", "sketch")
        ]
        self.table.replace(all_versions.groupBy(SOURCE_FILE).agg(*latest_values))

    def estimates(self) -> DataFrame:
        """Estimate distinct time keys per file and cumulatively in file name order."""
        cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy(SOURCE_FILE))
        return self.table.read().select(
            SOURCE_FILE,
            "time_count",
            F.hll_sketch_estimate("sketch").alias("file_estimate"),
            F.hll_sketch_estimate(cumulative_sketch).alias("running_estimate"),
        )


def estimate_amount_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate quantiles of finite total amounts per pickup zone using mergeable sketches."""
    sketch = F.percentile_approx(
        "total_amount", list(AMOUNT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [
        sketch[index].alias(name) for index, name in enumerate(AMOUNT_QUANTILES)
    ]
    return (
        trips.filter(F.isnotnull("pulocationid") & is_finite(F.col("total_amount")))
        .groupBy("pulocationid")
        .agg(F.count("*").alias("trip_count"), *quantiles)
    )


def find_frequent_routes(
    trips: DataFrame, one_in_n: int = FREQUENT_ROUTE_ONE_IN
) -> DataFrame:
    """Return routes that account for at least `1 / one_in_n` of trips.

    Route cardinality is low enough that each task's partial aggregates are as small as a sketch
    would be, so exact counts are used.
    """
    routes = count_trips_by_route(trips).withColumnRenamed(
        "trip_count", "estimated_trips"
    )
    total_trips = routes.agg(F.sum("estimated_trips")).scalar()
    return routes.filter(F.col("estimated_trips") * one_in_n >= total_trips)
