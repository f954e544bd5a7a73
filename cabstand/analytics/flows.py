"""Passenger flows between zones. Trips are aggregated by route before running graph algorithms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.clock import trip_seconds
from cabstand.functions.conditions import all_not_null
from cabstand.operators import graphs
from cabstand.operators.frames import explode_records
from cabstand.operators.joins import broadcast_if_small, prepare_lookup_side
from cabstand.operators.ordered import exact_percentiles
from cabstand.operators.ranking import top_k_per_group
from cabstand.sources.filesystem import materialize

ROUTE_COLUMNS = ("pulocationid", "dolocationid")
MIN_TRIPS_PER_LEG = 3


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Return `trip_count` per origin-destination pair, excluding null zones."""
    return (
        trips.filter(all_not_null(*ROUTE_COLUMNS))
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("trip_count"))
    )


def _build_edges(trips: DataFrame) -> DataFrame:
    return materialize(count_trips_by_route(trips).toDF("source", "target", "weight"))


def build_flow_matrix(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Count trips between known zones, with each route's origin share and reverse trip count."""
    routes = count_trips_by_route(trips)
    zone_names = broadcast_if_small(zone_lookup.select("locationid", "zone"))
    for join_key, name_col in zip(ROUTE_COLUMNS, ("zone_pickup", "zone_dropoff")):
        routes = routes.join(zone_names.toDF(join_key, name_col), join_key)
    count = F.col("trip_count")
    pair_total = F.sum(count).over(
        Window.partitionBy(F.least(*ROUTE_COLUMNS), F.greatest(*ROUTE_COLUMNS))
    )
    is_same_zone = F.col("pulocationid") == F.col("dolocationid")
    return routes.select(
        *ROUTE_COLUMNS,
        "zone_pickup",
        "zone_dropoff",
        count,
        (count / F.sum(count).over(Window.partitionBy("pulocationid"))).alias(
            "origin_share"
        ),
        F.when(is_same_zone, count).otherwise(pair_total - count).alias("return_count"),
    )


def compute_flow_rank(trips: DataFrame) -> DataFrame:
    """Compute each zone's trip-weighted PageRank and its outbound and inbound trip counts."""
    edges = _build_edges(trips)
    weight = F.col("weight")
    zero = F.lit(0).cast("bigint")
    endpoints = edges.select(
        explode_records(
            {"node": F.col("source"), "out_trips": weight, "in_trips": zero},
            {"node": F.col("target"), "out_trips": zero, "in_trips": weight},
        )
    )
    return (
        endpoints.unionByName(graphs.page_rank(edges), allowMissingColumns=True)
        .groupBy(F.col("node").alias("zone_id"))
        .agg(*[F.sum(name).alias(name) for name in ("score", "out_trips", "in_trips")])
    )


def find_catchments(trips: DataFrame) -> DataFrame:
    """Group zones into dispatch areas using connected components.

    Each zone is linked to its most frequent destination, excluding self-loops.
    """
    edges = _build_edges(trips)
    top_edges = top_k_per_group(
        edges.filter("source <> target"), [F.desc("weight"), "target"], ["source"], 1
    )
    main_destinations = top_edges.selectExpr(
        "source AS node", "target AS main_destination"
    )
    zones = graphs.get_nodes(edges).join(main_destinations, "node", "left")
    pointers = zones.withColumn("target", F.coalesce("main_destination", "node"))
    components = graphs.pointer_components(pointers)
    catchments = components.groupBy("component").agg(
        F.min("node").alias("catchment_id"), F.count("*").alias("catchment_size")
    )
    return (
        zones.join(components, "node")
        .join(prepare_lookup_side(catchments), "component")
        .selectExpr(
            "node AS zone_id", "main_destination", "catchment_id", "catchment_size"
        )
    )


def get_observed_legs(
    trips: DataFrame, min_trips: int = MIN_TRIPS_PER_LEG
) -> DataFrame:
    """Return edges between distinct zones with at least `min_trips` trips.

    The edge cost is the median trip duration in whole seconds.
    """
    trips_with_duration = trips.withColumn("seconds", trip_seconds().cast("bigint"))
    valid_trips = trips_with_duration.filter(
        "pulocationid <> dolocationid AND seconds >= 1"
    )
    medians = exact_percentiles(valid_trips, ROUTE_COLUMNS, "seconds", {"cost": 50})
    legs = medians.filter(F.col("row_count") >= min_trips).select(
        *ROUTE_COLUMNS, "cost"
    )
    return legs.toDF("source", "target", "cost")


def compute_shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest-path travel times between zones, with the direct time where observed."""
    legs = materialize(get_observed_legs(trips))
    direct_legs = broadcast_if_small(legs.withColumnRenamed("cost", "direct_seconds"))
    paths = graphs.shortest_paths(legs).join(direct_legs, ["source", "target"], "left")
    return paths.toDF(
        "from_zone", "to_zone", "best_seconds", "leg_count", "direct_seconds"
    )
