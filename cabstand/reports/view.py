"""The star join and denormalized trip view used by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.bitmaps import KeyBitmap
from cabstand.operators.joins import (
    broadcast_if_small,
    is_small,
    estimate_size_in_bytes,
)
from cabstand.reports.time_join import PARTS, ROLES, TimeIndex, join_times
from cabstand.schemas import FACT, PAYMENT, TIME, VENDOR, ZONE, Star, get_foreign_keys
from cabstand.sources.filesystem import materialize

TIME_PARTS = ("month", "week", "day", "hour")
VIEW_COLUMNS = (
    "vendor_name",
    *TIME_PARTS,
    "zone_pickup",
    "zone_dropoff",
    "total_amount",
    "payment_method",
)
# The time dimension is bounded at one row per second, while the fact table is unbounded. Above this
# fact-to-dimension size ratio, indexing the dimension is cheaper than shuffling the facts.
INDEX_FROM_RATIO = 4


def _with_calendar(
    facts: DataFrame, time_dim: DataFrame, index: TimeIndex | None
) -> DataFrame:
    if index is None and estimate_size_in_bytes(
        facts
    ) > INDEX_FROM_RATIO * estimate_size_in_bytes(time_dim):
        index = None if is_small(time_dim) else TimeIndex(time_dim)
    joined = index.join(facts) if index else join_times(facts, time_dim)
    calendar_cols = {
        part: F.coalesce(f"{part}_pickup", f"{part}_dropoff") for part in TIME_PARTS
    }
    role_cols = [f"{part}_{role}" for part in PARTS for role in ROLES]
    return joined.withColumns({"year": F.col("year_pickup"), **calendar_cols}).drop(
        *role_cols
    )


def star_join(star: Star, time_index: TimeIndex | None = None) -> DataFrame:
    """Join facts to their dimensions on all six foreign keys, adding labels and calendar values.

    All joins are inner joins: a null or unmatched key drops the fact and a duplicate dimension key
    fans it out. `year` and `borough` come from the pickup; the other calendar values fall back to
    the dropoff when null. Reports select the columns they need, and Spark prunes the rest.

    The time dimension is joined first, so that any shuffle moves keys rather than labels. Pass a
    `time_index` when joining many batches to the same dimensions.
    """
    pickup_exprs = ("id_zone AS id_zone_pickup", "name_zone AS zone_pickup", "borough")
    dropoff_exprs = ("id_zone AS id_zone_dropoff", "name_zone AS zone_dropoff")
    dimensions_by_key = {
        "id_vendor": star[VENDOR].select("id_vendor", "vendor_name"),
        "id_payment_type": star[PAYMENT].select("id_payment_type", "payment_method"),
        "id_zone_pickup": star[ZONE].selectExpr(*pickup_exprs),
        "id_zone_dropoff": star[ZONE].selectExpr(*dropoff_exprs),
    }
    trips = _with_calendar(star[FACT], star[TIME], time_index)
    for join_key, dimension in dimensions_by_key.items():
        trips = trips.join(broadcast_if_small(dimension), join_key)
    return trips


def filter_star(star: Star, condition: Column) -> Star:
    """Apply a selective fact filter and prune a large time dimension to the referenced keys."""
    facts = star[FACT].filter(condition)
    time_dim = star[TIME]
    if not is_small(time_dim):
        referenced_keys = facts.select(
            F.explode(F.array(get_foreign_keys(TIME))).alias("key")
        )
        time_dim = materialize(
            KeyBitmap.of(referenced_keys, "key").keep(time_dim, "id_time")
        )
    return {**star, FACT: facts, TIME: time_dim}


def build_trip_view(star: Star) -> DataFrame:
    """Build the dashboard's nine-column denormalized view, with one row per trip."""
    return star_join(star).select(*VIEW_COLUMNS)
