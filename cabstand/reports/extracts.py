"""Row-limited extracts and samples of the trip view for interactive analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.conditions import any_of
from cabstand.operators.concurrency import map_concurrently
from cabstand.operators.joins import KeySet, MembershipFilter
from cabstand.operators.repeats import repeat_rows
from cabstand.reports.view import VIEW_COLUMNS, star_join, build_trip_view
from cabstand.schemas import DIMENSION_KEYS, FACT, FOREIGN_KEYS, Star, get_foreign_keys
from cabstand.sources.filesystem import materialize

MAX_EXTRACT_ROWS = 1_000_000
SAMPLE_ONE_IN = 10


def build_capped_view(star: Star, max_rows: int = MAX_EXTRACT_ROWS) -> DataFrame:
    """Return up to `max_rows` trips; `capped` indicates whether the result was truncated.

    The view is materialized once. The extract reads whole files plus the first rows of one more, so
    it keeps the view's parallelism and returns the same rows on every read.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    trips = materialize(build_trip_view(star))
    file_col = F.col("_metadata.file_name")
    remaining = max_rows
    for name, row_count in sorted(trips.groupBy(file_col).count().collect()):
        if row_count > remaining:
            within_limit = (file_col <= name) & (
                (file_col < name) | (F.col("_metadata.row_index") < remaining)
            )
            return trips.filter(within_limit).withColumn("capped", F.lit(True))
        remaining -= row_count
    return trips.withColumn("capped", F.lit(False))


def deterministic_sample(rows: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample each row with probability 1/`one_in`, reproducibly under any partitioning or retry.

    Selection is based on a hash of the seed, the row's values and its index among its exact
    duplicates, so that duplicates are sampled independently.
    """
    row_counts = rows.groupBy(rows.columns).agg(F.count("*").alias("_copies"))
    numbered = repeat_rows(row_counts, "_copies", number="_number")
    # xxhash64 skips nulls, so include a null flag for each column.
    null_flags = [F.isnull(name) for name in rows.columns]
    row_hash = F.xxhash64(F.lit(seed), *rows.columns, *null_flags, "_number")
    return numbered.filter(F.pmod(row_hash, one_in) == 0).drop("_number")


def sample_trips(star: Star, one_in: int = SAMPLE_ONE_IN, seed: int = 0) -> DataFrame:
    """Return a uniform sample of the trip view, including the pickup year.

    Facts are sampled before the joins to reduce their input. The few facts that match a duplicate
    dimension key fan out into several trips, which are sampled individually after the joins.
    """

    def build_duplicate_key_filter(dimension: str) -> MembershipFilter:
        key = DIMENSION_KEYS[dimension]
        return KeySet(star[dimension].groupBy(key).count().filter("count > 1"), key)

    facts = star[FACT]
    columns = [*FOREIGN_KEYS, "total_amount"]
    duplicate_key_filters = map_concurrently(
        facts.sparkSession, build_duplicate_key_filter, DIMENSION_KEYS
    )
    for dimension, key_filter in zip(DIMENSION_KEYS, duplicate_key_filters):
        facts = key_filter.flag(
            facts, {f"{fk}_repeats": fk for fk in get_foreign_keys(dimension)}
        )
    has_fanout = any_of(F.col(f"{fk}_repeats") for fk in FOREIGN_KEYS).alias("several")
    facts = facts.select(*columns, has_fanout)
    facts_to_join = deterministic_sample(
        facts.filter("NOT several"), one_in, seed
    ).union(facts.filter("several"))
    joined = star_join({**star, FACT: materialize(facts_to_join)})
    trips = materialize(joined.select("year", *VIEW_COLUMNS, "several"))
    fanout_sample = deterministic_sample(trips.filter("several"), one_in, seed)
    return trips.filter("NOT several").union(fanout_sample).drop("several")


def estimate_yearly_trips(sample: DataFrame, one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Estimate trips per pickup year by scaling up the sample counts."""
    return (
        sample.filter("year IS NOT NULL")
        .groupBy("year")
        .agg(
            F.count("*").alias("sample_count"),
            (F.count("*") * one_in).alias("estimated_trips"),
        )
    )
