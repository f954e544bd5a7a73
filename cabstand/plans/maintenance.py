"""Delete dimension members and repair the time dimension.

Each job reads star schema tables and writes the changed ones to a target store. The target can be
the source store, because an overwrite never modifies the existing data files.
"""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.errors import ConstraintViolation
from cabstand.functions.clock import calendar_matches_key, calendar_parts
from cabstand.functions.conditions import any_of, is_true
from cabstand.functions.numbers import fits_int32
from cabstand.operators.bitmaps import KeyBitmap, build_membership_filter
from cabstand.operators.concurrency import map_concurrently, run_concurrently
from cabstand.operators.frames import conform_to_schema, alias_columns
from cabstand.operators.joins import KeySet, MembershipFilter
from cabstand.plans.dimensions import build_time_rows
from cabstand.schemas import (
    BOOLEAN,
    DIMENSION_KEYS,
    FACT,
    PAYMENT,
    SOURCE_FILE,
    TIME,
    VENDOR,
    ZONE,
    Star,
    get_foreign_keys,
    build_schema,
)
from cabstand.sources.filesystem import materialize
from cabstand.sources.star_store import StarStore
from cabstand.sources.tables import SlicedTable, slice_id

log = logging.getLogger(__name__)

CASCADE_DIMENSIONS = (VENDOR, TIME, ZONE)

Transform = Callable[[DataFrame], DataFrame]


class SetNullResult(NamedTuple):
    """All `facts`, flagged `cleared` if the delete nulled their key; `lacking` counts null keys."""

    facts: DataFrame
    lacking: int


def _get_keys_to_delete(
    star: Star, requests: DataFrame, dimension: str
) -> MembershipFilter:
    """Return the requested keys found in the dimension. Large sets use a bitmap to avoid a join."""
    key = DIMENSION_KEYS[dimension]
    requested_keys = build_membership_filter(requests, key)
    matched_rows = requested_keys.keep(star[dimension], key)
    return (
        KeySet(matched_rows, key)
        if isinstance(requested_keys, KeySet)
        else KeyBitmap.of(matched_rows, key)
    )


def _is_stored_in(target: StarStore, star: Star, name: str) -> bool:
    return target.tables[name].exists() and star[name].sameSemantics(
        target.tables[name].read()
    )


def _rewrite_facts(
    star: Star, target: StarStore, filter_affected: Transform, transform: Transform
) -> list[str]:
    """Write transformed facts and return the slices written. In-place runs skip unaffected slices."""
    if not _is_stored_in(target, star, FACT):
        target.facts.replace(
            transform(conform_to_schema(star[FACT], target.facts.schema))
        )
        return list(target.facts.editions())
    affected_files = (
        filter_affected(star[FACT]).select(SOURCE_FILE).distinct().collect()
    )
    if slices := [slice_id(name) for (name,) in affected_files]:
        target.facts.publish(transform(target.facts.read(slices)), slices)
    return slices


def _rewrite_dimension(
    star: Star, target: StarStore, name: str, keys_to_delete: MembershipFilter
) -> None:
    key = DIMENSION_KEYS[name]
    if not (
        _is_stored_in(target, star, name)
        and keys_to_delete.keep(star[name], key).isEmpty()
    ):
        target.replace({name: keys_to_delete.drop(star[name], [key])})


def cascade_delete(star: Star, requests: DataFrame, target: StarStore) -> None:
    """Delete the requested vendor, time and zone members and every fact that references them.

    Keys missing from their dimension are ignored. Facts are written first, so an interrupted run
    leaves no orphans and a rerun still finds the members to delete. Facts are never shuffled.
    """
    key_filters = map_concurrently(
        target.spark, partial(_get_keys_to_delete, star, requests), CASCADE_DIMENSIONS
    )
    keys_by_dimension = dict(zip(CASCADE_DIMENSIONS, key_filters))

    def filter_facts(facts: DataFrame, has_deleted_key: bool) -> DataFrame:
        flagged, flag_columns = facts, []
        for name, keys_to_delete in keys_by_dimension.items():
            flags = {
                f"{foreign_key}_removed": foreign_key
                for foreign_key in get_foreign_keys(name)
            }
            flagged = keys_to_delete.flag(flagged, flags)
            flag_columns = [*flag_columns, *flags]
        return flagged.filter(
            any_of(map(F.col, flag_columns)) == has_deleted_key
        ).select(facts.columns)

    _rewrite_facts(
        star,
        target,
        partial(filter_facts, has_deleted_key=True),
        partial(filter_facts, has_deleted_key=False),
    )
    rewrites = [
        partial(_rewrite_dimension, star, target, *item)
        for item in keys_by_dimension.items()
    ]
    run_concurrently(target.spark, *rewrites)


def set_null_delete(
    star: Star, requests: DataFrame, target: StarStore, allow_null: bool = False
) -> SetNullResult:
    """Delete the requested payment types, set references to null, and return the stored facts.

    The foreign key is required, so deleting a referenced code raises `ConstraintViolation`
    unless `allow_null` is set.
    """
    key = DIMENSION_KEYS[PAYMENT]
    keys_to_delete = _get_keys_to_delete(star, requests, PAYMENT)
    filter_affected = partial(keys_to_delete.keep, column=key)
    if not allow_null and (affected_count := filter_affected(star[FACT]).count()):
        raise ConstraintViolation(
            "removal of payment types", {"facts_using_them": affected_count}
        )

    def nullify_deleted_keys(facts: DataFrame) -> DataFrame:
        flagged = keys_to_delete.flag(facts, {"cleared": key})
        return flagged.withColumn(key, F.when(~F.col("cleared"), F.col(key)))

    # `cleared` is stored with the rewritten facts but is not exposed by the table's schema.
    written_slices = _rewrite_facts(star, target, filter_affected, nullify_deleted_keys)
    _rewrite_dimension(star, target, PAYMENT, keys_to_delete)
    flagged_schema = build_schema(target.facts.schema, cleared=BOOLEAN)
    flagged_table = SlicedTable(target.spark, target.facts.path, flagged_schema)
    unchanged_facts = target.facts.read(target.facts.editions().keys() - written_slices)
    facts = flagged_table.read(written_slices).unionByName(
        unchanged_facts.withColumn("cleared", F.lit(False))
    )
    if null_key_count := facts.filter(F.isnull(key)).count():
        log.warning("%d facts now lack a payment type", null_key_count)
    return SetNullResult(facts, null_key_count)


def delete_members(
    store: StarStore, requests: DataFrame, allow_null: bool = False
) -> None:
    """Apply set-null and cascade deletes in place, skipping either if it has no requests."""

    def has_requests_for(*dimensions: str) -> bool:
        keys = [DIMENSION_KEYS[name] for name in dimensions]
        return not requests.dropna(how="all", subset=keys).isEmpty()

    if has_requests_for(PAYMENT):
        set_null_delete(store.read(), requests, store, allow_null)
    if has_requests_for(*CASCADE_DIMENSIONS):
        cascade_delete(store.read(), requests, store)


def repair_time_dimension(times: DataFrame, target: StarStore) -> DataFrame:
    """Rebuild one row per valid key, quarantine invalid keys, and return the repaired keys.

    `invalid_times` holds the invalid rows from the last repair that found any. Rows are validated
    before the shuffle, so only the key and two counts are shuffled.
    """
    key = F.col("id_time")
    counts_by_key = materialize(
        times.filter(fits_int32(key))
        .groupBy(key)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(~calendar_matches_key()).alias("wrong_rows"),
        )
    )
    invalid_rows = times.filter(~is_true(fits_int32(key)))
    if not invalid_rows.isEmpty():
        target.invalid_times.replace(invalid_rows)
    target.replace({TIME: build_time_rows(counts_by_key.select(key))})
    repaired_keys = counts_by_key.filter("stored_rows > 1 OR wrong_rows > 0")
    return repaired_keys.select(
        key, *alias_columns(calendar_parts(key)), "stored_rows", "wrong_rows"
    )


def prune_time_dimension(
    times: DataFrame, facts: DataFrame, target: StarStore
) -> DataFrame:
    """Write only the time rows referenced by facts; return `rows_removed` per unused `id_time`."""
    referenced_keys = build_membership_filter(
        facts.select(F.explode(F.array(get_foreign_keys(TIME))).alias("key")), "key"
    )
    flagged = referenced_keys.flag(
        times.filter("id_time IS NOT NULL"), {"used": "id_time"}
    )
    target.replace({TIME: flagged.filter("used")})
    return (
        flagged.filter("NOT used")
        .groupBy("id_time")
        .agg(F.count("*").alias("rows_removed"))
    )
