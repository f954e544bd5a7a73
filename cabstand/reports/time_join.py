"""Join facts to the time dimension, the only dimension that grows with trip volume.

Two strategies produce the same result. `join_times` is a standard join. `TimeIndex` costs one pass
over the dimension and then avoids both fact table shuffles, which pays off when there are many
facts per second or when the dimension is reused across many batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.clock import calendar_matches_key, calendar_parts
from cabstand.functions.numbers import fits_int32
from cabstand.operators.bitmaps import KeyBitmap, bit_mask, word_index
from cabstand.operators.joins import SkewAwareLookup, is_small
from cabstand.sources.filesystem import materialize

ROLES = ("pickup", "dropoff")
KEYS = {role: f"id_time_{role}" for role in ROLES}
PARTS = ("year", "month", "week", "day", "hour")


def join_times(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Inner-join the time dimension for pickup and dropoff, adding columns such as `hour_pickup`."""
    lookup = SkewAwareLookup(
        time_dim.select("id_time", *PARTS), "id_time", facts, KEYS.values()
    )
    for role, key in KEYS.items():
        renames = {part: f"{part}_{role}" for part in PARTS}
        facts = lookup.join(facts, key).drop("id_time").withColumnsRenamed(renames)
    return facts


class TimeIndex:
    """A bitmap index of the time dimension's regular keys, with a lookup table for all other rows.

    A key is regular if it is unique and its calendar values match those derived from the key. For
    such a key the join can be replaced by a bit test and date arithmetic.
    """

    def __init__(self, time_dim: DataFrame):
        mask = bit_mask("id_time")
        bitmap_words = (
            time_dim.filter(fits_int32(F.col("id_time")))
            .groupBy(word_index("id_time"))
            .agg(
                F.count("*").alias("row_count"),
                F.bit_or(mask).alias("present"),
                F.bit_xor(mask).alias("odd"),
                F.bit_or(F.when(calendar_matches_key(), 0).otherwise(mask)).alias(
                    "wrong"
                ),
            )
        )
        # An odd row count implies a unique key, provided no key in the word occurs more than twice.
        at_most_two_per_key = "row_count = 2 * bit_count(present) - bit_count(odd)"
        regular_words = bitmap_words.selectExpr(
            "word", f"if({at_most_two_per_key}, odd & ~wrong, 0) AS bits"
        )
        self._regular = KeyBitmap(regular_words)
        flagged = self._regular.flag(
            time_dim.filter("id_time IS NOT NULL"), {"regular": "id_time"}
        )
        self._others = materialize(
            flagged.filter("NOT regular").select("id_time", *PARTS)
        )

    def join(self, facts: DataFrame) -> DataFrame:
        """Return the same rows as `join_times`, shuffling at most the facts with an irregular key."""
        flags = {f"regular_{role}": key for role, key in KEYS.items()}
        flagged = self._regular.flag(facts, flags)
        if is_small(self._others):
            return _resolve_time_parts(flagged, self._others).drop(*flags)
        is_regular = F.expr(" AND ".join(flags))
        computed = _resolve_time_parts(
            flagged.filter(is_regular), self._others.filter(F.lit(False))
        )
        return computed.unionByName(
            _resolve_time_parts(flagged.filter(~is_regular), self._others)
        ).drop(*flags)


def _resolve_time_parts(flagged: DataFrame, fallback_dim: DataFrame) -> DataFrame:
    """Derive calendar values for regular keys and look up the remaining keys in `fallback_dim`."""
    lookup = SkewAwareLookup(fallback_dim, "id_time", flagged, KEYS.values())
    for role, key in KEYS.items():
        is_regular, derived_parts = F.col(f"regular_{role}"), calendar_parts(F.col(key))
        calendar_cols = {
            f"{p}_{role}": F.when(is_regular, derived_parts[p]).otherwise(F.col(p))
            for p in PARTS
        }
        flagged = (
            lookup.join(flagged, key, "left")
            .filter(is_regular | F.isnotnull("id_time"))
            .withColumns(calendar_cols)
            .drop(*fallback_dim.columns)
        )
    return flagged
