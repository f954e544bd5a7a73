"""Incremental streaming loads for the warehouse and the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.operators.concurrency import run_concurrently
from cabstand.operators.observing import SeenValues
from cabstand.plans import facts, star
from cabstand.plans.warehouse import (
    FILE_URI,
    load_warehouse,
    outstanding,
    publish_objects,
)
from cabstand.schemas import CORE_TRIP_SCHEMA, SOURCE_FILE
from cabstand.sources.star_store import StarStore
from cabstand.sources.tables import SlicedTable
from cabstand.streaming.runs import process_available_batches, read_parquet_stream


def ingest(
    landing_path: str,
    warehouse: SlicedTable,
    checkpoint_path: str,
    schema: StructType = CORE_TRIP_SCHEMA,
) -> list[str]:
    """Stream the columns of `schema` from newly landed files into the warehouse, exactly once.

    An object's rows overwrite any previous version in the same commit that marks it as ingested.
    Replayed batches, republished files and batch loads of the same store therefore create no
    duplicates. Returns the keys of the objects ingested by this run.
    """
    pending_objects, ingested_keys = outstanding(landing_path, warehouse), []
    if not pending_objects:
        return ingested_keys

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        published_objects = publish_objects(
            batch_df, pending_objects, warehouse, partial=True
        )
        ingested_keys.extend(obj.key for obj in published_objects)

    stream_df = read_parquet_stream(warehouse.spark, landing_path, schema)
    process_available_batches(
        stream_df.withColumn(FILE_URI, F.col("_metadata.file_path")),
        checkpoint_path,
        process_batch,
    )
    if len(ingested_keys) < len(pending_objects):
        # Spark's file source skips hidden files, files modified in place and already seen parts.
        ingested_keys += load_warehouse(landing_path, warehouse, reload=True).loaded
    return ingested_keys


class StarSchemaLoader:
    """Loads batches of trips into a star schema.

    Reloading a source file also replaces its streamed facts. If `zone_lookup` is omitted, the star
    schema must already exist, and trips are validated against its stored zones.
    """

    def __init__(self, store: StarStore, zone_lookup: DataFrame | None = None):
        if zone_lookup is not None:
            star.prepare_star(store, zone_lookup)
        store.require_tables()
        self.store = store
        self.known_codes = star.known_codes(store)

    def absorb(self, trips_df: DataFrame, batch_tag: str) -> None:
        """Update the vendor and time dimensions, then append the batch's facts and rejected rows.

        Tables that have already committed `batch_tag` are skipped, so a replayed batch neither
        creates duplicates nor restores rows that have since been deleted.
        """
        validated_df, num_files = facts.screen(trips_df, *self.known_codes), None
        if not self.store.facts.has_load(batch_tag):
            # The file count is only used to plan the writes. Hashing makes a null name count too.
            observed_files = SeenValues(trips_df, F.xxhash64(SOURCE_FILE))
            star.merge_observed_dimensions(self.store, observed_files.rows)
            if file_hashes := observed_files.get():
                num_files = len(file_hashes)
        run_concurrently(
            self.store.spark,
            lambda: self.store.quarantine.append(
                facts.rejected(validated_df), batch_tag, num_files
            ),
            lambda: self.store.facts.append(
                facts.to_facts(facts.accepted(validated_df)), batch_tag, num_files
            ),
        )

    def read(self) -> DataFrame:
        """Return the current time dimension and fact row counts per calendar month."""
        return star.monthly_coverage(self.store.read())
