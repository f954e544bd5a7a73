"""Sync new and republished files from the landing store to the warehouse and star schema.

Each layer records the upstream version of its rows in the same commit as the data. Changed files
are therefore detected automatically, and a run interrupted between two layers is completed by the
next run.
"""

from pyspark.sql import DataFrame

from cabstand.plans import star
from cabstand.plans.warehouse import file_editions, load_warehouse, read_files
from cabstand.sources.star_store import StarStore
from cabstand.sources.tables import SlicedTable


def sync_star(
    warehouse: SlicedTable,
    store: StarStore,
    zone_lookup: DataFrame,
    strict: bool = False,
) -> dict[str, str]:
    """Sync the star schema with the warehouse and return the action taken for each source file.

    Actions are `added`, `replaced` or `unchanged`. Rows from source files no longer in any
    warehouse object are removed. Unchanged files are not read.
    """
    fact_versions = store.facts.notes()
    quarantine_versions = store.quarantine.notes()
    source_versions = {
        name: {} for name in fact_versions | quarantine_versions
    } | file_editions(warehouse)
    changed_versions = {
        name: version
        for name, version in source_versions.items()
        if not version == fact_versions.get(name) == quarantine_versions.get(name)
    }
    new_files = store.missing(changed_versions)
    files = sorted(changed_versions)
    star.load_files(
        store,
        read_files(warehouse, files),
        files,
        zone_lookup,
        strict,
        notes=changed_versions,
    )
    actions = dict.fromkeys(source_versions, "unchanged") | dict.fromkeys(
        changed_versions, "replaced"
    )
    return actions | dict.fromkeys(new_files, "added")


def sync_files(
    landing_path: str, warehouse: SlicedTable, store: StarStore, zone_lookup: DataFrame
) -> dict[str, str]:
    """Sync the latest landed files to the warehouse and star schema; return `sync_star` actions."""
    load_warehouse(landing_path, warehouse, reload=True)
    return sync_star(warehouse, store, zone_lookup)
