"""Move quarantined trips that are now valid into the fact table, exactly once.

The fact and quarantine tables can't be updated in one transaction. Rows that still fail validation
are therefore staged in a separate table first, and the fact append is the commit point. If a run is
interrupted after that, the next run starts by replacing the reprocessed quarantine rows with the
staged rows, regardless of any dimension changes in between.
"""

import uuid

from cabstand.operators.frames import filter_by_source_files, source_files, union_all
from cabstand.plans import dimensions, facts, star
from cabstand.schemas import PAYMENT
from cabstand.sources.star_store import StarStore
from cabstand.sources.tables import load_of, slice_id


def reprocess_quarantine(store: StarStore) -> list[str]:
    """Revalidate quarantined trips and return the source files with recovered rows.

    Validation uses the stored dimensions. Existing facts are not rewritten, nor are the quarantined
    rows of files whose validation flags are all unchanged.
    """
    store.require_tables()
    _remove_recovered_from_quarantine(store)
    quarantined = store.quarantine.read()
    if quarantined.isEmpty():
        return []
    valid_codes = star.known_codes(store)
    flags_expr = f"array({', '.join(facts.FLAGS)})"
    comparison = facts.screen(
        quarantined.selectExpr("*", f"{flags_expr} AS _before"), *valid_codes
    )
    changed_files = source_files(comparison.filter(f"_before <> {flags_expr}"))
    if not changed_files:
        return []

    folders = store.quarantine.folders()
    revalidated = facts.screen(store.quarantine.read(changed_files), *valid_codes)
    recovered = facts.accepted(revalidated)
    load_tag = f"recovery-{uuid.uuid4().hex}"
    loads_by_file = {
        name: list(map(load_of, folders[slice_id(name)])) for name in changed_files
    }
    star.merge_observed_dimensions(store, recovered)
    dimensions.merge_payments(store.dimensions[PAYMENT])
    store.still_rejected.replace(
        facts.rejected(revalidated), notes={"tag": load_tag, "judged": loads_by_file}
    )
    store.facts.append(facts.to_facts(recovered), load_tag)
    _remove_recovered_from_quarantine(store)
    return source_files(recovered)


def _remove_recovered_from_quarantine(store: StarStore) -> None:
    """Remove the last recovery's trips from quarantine if they are also in the fact table."""
    last_recovery = store.still_rejected.notes()
    if (
        not last_recovery
        or not store.facts.has_load(last_recovery["tag"])
        or store.quarantine.has_load(last_recovery["tag"])
    ):
        return
    files = []
    new_folders = []
    folders = store.quarantine.folders()
    for name, processed_loads in last_recovery["judged"].items():
        current_folders = folders[slice_id(name)]
        # Skip files reloaded since the recovery: their facts and rejected rows were already replaced.
        if load_of(current_folders[0]) in processed_loads:
            files.append(name)
            new_folders += current_folders[len(processed_loads) :]
    still_rejected = filter_by_source_files(store.still_rejected.read(), files)
    newly_rejected = store.quarantine.read_folders(new_folders)
    store.quarantine.publish(
        union_all([still_rejected, newly_rejected], fill_missing=True),
        files,
        last_recovery["tag"],
    )
