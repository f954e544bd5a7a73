"""Ingest files from a folder by selecting them by name and copying them byte for byte.

Files are not parsed during the copy, so each keeps its own schema, a corrupt file doesn't fail the
load, and unselected files are never opened. The copies run in parallel on the executors.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from cabstand.errors import RefusedInput
from cabstand.functions.clock import timestamp_ntz_lit
from cabstand.functions.filenames import PARQUET_SUFFIX
from cabstand.operators.frames import create_literal_df
from cabstand.operators.tasks import map_on_executors
from cabstand.plans.landing import backfill_months, latest_month
from cabstand.schemas import LONG, TEXT, build_schema
from cabstand.sources.objects import StoredObject, inspect_objects, find_stored_objects
from cabstand.sources.tables import SlicedTable, slice_id
from cabstand.sources.task_files import copy_file, move_file

log = logging.getLogger(__name__)

LANDED, HELD, FAILED = "landed", "held", "failed"
MONTH_SELECTORS = {"latest": latest_month, "backfill": backfill_months}

CopyFn = Callable[[str, str], None]


def _list_source_objects(spark: SparkSession, folder: str) -> dict[str, StoredObject]:
    objects = find_stored_objects(spark, folder)
    return {obj.key: obj for obj in objects if obj.key.endswith(PARQUET_SUFFIX)}


def _transfer_objects(
    objects: Iterable[StoredObject], table: SlicedTable, copy: CopyFn
) -> dict[str, str]:
    """Copy objects to a staging folder, then commit only those that were copied completely."""
    objects = {obj.key: obj for obj in objects}
    if not objects:
        return {}
    load_dir = table.begin_copies()

    def stage_file(source: str) -> str | OSError:
        target = f"{load_dir}/_arriving/{uuid.uuid4().hex}"
        try:
            copy(source, target)
        except OSError as error:
            return error
        return target

    parts = [
        (key, *part) for key, obj in objects.items() for part in enumerate(obj.files)
    ]
    results = map_on_executors(
        table.spark, stage_file, [source for _, _, source in parts]
    )
    errors = {
        part[0]: result
        for part, result in zip(parts, results)
        if isinstance(result, OSError)
    }
    moves = [
        (
            staged_path,
            f"{load_dir}/slice={slice_id(key)}/part-{part_index:05d}{PARQUET_SUFFIX}",
        )
        for (key, part_index, _), staged_path in zip(parts, results)
        if key not in errors
    ]
    map_on_executors(table.spark, lambda move: move_file(*move), moves)
    table.commit_copies(
        load_dir, {key: objects[key].version for key in objects.keys() - errors}
    )
    for key, error in errors.items():
        log.error("could not land %s: %s", key, error)
    return {key: FAILED if key in errors else LANDED for key in objects}


def ingest_folder(
    folder: str,
    table: SlicedTable,
    months: str = "all",
    as_of: date | None = None,
    copy: CopyFn = copy_file,
) -> dict[str, str]:
    """Ingest the .parquet files in a folder and return the status of each selected file.

    `months` is either `all`, which overwrites already ingested files, or one of `missing`, `latest`
    and `backfill`, which skip them; the last two select months relative to `as_of`. A failed
    transfer is reported without stopping the others. Any previous version stays in place, and a
    rerun retries the file. `copy` is the function used to copy a single file.
    """
    source_objects = _list_source_objects(table.spark, folder)
    names = list(source_objects)
    if months in MONTH_SELECTORS:
        files_df = create_literal_df(
            table.spark, zip(names), build_schema(file_name=TEXT)
        )
        published_df = files_df.withColumn("published_at", timestamp_ntz_lit(date.min))
        selected_df = MONTH_SELECTORS[months](published_df, as_of or date.today())
        names = [row.file_name for row in selected_df.collect()]
    elif months not in ("all", "missing"):
        raise ValueError(f"not a choice of months: {months!r}")
    table.create()
    to_copy = names if months == "all" else table.missing(names)
    return dict.fromkeys(names, HELD) | _transfer_objects(
        map(source_objects.get, to_copy), table, copy
    )


def ingest_file(folder: str, table: SlicedTable, file_name: str) -> None:
    """Ingest one file, overwriting any previous version. Raise if it is missing or not .parquet."""
    obj = _list_source_objects(table.spark, folder).get(file_name)
    if obj is None:
        raise RefusedInput(f"{folder} has no Parquet file {file_name}")
    if _transfer_objects([obj], table, copy_file)[file_name] == FAILED:
        raise OSError(f"could not land {file_name}")


def describe_landing(table: SlicedTable, statuses: Mapping[str, str]) -> DataFrame:
    """Return each file's `name` and `status`, with the stored copy's `row_count` and `columns`.

    `columns` is an array of `name` and `type` structs. `row_count` and `columns` are null for a
    failed or unreadable file.
    """
    spark = table.spark
    stored = [
        obj
        for obj in find_stored_objects(spark, table.path)
        if statuses.get(obj.key, FAILED) != FAILED
    ]
    metadata = inspect_objects(spark, stored)
    columns_by_key = {
        obj.key: [
            (f.name, f.dataType.simpleString()) for f in metadata.schemas[obj.files[0]]
        ]
        for obj in metadata.readable
        if obj.files
    }
    rows = [
        (key, statuses[key], metadata.rows.get(key), columns_by_key.get(key))
        for key in statuses
    ]
    columns_type = ArrayType(build_schema(name=TEXT, type=TEXT))
    schema = build_schema(name=TEXT, status=TEXT, row_count=LONG, columns=columns_type)
    return create_literal_df(spark, rows, schema)
