"""Discover and read objects in a landing store, and detect their Parquet schemas.

Subfolder listing and footer reads each run as one job on the executors, regardless of file count.
"""

import hashlib
import re
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.errors import RefusedInput
from cabstand.functions.filenames import (
    PARQUET_SUFFIX,
    base_name,
    file_month,
    has_parquet_suffix,
)
from cabstand.operators.concurrency import map_concurrently
from cabstand.operators.frames import create_literal_df
from cabstand.operators.tasks import map_on_executors
from cabstand.schemas import LONG, TEXT, build_schema
from cabstand.sources import filesystem, task_files
from cabstand.sources.layouts import read_footer_schema
from cabstand.sources.tables import LOAD_FOLDER_PATTERN, SlicedTable, load_of, slice_id
from cabstand.sources.task_files import FileEntry

# Spark and Hadoop internal paths: staging folders, commit markers and checksums.
_METADATA_PATH_PATTERN = re.compile(
    r"(\A|/)((_temporary|_spark_metadata|\.spark-staging-[^/]*)/|(_SUCCESS|\.[^/]*\.crc)\Z)"
)
# A part file inside a Spark output folder named *.parquet.
_PART_FILE_PATTERN = re.compile(
    r"(.*\.parquet)/part-[^/]*\.parquet", re.IGNORECASE | re.DOTALL
)


@dataclass(frozen=True)
class StoredObject:
    """A single file or a group of part files. Its `version` changes when it is rewritten."""

    key: str
    files: tuple[str, ...]
    size_bytes: int
    version: str
    published: bool = False

    @property
    def holds_trips(self) -> bool:
        """Whether a landing job published it or its key ends in .parquet (case-insensitive)."""
        return self.published or self.key.lower().endswith(PARQUET_SUFFIX)


@dataclass(frozen=True)
class InspectionResult:
    """Readable objects, row counts by key, schemas by file, and the keys of unreadable objects.

    `source_files` only covers files whose source file names can be determined from the footer.
    """

    readable: list[StoredObject]
    rows: Mapping[str, int]
    schemas: Mapping[str, StructType]
    unreadable: list[str]
    source_files: Mapping[str, set[str | None]]


def _group_plain_objects(
    store_path: str, entries: Iterable[FileEntry]
) -> list[StoredObject]:
    entries_by_key: dict[str, list[FileEntry]] = {}
    for entry in sorted(entries):
        part_match = _PART_FILE_PATTERN.fullmatch(entry.name)
        entries_by_key.setdefault(
            part_match[1] if part_match else entry.name, []
        ).append(entry)
    return [
        _build_stored_object(key, store_path, parts)
        for key, parts in entries_by_key.items()
    ]


def _build_stored_object(
    key: str, folder: str, parts: Sequence[FileEntry], load_name: str = ""
) -> StoredObject:
    """Build an object versioned by its load, or else by a hash of part names, sizes and mtimes."""
    files = tuple(f"{folder}/{part.name}" for part in parts)
    version = (
        load_name
        or hashlib.sha256(repr(list(map(tuple, parts))).encode()).hexdigest()[:32]
    )
    return StoredObject(
        key, files, sum(part.size_bytes for part in parts), version, bool(load_name)
    )


def _filter_data_files(
    entries: Iterable[FileEntry], prefix: str = ""
) -> list[FileEntry]:
    prefixed_entries = (entry._replace(name=prefix + entry.name) for entry in entries)
    return [
        entry
        for entry in prefixed_entries
        if not _METADATA_PATH_PATTERN.search(entry.name)
    ]


def find_stored_objects(
    spark: SparkSession,
    store_path: str,
    known_versions: Container[tuple[str, str]] = (),
) -> list[StoredObject]:
    """List objects recursively, sorted by key. Published objects shadow plain ones of the same key.

    Objects whose (key, version) is in `known_versions` are skipped. If they are published, their
    folders are not listed at all.
    """
    if not filesystem.exists(spark, store_path):
        raise RefusedInput(f"there is no folder {store_path}")
    store_path = filesystem.qualify_path(spark, store_path)
    table, (files, folders) = SlicedTable(spark, store_path), task_files.list_folder(
        store_path, False
    )
    keys_by_slice_id = {slice_id(name): name for name in table.notes()}
    published_folders = {
        keys_by_slice_id.get(name, name): folder
        for name, folder in table.editions().items()
    }
    new_folders = {
        key: path
        for key, path in published_folders.items()
        if (key, load_of(path)) not in known_versions
    }
    plain_folders = {
        name: f"{store_path}/{name}"
        for name in folders
        if not re.fullmatch(LOAD_FOLDER_PATTERN, name)
    }
    folders_to_list = [*plain_folders.values(), *new_folders.values()]
    listings = map_on_executors(spark, task_files.list_folder, folders_to_list)
    entries_by_folder = {
        folder: entries for folder, (entries, _) in zip(folders_to_list, listings)
    }

    entries = _filter_data_files(files)
    for name, folder in plain_folders.items():
        entries += _filter_data_files(entries_by_folder[folder], f"{name}/")
    objects = [
        obj
        for obj in _group_plain_objects(store_path, entries)
        if obj.key not in published_folders
        and (obj.key, obj.version) not in known_versions
    ]
    objects += [
        _build_stored_object(
            key, path, _filter_data_files(entries_by_folder[path]), load_of(path)
        )
        for key, path in new_folders.items()
    ]
    return sorted(objects, key=lambda obj: obj.key)


def inspect_objects(
    spark: SparkSession, objects: Sequence[StoredObject]
) -> InspectionResult:
    """Read the objects' footers. An object is unreadable if any of its files isn't Parquet."""
    files = [path for obj in objects for path in obj.files]
    footers = dict(zip(files, map_on_executors(spark, task_files.read_footer, files)))
    readable = [obj for obj in objects if all(footers[path] for path in obj.files)]
    visible_paths = _ensure_visible_paths(
        spark, [path for obj in readable for path in obj.files]
    )
    samples_by_layout = {
        footers[path].layout: [filesystem.escape_glob(visible_paths[path])]
        for path in visible_paths
    }
    sample_schemas = map_concurrently(
        spark,
        lambda sample: read_footer_schema(spark, sample),
        samples_by_layout.values(),
    )
    schemas_by_layout = dict(zip(samples_by_layout, sample_schemas))
    row_counts = {
        obj.key: sum(footers[path].rows for path in obj.files) for obj in readable
    }
    source_files = {
        visible_path: footers[path].source_files
        for path, visible_path in visible_paths.items()
    }
    return InspectionResult(
        [
            replace(obj, files=tuple(visible_paths[path] for path in obj.files))
            for obj in readable
        ],
        row_counts,
        {
            visible_path: schemas_by_layout[footers[path].layout]
            for path, visible_path in visible_paths.items()
        },
        [obj.key for obj in objects if obj.key not in row_counts],
        {path: names for path, names in source_files.items() if names is not None},
    )


def _ensure_visible_paths(spark: SparkSession, files: Sequence[str]) -> dict[str, str]:
    """Map files to readable paths, copying those Spark would skip for starting with `_` or `.`."""
    hidden_files = [
        path for path in files if path.rpartition("/")[2].startswith(("_", "."))
    ]
    scratch_folder = hidden_files and filesystem.qualify_path(
        spark, filesystem.create_scratch_folder(spark, "copies")
    )
    copy_paths = {
        path: f"{scratch_folder}/{index}{PARQUET_SUFFIX}"
        for index, path in enumerate(hidden_files)
    }
    map_on_executors(
        spark, lambda pair: task_files.copy_file(*pair), list(copy_paths.items())
    )
    return {path: copy_paths.get(path, path) for path in files}


def list_objects(spark: SparkSession, store_path: str) -> DataFrame:
    """Return `object_key` and `size_bytes` for all objects under a folder, including empty ones."""
    rows = [(obj.key, obj.size_bytes) for obj in find_stored_objects(spark, store_path)]
    return create_literal_df(
        spark, rows, build_schema(object_key=TEXT, size_bytes=LONG)
    )


def build_parquet_manifest(listing_df: DataFrame) -> DataFrame:
    """Filter a listing to Parquet objects and parse the month from each name, ignoring case."""
    key = F.col("object_key")
    month = file_month(F.lower(base_name(key)))
    return listing_df.filter(has_parquet_suffix(key)).select(
        key,
        base_name(key).alias("file_name"),
        "size_bytes",
        F.when(F.year(month) >= 1, month).alias("source_month"),
    )
