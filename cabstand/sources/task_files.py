"""File operations for executor tasks, which use PyArrow because they can't access the JVM.

PyArrow supports mounted paths, HDFS, S3, GCS and Azure. Paths use the same format as in Spark.
"""

import hashlib
import os
import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from cabstand.schemas import SOURCE_FILE

_URI_PATTERN = re.compile(r"([a-z][a-z0-9+]*):(?://([^/]*))?(/.*)", re.DOTALL)


class FileEntry(NamedTuple):
    """A file in a listing. `name` is its path relative to the listed folder."""

    name: str
    size_bytes: int
    modified_ns: int


class ParquetFooter(NamedTuple):
    """Parquet footer metadata. Files with the same `layout` (schema hash) can share a scan.

    `source_files` holds the distinct `source_file` values, including null, or is None if they
    can't be determined without scanning the rows.
    """

    layout: bytes
    rows: int
    source_files: set[str | None] | None


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path to a PyArrow file system and the location within it."""
    uri_match = _URI_PATTERN.fullmatch(path)
    scheme, host, location = (
        uri_match.groups("") if uri_match else ("file", "", os.path.abspath(path))
    )
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return filesystem, root.rstrip("/") + location


def strip_scheme(path: str) -> str:
    """Strip the scheme and host from a path, since Spark formats them inconsistently."""
    uri_match = _URI_PATTERN.fullmatch(path)
    return uri_match[3] if uri_match else path


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, location = resolve_filesystem(path)
    return filesystem.open_input_file(location)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent folders as needed."""
    filesystem, location = resolve_filesystem(path)
    filesystem.create_dir(location.rpartition("/")[0])
    return filesystem.open_output_stream(location, compression=None)


def copy_file(source: str, target: str) -> None:
    """Copy a file byte for byte."""
    with open_file(source) as reader, create_file(target) as writer:
        while chunk := reader.read(1 << 23):
            writer.write(chunk)


def move_file(source: str, target: str) -> None:
    """Move a file within a file system. Do nothing if the target exists, so retries are safe."""
    filesystem, location = resolve_filesystem(target)
    if not filesystem.get_file_info(location).is_file:
        filesystem.create_dir(location.rpartition("/")[0])
        filesystem.move(resolve_filesystem(source)[1], location)


def list_folder(
    folder: str, recursive: bool = True
) -> tuple[list[FileEntry], list[str]]:
    """List the files and subfolders under a folder."""
    filesystem, location = resolve_filesystem(folder)
    files, folders = [], []
    for file_info in filesystem.get_file_info(
        fs.FileSelector(location, recursive=recursive)
    ):
        name = file_info.path[len(location) :].lstrip("/")
        if file_info.is_file:
            files.append(FileEntry(name, file_info.size, file_info.mtime_ns))
        elif file_info.type == fs.FileType.Directory:
            folders.append(name)
    return files, folders


def read_footer(path: str) -> ParquetFooter | None:
    """Read a file's footer, or return None if it isn't Parquet. Raise if it can't be opened."""
    with open_file(path) as file:
        try:
            metadata = pq.read_metadata(file)
        except pa.ArrowInvalid:
            return None
        except OSError as error:
            if "thrift" not in str(error):
                raise
            return None
    columns = [metadata.schema.column(index) for index in range(metadata.num_columns)]
    column_specs = [
        (column.path, column.physical_type, str(column.logical_type))
        for column in columns
    ]
    schema_hash = hashlib.sha256(repr(column_specs).encode()).digest()
    return ParquetFooter(
        schema_hash, metadata.num_rows, _source_files_from_stats(metadata, columns)
    )


def _source_files_from_stats(
    metadata: pq.FileMetaData, columns: list[pq.ColumnSchema]
) -> set[str | None] | None:
    """Infer source files from statistics. Return None if any row group may hold more than one."""
    column_paths = [column.path.lower() for column in columns]
    if SOURCE_FILE not in column_paths:
        return {None} if metadata.num_rows else set()
    column_index = column_paths.index(SOURCE_FILE)
    source_files = set()
    if columns[column_index].logical_type.type != "STRING":
        return None
    for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
        statistics = row_group.column(column_index).statistics
        if statistics is None or not statistics.has_null_count:
            return None
        if statistics.null_count:
            source_files.add(None)
        if statistics.null_count < row_group.num_rows:
            if not statistics.has_min_max or statistics.min_raw != statistics.max_raw:
                return None
            source_files.add(statistics.min_raw.decode(errors="replace"))
    return source_files
