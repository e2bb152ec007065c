"""Access files in the cluster's shared folder from Python tasks."""

from __future__ import annotations

import os
import re
import uuid
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop location to an Arrow file system and path.

    Arrow uses the ``s3`` scheme instead of ``s3a`` or ``s3n``, and Hadoop leaves local paths unescaped.
    """
    return fs.FileSystem.from_uri(
        re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", location))
    )


def ensure_local_path(file_system: fs.FileSystem, path: str) -> str:
    """Return a local path for memory-mapping the file, unchanged if the shared folder is mounted.

    Remote files are downloaded once per executor into the application's ``SparkFiles`` root
    directory. The copy is only a cache; a new executor downloads its own.
    """
    if isinstance(file_system, fs.LocalFileSystem):
        return path
    cache_path = Path(SparkFiles.getRootDirectory(), Path(path).name).absolute()
    if not cache_path.exists():
        temp_path = f"{cache_path}.{uuid.uuid4().hex}"
        fs.copy_files(path, temp_path, source_filesystem=file_system)
        os.replace(temp_path, cache_path)
    return str(cache_path)


def write_arrow(folder: str, table: pa.Table) -> str:
    """Combine a table's chunks, write it as one Arrow IPC file and return the file name.

    Each task attempt writes a uniquely named file, so a retry cannot corrupt a completed one.
    """
    (file_system, path), name = resolve_filesystem(folder), f"{uuid.uuid4().hex}.arrow"
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write(table.combine_chunks())
    return name


def read_arrow(folder: str, name: str) -> pa.Table:
    """Memory-map a table written by ``write_arrow``. Only the accessed pages are read."""
    with pa.memory_map(
        ensure_local_path(*resolve_filesystem(f"{folder}/{name}"))
    ) as source:
        return pa.ipc.open_file(source).read_all()
