"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

Tables are sharded by hash range, and each shard is one Arrow file written by a single task. A
directory maps some bits of a hash to a run of about a dozen sorted keys, so the keys can omit those
bits. Most entries share the same few rows of counts, so the rows are dictionary-encoded.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from hopweave.llm.arrays import (
    run_start_mask,
    factorize,
    hash_range_index,
    downcast_integers,
    lengths_to_offsets,
    stable_argsort,
)
from hopweave.llm.words import sequence_hashes

_MAX_MEAN_RUN = 16

# Linux allows about 65,000 memory mappings per process, shared by the tables of all n-gram orders.
_MAX_MAPPED_SHARDS = 8192


def write_shard(
    folder: str, hashes: np.ndarray, columns: np.ndarray, key_type: type[np.integer]
) -> str:
    """Write distinct hashes and their columns of non-negative counts to a shard, and return its file name.

    With 32-bit keys, about one lookup in 400 million collides and returns another hash's counts. Each
    task attempt writes its own file, so retries and speculative execution cannot corrupt a finished shard.
    """
    n_slots = 1 << (len(hashes) // _MAX_MEAN_RUN).bit_length()
    slots = _slot_indices(hashes, n_slots)
    keys = hashes.astype(key_type)
    order = stable_argsort(keys)
    order = order[stable_argsort(downcast_integers(slots)[order])]

    unique_row_hashes, codes = factorize(sequence_hashes(columns.astype(np.uint64)))
    unique_row_indices = np.empty(len(unique_row_hashes), np.int64)
    unique_row_indices[codes] = np.arange(len(codes))
    arrays = {
        "directory": downcast_integers(
            lengths_to_offsets(np.bincount(slots, minlength=n_slots))
        ),
        "keys": keys[order],
        "codes": downcast_integers(codes)[order],
        "rows": downcast_integers(columns[:, unique_row_indices].T.ravel()),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )

    file_name = f"{uuid.uuid4().hex}.arrow"
    filesystem, path = _resolve(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{file_name}") as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    return file_name


@dataclass(frozen=True)
class _Shard:
    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def open(cls, location: str) -> _Shard:
        with pa.memory_map(_resolve_local_path(location)) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return cls(*(column.values.to_numpy() for column in batch.columns))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hashes found and their row indices, using a vectorized binary search."""
        slots = _slot_indices(hashes, len(self.directory) - 1)
        query_keys = hashes.astype(self.keys.dtype)
        positions = self.directory.take(slots).astype(np.int64)
        upper_bounds = self.directory.take(slots + 1).astype(np.int64) - 1
        found = positions <= upper_bounds
        positions = np.minimum(positions, upper_bounds)
        for power in reversed(
            range(int((upper_bounds - positions).max()).bit_length())
        ):
            probes = np.minimum(positions + (1 << power), upper_bounds)
            positions += (probes - positions) * (self.keys.take(probes) <= query_keys)
        found &= self.keys.take(positions) == query_keys
        return found, self.codes.take(positions[found])


class HashTable:
    """A per-task view of a sharded table that memory-maps shards lazily.

    A bounded number of shards stay mapped; the rest are remapped for each lookup. Their pages
    remain in the OS page cache either way.
    """

    def __init__(self, locations: Mapping[int, str], n_shards: int, width: int):
        self._locations = locations
        self._n_shards = n_shards
        self._width = width
        self._shards: dict[int, _Shard] = {}

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if the hash is missing."""
        shard_ids = downcast_integers(hash_range_index(hashes, self._n_shards))
        order = np.argsort(shard_ids, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(shard_ids[order]))
        rows = [np.zeros((1, self._width), np.uint8)]
        n_rows = 1
        row_indices = np.zeros(len(hashes), np.int64)
        for shard_id, query_indices in zip(
            shard_ids[order[run_starts]].tolist(), np.split(order, run_starts[1:])
        ):
            if shard_id not in self._locations:
                continue
            shard = self._shards.get(shard_id) or _Shard.open(self._locations[shard_id])
            if len(self._shards) < _MAX_MAPPED_SHARDS:
                self._shards[shard_id] = shard
            found, codes = shard.find(hashes[query_indices])
            rows.append(shard.rows.reshape(-1, self._width).take(codes, axis=0))
            row_indices[query_indices[found]] = np.arange(n_rows, n_rows + len(codes))
            n_rows += len(codes)
        return np.concatenate(rows).take(row_indices, axis=0)


def _slot_indices(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (hashes >> 32).view(np.int64) & (n_slots - 1)


def _resolve_local_path(location: str) -> str:
    """Return a local path for memory-mapping the file. Files on a mounted filesystem are used in place.

    Remote files are downloaded once per executor into the application's ``SparkFiles`` directory.
    That copy is only a cache; a new executor downloads its own.
    """
    filesystem, path = _resolve(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return path
    cache_path = Path(SparkFiles.getRootDirectory(), Path(path).name).absolute()
    if not cache_path.exists():
        temp_path = f"{cache_path}.{uuid.uuid4().hex}"
        fs.copy_files(path, temp_path, source_filesystem=filesystem)
        os.replace(temp_path, cache_path)
    return str(cache_path)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI for Arrow. Hadoop uses ``s3a`` for Arrow's ``s3`` and leaves local paths unescaped."""
    return fs.FileSystem.from_uri(
        re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", location))
    )
