"""Compact encoding for shuffling many small entries between numbered shards and buckets.

Every shuffle row has tens of bytes of overhead, so all entries for one (shard, bucket) pair are
packed into a single row. The payload is byte-transposed: the first byte of every entry, then the
second byte of every entry, and so on. This turns sorted or small numbers into runs that the shuffle
codec compresses well.

Rows get shorter as the shard count grows, down to one entry each. Packing and unpacking are
vectorized, so their cost scales with the number of entries rather than the number of rows.
"""

import numpy as np
import pyarrow as pa

from statloom.llm.batches import as_binary
from statloom.llm.words import concat_ranges, to_utf8_buffers

PACKET_SCHEMA = "shard int, bucket int, packed binary"


def pack(
    shards: np.ndarray | int, buckets: np.ndarray | int, entries: np.ndarray
) -> pa.Table:
    """Pack each run of consecutive entries with the same shard and bucket into one row."""
    n_entries = len(entries)
    itemsize = entries.itemsize
    shards, buckets = (
        np.broadcast_to(np.int32(key), n_entries) for key in (shards, buckets)
    )
    is_run_start = np.ones(n_entries, bool)
    is_run_start[1:] = (shards[1:] != shards[:-1]) | (buckets[1:] != buckets[:-1])
    offsets = np.append(np.flatnonzero(is_run_start), n_entries)

    data, (positions, strides) = np.empty(n_entries * itemsize, np.uint8), _byte_layout(
        offsets, itemsize
    )
    for byte_plane in (
        np.ascontiguousarray(entries).view(np.uint8).reshape(n_entries, itemsize).T
    ):
        data[positions] = byte_plane
        positions += strides
    packed = as_binary(data, offsets * itemsize).cast(pa.binary())
    return pa.table(
        {
            "shard": shards[is_run_start],
            "bucket": buckets[is_run_start],
            "packed": packed,
        }
    )


def unpack(
    packets: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows into arrays of each entry's shard, bucket and value."""
    packed = packets["packed"].combine_chunks().cast(pa.binary())
    data, byte_offsets = to_utf8_buffers(packed.view(pa.string()))
    offsets = byte_offsets // dtype.itemsize
    entries, (positions, strides) = np.empty(offsets[-1], dtype), _byte_layout(
        offsets, dtype.itemsize
    )
    for byte_plane in entries.view(np.uint8).reshape(len(entries), dtype.itemsize).T:
        byte_plane[:] = data[positions]
        positions += strides
    keys = (
        np.repeat(packets[name].to_numpy(), np.diff(offsets))
        for name in ("shard", "bucket")
    )
    return *keys, entries


def _byte_layout(offsets: np.ndarray, itemsize: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each entry's first byte and the stride between its bytes."""
    sizes = np.diff(offsets)
    return concat_ranges(offsets[:-1] * itemsize, sizes), np.repeat(sizes, sizes)
