"""A compact n-gram format for Spark shuffles and storage that packs many n-grams into each row.

A corpus has nearly as many distinct n-grams as tokens, and one row per n-gram takes several times the space of the
text. Instead, each task holds a *table*: an integer array with one column per n-gram, containing its key, its prefix
and any associated counts. The task emits one sorted, compressed *block* per shard in the ``parcel`` column.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

# Odd multipliers for hashing the key and prefix. The high bits of the products are evenly distributed.
_KEY_FACTOR = 0x9E3779B97F4A7C15
_LEAD_FACTOR = 0xC2B2AE3D27D4EB4F


def distinct(table: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    (keys, inverse), prefix_bits = _unique_with_inverse(table[0]), _max_bit_length(
        table[1]
    )
    if not prefix_bits:
        return np.stack([keys, np.zeros_like(keys)]), inverse
    composite_keys, inverse = _unique_with_inverse(inverse << prefix_bits | table[1])
    return (
        np.stack(
            [
                keys[composite_keys >> prefix_bits],
                composite_keys & (1 << prefix_bits) - 1,
            ]
        ),
        inverse,
    )


def sum_by_ngram(table: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted distinct n-grams with their summed counts."""
    ngrams, inverse = distinct(table)
    sums = np.pad(ngrams, ((0, len(table) - 2), (0, 0)))
    for total, counts in zip(sums[2:], table[2:], strict=True):
        np.add.at(total, inverse, counts)
    return sums


def look_up_counts(ngrams: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look up each n-gram's counts in a non-empty table from ``sum_by_ngram``. Missing n-grams get zeros."""
    keys, prefixes = table[:2]
    indices = np.searchsorted(keys, ngrams[0])
    if prefixes.any():
        collisions = np.flatnonzero(keys.take(indices + 1, mode="clip") == ngrams[0])
        run_starts = np.maximum.accumulate(
            np.arange(len(keys)) * (keys != np.roll(keys, 1))
        )
        indices[collisions] = np.searchsorted(
            run_starts << 32 | prefixes,
            indices[collisions] << 32 | ngrams[1, collisions],
        )
    matches = table.take(indices, axis=1, mode="clip")
    matches[2:] *= (matches[:2] == ngrams).all(axis=0)
    return matches[2:]


def argsort_by_shard(
    table: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort n-grams by shard, and the shard sizes. Hashing avoids skew from common words."""
    keys, prefixes = table[:2].view(np.uint64)
    shard_ids = (
        (keys * _KEY_FACTOR + prefixes * _LEAD_FACTOR >> 32) * num_shards >> 32
    ).astype(np.min_scalar_type(num_shards))
    return np.argsort(shard_ids, kind="stable"), np.bincount(shard_ids)


def encode_shard_blocks(table: np.ndarray, num_shards: int) -> pa.RecordBatch:
    """Encode sorted n-grams as one compressed block (``parcel``) per non-empty ``shard``. Keys are delta-encoded."""
    sort_indices, shard_sizes = argsort_by_shard(table, num_shards)
    table = table.take(sort_indices, axis=1)
    offsets = np.r_[0, np.cumsum(shard_sizes[shard_sizes > 0])]
    previous_keys = np.roll(table[0], 1)
    previous_keys[offsets[:-1]] = 0
    table[0] -= previous_keys
    return pa.record_batch(
        {
            "shard": np.flatnonzero(shard_sizes),
            "parcel": compress_blocks(table, offsets),
        }
    )


def decode_shard_blocks(
    blocks: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode blocks from ``encode_shard_blocks`` into one table and return it with the block offsets."""
    table, offsets = decompress_blocks(blocks)
    for start, end in pairwise(offsets):
        np.cumsum(table[0, start:end], out=table[0, start:end])
    return table, offsets


def compress_blocks(values: np.ndarray, offsets: Sequence[int]) -> pa.Array:
    """Compress the columns between consecutive offsets. Bytes are grouped by significance because most are zero."""
    byte_planes = (
        np.ascontiguousarray(values, np.int64)
        .view(np.uint8)
        .reshape(len(values), -1, 8)
        .transpose(0, 2, 1)
    )
    header = len(values).to_bytes(2)
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = (byte_planes[..., start:end].ravel() for start, end in pairwise(offsets))
    return pa.array([header + compress(block) for block in blocks], pa.binary())


def decompress_blocks(
    blocks: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated columns of one or more blocks from ``compress_blocks``, and the block offsets."""
    payloads = blocks.to_pylist()
    decompress = zstandard.ZstdDecompressor().decompress
    num_rows = int.from_bytes(payloads[0][:2])
    offsets = np.cumsum(
        [0, *(zstandard.frame_content_size(payload[2:]) for payload in payloads)]
    ) // (8 * num_rows)
    value_bytes = np.empty((num_rows, offsets[-1], 8), np.uint8)
    for payload, (start, end) in zip(payloads, pairwise(offsets), strict=True):
        byte_planes = np.frombuffer(decompress(payload[2:]), np.uint8).reshape(
            num_rows, 8, -1
        )
        for byte_index in range(8):
            value_bytes[:, start:end, byte_index] = byte_planes[:, byte_index]
    return value_bytes.view(np.int64)[..., 0], offsets


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max()).bit_length()


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique`` with the inverse. Indices are packed into spare bits if they fit, which is much faster."""
    index_bits = len(values).bit_length()
    if _max_bit_length(values) + index_bits > 63:
        return np.unique(values, return_inverse=True)
    indices = np.arange(len(values))
    sorted_values = values << index_bits | indices
    sorted_values.sort()
    sort_indices = sorted_values & (1 << index_bits) - 1
    sorted_values >>= index_bits
    is_new = np.r_[True, sorted_values[1:] != sorted_values[:-1]]
    indices[sort_indices] = np.cumsum(is_new) - 1
    return sorted_values.compress(is_new), indices
