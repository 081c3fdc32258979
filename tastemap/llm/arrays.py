"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
# Bytes added to each row's size, which also caps the number of rows per chunk.
ROW_OVERHEAD = 64

# The five primes of xxHash64.
XXHASH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    dtype=np.uint64,
)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``size`` bytes of ``column`` each, to keep temporary arrays small."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        offsets = lengths_to_offsets(lengths + ROW_OVERHEAD)[:-1]
        for start, end in pairwise([*find_run_starts(offsets // size), batch.num_rows]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Return unused Arrow memory to the OS, as a reused Python worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buf, data = values.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_with_markers(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix``, then apply :func:`flatten_bytes`."""
    bodies = texts.cast(pa.binary()).fill_null(b"")
    return flatten_bytes(pc.binary_join_element_wise(prefix, bodies, suffix, b""))


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at every offset as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), f"{byte_order}u8", padded, strides=(1,))


def avalanche(values: np.ndarray) -> np.ndarray:
    """Apply the xxHash64 finalizer, which makes every output bit depend on every input bit."""
    values = (values ^ (values >> 33)) * XXHASH_PRIMES[1]
    values = (values ^ (values >> 29)) * XXHASH_PRIMES[2]
    return values ^ (values >> 32)


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """Hash columns of longs, matching Spark's ``xxhash64``."""
    state = np.array([42], np.uint64)
    for column in columns:
        lane = column.astype(np.uint64) * XXHASH_PRIMES[1]
        state = (state + XXHASH_PRIMES[4] + 8) ^ (
            (lane << 31 | lane >> 33) * XXHASH_PRIMES[0]
        )
        state = avalanche(
            (state << 27 | state >> 37) * XXHASH_PRIMES[0] + XXHASH_PRIMES[3]
        )
    return state.view(np.int64)


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != 0x20) & (data - 0x09 > 4)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters or digits, or part of a non-ASCII character."""
    return ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)


class Words(NamedTuple):
    """Ordered word spans in a batch of texts. ``loads`` is the :func:`sliding_uint64` view."""

    loads: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte=is_visible) -> "Words":
        """Tokenize into maximal runs matching ``is_word_byte``, which must reject line feeds."""
        data, offsets = flatten_with_markers(texts, b"", b"\n")
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[::2]
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        return cls(sliding_uint64(data), rows, starts, boundaries[1::2] - starts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, or its first ``max_bytes``, eight bytes at a time."""

        def hash_lane(start: np.ndarray, n_left: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - n_left, 0)).astype(np.uint64)
            return avalanche(
                (self.loads[start] << unused_bits)
                + n_left.astype(np.uint64) * XXHASH_PRIMES[0]
            )

        lengths = self.lengths.clip(max=max_bytes) if max_bytes else self.lengths
        hashes = hash_lane(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_lanes = (lengths[long_words] - 1) >> 3
        lane_starts = lengths_to_offsets(n_extra_lanes)[:-1]
        word_idx = np.repeat(long_words, n_extra_lanes)
        offsets = 8 * (
            np.arange(len(word_idx)) - np.repeat(lane_starts, n_extra_lanes) + 1
        )
        lane_hashes = hash_lane(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_words] += np.add.reduceat(lane_hashes, lane_starts)
        return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each whitespace-delimited word."""
    words = Words.of(texts)
    return words.rows, words.hashes()


def hash_word_windows(
    rows: np.ndarray, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each n-gram of ``width`` words within a single row."""
    n = max(len(hashes) - width + 1, 0)
    combined = hashes[:n].astype(np.uint64)
    for shift in range(1, width):
        combined *= XXHASH_PRIMES[0]
        combined += hashes[shift : shift + n]
    starts = np.flatnonzero(rows[:n] == rows[width - 1 : width - 1 + n])
    return starts, avalanche(combined[starts])


def build_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
