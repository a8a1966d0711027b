"""Executor-side helpers that convert batches of text into arrays of 64-bit word and shingle hashes."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 * 2**20
SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


SPLIT_ON_SPACE = build_translation_table(string.whitespace.encode())
SPLIT_ON_PUNCTUATION = build_translation_table(
    (string.whitespace + string.punctuation).encode()
)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of ``n`` consecutive segments to ``n + 1`` offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``SLICE_BYTES`` to bound task memory. Individual texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        end = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + SLICE_BYTES, side="right")),
        )
        yield slice(start, end)
        # Workers are reused, and Arrow's allocator would otherwise retain the peak memory of earlier tasks.
        pa.default_memory_pool().release_unused()
        start = end


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`text_slices` to its ``text`` column."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch["text"]))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts. The words of text ``i`` span ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ``size``-word shingle, in text order, and the per-text offsets.

        A text with fewer than ``size`` words has a single shingle of all its words. A text without words has none.
        """
        word_counts = np.diff(self.bounds)
        remaining = np.repeat(self.bounds[1:], word_counts) - np.arange(
            len(self.hashes)
        )
        padded = np.concatenate((self.hashes, np.zeros(size, np.uint64)))
        hashes = np.zeros(len(self.hashes), np.uint64)
        for step in range(size):
            hashes += padded[step : step + len(hashes)] * (remaining > step)
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        is_valid = remaining >= size
        is_valid[self.bounds[:-1][word_counts > 0]] = True
        return hashes[is_valid], lengths_to_offsets(
            np.maximum(word_counts - size + 1, word_counts > 0)
        )


def split_words(texts: pa.Array, table: bytes = SPLIT_ON_SPACE) -> Words:
    """Translate texts with ``table`` and split them into hashed words, with byte offsets into :func:`utf8_bytes`."""
    data, offsets = utf8_bytes(texts)
    normalised = np.frombuffer(data.tobytes().translate(table), np.uint8)
    in_word = normalised != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    words = binary_array(
        normalised[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return Words(
        hashes[words.indices.to_numpy()], starts, ends, np.searchsorted(starts, offsets)
    )


def distinct_per_run(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the distinct values and their new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    return values[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]
