"""Vectorised hashing of words and word shingles over Arrow string columns.

A word is a maximal run of bytes other than space and 0x09-0x0D; A-Z count as
a-z. All functions work on a whole batch of texts at once with numpy, so a
task spends nanoseconds, not microseconds, on a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [0xFFFFFFFFFFFFFFFF], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB],
    dtype=np.uint64,
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``x`` over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its values; a null is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of a string column, ``most`` bytes or one longer text at a time.

    Python workers live on between tasks, so what earlier columns took is given back at the end.
    """
    data, offsets = string_bytes(column)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, "right")) - 1)
        yield data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        a = b
    pa.default_memory_pool().release_unused()


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes, none crossing the end of a text."""
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    first[offsets[:-1][full]] = inside[offsets[:-1][full]]
    last[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; spans of up to eight bytes and equal length never collide."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    left = end - start
    hashes = mix(eight[start] & _KEEP[np.minimum(left, 8)]) + left.astype(np.uint64) * _ODD
    active, at = np.flatnonzero(left > 8), 8
    while len(active):
        part = eight[start[active] + at] & _KEEP[np.minimum(left[active] - at, 8)]
        hashes[active] = mix(hashes[active] * _ODD + part)
        at += 8
        active = active[left[active] > at]
    return mix(hashes)


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of every text, one after another, and their n + 1 offsets.

    A text of fewer than five words has one shingle, its whole word sequence; one without words has none.
    """
    start, end = find_words(data, offsets)
    words, first = hash_spans(fold_case(data), start, end), np.searchsorted(start, offsets)
    count = np.diff(first)
    runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for j in range(SHINGLE_WORDS):
        runs += words[j : j + len(runs)] * _PLACES[j]
    runs = mix(runs)
    sets = []
    for at, n in zip(first[:-1].tolist(), count.tolist()):
        if n >= SHINGLE_WORDS:
            own = np.sort(runs[at : at + n - SHINGLE_WORDS + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif n:
            short = (words[at : at + n] * _PLACES[:n]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(short + np.full(1, n, np.uint64) * _ODD))
        else:
            sets.append(runs[:0])
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else runs[:0]), np.concatenate(([0], np.cumsum(sizes)))
