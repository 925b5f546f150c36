"""Vectorised word splitting and hashing over batches of UTF-8 text.

All functions work on the bytes of many texts laid end to end, so splitting and
hashing cost a few numpy passes per byte and no Python work per word.  Bytes of
A-Z count as a-z.  Hashes are 64 bits wide: polynomial over a word's bytes, then
mixed, and the same from run to run and machine to machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time; keeps the numpy temporaries of a task in cache and its memory flat.
GROUP_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection on ``uint64``)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _folded_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


BYTE_VALUES = _folded_values()


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags, true for the byte values inside the inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


@lru_cache(maxsize=4)
def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = _BASE, pow(_BASE, -1, 1 << 64)
    out = []
    for factor in (base, inverse):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the hash base and of its inverse modulo 2**64."""
    return _powers_up_to(1 << max(20, int(n).bit_length()))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the ``len + 1`` offsets of its texts; null is empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def list_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column and the ``len + 1`` offsets of its lists; null is empty."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def groups(bounds: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` bytes together; a longer text stands alone."""
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = j


class Words(NamedTuple):
    """Words of several texts in order; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def word_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`slice_hash` hashes any slice of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def slice_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte slice, wherever it lies in the data."""
    value = (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]
    return mix(value + (ends - starts).astype(np.uint64))


def split_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of ``is_word`` bytes in each text; ``bounds`` are offsets into ``data``."""
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = bounds[1:] > bounds[:-1]
    at = bounds[:-1][full]
    begins[at] = inside[at]
    at = bounds[1:][full] - 1
    stops[at] = inside[at]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = slice_hash(word_sums(data), starts, ends)
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first words of all ``size``-word windows within texts, and their hashes."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words.hashes[i : i + n]
    text_end = np.repeat(words.first[1:], np.diff(words.first))[:n]
    at = np.flatnonzero(np.arange(size, size + n) <= text_end)
    return at, mix(total[at] + np.uint64(size))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``size``-word shingles, and the offsets of each text's share.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    n_words = np.diff(words.first)
    count = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    out = np.empty(first[-1], np.uint64)
    at, hashes = window_hashes(words, size)
    shift = np.repeat(first[:-1] - words.first[:-1], n_words)
    out[at + shift[at]] = hashes
    for length in range(1, size):
        texts = np.flatnonzero(n_words == length)
        total = np.zeros(len(texts), np.uint64)
        for i in range(length):
            total = total * np.uint64(_BASE) + words.hashes[words.first[texts] + i]
        out[first[texts]] = mix(total + np.uint64(length))
    return out, first
