"""Whole-column text work on Arrow buffers: words, word hashes and shingle hashes by numpy.

Every function takes whole columns of text and works on their UTF-8 bytes, so no Python object is made per
word. Columns are cut by rows into pieces of bounded size first (:func:`pieces`), which keeps a task's memory
bounded however many long texts a batch holds; a single text is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_codes = np.arange(256)
#: Maps A-Z to a-z and leaves every other byte as it is.
ASCII_LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
#: Digits, letters and every byte of a character beyond ASCII.
ALPHANUMERIC = ((_codes >= 48) & (_codes <= 57)) | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128)
#: Everything but the space and the control characters from tab to carriage return.
NOT_BLANK = ~((_codes == 32) | ((_codes >= 9) & (_codes <= 13)))


class Words(NamedTuple):
    """The words of a column of texts, in order.

    ``data``: the lower-cased bytes; ``starts``, ``ends``: each word's bytes in it; ``first``: for each text the
    number of words before it, with the total at the end.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def give_back_memory() -> None:
    """Return freed memory to the system, so that a worker which waits for its next task holds little."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def runs(lengths: np.ndarray, limit: int = PIECE_BYTES, rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """First and last row (excluded) of runs of at most ``rows`` rows and ``limit`` bytes; a longer row is a run of its own.

    Memory that the work on them has freed is given back after the last one.
    """
    ends = np.cumsum(lengths)
    row, done = 0, 0
    while row < len(ends):
        stop = min(row + rows, max(row + 1, int(np.searchsorted(ends, done + limit, side="right"))))
        yield row, stop
        row, done = stop, int(ends[stop - 1])
    give_back_memory()


def pieces(column: pa.Array, limit: int = PIECE_BYTES, rows: int = 1 << 30) -> Iterator[pa.Array]:
    """The column in :func:`runs` of rows. Null becomes empty."""
    column = column.cast(pa.large_string()).fill_null("")
    for start, stop in runs(pc.binary_length(column).to_numpy(zero_copy_only=False), limit, rows):
        yield column.slice(start, stop - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without nulls, and where each text starts in them, with the end of the last."""
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` in each text, after lower-casing A-Z."""
    data, offsets = utf8(pc.binary_join_element_wise(column, pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())))
    data = ASCII_LOWER[data]
    inside = np.concatenate(([False], word_bytes[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def up_to(base: np.uint64) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return up_to(_BASE), up_to(_BASE_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``values`` (uint64), in order, the same in every process."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(1 << max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def hash_words(words: Words) -> np.ndarray:
    """:func:`hash_runs` of each word's bytes."""
    return hash_runs(words.data.astype(np.uint64), words.starts, words.ends)


def hash_shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the text of each run.

    A text of fewer words, but not none, gives one run of all its words.
    """
    counts = np.diff(first)
    factors = [np.uint64(pow(int(_BASE), 3 * j + 1, 1 << 64)) for j in range(size)]
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for j, factor in enumerate(factors):
        total += hashes[j : j + len(total)] * factor
    text_of = np.repeat(np.arange(len(counts)), counts)
    whole = text_of[: len(total)] == text_of[size - 1 : size - 1 + len(total)]
    short = np.flatnonzero((counts > 0) & (counts < size))
    alone = np.zeros(len(short), np.uint64)
    for j, factor in enumerate(factors[:-1]):
        has = counts[short] > j
        alone[has] += hashes[first[short[has]] + j] * factor
    return mix(np.concatenate((total[whole], alone))), np.concatenate((text_of[: len(total)][whole], short))
