"""Vectorised word splitting and hashing over Arrow string columns.

Word rules are tables of 256 byte values: 0 marks a separator, any other value
stands for the byte itself. UTF-8 keeps every byte of a non-ASCII character at
0x80 or above, so rules that only name ASCII separators work on bytes exactly
as they do on characters. Mapping ``A-Z`` to the values of ``a-z`` makes hashes
blind to ASCII case.

Word hashes are 64-bit. A batch is handled in slices of a few megabytes of
text, always whole rows, so memory follows the slice and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
LONG_WORD = 64

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)


def byte_table(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """The byte values of a word rule: 0 for ``separators``, else the byte plus one."""
    table = np.arange(1, 257, dtype=np.uint16)
    if fold_case:
        table[65:91] = table[97:123]
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words are runs of anything but ASCII white space.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
SPACED = byte_table(WHITESPACE)
#: Words are runs of ASCII letters, digits and non-ASCII characters, blind to ASCII case.
ALPHANUMERIC = byte_table(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), fold_case=True
)


@dataclass
class Words:
    """The words of some rows, in order. ``row`` counts from the first row of the slice."""

    n_rows: int
    data: np.ndarray  # the rows' UTF-8 bytes, one after the other
    row: np.ndarray
    start: np.ndarray  # byte positions in ``data``
    end: np.ndarray
    hash: np.ndarray
    prefixes: dict[int, np.ndarray]  # hash of each word's first n bytes; 0 for shorter words

    @property
    def first(self) -> np.ndarray:
        """Index of each row's first word, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))

    def text(self, i: int) -> bytes:
        """The bytes of word ``i``."""
        return self.data[self.start[i]:self.end[i]].tobytes()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit hash."""
    h = (h ^ (h >> _SHIFT)) * _FINAL
    return h ^ (h >> _SHIFT)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a run of words from the hashes of its two parts, in order."""
    return mix(left * _MULTIPLIER + right)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each position, by doubling.

    Runs at the end are cut, so the result is ``length - 1`` shorter than ``words``.
    """
    done, have, block, size = None, 0, words, 1
    while True:
        if length & size:
            n = len(words) - have - size + 1
            part = block[have:have + max(n, 0)]
            done = part if done is None else join_hashes(done[:max(n, 0)], part)
            have += size
        if have == length:
            return done
        block = join_hashes(block[:-size], block[size:]) if len(block) > size else block[:0]
        size *= 2


def _hash_words(values: np.ndarray, start: np.ndarray, end: np.ndarray, lengths: tuple[int, ...]):
    """Polynomial hashes of byte runs, one byte position at a time over all words."""
    size = end - start
    h = np.zeros(len(start), np.uint64)
    prefixes = {n: np.zeros(len(start), np.uint64) for n in lengths}
    live = np.arange(len(start))
    for k in range(int(min(size.max(initial=0), LONG_WORD))):
        if k:
            live = live[size[live] > k]
        h[live] = (h[live] + values[start[live] + k]) * _MULTIPLIER
        if k + 1 in prefixes:
            prefixes[k + 1][live] = mix(h[live])
    for i in np.flatnonzero(size > LONG_WORD):
        tail = values[start[i] + LONG_WORD:end[i]].astype(np.uint64)
        powers = np.cumprod(np.full(len(tail), _MULTIPLIER))
        h[i] = (h[i] + (tail * powers).sum(dtype=np.uint64)) * _MULTIPLIER + np.uint64(size[i])
    return mix(h), prefixes


def string_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` for slices of whole rows; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def split_words(
    column: pa.Array, table: np.ndarray = SPACED, prefix_bytes: tuple[int, ...] = (), slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, Words]]:
    """``(first row, words)`` for slices of whole rows of a string column."""
    for first, data, offsets in string_slices(column, slice_bytes):
        values = table[data]
        inside = values > 0
        opened = inside.copy()
        opened[1:] &= ~inside[:-1]
        closed = inside.copy()
        closed[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
        opened[heads] = inside[heads]
        closed[tails] = inside[tails]
        start, end = np.flatnonzero(opened), np.flatnonzero(closed) + 1
        row = np.searchsorted(offsets, start, "right") - 1
        h, prefixes = _hash_words(values, start, end, prefix_bytes)
        yield first, Words(len(offsets) - 1, data, row, start, end, h, prefixes)
