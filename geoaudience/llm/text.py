"""Words and hashes of whole Arrow columns of text, without a loop over rows.

Texts are read as UTF-8 bytes.  Hashes of substrings come from a running
polynomial sum over the column's bytes, so the hash of any substring costs two
lookups, and equal substrings hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at a time; a longer text is handled alone.
BLOCK_BYTES = 1 << 19
SLICE_ROWS = 500

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def spaces() -> np.ndarray:
    """Marks the ASCII white space among the 256 byte values."""
    marks = np.zeros(256, bool)
    marks[[0x20, *range(0x09, 0x0E)]] = True
    return marks


def non_letters() -> np.ndarray:
    """Marks all ASCII but letters; bytes of other characters count as letters."""
    marks = np.arange(256) < 128
    marks[ord("a") : ord("z") + 1] = marks[ord("A") : ord("Z") + 1] = False
    return marks


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        base = np.full(max(n, BLOCK_BYTES + 1), _BASE, np.uint64)
        base[0] = 1
        _powers = np.cumprod(base, dtype=np.uint64)
        base[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(base, dtype=np.uint64)


@dataclass
class Block:
    """Some neighbouring rows: their bytes, and where each row and word begins."""

    data: np.ndarray  # uint8
    rows: np.ndarray  # first byte of each row, and the end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray
    first: np.ndarray  # first word of each row, and the number of words

    def __post_init__(self) -> None:
        _grow(len(self.data) + 1)
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers[: len(self.data)], out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings from ``starts`` to ``ends``."""
        return mix((self._sums[ends] - self._sums[starts]) * _inverses[starts])

    def words(self) -> np.ndarray:
        return self.hash(self.starts, self.ends)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def as_text(column: pa.Array) -> pa.Array:
    """The column as one string array without NULLs."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def blocks(column: pa.Array, separators: np.ndarray, size: int = BLOCK_BYTES, lower: bool = False) -> Iterator[Block]:
    """Cut a string column into blocks of whole rows; NULL reads as empty.

    ``lower`` puts letters of all scripts into lower case first.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    # Some rows at a time, so that a batch is never copied as a whole.
    for first in range(0, len(column), SLICE_ROWS):
        part = as_text(column.slice(first, SLICE_ROWS))
        yield from _blocks(pc.utf8_lower(part) if lower else part, separators, size)


def _blocks(column: pa.Array, separators: np.ndarray, size: int) -> Iterator[Block]:
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        own, rows = data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        inside = np.zeros(len(own) + 2, bool)
        inside[1:-1] = ~separators[own]
        new_row = np.zeros(len(own) + 1, bool)
        new_row[rows] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_row))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_row))
        yield Block(own, rows, starts, ends, np.searchsorted(starts, rows))
        at = end


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class Memory:
    """The token ids of pieces of text by their hash, for about as many as ``most``.

    A table with at least twice as many slots as pieces: a piece lies in the
    slot its hash names, or in the next free one.  So adding some pieces takes
    no longer when many are known.
    """

    def __init__(self, most: int) -> None:
        self.most = most
        self._clear(0)

    def _clear(self, room: int) -> None:
        slots = 1 << (2 * max(self.most, room)).bit_length()
        self.keys, self.length = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        # Where a piece's ids begin; negative in a free slot.
        self.first = np.full(slots, -1, np.int64)
        self.ids, self.n_ids, self.known = np.zeros(1 << 16, np.int32), 0, 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or the free slot where it belongs."""
        last = len(self.keys) - 1
        at = (keys & np.uint64(last)).astype(np.int64)
        left = np.arange(len(keys))
        while True:
            slots = at[left]
            left = left[(self.first[slots] >= 0) & (self.keys[slots] != keys[left])]
            if not len(left):
                return at
            at[left] = (at[left] + 1) & last

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of the distinct keys are not known yet; old ones go if there are too many."""
        if 2 * (self.known + len(keys)) > len(self.keys):
            self._clear(len(keys))
        return np.flatnonzero(self.first[self._find(keys)] < 0)

    def add(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Remember new keys and their ids, which follow each other in ``ids``."""
        end = self.n_ids + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate((self.ids[: self.n_ids], np.zeros(2 * end - self.n_ids, np.int32)))
        self.ids[self.n_ids : end] = ids
        first = self.n_ids + np.cumsum(lengths) - lengths
        self.n_ids, self.known = end, self.known + len(keys)
        left = np.arange(len(keys))
        while len(left):
            # Of keys that meet in one free slot, one stays.
            slots, stays = np.unique(self._find(keys[left]), return_index=True)
            own = left[stays]
            self.keys[slots], self.first[slots], self.length[slots] = keys[own], first[own], lengths[own]
            left = np.delete(left, stays)

    def spell(self, keys: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``keys[place]``, one after the other, and each one's number of ids."""
        at = self._find(keys)
        length = self.length[at].astype(np.int64)[place]
        return self.ids[ranges(self.first[at][place], length)], length


def spell_rows(block: Block, starts: np.ndarray, ends: np.ndarray, memory: Memory, encode) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a block cut into pieces, and the number of ids of each row.

    ``encode`` turns a list of texts into their ids and lengths; it gets each
    distinct piece that ``memory`` does not know.
    """
    keys, first, place = np.unique(block.hash(starts, ends), return_index=True, return_inverse=True)
    new = memory.missing(keys)
    if len(new):
        data = block.data.tobytes()
        edges = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
        memory.add(keys[new], *encode([data[a:z].decode() for a, z in edges]))
    ids, lengths = memory.spell(keys, place)
    sums = np.append(0, np.cumsum(lengths))
    return ids, np.diff(sums[np.searchsorted(starts, block.rows)])
