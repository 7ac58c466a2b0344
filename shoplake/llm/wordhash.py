"""Words of whole texts as NumPy arrays, for functions that run on Arrow batches.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  These are single bytes in UTF-8, so words are
found and hashed on a column's bytes, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text handled at a time; a longer text is handled alone, and whole.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        inverse = pow(_BASE, -1, 2**64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


@dataclass
class Texts:
    """Some texts' bytes, one after another; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes that are not ``breaks``: starts, ends and each text's first run.

        A run never crosses the end of a text.
        """
        n, edges = len(self.data), self.offsets
        if not n:
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(edges), np.int64)
        before = np.empty(n, bool)
        before[0] = True
        before[1:] = breaks[:-1]
        before[edges[:-1][edges[:-1] < n]] = True
        after = np.empty(n, bool)
        after[-1] = True
        after[:-1] = breaks[1:]
        after[edges[1:][edges[1:] > 0] - 1] = True
        starts = np.flatnonzero(before & ~breaks)
        ends = np.flatnonzero(after & ~breaks) + 1
        return starts, ends, np.searchsorted(starts, edges)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each span's bytes, with A-Z as a-z if ``fold_case``."""
        up, down = _power(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _VALUES)[self.data] * up[:-1], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in order, about ``size`` bytes at a time; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, data = column.buffers()
    at = np.frombuffer(places, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield Texts(data[at[row] : at[end]], at[row : end + 1] - at[row], row)
        row = end
