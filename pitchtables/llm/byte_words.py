"""Words of many texts at once, as 64-bit hashes computed on the texts' UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pitchtables.llm.common import mix64

_BYTES = np.arange(256, dtype=np.uint8)
#: Bytes that are not ASCII white space.
NOT_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))
#: ASCII letters and digits, and all bytes of other characters.
ALPHANUMERIC = (_BYTES >= 128) | np.array([chr(b).isalnum() for b in range(128)] + [False] * 128)
#: A-Z become a-z.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_BASE = 0x9E3779B97F4A7C15
#: Bytes of text looked at together; a longer text is looked at alone.
SLICE_BYTES = 1 << 20


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``size`` bytes, or a single row."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
        yield start, min(stop, len(column))
        start = stop


class WordHasher:
    """Splits texts into runs of the given bytes and hashes each run.

    A word's hash is a polynomial of its bytes modulo 2^64 in a fixed base, mixed with its length:
    equal words have equal hashes everywhere, and two given words agree by chance about once in
    10^19 cases.
    """

    def __init__(self, inside: np.ndarray, fold: np.ndarray = _BYTES):
        self.inside = inside
        self.values = (fold.astype(np.uint64) + np.uint64(1)) * inside
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            for name, base in (("powers", _BASE), ("inverses", pow(_BASE, -1, 1 << 64))):
                steps = np.full(max(size, SLICE_BYTES), base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of a binary column, and where each row's words begin and end.

        Row ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``. The column has no nulls.
        """
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        rows = ends - ends[0]
        if not rows[-1]:
            return np.empty(0, np.uint64), np.zeros(len(rows), np.int64)
        data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        self._grow(len(data))
        word = self.inside[data]
        cuts = rows[1:-1][rows[1:-1] < len(data)]
        first = word.copy()
        first[1:] &= ~word[:-1]
        first[cuts] = word[cuts]
        last = word.copy()
        last[:-1] &= ~word[1:]
        last[cuts[cuts > 0] - 1] = word[cuts[cuts > 0] - 1]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        hashes = (sums[stops] - sums[starts]) * self.inverses[starts]
        return mix64(hashes + (stops - starts).astype(np.uint64)), np.searchsorted(starts, rows)
