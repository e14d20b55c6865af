"""Words and windows of many texts at once, as 64-bit hashes in numpy arrays.

Texts come as one array of UTF-8 bytes laid end to end, so the cost per text
is small and nothing is done word by word. Two different strings get the same
hash with a chance of about one in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step works on; larger only for a single longer text.
STEP_BYTES = 1 << 19
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins, with the end as a last entry. Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def steps(batch: pa.RecordBatch, text: str = "text", most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``most`` bytes of text, or of a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def mixed(h: np.ndarray) -> np.ndarray:
    """Every bit of each value spread over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(data: np.ndarray, starts: np.ndarray, blank: np.ndarray | None = None) -> np.ndarray:
    """A hash for each run of bytes from one start to the next; those where ``blank`` is true don't count."""
    out = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(data))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + STEP_BYTES // 4, "right")))
        low, high = starts[at], ends[to - 1]
        lengths = ends[at:to] - starts[at:to]
        place = np.arange(high - low) - np.repeat(starts[at:to] - low, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), MULTIPLIER))
        value = (data[low:high] + np.uint64(1)) * powers[place]
        if blank is not None:
            value[blank[low:high]] = 0
        out[at:to] = np.add.reduceat(value, starts[at:to] - low)
        at = to
    return mixed(out)


class Words:
    """The words of a column of texts: runs of bytes that aren't white space.

    ``hashes`` has one entry per word of all texts, ``first`` the number of
    words before each text (and before the end), ``starts`` and ``ends`` the
    place of each word in ``data``.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        self.data, self.text_starts = text_bytes(column)
        if lower:
            self.data = LOWER_CASE[self.data]
        blank = WHITE_SPACE[self.data]
        begins = ~blank
        begins[1:] &= blank[:-1]
        inner = self.text_starts[self.text_starts < len(self.data)]
        begins[inner] = ~blank[inner]
        self.starts = np.flatnonzero(begins)
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.hashes = run_hashes(self.data, self.starts, blank) if len(self.starts) else np.zeros(0, np.uint64)
        self._blank = blank

    @property
    def ends(self) -> np.ndarray:
        stops = self._blank.copy()
        stops[1:] &= ~self._blank[:-1]
        inner = self.text_starts[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        stops[inner] = ~self._blank[inner - 1]
        if len(stops):
            stops[0] = False
        found = np.flatnonzero(stops)
        return np.append(found, len(self.data)) if len(found) < len(self.starts) else found


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` consecutive entries; fewer entries give none."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    h, span = hashes, 1
    while span < size:
        step = min(span, size - span)
        h = mixed(h[: len(h) - step] * MULTIPLIER + h[step:])
        span += step
    return h


def owners(first: np.ndarray) -> np.ndarray:
    """The number of the text that each entry belongs to, from the entries before each text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
