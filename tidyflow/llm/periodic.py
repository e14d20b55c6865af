"""Stretches of text that repeat with a fixed period, at all scales from one word to a quarter of a text.

A run is a stretch of words in which each word equals the one a period
later, and which no neighbouring word extends. It counts from four periods
and six words on.

Texts are cut into overlapping tiles, larger ones for longer periods, so that
parts of a long text are searched by different tasks. A tile compares short
periods directly. For periods from P to 2 P it looks at every P-th word: a run
of four periods holds such a place followed by two more P, and the Z-function
from there, which tells for each distance how many words agree, gives all its
periods at once. Each tile reports the stretches it sees; those of one text
and period are then joined where they touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyflow.llm.hashing import Words, mixed, steps, window_hashes
from tidyflow.llm.tables import BROADCAST_ROWS, save

LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Periods below this are compared directly; it is also the length of the windows that tell where to look for others.
SHORT = 16
#: Longer texts are cut into tiles of about this many words.
TILE_WORDS = 1 << 16
#: No text is shorter than its bytes divided by two, in words.
BYTES_PER_WORD = 2
#: Bytes of word hashes that are searched at a time.
TILE_BYTES = 1 << 21
TILE = "doc_id long, text_hash long, low long, high long, begin long, core_begin long, core_end long, n_words long, words binary"
FRAGMENT = "doc_id long, text_hash long, period long, first long, last long"
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def cut(n: int, tile_words: int = TILE_WORDS) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Tiles for a text of ``n`` words: periods from and below, first word, first and end of the core, end.

    Every place of a text lies in one core for each period. Around it a tile
    has the words that the search for its periods needs.
    """
    if n <= tile_words:
        if n >= LEAST_WORDS:
            yield 1, max(2, n), 0, 0, n, n
        return
    low, high, core = 1, max(2 * SHORT, tile_words // 16), tile_words // 2
    while low * LEAST_PERIODS <= n:
        for at in range(0, n, core):
            yield low, high, max(0, at - high), at, min(n, at + core), min(n, at + core + 3 * high)
        low, high = high, 2 * high
        core = 4 * high


def agreements(y: list[int], distances: int) -> np.ndarray:
    """The Z-function: for each distance below ``distances``, how many words from the first on agree with those that far behind."""
    z, left, right, n = [0] * distances, 0, 0, len(y)
    for i in range(1, distances):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and y[k] == y[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return np.array(z)


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    at = np.flatnonzero(equal)
    if not len(at):
        return at, at
    gap = np.flatnonzero(np.diff(at) > 1)
    return at[np.append(0, gap + 1)], at[np.append(gap, len(at) - 1)] + 1


class Tiles:
    """The words of several tiles end to end, with the limits of each."""

    def __init__(self, words: list[np.ndarray], low: np.ndarray, high: np.ndarray, begin: np.ndarray, core: tuple[np.ndarray, np.ndarray], n_words: np.ndarray):
        self.first = np.cumsum([0, *map(len, words)])
        self.tile = np.repeat(np.arange(len(words)), np.diff(self.first))
        # words of different tiles never agree
        self.words = np.concatenate(words) ^ mixed(self.tile.astype(np.uint64) + np.uint64(1))
        self.low, self.high, self.begin, self.n_words = low, high, begin, n_words
        self.core_begin, self.core_end = core

    def short(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(period, starts, ends) of agreeing words for periods under ``SHORT``; those cut off by a tile's edge count at any length."""
        for q in range(1, min(SHORT, len(self.words))):
            starts, ends = _stretches(self.words[:-q] == self.words[q:])
            tile = self.tile[starts]
            long = ends - starts >= max(LEAST_WORDS - q, (LEAST_PERIODS - 1) * q)
            long |= (starts == self.first[tile]) & (self.begin[tile] > 0)
            end = self.first[tile + 1]
            long |= (ends == end - q) & (self.begin[tile] + end - self.first[tile] < self.n_words[tile])
            long &= self.low[tile] == 1
            if long.any():
                yield q, starts[long], ends[long]

    def long(self) -> Iterator[tuple[int, int, int]]:
        """(period, start, end) of agreeing words for periods from ``SHORT`` on; stretches may come in overlapping parts."""
        windows = window_hashes(self.words, SHORT)
        order = np.argsort(windows, kind="stable")
        own = windows[order]
        same = own[1:] == own[:-1]
        repeated = np.append(same, False) | np.append(False, same)
        if not repeated.any():
            return
        group = np.cumsum(np.append(True, ~same))[repeated]
        place = order[repeated]
        key = group * (len(self.words) + 1) + place
        in_text = place - self.first[self.tile[place]] + self.begin[self.tile[place]]
        tile = self.tile[place]
        inner = (in_text >= self.core_begin[tile]) & (in_text < self.core_end[tile])
        step = SHORT
        while LEAST_PERIODS * step <= int(np.diff(self.first).max()):
            here = inner & (in_text % step == 0) & (self.low[tile] <= step) & (step < self.high[tile])
            near = np.searchsorted(key, key[here] + step)
            found = near < len(key)
            found[found] = key[near[found]] < key[here][found] + 2 * step
            for c in place[here][found].tolist():
                yield from self._from(c, step)
            step *= 2

    def _from(self, c: int, step: int) -> Iterator[tuple[int, int, int]]:
        """Agreeing words around ``c`` for the periods from ``step`` to twice as much that are no multiple of a smaller one."""
        tile = self.tile[c]
        low, high = self.first[tile], self.first[tile + 1]
        z = agreements(self.words[c : min(high, c + 5 * step)].tolist(), min(2 * step, high - c))
        reach = np.maximum.accumulate(np.arange(len(z)) + z * (np.arange(len(z)) > 0))
        for q in (step + np.flatnonzero(z[step:] >= 2 * step)).tolist():
            smallest = int(np.searchsorted(reach[1:], q)) + 1
            if smallest < q and q % smallest == 0:
                continue
            begin = max(low, c - step)
            differ = np.flatnonzero(self.words[begin:c] != self.words[begin + q : c + q])
            yield q, int(begin + differ[-1] + 1 if len(differ) else begin), c + int(z[q])


def fragments(tiles: Tiles) -> tuple[np.ndarray, ...]:
    """(tile, period, first, last) of all agreeing words seen, as word numbers of the text."""
    parts = [(np.full(len(a), q), a, b) for q, a, b in tiles.short()]
    if found := list(tiles.long()):
        parts.append(tuple(np.array(x) for x in zip(*found, strict=True)))
    period, start, end = (np.concatenate([np.zeros(0, int), *x]) for x in zip(*parts, strict=True)) if parts else [np.zeros(0, int)] * 3
    tile = tiles.tile[start]
    shift = tiles.begin[tile] - tiles.first[tile]
    return tile, period, start + shift, end + shift


def _tiled(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[pa.RecordBatch]:
    """The tiles of all texts, one row each."""
    names = [c.split()[0] for c in TILE.split(", ")]
    kinds = [*[pa.int64()] * (len(names) - 1), pa.binary()]
    for batch in batches:
        for step in steps(batch, most=1 << 20):
            words = Words(step.column("text"))
            ids, text_hashes = step.column("doc_id").to_pylist(), step.column("text_hash").to_pylist()
            rows, held = [], 0
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                for low, high, begin, core_begin, core_end, end in cut(b - a, tile_words):
                    raw = words.hashes[a + begin : a + end].tobytes()
                    rows.append((ids[i], text_hashes[i], low, high, begin, core_begin, core_end, b - a, raw))
                    held += len(raw)
                    if held > TILE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fragments of runs in all tiles."""
    for batch in batches:
        for step in steps(batch, "words", TILE_BYTES):
            columns = [step.column(c).to_numpy() for c in ("low", "high", "begin", "core_begin", "core_end", "n_words")]
            low, high, begin, core_begin, core_end, n_words = columns
            words = [np.frombuffer(x.as_buffer(), np.uint64) for x in step.column("words")]
            tile, *found = fragments(Tiles(words, low, high, begin, (core_begin, core_end), n_words))
            keys = [step.column(c).take(pa.array(tile)) for c in ("doc_id", "text_hash")]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, found)], names=[c.split()[0] for c in FRAGMENT.split(", ")])


def stitch(parts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, length, period) of each run, from the stretches that tiles saw."""
    text = ["doc_id", "text_hash"]
    before = Window.partitionBy(*text, "period").orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first") <= reached, 0).otherwise(1)
    joined = (
        parts.withColumn("apart", apart)
        .withColumn("number", F.sum("apart").over(before))
        .groupBy(*text, "period", "number")
        .agg(F.min("first").alias("start"), F.max("last").alias("last"))
        .withColumn("length", F.col("last") - F.col("start") + F.col("period"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    )
    # a stretch has the multiples of its period as periods too
    return joined.groupBy(*text, "start", "length").agg(F.min("period").alias("period"))


def collapse_runs(df: DataFrame, tile_words: int = TILE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its ``runs`` and its ``text`` with one period of each run left.

    Words are what white space parts; they come back joined by one space. A
    run has its ``start`` (word number from 0), ``length`` and smallest
    ``period`` in words; runs are in order of start and period. A word goes if
    any run holds it after that run's first period. Null text counts as
    empty, repeated rows are treated alike, and an empty table gives an empty
    result. A text longer than ``tile_words`` is searched by several tasks.
    """
    texts = df.select(df[id_col].cast("long").alias("doc_id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    long = F.octet_length("text") > BYTES_PER_WORD * tile_words
    tiles = texts.where(long).mapInArrow(lambda batches: _tiled(batches, tile_words), TILE)
    tiles = tiles.repartition(texts.sparkSession.sparkContext.defaultParallelism)
    near = texts.where(~long).mapInArrow(lambda batches: _searched(_tiled(batches, tile_words)), FRAGMENT)
    runs = save(stitch(near.unionByName(tiles.mapInArrow(_searched, FRAGMENT))), "runs")
    listed = runs.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    listed = listed.withColumnsRenamed({"doc_id": "run_id", "text_hash": "run_hash"})
    if runs.count() <= BROADCAST_ROWS:
        listed = F.broadcast(listed)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (step for whole in batches for step in steps(whole)):
            kept = []
            for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
                words = text.as_py().encode().split()
                if runs.is_valid:
                    keep = np.ones(len(words), bool)
                    for run in runs.as_py():
                        keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(kept, pa.string())], names=["doc_id", "runs", "text"])

    same = F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("text_hash") == F.col("run_hash"))
    found = texts.join(listed, same, "left").select("doc_id", "runs", "text").mapInArrow(shorten, f"doc_id long, runs {RUNS}, text string")
    return found.withColumn("runs", F.coalesce("runs", F.array().cast(RUNS)))
