"""Byte strings that occur more than once anywhere in the corpus.

Suffixes fall into buckets by a short string that their own first bytes
choose: the one with the smallest hash. Equal strings choose alike, so they
meet in one bucket, at the same distance from the chosen place. Neighbouring
suffixes mostly choose the same place and are named together as one run, so
copied text costs about one row in 70 bytes. Only in buckets that hold
different runs is each suffix compared by itself, and there each distinct
run takes part once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyflow.llm.hashing import MULTIPLIER, mixed, owners, steps, text_bytes
from tidyflow.llm.tables import documents, narrow_lookup, save

STRING_BYTES = 200
#: Length of the strings that name the buckets: a power of two.
KEY_BYTES = 64
#: Text per step, small enough for a processor's cache.
STEP_BYTES = 1 << 17
BYTE_HASHES = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * MULTIPLIER)
PLACE_BITS = np.uint64(32)


def _key_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each ``KEY_BYTES`` consecutive bytes."""
    if len(data) < KEY_BYTES:
        return np.zeros(0, np.uint64)
    h, span, power = BYTE_HASHES[data], 1, MULTIPLIER
    while span < KEY_BYTES:
        h = h[:-span] * power + h[span:]
        span, power = span * 2, np.uint64(int(power) ** 2 % (1 << 64))
    return mixed(h)


def _string_hashes(keys: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash for the ``size`` bytes at each place, from the hashes of the shorter strings that cover them."""
    shifts = [*range(KEY_BYTES, size - KEY_BYTES, KEY_BYTES), size - KEY_BYTES]
    return reduce(lambda h, shift: mixed(h * MULTIPLIER + keys[at + shift]), shifts, keys[at])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _run_rows(texts: DataFrame, size: int) -> DataFrame:
    """(bucket, run, order, start, n): the ``n`` suffixes from ``start`` on share a bucket; ``run`` names all their bytes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch, most=STEP_BYTES):
                data, first = text_bytes(step.column("text"))
                if len(data) < size:
                    continue
                keys = _key_hashes(data)
                ranked = (keys >> PLACE_BITS << PLACE_BITS) | np.arange(len(keys), dtype=np.uint64)
                chosen = _smallest(ranked, size - KEY_BYTES + 1) & np.uint64(0xFFFFFFFF)
                text = owners(first)[: len(chosen)]
                starts = np.flatnonzero(np.arange(size, size + len(chosen)) <= first[text + 1])
                if not len(starts):
                    continue
                chosen = chosen[starts].astype(np.int64)
                heads = np.flatnonzero(np.diff(chosen, prepend=-1))
                low, high = starts[heads], starts[np.append(heads[1:], len(starts)) - 1]
                ends = _string_hashes(keys, low, size) * MULTIPLIER + _string_hashes(keys, high, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[chosen[heads]].view(np.int64)),
                        pa.array(mixed(ends * MULTIPLIER + (high - low).astype(np.uint64)).view(np.int64)),
                        pa.array(step.column("order").to_numpy()[text[low]]),
                        pa.array((low - first[text[low]]).astype(np.int32)),
                        pa.array((high - low + 1).astype(np.int32)),
                    ],
                    names=["bucket", "run", "order", "start", "n"],
                )

    return texts.select("order", "text").mapInArrow(rows, "bucket long, run long, order long, start int, n int")


def _suffix_rows(listed: DataFrame, size: int) -> DataFrame:
    """(string, order, start, repeated) for every suffix in the ``runs`` of (order, text, runs)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch, most=STEP_BYTES):
                data, first = text_bytes(step.column("text"))
                runs = step.column("runs")
                text = np.repeat(np.arange(len(step)), runs.value_lengths().to_numpy())
                start, n, repeated = (x.to_numpy(zero_copy_only=False) for x in runs.flatten().flatten())
                run = np.repeat(np.arange(len(n)), n)
                place = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
                strings = _string_hashes(_key_hashes(data), first[text[run]] + place, size)
                order = step.column("order").to_numpy()[text[run]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(strings.view(np.int64)), pa.array(order), pa.array(place.astype(np.int32)), pa.array(repeated[run])],
                    names=["string", "order", "start", "repeated"],
                )

    return listed.select("order", "text", "runs").mapInArrow(rows, "string long, order long, start int, repeated boolean")


def _cut(texts: DataFrame, size: int) -> DataFrame:
    """(doc_id, text, runs) without the bytes of the strings that start in ``runs``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch):
                data, first = text_bytes(step.column("text"))
                edges = np.zeros(len(data) + 1, np.int64)
                runs = step.column("runs")
                start, n = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in runs.flatten().flatten())
                at = np.repeat(first[:-1], runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)) + start
                np.add.at(edges, at, 1)
                np.add.at(edges, at + n - 1 + size, -1)
                gone = np.cumsum(edges[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                heads = first[:-1][first[:-1] < len(data)]
                begins[heads] = gone[heads]
                removed, spans = (np.concatenate(([0], np.cumsum(x)))[first] for x in (gone, begins))
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [step.column("doc_id"), *(pa.array(np.diff(x)) for x in (first, removed, spans)), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    kind = dict(texts.dtypes)["doc_id"]
    return texts.select("doc_id", "text", "runs").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _repeated_runs(texts: DataFrame, size: int) -> DataFrame:
    """(order, start, n) of all suffixes whose first ``size`` bytes also start elsewhere."""
    rows = _run_rows(texts, size)
    buckets = rows.groupBy("bucket").agg(F.count("*").alias("size"), (F.min("run") != F.max("run")).alias("differ"))
    shared = save(rows.join(save(buckets.where("size > 1").drop("size"), "shared-buckets"), "bucket"), "shared-runs")
    differing = shared.where("differ")
    runs = save(
        differing.groupBy("bucket", "run").agg(F.count("*").alias("copies"), F.min(F.struct("order", "start", "n")).alias("one")),
        "distinct-runs",
    )
    lists = save(
        runs.select("one.*", (F.col("copies") > 1).alias("repeated"))
        .groupBy("order")
        .agg(F.collect_list(F.struct("start", "n", "repeated")).alias("runs")),
        "runs-by-document",
    )
    having = texts.join(narrow_lookup(lists.select("order")), "order", "left_semi")
    suffixes = save(_suffix_rows(having.join(lists, "order"), size), "suffixes")
    strings = suffixes.groupBy("string").agg(F.count("*").alias("places"), F.max("repeated").alias("known"), F.min("repeated").alias("all"))
    found = save(strings.where("(places > 1 or known) and not all").select("string"), "repeated-strings")
    single = suffixes.where("not repeated").join(found, "string", "left_semi").select("order", "start", F.lit(1).alias("n"))
    copied = differing.join(runs.where("copies > 1"), ["bucket", "run"], "left_semi")
    return shared.where("not differ").unionByName(copied).select("order", "start", "n").unionByName(single)


def remove_repeated_strings(df: DataFrame, size: int = STRING_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out every byte covered by a string of ``size`` bytes that also starts anywhere else.

    Both occurrences go, in one document or two, and overlaps count; no
    string runs over the end of a document. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (binary:
    a character may be cut). Null text is empty; repeated rows take each
    other out. ``size`` is at least twice ``KEY_BYTES``.
    """
    if size < 2 * KEY_BYTES:
        raise ValueError(f"size must be at least {2 * KEY_BYTES}")
    texts = documents(df, id_col, text_col).withColumn("order", F.xxhash64("doc_id", "text"))  # equal rows fare alike
    lists = save(
        _repeated_runs(texts, size).groupBy("order").agg(F.collect_list(F.struct("start", "n")).alias("runs")),
        "repeated-runs",
    )
    having = narrow_lookup(lists.select("order"))
    none = F.lit(None).cast(lists.schema["runs"].dataType)
    clean = texts.join(having, "order", "left_anti").withColumn("runs", none)
    marked = texts.join(having, "order", "left_semi").join(lists, "order")
    return _cut(marked.select("doc_id", "text", "runs").unionByName(clean.select("doc_id", "text", "runs")), size)
