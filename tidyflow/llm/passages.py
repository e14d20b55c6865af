"""Passages repeated across documents, found through anchors at difference-cover positions.

Positions are taken modulo a period, and only those in a difference cover get
an anchor: a hash of the words that follow. For any two places, some shift
below the period brings both onto the cover, so two equal windows always
share an anchor inside them, though only a fifth of the positions have one.
Anchors that occur in several documents are then extended: the full windows
around them are hashed, and the first document of each is looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyflow.llm.hashing import Words, owners, steps, window_hashes
from tidyflow.llm.tables import documents, narrow_lookup, save

WINDOW_WORDS = 50
PERIOD = 31
#: Every difference modulo 31 occurs between two of these.
COVER = (0, 1, 3, 8, 12, 18)
LAST = (1 << 63) - 1


class Units(Protocol):
    """What texts are made of: one hash per unit of all texts, and the number of units before each text."""

    hashes: np.ndarray
    first: np.ndarray


@dataclass(frozen=True)
class Cover:
    """Positions modulo ``period`` such that every difference occurs between two of them."""

    period: int
    places: tuple[int, ...]


WORD_COVER = Cover(PERIOD, COVER)


def _anchors(words: Units, size: int, cover: Cover) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a column of texts: hash, text number, word position in the text."""
    span = size - cover.period + 1
    hashes = window_hashes(words.hashes, span)
    text = owners(words.first)[: len(hashes)]
    place = np.arange(len(hashes)) - words.first[text]
    fits = np.isin(place % cover.period, cover.places) & (place + span <= np.diff(words.first)[text])
    return hashes[fits], text[fits], place[fits]


def anchor_rows(texts: DataFrame, size: int, cover: Cover, units: Callable[[pa.Array], Units]) -> DataFrame:
    """(anchor, order) for every anchor of (order, text), in texts seen as words or other ``units``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch):
                hashes, text, _ = _anchors(units(step.column("text")), size, cover)
                order = step.column("order").to_numpy()[text]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(order)], names=["anchor", "order"])

    return texts.select("order", "text").mapInArrow(rows, "anchor long, order long")


def window_rows(marked: DataFrame, size: int, cover: Cover, units: Callable[[pa.Array], Units]) -> DataFrame:
    """The windows of (order, text, anchors) that hold one of the listed anchors."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch):
                words = units(step.column("text"))
                hashes, text, place = _anchors(words, size, cover)
                listed = step.column("anchors")
                wanted = listed.flatten().to_numpy().view(np.uint64)
                both = np.isin(hashes, wanted)  # of any text in this step; a few windows more do no harm
                text, place = text[both], place[both]
                windows = window_hashes(words.hashes, size)
                holds = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(holds, words.first[text] + np.maximum(place - cover.period + 1, 0), 1)
                np.add.at(holds, words.first[text] + place + 1, -1)
                at = np.flatnonzero(np.cumsum(holds)[: len(windows)])
                text = owners(words.first)[at]
                fits = at + size <= words.first[text + 1]
                at, text = at[fits], text[fits]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(windows[at].view(np.int64)),
                        pa.array(step.column("order").to_numpy()[text]),
                        pa.array((at - words.first[text]).astype(np.int32)),
                    ],
                    names=["window", "order", "start"],
                )

    return marked.mapInArrow(rows, "window long, order long, start int")


def _without_windows(texts: DataFrame, size: int) -> DataFrame:
    """(order, text, starts) with the words of the windows at ``starts`` taken out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch):
                counts, removed, kept = [], [], []
                for text, starts in zip(step.column("text").to_pylist(), step.column("starts").to_pylist(), strict=True):
                    words = text.encode().split()
                    counts.append(len(words))
                    if starts:
                        edges = np.zeros(len(words) + 1, np.int64)
                        edges[starts] += 1
                        edges[np.array(starts) + size] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [step.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    kind = dict(texts.dtypes)["doc_id"]
    return texts.select("doc_id", "text", "starts").mapInArrow(
        cut, f"doc_id {kind}, n_words long, n_removed long, text string"
    )


def remove_repeated_passages(
    df: DataFrame, size: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Take out every word in a window of ``size`` words that also starts in a document with a smaller id.

    Words are runs of characters other than ASCII white space, compared as
    they are; ``size`` is at least the period. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by one
    space. Null text has no words. Rows with one id don't take from each
    other; a null id comes after all others. An empty table gives an empty
    result.
    """
    if size < PERIOD:
        raise ValueError(f"size must be at least {PERIOD}")
    texts = documents(df, id_col, text_col).withColumn("order", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)))
    anchors = anchor_rows(texts, size, WORD_COVER, Words)
    shared = anchors.groupBy("anchor").agg(F.min("order").alias("a"), F.max("order").alias("b")).where("a < b")
    lists = save(
        anchors.join(save(shared.select("anchor"), "shared-anchors"), "anchor", "left_semi")
        .groupBy("order")
        .agg(F.collect_set("anchor").alias("anchors")),
        "anchors-by-document",
    )
    having = narrow_lookup(lists.select("order"))
    marked = save(texts.join(having, "order", "left_semi"), "texts-with-anchors")
    windows = window_rows(marked.join(lists, "order").select("order", "text", "anchors"), size, WORD_COVER, Words)
    origins = save(
        windows.groupBy("window").agg(F.min("order").alias("origin"), F.max("order").alias("last")).where("origin < last").drop("last"),
        "window-origins",
    )
    starts = save(
        windows.join(origins, "window").where("origin < order").groupBy("order").agg(F.collect_set("start").alias("starts")),
        "window-starts",
    )
    unmarked = texts.join(having, "order", "left_anti").withColumn("starts", F.lit(None).cast("array<int>"))
    return _without_windows(
        unmarked.select("doc_id", "text", "starts").unionByName(
            marked.join(starts, "order", "left").select("doc_id", "text", "starts")
        ),
        size,
    )
