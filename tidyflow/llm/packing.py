"""Training sequences of related documents: each window is filled with the seed's lexical neighbours.

Related documents are first brought together from the whole corpus. Each is
placed by its tokens, the rare ones counting most, as a point of few
dimensions, and a tree of cuts through a sample of the points deals all
documents to shards of like content and of a bounded number of tokens. Even
equal documents differ by a little chance, so that a large group is cut too.

A task then indexes a shard: for every token id, the documents that hold it
with their BM25 weights, which rest on the counts of the whole corpus. The
first unused document opens a window; all its distinct tokens are looked up,
and the unused documents with the highest scores follow until the window is
full. The last one is cut there and opens the next window. What is left at
the end of a shard is cut into sequences whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyflow.llm.hashing import owners, steps
from tidyflow.llm.tables import documents, save
from tidyflow.llm.tokens import IDS, encoder

#: How ids are held between steps if they all fit.
NARROW_IDS = np.dtype("<u2")
SEQUENCE_TOKENS = 2048
SHARD_TOKENS = 1 << 22
#: Bytes of text that are encoded at a time.
TEXT_BYTES = 1 << 20
#: Bytes, about, that a step returns to Spark at a time; the executor holds them outside its heap.
RETURNED_BYTES = 1 << 20
K1, B = 1.2, 0.75
#: A token is common if at least one document in so many holds it.
COMMON = 16
#: Up to so many documents, common tokens are scored for all pairs by one matrix product; beyond it, for one seed at a time.
SCORED_TOGETHER = 4096
#: Dimensions of the points that stand for documents when they are dealt to shards.
DIMENSIONS = 64
#: Sampled documents, about, for each shard that the cuts make.
SAMPLE_PER_SHARD = 200
#: How far chance moves a point; all points have length 1.
CHANCE = 1e-3
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Corpus:
    """The number of all documents and of their tokens, and for each token id the documents that hold it."""

    documents: int
    tokens: int
    held_by: np.ndarray

    @classmethod
    def of(cls, docs: list[np.ndarray]) -> Corpus:
        held_by = np.zeros(1 + max((int(x.max()) for x in docs if len(x)), default=0), np.int64)
        for x in docs:
            held_by[x] += 1  # once for each distinct id
        return cls(len(docs), sum(map(len, docs)), held_by)

    @classmethod
    def count(cls, tokens: DataFrame) -> Corpus:
        """The counts of a saved table with ``length`` and ``ids``."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder.cache_clear()  # its words are of no more use, and what follows needs the memory
            for batch in batches:
                held_by = cls.of(_ids(batch)).held_by
                used = np.flatnonzero(held_by)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held_by[used])], names=["token", "held_by"])

        sizes = tokens.agg(F.count("length"), F.coalesce(F.sum("length"), F.lit(0))).first()
        found = tokens.select("length", "ids").mapInArrow(count, "token long, held_by long").groupBy("token").agg(F.sum("held_by").alias("held_by"))
        rows = found.collect()
        held_by = np.zeros(1 + max((r["token"] for r in rows), default=0), np.int64)
        for r in rows:
            held_by[r["token"]] = r["held_by"]
        return cls(*sizes, held_by)

    @property
    def idf(self) -> np.ndarray:
        return np.log1p((self.documents - self.held_by + 0.5) / (self.held_by + 0.5))


@dataclass(frozen=True)
class Cut:
    """A plane between the documents of the shards before ``middle`` and the others, which are cut further."""

    direction: np.ndarray
    limit: float
    middle: int
    sides: tuple[Cut | None, Cut | None]

    @classmethod
    def through(cls, points: np.ndarray, sizes: np.ndarray, shards: int, first: int = 0) -> Cut | None:
        """Cuts across the widest spread of the points, so that each of the ``shards`` gets an equal part of ``sizes``."""
        if shards < 2 or len(points) < 2:
            return None
        direction = np.linalg.eigh(np.cov(points.T))[1][:, -1]
        along = points @ direction
        order = np.argsort(along, kind="stable")
        before = np.cumsum(sizes[order])
        at = min(int(np.searchsorted(before, before[-1] * (shards // 2) / shards)), len(points) - 2)
        low, high = order[: at + 1], order[at + 1 :]
        middle = first + shards // 2
        sides = cls.through(points[low], sizes[low], shards // 2, first), cls.through(points[high], sizes[high], shards - shards // 2, middle)
        return cls(direction, float(along[order[at : at + 2]].mean()), middle, sides)

    def deal(self, points: np.ndarray, first: int = 0) -> np.ndarray:
        """The shard of each point."""
        above = points @ self.direction > self.limit
        out = np.where(above, self.middle, first)
        for side, rows, start in zip(self.sides, (~above, above), (first, self.middle), strict=True):
            if side and rows.any():
                out[rows] = side.deal(points[rows], start)
        return out


def _narrow(ids: np.ndarray) -> np.ndarray:
    """The ids in two bytes each if they all fit, which halves what is held in memory."""
    return ids.astype(NARROW_IDS) if ids.max(initial=0) <= np.iinfo(NARROW_IDS).max else ids


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The ids of each document; their number tells how many bytes each takes."""
    raw = (x.as_buffer() for x in batch.column("ids"))
    lengths = batch.column("length").to_pylist()
    return [np.frombuffer(x, NARROW_IDS if x.size == NARROW_IDS.itemsize * n else IDS) for x, n in zip(raw, lengths, strict=True)]


def _in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``RETURNED_BYTES``."""
    rows = max(1, len(batch) * RETURNED_BYTES // max(1, batch.nbytes))
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Which entries differ from the one before; the first does."""
    return np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]


def _distinct(ids: np.ndarray) -> np.ndarray:
    """The distinct ids of a document in order; for a few thousand, this takes a fraction of the time of ``np.unique``."""
    ids = np.sort(ids)
    return ids[_changes(ids)]


@lru_cache(maxsize=1)
def _axes(tokens: int) -> np.ndarray:
    """A direction for each token id, the same in every task."""
    return np.random.default_rng(1).standard_normal((tokens, DIMENSIONS), np.float32)


def _points(batches: Iterator[pa.RecordBatch], idf: np.ndarray) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Each batch with its documents' ids and points: documents that share telling tokens lie near each other."""
    axes, weight = _axes(len(idf)), np.sqrt(idf).astype(np.float32)
    for batch in batches:
        docs = _ids(batch)
        points = np.zeros((len(docs), DIMENSIONS + 1))
        for point, x in zip(points, docs, strict=True):
            own = _distinct(x)
            point[:-1] = weight[own] @ axes[own]
        points /= np.maximum(1e-9, np.linalg.norm(points, axis=1))[:, None]
        points[:, -1] = CHANCE * batch.column("chance").to_numpy()
        yield batch, docs, points


def deal_to_shards(tokens: DataFrame, corpus: Corpus, shard_tokens: int) -> DataFrame:
    """The saved documents with their ``shard``, the rows of each in one partition and in order.

    Shards hold four fifths of ``shard_tokens`` on average, so that few exceed it.
    """
    shards, idf = max(1, -(-5 * corpus.tokens // (4 * shard_tokens))), corpus.idf

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, docs, points in _points(batches, idf):
            raw = pa.array([p.tobytes() for p in points.astype(np.float32)], pa.binary())
            yield pa.RecordBatch.from_arrays([raw, pa.array([len(x) for x in docs], pa.int64())], names=["point", "length"])

    cut = None
    if shards > 1:
        share = SAMPLE_PER_SHARD * shards / corpus.documents
        rows = tokens.where(F.rand(2) < share).mapInArrow(sample, "point binary, length long").collect()
        points = np.frombuffer(b"".join(r["point"] for r in rows), np.float32).reshape(-1, DIMENSIONS + 1)
        cut = Cut.through(points.astype(float), np.array([r["length"] for r in rows]), shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, points in _points(batches, idf):
            yield from _in_parts(batch.append_column("shard", pa.array(cut.deal(points), pa.int64())))

    dealt = tokens.mapInArrow(deal, "doc_id long, length long, ids binary, chance double, shard long") if cut else tokens.withColumn("shard", F.lit(0).cast("long"))
    # more partitions than shards, so that few share one
    return dealt.repartition(4 * shards, "shard").sortWithinPartitions("shard", "doc_id", "chance")


class Index:
    """A BM25 inverted index over some of a corpus's documents, given as token ids."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, corpus: Corpus):
        n = len(first) - 1
        lengths = np.diff(first)
        pairs = ids.astype(np.int64)  # changed in place, since a shard has millions
        pairs *= n
        pairs += owners(first)
        pairs.sort()
        begins = np.flatnonzero(_changes(pairs))
        counts, pairs = np.diff(begins, append=len(pairs)), pairs[begins]
        token, doc = pairs // n, pairs % n
        del begins, pairs
        heads = np.flatnonzero(_changes(token))
        held_by = np.diff(np.append(heads, len(token)))
        norm = K1 * (1 - B + B * lengths * corpus.documents / corpus.tokens)
        weight = corpus.idf[token] * counts * (K1 + 1) / (counts + norm[doc])
        term = np.repeat(np.arange(len(heads)), held_by)
        self._terms = term[np.argsort(doc, kind="stable")]
        self._of_doc = np.concatenate(([0], np.cumsum(np.bincount(doc, minlength=n))))
        self._documents = n
        # a token that many documents hold has a weight for each, which adds up faster than a list
        common = COMMON * held_by >= n
        self._row = np.where(common, np.cumsum(common) - 1, -1)
        listed, self._columns = common[term], np.arange(n)
        self._table = np.zeros((int(common.sum()), n), np.float32)
        self._table[self._row[term[listed]], doc[listed]] = weight[listed]
        self._scores = None
        if n <= SCORED_TOGETHER:
            # added up in double precision, so that the order hardly matters and equal documents have equal scores
            weights, self._table = self._table.astype(float), self._table[:0]
            holds, self._scores = (weights > 0).astype(float), np.empty((n, n), np.float32)
            for at in range(0, n, 256):
                self._scores[at : at + 256] = holds[:, at : at + 256].T @ weights
        self._doc, self._weight = doc[~listed], weight[~listed]
        self._heads = np.concatenate(([0], np.cumsum(np.where(common, 0, held_by))))

    def _keep(self, unused: np.ndarray) -> None:
        """Leave out the entries of used documents, which are never looked for again."""
        kept = unused[self._doc]
        self._heads = np.concatenate(([0], np.cumsum(kept)))[self._heads]
        self._doc, self._weight = self._doc[kept], self._weight[kept]
        left = unused[self._columns]
        self._columns, self._table = self._columns[left], np.ascontiguousarray(self._table[:, left])
        self._documents = int(unused.sum())

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share tokens with ``seed``, the best by all of its distinct tokens first."""
        if 4 * np.count_nonzero(unused) < 3 * self._documents:
            self._keep(unused)
        own = self._terms[self._of_doc[seed] : self._of_doc[seed + 1]]
        rows = self._row[own]
        own = own[rows < 0]
        sizes = self._heads[own + 1] - self._heads[own]
        listed = np.repeat(self._heads[own + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        scores = np.bincount(self._doc[listed], self._weight[listed], len(unused)).astype(float)
        if self._scores is None:
            scores[self._columns] += self._table[rows[rows >= 0]].sum(axis=0)
        else:
            scores += self._scores[seed]
        docs, most = np.flatnonzero((scores > 0) & unused), 64
        while len(docs):  # a window takes few of them, so only the best are sorted at first
            own = scores[docs]
            best = own >= np.partition(own, -most)[-most] if most < len(docs) else np.ones(len(docs), bool)
            yield from docs[best][np.argsort(-own[best], kind="stable")].tolist()
            docs, most = docs[~best], 8 * most


def pack_shard(ids: np.ndarray, first: np.ndarray, size: int, corpus: Corpus | None = None) -> np.ndarray:
    """(document, start, length, sequence, offset) of each piece of one shard's documents, which are all if no ``corpus`` is given."""
    lengths = np.diff(first).tolist()
    unused = np.ones(len(lengths), bool)
    index = Index(ids, first, corpus or Corpus.of(np.split(ids, first[1:-1])))
    pieces, sequence, room, following, next_doc = [], 0, size, iter(()), 0
    while True:
        doc = next((d for d in following if unused[d]), None)
        if doc is None:
            while next_doc < len(lengths) and not unused[next_doc]:
                next_doc += 1
            if next_doc == len(lengths):
                break
            doc = next_doc
        unused[doc] = False
        opens, at = room == size, 0
        while at < lengths[doc]:
            length = min(room, lengths[doc] - at)
            pieces.append((doc, at, length, sequence, size - room))
            at, room = at + length, room - length
            if not room:
                sequence, room, opens = sequence + 1, size, True
        if opens and room < size:
            following = index.neighbours(doc, unused)
        elif room == size:
            following = iter(())
    return np.array(_cut_rest(pieces, sequence, size - room), np.int64).reshape(-1, 5)


def _cut_rest(pieces: list[tuple], last: int, tokens: int) -> list[tuple]:
    """The pieces of the unfilled ``last`` sequence dealt to sequences of the powers of two in ``tokens``."""
    out = [p for p in pieces if p[3] != last]
    sizes = [1 << b for b in reversed(range(tokens.bit_length())) if tokens >> b & 1]
    sequence, offset = last, 0
    for doc, at, length, _, _ in pieces[len(out) :]:
        while length:
            part = min(length, sizes[0] - offset)
            out.append((doc, at, part, sequence, offset))
            at, length, offset = at + part, length - part, offset + part
            if offset == sizes[0]:
                sizes, sequence, offset = sizes[1:], sequence + 1, 0
    return out


def pack_documents(
    df: DataFrame, tokenizer_path: str, end_id: int, size: int = SEQUENCE_TOKENS, shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pack every document, with ``end_id`` after it, into sequences of ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in its
    document, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Null text gives ``end_id`` alone; a text
    longer than a sequence runs on through the next ones. Repeated rows are
    packed as often as they occur. An empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch, most=TEXT_BYTES):
                found, first = encoder(tokenizer_path).encode(step.column("text"))
                ids = _narrow(np.insert(found, first[1:], IDS.type(end_id)))
                ends = first + np.arange(len(first))
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(step), [None, pa.py_buffer(ends * ids.itemsize), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [step.column("doc_id"), pa.array(np.diff(ends)), raw.cast(pa.binary())], names=["doc_id", "length", "ids"]
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()
        next_sequence = TaskContext.get().partitionId() << 36

        def packed(docs: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal next_sequence
            first = np.cumsum([0, *map(len, ids)])
            joined = np.concatenate(ids)
            doc, start, length, sequence, offset = pack_shard(joined, first, size, corpus).T
            begin = first[doc] + start
            moved = np.concatenate([joined[at : at + n] for at, n in zip(begin.tolist(), length.tolist(), strict=True)]).astype(IDS, copy=False)
            places = np.append(0, np.cumsum(length) * IDS.itemsize)
            raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(places), pa.py_buffer(moved)])
            columns = [
                pa.array(docs, pa.int64()).take(pa.array(doc)), start, length, raw.cast(pa.binary()),
                np.diff(first)[doc], sequence + next_sequence, offset,
            ]
            next_sequence += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        held, docs, ids, last = 0, [], [], None
        for batch in batches:
            for doc, shard, own in zip(batch.column("doc_id").to_pylist(), batch.column("shard").to_pylist(), _ids(batch), strict=True):
                if docs and (shard != last or held >= shard_tokens):
                    yield from _in_parts(packed(docs, ids))
                    held, docs, ids = 0, [], []
                docs.append(doc)
                ids.append(own)
                held, last = held + len(own), shard
        if docs:
            yield from _in_parts(packed(docs, ids))

    texts = documents(df, id_col, text_col)
    encoded = texts.withColumn("doc_id", texts["doc_id"].cast("long")).mapInArrow(encode, "doc_id long, length long, ids binary")
    tokens = save(encoded.withColumn("chance", F.rand(1)), "document-tokens")
    corpus = Corpus.count(tokens)
    return deal_to_shards(tokens, corpus, shard_tokens).select("doc_id", "length", "ids", "shard").mapInArrow(pack, PIECES)
