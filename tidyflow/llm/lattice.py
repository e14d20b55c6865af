"""Probability of documents under a subword model that sums over all segmentations.

The pieces are those of an existing tokenizer file. A word, with the space
before it, can be cut into pieces in many ways; its probability is the sum
over all of them, by a forward recursion in log space. Piece scores start
from the order of the vocabulary and are fitted to the distinct words of the
corpus by expectation-maximisation. A word that was learned is also a piece
of its own: its count, less a discount, adds to the sum, and the discounts
are what all other segmentations share. Labels of the documents learned from,
such as their language, give each class its own word counts on top of that. A
document's class isn't known when it is scored: its probability is the mean
over all classes by their size.

Everything is computed once per distinct word of the corpus, in parallel; a
document's score is then the sum over its words. The scores of the most
frequent words go to every task, the others are joined.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyflow.llm.hashing import MULTIPLIER, Words, owners, steps, text_bytes
from tidyflow.llm.tables import documents, save

#: Frequent words whose scores every task gets; the scores of all others are joined.
FREQUENT_WORDS = 200_000
FITTING_ROUNDS = 3
WORDS_AT_ONCE = 100_000
SMOOTHING = 0.1


@dataclass(frozen=True)
class Pieces:
    """Hashes of the vocabulary's pieces in ascending order, with their log probabilities.

    A word is one piece that ``opens`` (it has the space) and any number of
    others; after each piece it stops with probability exp(``stop``).
    ``lengths`` are those that occur among the pieces, in bytes, ascending.
    """

    hashes: np.ndarray
    opens: np.ndarray
    logs: np.ndarray
    stop: float
    lengths: np.ndarray

    @classmethod
    def weighted(cls, hashes: np.ndarray, opens: np.ndarray, weights: np.ndarray, lengths: np.ndarray) -> Pieces:
        """Probabilities in proportion to the weights, which are counts of pieces in words."""
        first, other = weights[opens].sum(), weights[~opens].sum()
        logs = np.log(weights / np.where(opens, first, first + other))
        return cls(hashes, opens, logs, float(np.log(first / (first + other))), lengths)


def _hashes(texts: np.ndarray) -> list[np.ndarray]:
    """For texts of one length, as rows of bytes: a hash of the first 0, 1, 2 ... bytes of each."""
    out = [np.zeros(len(texts), np.uint64)]
    for column in texts.T:
        out.append(out[-1] * MULTIPLIER + column + np.uint64(1))
    return out


def load_pieces(tokenizer_path: str) -> Pieces:
    """The lower-case pieces of a byte-level tokenizer file, scored by their rank in it."""
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    as_byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    found: dict[int, tuple[bool, float, int]] = {}
    for piece, rank in vocabulary.items():
        raw = bytes(as_byte.get(c, 0) for c in piece)
        inner = raw[1:] if raw[:1] == b" " else raw
        if raw and raw == raw.lower() and len(inner.split()) == bool(inner) and inner == inner.strip():
            found[int(_hashes(np.frombuffer(raw, np.uint8)[None])[-1][0])] = (raw[:1] == b" ", 1 / (rank + 10), len(raw))
    hashes = np.array(sorted(found), np.uint64)
    opens, weights, lengths = zip(*(found[h] for h in hashes.tolist()), strict=True)
    return Pieces.weighted(hashes, np.array(opens), np.array(weights), np.unique(lengths))


class Lattice:
    """All segmentations of words of one length, each word with the space before it."""

    def __init__(self, words: np.ndarray, pieces: Pieces):
        self.length, self.stop = words.shape[1], pieces.stop
        prefix, power = _hashes(words), np.cumprod(np.full(self.length, MULTIPLIER))
        self.arcs: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[]]
        self.forward = [np.zeros(len(words))]
        for end in range(1, self.length + 1):
            arcs, total = [], np.full(len(words), -np.inf)
            for start in (end - pieces.lengths[pieces.lengths <= end]).tolist():
                h = prefix[end] - prefix[start] * power[end - start - 1]
                at = np.minimum(np.searchsorted(pieces.hashes, h), len(pieces.hashes) - 1)
                is_piece = (pieces.hashes[at] == h) & (pieces.opens[at] == (start == 0))
                if is_piece.any():
                    score = np.where(is_piece, pieces.logs[at], -np.inf)
                    total = np.logaddexp(total, self.forward[start] + score)
                    arcs.append((start, at, score))
            self.arcs.append(arcs)
            self.forward.append(total)

    @property
    def log_probability(self) -> np.ndarray:
        return self.forward[-1] + self.stop

    def add_counts(self, counts: np.ndarray) -> None:
        """Add to ``counts`` how often each piece is expected in these words."""
        n = len(self.forward[0])
        backward = [np.full(n, -np.inf) for _ in range(self.length)] + [np.zeros(n)]
        for end in range(self.length, 0, -1):
            for start, at, score in self.arcs[end]:
                through = score + backward[end]
                share = np.exp(self.forward[start] + through - self.forward[-1])
                counts += np.bincount(at, share, len(counts))
                backward[start] = np.logaddexp(backward[start], through)


def _lattices(words: pa.Array, pieces: Pieces) -> Iterator[tuple[np.ndarray, Lattice]]:
    """The numbers of the words of each length, and their lattice."""
    data, starts = text_bytes(words)
    lengths = np.diff(starts)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        for some in np.array_split(rows, 1 + len(rows) * length // (1 << 18)):
            letters = np.full((len(some), length + 1), 32, np.uint8)
            letters[:, 1:] = data[starts[some][:, None] + np.arange(length)]
            yield some, Lattice(letters, pieces)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= WORDS_AT_ONCE:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def count_words(texts: DataFrame, classes: int) -> DataFrame:
    """How often each word occurs: ``total``, ``learned``, and of these ``class_1`` and so on by the texts' class.

    ``texts`` has ``class``: null for a text that isn't learned from, 0 for none of the classes.
    """
    names = ["total", "learned", *(f"class_{k}" for k in range(1, classes + 1))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch, most=16 << 20):
                words = Words(step.column("text"), lower=True)
                if not len(words.hashes):
                    continue
                kind = step.column("class").fill_null(-1).to_numpy()[owners(words.first)]
                hashes, where, word = np.unique(words.hashes, return_index=True, return_inverse=True)
                counts = np.bincount(word * (classes + 2) + kind + 1, minlength=len(hashes) * (classes + 2)).reshape(len(hashes), -1)
                raw, starts, ends = words.data.tobytes(), words.starts[where].tolist(), words.ends[where].tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        pa.array([raw[a:b] for a, b in zip(starts, ends, strict=True)], pa.binary()).cast(pa.string()),
                        pa.array(counts.sum(1)), pa.array(counts[:, 1:].sum(1)), *map(pa.array, counts[:, 2:].T.copy()),
                    ],
                    names=["hash", "word", *names],
                )

    schema = ", ".join(["hash long", "word string", *(f"{n} long" for n in names)])
    return texts.select("class", "text").mapInArrow(count, schema).groupBy("hash", "word").agg(*(F.sum(n).alias(n) for n in names))


def fit_pieces(words: DataFrame, pieces: Pieces) -> Pieces:
    """One round of expectation-maximisation over the distinct learned words."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pieces.hashes))
        for batch in _gathered(batches):
            for _, lattice in _lattices(batch.column("word"), pieces):
                lattice.add_counts(counts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["piece", "count"])

    learned = words.where("learned > 0").select("word")
    expected = learned.mapInArrow(expect, "piece long, count double").groupBy("piece").agg(F.sum("count").alias("count"))
    counts = np.full(len(pieces.hashes), SMOOTHING)
    for row in expected.collect():
        counts[row["piece"]] += row["count"]
    return Pieces.weighted(pieces.hashes, pieces.opens, counts, pieces.lengths)


@dataclass(frozen=True)
class Counts:
    """What is known of one class of learned texts: its tokens, and how much a word's count is reduced."""

    tokens: int
    discount: float
    shared: float

    @classmethod
    def of(cls, tokens: int, words: int, once: int, twice: int) -> Counts:
        """The share of new words, as seen from those that occur once or twice, is taken off the others."""
        discount = (once + 1) / (once + 2 * twice + 2)
        return cls(tokens, discount, (discount * words + SMOOTHING) / (tokens + 2 * SMOOTHING))

    def with_own(self, counts: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Log probabilities from these counts, with ``others`` for the shared part."""
        own = np.maximum(counts - self.discount, 0) / max(1, self.tokens)
        logs = np.log(own, out=np.full(len(own), -np.inf), where=own > 0)
        return np.logaddexp(others + np.log(self.shared), logs)


def _word_scores(words: DataFrame, pieces: Pieces, counts: list[Counts]) -> DataFrame:
    """Each word's natural log probability in all learned texts (``score_0``) and in each class."""
    scores = [f"score_{k}" for k in range(len(counts))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            logs = np.zeros(len(batch))
            for rows, lattice in _lattices(batch.column("word"), pieces):
                logs[rows] = lattice.log_probability
            found = [counts[0].with_own(batch.column("learned").to_numpy(), logs)]
            for k, own in enumerate(counts[1:], 1):
                found.append(own.with_own(batch.column(f"class_{k}").to_numpy(), found[0]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("hash", "learned", "total")), *map(pa.array, found)],
                names=["hash", "learned", "total", *scores],
            )

    return words.mapInArrow(score, ", ".join(["hash long, learned long, total long", *(f"{n} double" for n in scores)]))


def _most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The words with the largest ``total``, at most ``most``: all down to some total, found from counts of totals."""
    size = F.floor(16 * F.log2("total")).alias("size")
    room, least = most, None
    for row in sorted(words.groupBy(size).count().collect(), reverse=True):  # a thousand rows at most
        if row["count"] > room:
            break
        room, least = room - row["count"], row["size"]
    return words.where(F.lit(False)) if least is None else words.where(size >= least)


def score_documents(
    df: DataFrame, held_out: Column, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    class_col: str | None = None, frequent_words: int = FREQUENT_WORDS, rounds: int = FITTING_ROUNDS, least_class_share: float = 0.0,
) -> DataFrame:
    """Log probabilities of whole texts under a model learned from the rows where ``held_out`` is false.

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case; each text has an end after them, which counts as a token.
    ``class_col`` may name a label of few values; it is read only where
    ``held_out`` is false. Each label has word counts of its own, unless it has
    less than ``least_class_share`` of the learned rows. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that were learned), ``train_tokens``, ``base_score``
    (log10 probability under smoothed word counts) and ``score`` (under the
    subword model). Null text has only an end; a null ``held_out`` counts as
    false. If nothing can be learned, the scores rest on the smoothing and
    the vocabulary's order.
    """
    held = df.select(
        df[id_col].alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(df[text_col], F.lit("")).alias("text"),
        (df[class_col].cast("string") if class_col else F.lit(None).cast("string")).alias("label"),
    )
    learn = held.where(~F.col("held_out"))
    ends = learn.count()
    least = max(1, least_class_share * ends)
    sizes = learn.where("label is not null").groupBy("label").count().where(F.col("count") >= least).orderBy("label").collect()
    number = F.coalesce(*(F.when(F.col("label") == r["label"], F.lit(k)) for k, r in enumerate(sizes, 1)), F.lit(0))
    texts = held.withColumn("class", F.when(~F.col("held_out"), number)).drop("label")

    words = save(count_words(texts, len(sizes)), "word-counts")
    columns = ["learned", *(f"class_{k}" for k in range(1, len(sizes) + 1))]
    sums = words.agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in columns),
        *(F.count_if(test) for c in columns for test in (F.col(c) > 0, F.col(c) == 1, F.col(c) == 2)),
    ).first()
    docs = [ends, *(r["count"] for r in sizes)]
    counts = [Counts.of(sums[k] + docs[k], *sums[len(docs) + 3 * k :][:3]) for k in range(len(docs))]
    tokens, distinct = counts[0].tokens, sums[len(docs)] + (ends > 0)
    pieces = load_pieces(tokenizer_path)
    for _ in range(rounds if tokens else 0):
        pieces = fit_pieces(words, pieces)

    unit = float(np.log10(tokens + SMOOTHING * (distinct + 1)))
    sums_of = ["known", "base", *(f"score_{k}" for k in range(len(docs)))]
    scores = save(
        _word_scores(words, pieces, counts)
        .withColumn("known", (F.col("learned") > 0).cast("double"))
        .withColumn("base", F.log10(F.col("learned") + SMOOTHING) - unit)
        .select("hash", "total", *sums_of),
        "word-scores",
    )
    frequent = _most_frequent(scores, frequent_words).drop("total").toPandas().sort_values("hash")
    table = {c: frequent[c].to_numpy() for c in ("hash", *sums_of)}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch):
                found = Words(step.column("text"), lower=True)
                word, text, n = found.hashes.view(np.int64), owners(found.first), len(step)
                at = np.minimum(np.searchsorted(table["hash"], word), max(0, len(table["hash"]) - 1))
                here = table["hash"][at] == word if len(table["hash"]) else np.zeros(len(word), bool)
                rest = np.concatenate(([0], np.cumsum(np.bincount(text[~here], minlength=n))))
                yield pa.RecordBatch.from_arrays(
                    [
                        step.column("doc_id"), step.column("held_out"), pa.array(np.diff(found.first)),
                        *(pa.array(np.bincount(text[here], table[c][at[here]], n).astype(float)) for c in sums_of),
                        pa.ListArray.from_arrays(pa.array(rest.astype(np.int32)), pa.array(word[~here])),
                    ],
                    names=["doc_id", "held_out", "n_words", *sums_of, "rest"],
                )

    schema = [f"doc_id {dict(texts.dtypes)['doc_id']}", "held_out boolean", "n_words long", *(f"{c} double" for c in sums_of), "rest array<long>"]
    rows = save(
        texts.select("doc_id", "held_out", "text")
        .mapInArrow(add_up, ", ".join(schema))
        .withColumn("row", F.monotonically_increasing_id()),
        "document-scores",
    )
    rare = (
        rows.select("row", F.explode("rest").alias("hash"))
        .join(scores.drop("total"), "hash")
        .groupBy("row")
        .agg(*(F.sum(c).alias(f"rare_{c}") for c in sums_of))
    )

    def total(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))

    share = [(n + 1) / (ends + len(docs)) for n in (ends - sum(docs[1:]), *docs[1:])]
    by_class = [total(f"score_{k}") + float(np.log(share[k])) for k in range(len(docs))]
    best = F.greatest(*by_class, F.lit(float("-inf"))) if len(docs) > 1 else by_class[0]
    end = float(np.log((ends + SMOOTHING) / (tokens + 2 * SMOOTHING)))
    return rows.drop("rest").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (total("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (total("base") + float(np.log10(ends + SMOOTHING)) - unit).alias("base_score"),
        ((best + F.log(sum((F.exp(x - best) for x in by_class), F.lit(0.0))) + end) / float(np.log(10))).alias("score"),
    )
