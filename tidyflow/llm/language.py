"""Language identification with a string kernel over blended n-gram spectra.

Two texts are alike by the byte n-grams (1 to 4 bytes) that both contain,
counted once, over the geometric mean of the numbers each contains. Sampled
documents serve as Nyström landmarks: a text is described by its kernel
values with them, and one ridge regression per language separates it from
the rest. All of this is linear in the presence of n-grams, so a batch of
texts is scored by one matrix product.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyflow.llm.hashing import LOWER_CASE, MULTIPLIER, mixed, owners, steps, text_bytes
from tidyflow.llm.tables import documents

UNDETERMINED = "und"
#: n-grams are hashed to 2**SLOT_BITS slots.
SLOT_BITS = 15
LONGEST_GRAM = 4
#: Documents per language that are learned from, about; the first share of them are landmarks.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 300
RIDGE = 1e-3
SHARPNESS = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """The languages in order, and for each n-gram slot its weight for each of them."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


#: For texts of which no language is known: each with a letter is of the one language "unknown".
ANY_LANGUAGE = LanguageModel(["unknown"], np.zeros((1 << SLOT_BITS, 1), np.float32), np.zeros(1))


def _presence(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """For each text, which n-gram slots occur in it, as 0 and 1."""
    texts = len(text_starts) - 1
    found = np.zeros((texts, 1 << SLOT_BITS), np.float32)
    text = owners(text_starts)
    code = np.zeros(len(data), np.uint64)
    for n in range(1, LONGEST_GRAM + 1):
        code = code[: len(data) - n + 1] * np.uint64(256) + data[n - 1 :]
        if not len(code):
            break
        slot = (mixed((code + np.uint64(n)) * MULTIPLIER) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        inside = text[: len(slot)] == text[n - 1 :]
        found.reshape(-1)[(text[: len(slot)] << SLOT_BITS)[inside] + slot[inside]] = 1
    return found


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Few enough texts at a time that their presence fits in some ten megabytes."""
    for step in steps(batch, most=1 << 20):
        for at in range(0, len(step), 128):
            yield step.slice(at, 128)


def _sample(labelled: DataFrame, per_language: int) -> list[tuple[str, bytes]]:
    """About ``per_language`` documents of each language, chosen by a hash of their ids, as packed presence."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _groups(batch):
                data, text_starts = text_bytes(group.column("text"))
                rows = np.packbits(_presence(LOWER_CASE[data], text_starts).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [group.column("doc_id").cast(pa.string()), group.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["doc_id", "lang", "slots"],
                )

    chosen = labelled.where(chance < share[F.col("lang")]).select("doc_id", "lang", "text")
    rows = chosen.mapInArrow(features, "doc_id string, lang string, slots binary").collect()
    return [(r["lang"], r["slots"]) for r in sorted(rows, key=lambda r: (_shuffled(r["doc_id"]), r["slots"]))]


def _shuffled(value: str | None) -> int:
    """A stable shuffle of ids."""
    return zlib.crc32(f"order {value}".encode())


def train(
    df: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
    per_language: int = SAMPLE_PER_LANGUAGE, landmarks: int = LANDMARKS,
) -> LanguageModel | None:
    """Learn from a bounded sample of the labelled rows of ``df``; None if no row has a label."""
    labelled = df.select(df[id_col].alias("doc_id"), df[text_col].alias("text"), df[lang_col].cast("string").alias("lang"))
    sample = _sample(labelled.where("text <> '' and lang is not null"), per_language)
    if not sample:
        return None
    languages = sorted({lang for lang, _ in sample})
    x = np.array([np.unpackbits(np.frombuffer(s, np.uint8)) for _, s in sample], np.float32)
    x /= np.sqrt(x.sum(axis=1, keepdims=True))
    marks = x[:landmarks]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    solid = values > 1e-6 * values[-1]
    root = vectors[:, solid] / np.sqrt(values[solid])
    z = (x @ marks.T) @ root
    target = np.where(np.array([lang for lang, _ in sample])[:, None] == np.array(languages), 1.0, -1.0)
    share = 1 / np.maximum(1, (target > 0).sum(axis=0))
    weight = share[np.argmax(target, axis=1)][:, None]
    mean, aim = (z * weight).sum(0) / weight.sum(), (target * weight).sum(0) / weight.sum()
    centred = z - mean
    solution = np.linalg.solve(
        (centred * weight).T @ centred + RIDGE * weight.sum() * np.eye(z.shape[1]), (centred * weight).T @ (target - aim)
    )
    return LanguageModel(languages, (marks.T @ (root @ solution)).astype(np.float32), aim - mean @ solution)


def identify(df: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the model's share of
    belief in it from 0 to 1. A text that is null or has no letter gets
    ``und`` and 0, and so does every text if there is no model.
    """
    languages = np.array([*(model.languages if model else []), UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _groups(batch):
                data, text_starts = text_bytes(group.column("text"))
                best, score = np.full(len(group), len(languages) - 1), np.zeros(len(group))
                if model:
                    present = _presence(LOWER_CASE[data], text_starts)
                    margins = (present @ model.weights) / np.sqrt(np.maximum(1, present.sum(axis=1)))[:, None] + model.bias
                    belief = np.exp(SHARPNESS * (margins - margins.max(axis=1, keepdims=True)))
                    letters = np.array([any(map(str.isalpha, x)) for x in group.column("text").to_pylist()], bool)
                    best = np.where(letters, margins.argmax(axis=1), best)
                    score = np.where(letters, 1 / belief.sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [group.column("doc_id"), pa.array(languages[best].tolist(), pa.string()), pa.array(score, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    texts = documents(df, id_col, text_col)
    return texts.mapInArrow(predict, f"doc_id {dict(texts.dtypes)['doc_id']}, lang_pred string, score double")
