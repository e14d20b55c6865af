"""Runs of repeated words against comparing all words at all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidyflow.llm import periodic

SCHEMA = "doc_id long, text string, runs string, period string, word string"


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            agree = i + period < len(words) and words[i] == words[i + period]
            if agree and start is None:
                start = i
            elif not agree and start is not None:
                length, start_at, start = i - start + period, start, None
                if length >= max(6, 4 * period):
                    found.setdefault((start_at, length), period)
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repeating(seed: int, most: int) -> str:
    """A made-up text with stretches that repeat at random periods, some inside others."""
    chance = random.Random(seed)
    words: list[str] = []
    while len(words) < most:
        period = chance.choice([1, 2, 3, 7, 15, 16, 17, 31, 40, 70, 130])
        block = [chance.choice("abcdefgh") for _ in range(period)]
        if chance.random() < 0.3:
            block[period // 2 :] = block[:1] * (period - period // 2)
        words += (block * 12)[: chance.randint(period, 11 * period)]
        words += [str(chance.random()) for _ in range(chance.randint(0, 4))]
    return " ".join(words)


@pytest.mark.parametrize("tile_words", [1 << 16, 512])
def test_runs_and_what_they_leave(spark, tile_words):
    texts = [None, "", " \n ", "a", "a " * 5, "a " * 6, "a b " * 4, "a\tb\n" * 3, "é 漢 " * 9 + "é x", "a " * 3000, "ab " * 9 + "ba " * 9]
    texts += [repeating(seed, 900) for seed in range(12)] + [repeating(90, 9000)]
    rows = [(i, t, "r", "p", "w") for i, t in enumerate(texts)]
    rows += [rows[13], (13, "b b b b b b b", "r", "p", "w"), (None, "c " * 7, "r", "p", "w"), (None, None, "r", "p", "w")]
    expected = []
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = runs_of(words)
        expected.append((i, runs, collapsed(words, runs)))
    got = periodic.collapse_runs(spark.createDataFrame(rows, SCHEMA), tile_words).collect()
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in got), key=str) == sorted(expected, key=str)


def test_no_documents_give_no_rows(spark):
    assert periodic.collapse_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_agreements_match_their_definition():
    chance = np.random.default_rng(5)
    for _ in range(50):
        y = chance.integers(0, 2, 40).tolist()
        expected = [next((k for k in range(40 - d) if y[k] != y[k + d]), 40 - d) for d in range(1, 20)]
        assert periodic.agreements(y, 20)[1:].tolist() == expected
