"""Benchmark passages and learned word counts against plain Python over whole texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidyflow.llm import contamination, lattice

from corpus_rows import SCHEMA, prose, rows, tokenizer_path

ITEMS = [("i1", prose(99, 25)), ("i2", "one"), ("i3", prose(5, 10)), ("i4", "la " * 12), ("i5", "12, 34!"), ("i6", None), ("i7", "..."), ("i1b", prose(99, 25))]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def hits(text: str | None) -> tuple[int, list[int], list[str]]:
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, places, found = word.findall(lowered(text)), set(), set()
    for item, passage in ITEMS:
        own = word.findall(lowered(passage))
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                places.update(range(i, i + size))
                found.add(item)
    return len(words), sorted(places), sorted(found)


@pytest.mark.parametrize("per_pass", [100_000, 7])
def test_benchmark_hits_match_a_search_of_all_windows(spark, per_pass):
    docs, items = spark.createDataFrame(rows(), SCHEMA), spark.createDataFrame(ITEMS, "item_id string, text string")
    got = contamination.benchmark_hits(docs, items, windows_per_pass=per_pass).collect()
    found = {r.doc_id: (r.n_words, r.hit_words, r.items) for r in got}
    assert found == {i: hits(text) for i, text, *_ in rows()} and any(n for _, n, _ in found.values())


def test_no_documents_or_no_items_give_no_hits(spark):
    docs, items = spark.createDataFrame(rows(), SCHEMA), spark.createDataFrame(ITEMS, "item_id string, text string")
    assert contamination.benchmark_hits(docs.where("false"), items).collect() == []
    assert all(not r.hit_words and not r["items"] for r in contamination.benchmark_hits(docs, items.where("false")).collect())


@pytest.mark.parametrize("frequent", [200_000, 5, 0])
def test_base_scores_match_plain_word_counts(spark, frequent):
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lowered(text)), None] for i, text, *_ in rows()}  # None is the end
    learned = Counter(w for i, own in words.items() if i % 4 for w in own)
    total = sum(learned.values())
    got = lattice.score_documents(
        spark.createDataFrame(rows(), SCHEMA), F.col("doc_id") % 4 == 0, tokenizer_path(), class_col="lang", frequent_words=frequent, rounds=1
    ).collect()
    assert len(got) == len(words)
    for r in got:
        own = words[r.doc_id]
        base = sum(math.log10((learned[w] + 0.1) / (total + 0.1 * (len(learned) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(learned[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
