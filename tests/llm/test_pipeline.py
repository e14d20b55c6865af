"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest

import corpus_pipeline

from tidyflow.llm.tables import save, save_alone

from corpus_rows import prose


@pytest.mark.parametrize("label", [None, "und", "aa"])
def test_texts_with_a_letter_stay_whatever_their_labels(spark, label):
    data = [(1, "some words", label), (2, None, label), (3, "12 !?", label), (4, "é", label), (5, "", label)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4] and kept.columns == docs.columns


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark, scratch):
    item = prose(50, 12)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def kept(stage, data):
        docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, scratch).collect()), key=str)

    good, other = "some words", "further words"
    mixed = [(None, good, None), (None, "12", None), (1, other, None), (1, "!?", None)]
    assert kept(corpus_pipeline.keep_known_languages, mixed) == [(1, other), (None, good)]
    copies = [(None, good, None), (None, good, None), (2, good, None), (2, other, None), (None, other, None)]
    assert kept(corpus_pipeline.drop_exact_copies, copies) == [(2, other), (2, good)]
    leaks = [(None, good, None), (None, f"x {item}", None), (3, item, None), (3, other, None)]
    assert kept(corpus_pipeline.drop_benchmark_passages, leaks) == [(3, other), (None, good)]


def test_near_copies_keep_the_smallest_id(spark):
    words = prose(60, 80).split()
    near, apart = " ".join([*words[:-1], "changed"]), prose(61, 80)
    docs = spark.createDataFrame([(5, near), (3, " ".join(words)), (8, apart), (9, None), (None, near)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [3, 8, 9]


def test_only_the_last_table_of_a_step_stays(spark):
    seen = []

    def doubled():
        inner = save_alone(lambda: save(spark.range(3), "first"), "second")
        seen.extend(inner.inputFiles())
        return inner.selectExpr("2 * id as id")

    before = save(spark.range(2), "earlier")
    last = save_alone(doubled, "last")
    assert sorted(r.id for r in last.collect()) == [0, 2, 4] and before.count() == 2
    assert seen and not any(os.path.exists(urlparse(path).path) for path in seen)
