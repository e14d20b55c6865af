"""Exact copies, similar documents, repeated passages and strings, against brute force."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tidyflow.llm import naming, passages, similar, substrings
from tidyflow.sources.workspace import shared_root

from corpus_rows import SCHEMA, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def test_exact_copies_share_the_smallest_id(docs):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in naming.exact_duplicates(docs).collect()}
    assert got == expected


def test_names_tell_long_texts_apart_by_any_block(spark):
    texts = ["a" * 40, "a" * 39 + "b", "b" + "a" * 39, "a" * 41, "a" * 40, ""]
    found = naming.text_identities(spark.createDataFrame(list(enumerate(texts)), "row long, text string"), block_bytes=3).collect()
    names = {r.row: (r.level, r.name) for r in found}
    assert names[0] == names[4] and len(set(names.values())) == 5


def test_repeated_rows_keep_one(spark):
    twice = spark.createDataFrame([(7, "x"), (7, "x"), (None, "x")], "doc_id long, text string")
    assert sorted((r.keep_id, r.group_size, r.kept) for r in naming.exact_duplicates(twice).collect()) == [
        (7, 3, False), (7, 3, False), (7, 3, True)
    ]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_reach_the_smallest_id(docs, size, percent):
    sets = {}
    for i, text, *_ in rows():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    reach = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    reach[a] = min(reach[a], reach[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.link_similar(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), reach[i]) for i in sets}


def test_similar_documents_store_their_prefixes_once(spark, docs):
    root = Path(urlparse(shared_root(spark)).path)
    before = set(root.iterdir())
    similar.link_similar(docs).collect()
    stored = [p.name for p in set(root.iterdir()) - before if "shingles" in spark.read.parquet(str(p)).columns]
    assert len(stored) == 1


def test_passages_go_from_later_documents(docs):
    words = {i: WORD.findall(t or "") for i, t, *_ in rows()}
    first: dict[tuple, int] = {}
    for i, own in words.items():
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), i)
    got = {r.doc_id: (r.n_words, r.text) for r in passages.remove_repeated_passages(docs).collect()}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(50)}
        assert got[i] == (len(own), " ".join(w for k, w in enumerate(own) if k not in gone))


def test_strings_go_wherever_they_repeat(docs):
    raw = {i: (t or "").encode() for i, t, *_ in rows()}
    counts = Counter(x[k : k + 200] for x in raw.values() for k in range(len(x) - 199))
    got = {r.doc_id: bytes(r.kept) for r in substrings.remove_repeated_strings(docs).collect()}
    for i, x in raw.items():
        gone = {k + j for k in range(len(x) - 199) if counts[x[k : k + 200]] > 1 for j in range(200)}
        assert got[i] == bytes(b for k, b in enumerate(x) if k not in gone)


@pytest.mark.parametrize(
    "job", [naming.exact_duplicates, similar.link_similar, passages.remove_repeated_passages, substrings.remove_repeated_strings]
)
def test_empty_table_gives_empty_result(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cover_holds_every_difference():
    cover = passages.WORD_COVER
    assert {(a - b) % cover.period for a in cover.places for b in cover.places} == set(range(cover.period))
