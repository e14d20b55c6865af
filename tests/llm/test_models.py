"""Token files, packing, document probabilities, languages, private data and benchmark overlap."""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidyflow.llm import contamination, language, lattice, packing, private_data, tokens, wavelet
from tidyflow.llm.tokens import IDS, TextEncoder

from corpus_rows import SCHEMA, prose, rows, tokenizer_path


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def plain_ids():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer_path()).encode_batch([r[1] or "" for r in rows()], add_special_tokens=False)
    return {r[0]: x.ids for r, x in zip(rows(), found, strict=True)}


def test_encoder_cuts_only_where_the_tokenizer_does(plain_ids):
    ids, first = TextEncoder(tokenizer_path()).encode(pa.array([r[1] for r in rows()]))
    assert {i: ids[a:b].tolist() for i, a, b in zip(plain_ids, first[:-1], first[1:], strict=True)} == plain_ids


def test_encoder_gives_the_same_ids_when_words_are_forgotten_or_share_a_slot(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(tokens, "SLOT_BITS", 3)
    encoder = TextEncoder(tokenizer_path())
    for i, text, *_ in [*rows(), *rows()]:
        assert encoder.encode(pa.array([text, text], pa.string()))[0].tolist() == 2 * plain_ids[i]


def test_words_after_any_white_space_are_encoded_together(monkeypatch):
    encoder, given = TextEncoder(tokenizer_path()), []
    plain = encoder._plain
    monkeypatch.setattr(encoder, "_plain", lambda texts: given.extend(texts) or plain(texts))
    encoder.encode(pa.array(["".join(f"\nline{a}{b}" for a in "abcdefghij" for b in "abcdefghijklmnopqrst")]))
    assert len(given) == 2


def test_wavelet_matrix_answers_from_its_planes():
    ids = np.random.default_rng(3).integers(0, 30, 6000).astype(IDS) * 1000
    matrix, plain = wavelet.WaveletMatrix.of(ids), ids.tolist()
    assert matrix.ids().tolist() == plain
    for at in range(0, 6000, 331):
        before = plain[:at].count(plain[at])
        assert (matrix[at], matrix.count(plain[at], 0, at), matrix.find(plain[at], before)) == (plain[at], before, at)
    assert matrix.count(7) == 0 and matrix.find(7, 0) == -1


def test_token_shards_round_trip(spark, docs, scratch, plain_ids):
    wavelet.write_token_shards(docs, f"{scratch}/shards", tokenizer_path(), end_id=0, shard_tokens=500)
    start = 0
    for r in sorted(wavelet.read_tokens(spark, f"{scratch}/shards").collect(), key=lambda r: r.doc_id):
        assert (r.start, np.frombuffer(r.ids, IDS).tolist()) == (start, [*plain_ids[r.doc_id], 0])
        start += r.n_tokens


def test_packing_places_every_token_once_without_padding(docs, plain_ids):
    pieces = packing.pack_documents(docs, tokenizer_path(), end_id=1, size=256).collect()
    found: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for p in pieces:
        found.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, IDS).tolist()))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {i: sum((ids for _, ids in sorted(x)), []) for i, x in found.items()} == {i: [*ids, 1] for i, ids in plain_ids.items()}
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 256 and total.bit_count() == 1


@pytest.mark.parametrize(("end_id", "width"), [(1, 2), (70_000, 4)])
def test_packing_holds_ids_in_as_few_bytes_as_they_need(docs, plain_ids, monkeypatch, end_id, width):
    saved, save = [], packing.save
    monkeypatch.setattr(packing, "save", lambda df, label: saved.append(save(df, label)) or saved[-1])
    found: dict[int, list] = {}
    for p in packing.pack_documents(docs, tokenizer_path(), end_id=end_id, size=256).collect():
        found.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, IDS).tolist()))
    assert {i: sum((ids for _, ids in sorted(x)), []) for i, x in found.items()} == {i: [*ids, end_id] for i, ids in plain_ids.items()}
    assert saved[0].where(f"octet_length(ids) != {width} * length").isEmpty()


def test_packing_puts_related_documents_together():
    topics = [np.arange(t, t + 40) for t in (0, 1000)]
    ids = [topics[i % 2] for i in range(8)]
    pieces = packing.pack_shard(np.concatenate(ids).astype(IDS), np.cumsum([0, *map(len, ids)]), 160)
    assert [{int(d) % 2 for d, *_, s, _ in pieces if s == n} for n in (0, 1)] == [{0}, {1}]


def test_packing_finds_related_documents_anywhere_in_the_corpus(spark):
    # Made-up topics, each with words of its own; the documents of one lie far apart.
    topics = [[f"{a}{b}{t}" for a in "bdfg" for b in "aeiou"] for t in ("lor", "mun", "pex", "qit")]
    data = [(i, " ".join(topics[i % 4][j % 20] for j in range(i, i + 18))) for i in range(400)]
    df = spark.createDataFrame(data, "doc_id long, text string").repartition(40)
    pieces = packing.pack_documents(df, tokenizer_path(), end_id=1, size=256, shard_tokens=6000).collect()
    topics_of: dict[int, set] = {}
    for p in pieces:
        topics_of.setdefault(p.sequence_id, set()).add(p.doc_id % 4)
    assert len({p.sequence_id >> 36 for p in pieces}) > 1
    assert sum(len(x) == 1 for x in topics_of.values()) >= 0.8 * len(topics_of)


@pytest.mark.parametrize("together", [0, 4096])
def test_neighbours_are_ranked_by_all_tokens_of_the_seed(together, monkeypatch):
    monkeypatch.setattr(packing, "SCORED_TOGETHER", together)
    chance = np.random.default_rng(5)
    docs = [np.unique(chance.integers(0, 300, 60)).astype(IDS) for _ in range(200)]
    corpus, unused = packing.Corpus.of(docs), np.ones(200, bool)
    index = packing.Index(np.concatenate(docs), np.cumsum([0, *map(len, docs)]), corpus)
    for seed in range(0, 200, 3):
        unused[seed] = False
        scores = {}
        for i in np.flatnonzero(unused).tolist():
            norm = packing.K1 * (1 - packing.B + packing.B * len(docs[i]) * 200 / corpus.tokens)
            scores[i] = corpus.idf[np.intersect1d(docs[seed], docs[i])].sum() * (packing.K1 + 1) / (1 + norm)
        found = list(index.neighbours(seed, unused))
        assert sorted(found) == [i for i, s in scores.items() if s > 0]
        assert [scores[i] for i in found] == pytest.approx(sorted((s for s in scores.values() if s > 0), reverse=True))


def test_word_probability_sums_over_all_segmentations():
    pieces = lattice.load_pieces(tokenizer_path())
    score = {h: (o, s) for h, o, s in zip(pieces.hashes.tolist(), pieces.opens.tolist(), pieces.logs.tolist(), strict=True)}

    @cache
    def total(word: bytes, opens: bool = True) -> float:
        if not word and not opens:
            return math.exp(pieces.stop)
        found = ((i, int(lattice._hashes(np.frombuffer(word[:i], np.uint8)[None])[-1][0])) for i in range(1, len(word) + 1))
        return sum(math.exp(score[h][1]) * total(word[i:], False) for i, h in found if h in score and score[h][0] == opens)

    words = ["the", "kalomi", "é", "aaaa", "international", "administrations"]
    for numbers, found in lattice._lattices(pa.array(words), pieces):
        for i, log in zip(numbers, found.log_probability, strict=True):
            assert log == pytest.approx(math.log(total(b" " + words[i].encode())))


def test_scores_prefer_text_like_the_learned(spark):
    known = [(i, prose(i, 60), i % 10 == 0) for i in range(60)]
    odd = [(100, " ".join(prose(7, 60)[::-1].split()), True), (101, None, True)]
    df = spark.createDataFrame(known + odd, "doc_id long, text string, held boolean")
    got = {r.doc_id: r for r in lattice.score_documents(df, F.col("held"), tokenizer_path(), frequent_words=5).collect()}
    assert len(got) == 62 and got[101].n_tokens == 1 and got[0].train_tokens == 54 * 61
    assert got[0].score / got[0].n_tokens > got[100].score / got[100].n_tokens


def test_language_of_held_out_texts(spark):
    # Made-up languages of different syllables.
    def say(seed, lang):
        return prose(seed, 30) if lang == "aa" else prose(seed, 30).translate(str.maketrans("klmnrstv", "bcdfghjp"))

    data = [(i, say(i, lang), lang if i < 60 else None) for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    df = spark.createDataFrame([*data, (90, None, None), (91, "12 !?", "aa")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(df, language.train(df)).collect()}
    assert [got[i] for i in range(60, 80)] == ["aa", "bb"] * 10 and got[90] == got[91] == "und"
    assert {r.lang_pred for r in language.identify(df, None).collect()} == {"und"}


def test_private_data_in_plain_form_and_by_votes(spark):
    # Made-up addresses, numbers and keys.
    text = "Ask jo@mail.example or +1 (555) 010-9999 from 10.0.0.300, 10.0.0.7; card 4111 1111 1111 1111. password=9f8e7d6c5b4a39281706"
    df = spark.createDataFrame([(1, text), (2, "Version 2024 of page 12"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, text[s.start : s.end], s.plain) for s in r.spans] for r in private_data.find_private_data(df).collect()}
    assert got == {
        1: [
            ("email", "jo@mail.example", True), ("ip", "10.0.0.7", True), ("card", "4111 1111 1111 1111", True),
            ("phone", "+1 (555) 010-9999", True), ("secret", "9f8e7d6c5b4a39281706", False),
        ],
        2: [],
        3: [],
    }


def test_credentials_without_a_digit_are_judged(spark):
    # Made-up passwords and keys.
    texts = ["password=CorrectHorse", 'Secret: "open-sesame", he said', "The key to it: patience", "One keyword of many"]
    found = [[t[a:b] for _, a, b, *_ in private_data.candidates(t, [])] for t in texts]
    assert found == [["CorrectHorse"], ["open-sesame"], [], []]
    df = spark.createDataFrame([(1, texts[0]), (2, texts[3])], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in private_data.find_private_data(df).collect()}
    assert got == {1: [("secret", 9, 21)], 2: []}


def test_benchmark_windows_in_documents(spark):
    item = prose(50, 14)
    items = spark.createDataFrame([(1, item), (2, "Short one!"), (3, None), (4, " ... ")], "item_id long, text string")
    texts = ["x " + item.upper().replace(" ", ", ") + " y", " ".join(item.split()[:9]), "a short-one", None, " ".join(item.split()[3:13]) * 1]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for windows in (100_000, 2):
        got = {r.doc_id: (r.hit_words, r.items) for r in contamination.benchmark_hits(df, items, windows_per_pass=windows).collect()}
        assert got == {0: (list(range(1, 15)), ["1"]), 1: ([], []), 2: ([1, 2], ["2"]), 3: ([], []), 4: (list(range(10)), ["1"])}
