"""The audit of filter orders against applying the filters in turn."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tidyflow.llm import filter_audit

from corpus_rows import prose

SCHEMA = "doc_id long, text string, source string, fails string, part string"
LABELS = "doc_id long, quality int, toxic int"


def corpus() -> tuple[list[tuple], list[tuple]]:
    """Made-up documents that fail every combination of filters, and labels for some."""
    good = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", good, good, good + " #", good.upper(), "la " * 60, "LA " * 60 + "%", "LA", "LA", prose(1, 70), good.replace("w", "é"), "x" * 5000]
    docs = [(i, t, ["web", None, "", "books"][i % 4], "x", "y") for i, t in enumerate(texts)]
    docs += [docs[3], (None, good, "web", "x", "y"), (99, good, "web", "x", "y")]
    return docs, [(0, 1, 0), (3, 1, 1), (3, 0, None), (5, 0, 1), (6, None, 1), (99, 1, 0), (None, 1, 1), (1000, 1, 1)]


def failures(docs: list[tuple]) -> dict[int, str]:
    out = {}
    for row, (i, text, *_) in enumerate(docs):
        text = text or ""
        words = text.split()
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in docs),
        }
        out[row] = "".join(k for k, v in failed.items() if v)
    return out


def test_every_step_of_every_order(spark):
    docs, labels = corpus()
    failed = failures(docs)
    good, toxic = ({i for i, *v in labels if v[k] == 1 and i is not None} for k in (0, 1))
    parts = defaultdict(list)
    for row, (i, _, source, *_) in enumerate(docs):
        parts[source or ""].append((failed[row], i in good, i in toxic))
    expected = []
    for part, rows in parts.items():
        value, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                value[name] += len(gone)
                redundant = sum(name in r[0] for r in rows) - len(gone)
                alone = sum(r[0] == name for r in rows)
                steps.append((name, (part, "".join(order), step, len(left), len(gone), redundant, alone, sum(r[1] for r in gone), sum(r[2] for r in gone))))
        expected += [(*row, value[name]) for name, row in steps]
    got = filter_audit.audit_text_filters(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, LABELS))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_no_documents_give_no_rows(spark):
    got = filter_audit.audit_text_filters(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS))
    assert got.collect() == [] and got.columns[:3] == ["part", "filter_order", "step"]


@pytest.mark.parametrize("filters", [1, 3])
def test_wide_sums_keep_their_fields_apart(filters):
    counters = filter_audit.wide_counters(filters)
    many = (1 << 40) + 1
    removed, total = filter_audit.unpacked(sum(many * c for c in counters), filters)
    assert total == many * 2**filters
    # half of all sets fail the first filter, half of the others the second, and so on
    assert removed.tolist() == [[many * 2 ** (filters - 1 - s) for s in range(filters)]] * len(removed)
