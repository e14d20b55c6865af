"""Personal data and credentials in text: fixed patterns, and a classifier taught by votes.

E-mail and IP addresses, card and phone numbers in plain form are found by
their patterns. Other strings that may be private (credentials, phone numbers
without a country code, disguised e-mail addresses) are candidates. Simple
labelers vote on each: its format, a list of telling words before it, the
signs around it and the mix of its characters. Expectation-maximisation over
the counts of all vote patterns in the corpus estimates how reliable each
labeler is and how likely each pattern means private data. From that a
logistic classifier of spans is trained, which decides on every candidate.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyflow.llm.hashing import steps
from tidyflow.llm.tables import documents, save

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]|[\[(](?:at|AT)[\])]|(?:password|passwd|pwd|token|secret|key|auth|credential)s?[\"']?\s?[=:]", re.I)

SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{8,}+=*")
#: A credential of any signs, which a telling word and an assignment sign announce.
ASSIGNED_SECRET = re.compile(
    r"(?:password|passwd|pwd|token|secret|key|auth|credential)s?[\"']?\s?[=:]\s?[\"']?([^\s\"'<>,;]{3,}[^\s\"'<>,;.!?)])", re.I
)
LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
HIDDEN_EMAIL = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z0-9]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?: ?[\[(](?:dot|DOT)[\])] ?|\.)[A-Za-z]{2,24}"
)
KNOWN_FORMAT = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9-]{20,}|(?=[0-9]*[a-f])[0-9a-f]{16,}")
TELLING = re.compile(
    r"(?:password|passwd|pwd|token|secret|key|auth|credential|phone|tel|call|fax|mobile|mail|contact)\W{0,4}$", re.I
)
HARMLESS = re.compile(r"(?:version|page|vol|isbn|issn|licen[cs]e|chapter|section|figure|table|doi|id)\W{0,4}$", re.I)
ASSIGNED = re.compile(r"[=:]\s?[\"']?$")
#: A vote for private data, against it, or none.
YES, NO, NONE = 1, 0, 2


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the plain patterns, leftmost first and without overlap in each kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(LOCAL_PART))
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append(("email", start, end))
        else:
            end = at + 1
        at = text.find("@", end)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _votes(text: str, kind: str, start: int, end: int) -> list[int]:
    span, before = text[start:end], text[max(0, start - 24) : start]
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:], strict=False))
    digits = span.isdigit()
    return [
        YES if kind != "secret" or KNOWN_FORMAT.fullmatch(span) else NO if digits else NONE,
        YES if TELLING.search(before) else NO if HARMLESS.search(before) else NONE,
        YES if ASSIGNED.search(before) else NONE,
        YES if turns >= 4 else NO if turns <= 1 else NONE,
    ]


def _features(kind: str, span: str, votes: list[int]) -> str:
    """The span's traits that the classifier sees, each of a few values."""
    size = min(5, len(span).bit_length())
    share = 4 * sum(map(str.isdigit, span)) // max(1, len(span))
    case = (any(map(str.isupper, span)) << 1) | any(map(str.islower, span))
    return " ".join(map(str, (kind, size, share, case, *votes)))


def candidates(text: str, plain: list[tuple[str, int, int]]) -> list[tuple[str, int, int, str, str]]:
    """(kind, start, end, votes, features) of further strings that may be private, apart from ``plain`` and each other."""
    taken = sorted((s, e) for _, s, e in plain)
    found = []
    for kind, pattern in (("email", HIDDEN_EMAIL), ("phone", LOCAL_PHONE), ("secret", SECRET), ("secret", ASSIGNED_SECRET)):
        new = []
        at = 0
        for m in pattern.finditer(text):
            start, end = m.span(m.lastindex or 0)
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                votes = _votes(text, kind, start, end)
                found.append((kind, start, end, "".join(map(str, votes)), _features(kind, text[start:end], votes)))
                new.append((start, end))
        taken = sorted(taken + new)
    return found


def vote_beliefs(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """How likely each vote pattern means private data, by expectation-maximisation over the pattern counts.

    A missing vote says nothing. Labelers are taken to be right four times in
    five until the counts say otherwise.
    """
    patterns = sorted(counts)
    votes = np.array([[int(v) for v in p] for p in patterns])
    weight = np.array([counts[p] for p in patterns], float)
    belief = np.clip(0.5 + 0.2 * ((votes == YES).sum(1) - (votes == NO).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        side = np.stack(((1 - belief) * weight, belief * weight))
        score = np.log((side.sum(1) + 1) / (weight.sum() + 2))[:, None] + np.zeros((2, len(patterns)))
        for labeler in range(votes.shape[1]):
            right = np.array([[8.0, 2.0], [2.0, 8.0]]) + np.stack([side @ (votes[:, labeler] == v) for v in (NO, YES)], 1)
            likely = np.column_stack((np.log(right / right.sum(1, keepdims=True)), np.zeros(2)))
            score += likely[:, votes[:, labeler]]
        belief = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return dict(zip(patterns, belief.tolist(), strict=True))


def span_beliefs(rows: list[tuple[str, float, float]], rounds: int = 30, ridge: float = 1.0) -> dict[str, float]:
    """A logistic classifier's belief for each combination of traits, from (traits, count, count believed private)."""
    if not rows:
        return {}
    traits = [[f"{i}={v}" for i, v in enumerate(r[0].split())] for r in rows]
    names = {n: i for i, n in enumerate(sorted({t for x in traits for t in x}))}
    x = np.zeros((len(rows), len(names) + 1))
    x[:, -1] = 1
    for i, own in enumerate(traits):
        x[i, [names[t] for t in own]] = 1
    total, private = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows], float)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (total * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (private - total * p) - ridge * w)
    return {r[0]: 1 / (1 + math.exp(-max(-30.0, min(30.0, v)))) for r, v in zip(rows, (x @ w).tolist(), strict=True)}


SPAN = "struct<kind:string,start:int,end:int,votes:string,traits:string>"


def find_private_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_belief: float = 0.5) -> DataFrame:
    """The private spans of every whole text.

    Returns ``doc_id`` and ``spans``: kind, ``start`` and ``end`` (code
    points, end exclusive) and ``plain`` (found by its pattern alone), by
    kind in the order of ``KINDS`` and then by start. Null and empty texts
    have none. Rows with the same id are judged apart.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "votes", "traits")
        kind = pa.list_(pa.struct([(n, pa.int32() if n in ("start", "end") else pa.string()) for n in names]))
        for batch in batches:
            for step in steps(batch):
                found = []
                for text in step.column("text").to_pylist():
                    plain = plain_spans(text) if (any_mark := MARK.search(text)) else []
                    more = candidates(text, plain) if any_mark else []
                    found.append([dict(zip(names, (*s, None, None)[:5], strict=True)) for s in plain + more])
                yield pa.RecordBatch.from_arrays([step.column("doc_id"), pa.array(found, kind)], names=["doc_id", "found"])

    texts = documents(df, id_col, text_col)
    found = save(texts.mapInArrow(look, f"doc_id {dict(texts.dtypes)['doc_id']}, found array<{SPAN}>"), "private-candidates")
    counts = found.select(F.explode("found").alias("s")).where("s.votes is not null").groupBy("s.votes", "s.traits").count().collect()
    by_votes: dict[str, int] = {}
    for r in counts:
        by_votes[r["votes"]] = by_votes.get(r["votes"], 0) + r["count"]
    belief = vote_beliefs(by_votes) if by_votes else {}
    judged = span_beliefs([(r["traits"], r["count"], r["count"] * belief[r["votes"]]) for r in counts])
    private = F.array(*[F.lit(t) for t, p in sorted(judged.items()) if p >= least_belief]).cast("array<string>")
    order = F.array(*map(F.lit, KINDS))
    kept = F.filter("found", lambda s: s["votes"].isNull() | F.array_contains(private, s["traits"]))
    ranked = F.array_sort(
        F.transform(
            kept,
            lambda s: F.struct(
                F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
                s["kind"].alias("kind"), s["votes"].isNull().alias("plain"),
            ),
        )
    )
    return found.select(
        "doc_id",
        F.transform(
            ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["plain"].alias("plain"))
        ).alias("spans"),
    )
