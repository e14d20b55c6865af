"""What each filter of a chain removes, in every order that the filters could have.

Which filters a document fails decides, for each order, the step that removes
it. So each set of failed filters stands for one wide integer with a 64-bit
field for every step of every order: 1 where such a document goes, 0
elsewhere. A sum of these integers counts what all steps remove at once, and
no field runs over into the next below 2^64 documents. All other numbers
follow from the removed ones.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyflow.llm.tables import join_by_id, save

FIELD = np.dtype("<u8")
#: The filters of ``text_failures``; the last one needs the other documents.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 50, 65, 5
SYMBOL = re.compile(rb"[#$%&*|]")
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_alone(text: str) -> int:
    """A bit for each of the filters A to D that ``text`` fails, A the lowest."""
    raw = text.encode()
    words = raw.split()  # at ASCII white space, since these are bytes
    capitals = len(raw) - len(raw.translate(None, ascii_uppercase.encode()))
    failed = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * capitals > MOST_CAPITALS_PERCENT * len(text),
        SYMBOL.search(raw) is not None,
    )
    return sum(1 << i for i, x in enumerate(failed) if x)


def text_failures(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(doc_id, part, fails) of every document; ``fails`` has a bit for each filter that it fails.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 %
    of the characters are A to Z. D: it holds one of ``#$%&*|``. E: the text
    equals that of a smaller id. Null text counts as empty, and a null part
    as the empty one. Rows of one id are no copies of each other, and a null
    id is neither smaller nor greater than another.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, digests = [], []
            for text in batch.column("text"):
                text = text.as_py()
                fails.append(failed_alone(text))
                digests.append(hashlib.sha256(text.encode()).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.int32()), pa.array(digests, pa.binary())],
                names=["doc_id", "part", "fails", "digest"],
            )

    rows = df.select(
        df[id_col].cast("long").alias("doc_id"),
        F.coalesce(df[part_col].cast("string"), F.lit("")).alias("part"),
        F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"),
    )
    judged = save(rows.mapInArrow(judge, "doc_id long, part string, fails int, digest binary"), "judged-texts")
    shared = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    return judged.join(shared, "digest", "left").select("doc_id", "part", (F.col("fails") + 16 * copy).alias("fails"))


@lru_cache
def wide_counters(filters: int) -> list[int]:
    """For each set of failed filters, as bits, the integer that counts one document of that set.

    It has a field for each step of each order, the orders sorted, and at the
    end one for the document itself.
    """
    orders = list(permutations(range(filters)))
    bits = 8 * FIELD.itemsize
    out = []
    for failed in range(1 << filters):
        counter = 1 << bits * filters * len(orders)
        for number, order in enumerate(orders):
            step = next((s for s, f in enumerate(order) if failed >> f & 1), None)
            if step is not None:
                counter |= 1 << bits * (filters * number + step)
        out.append(counter)
    return out


def unpacked(counter: int, filters: int) -> tuple[np.ndarray, int]:
    """What each step of each order removes, as a matrix, and the number of documents."""
    orders = len(list(permutations(range(filters))))
    fields = np.frombuffer(counter.to_bytes(FIELD.itemsize * (filters * orders + 1), "little"), FIELD).astype(np.int64)
    return fields[:-1].reshape(orders, filters), int(fields[-1])


def _report(part: str, sums: list[int], filters: str) -> pa.RecordBatch:
    """The rows of one part from its sums over all, good and toxic documents."""
    orders = np.array(list(permutations(range(len(filters)))))
    (removed, total), (good, _), (toxic, _) = (unpacked(x, len(filters)) for x in sums)
    fails, alone, value = (np.zeros(len(filters), np.int64) for _ in range(3))
    fails[orders[:, 0]] = removed[:, 0]  # the first filter removes all that fail it,
    alone[orders[:, -1]] = removed[:, -1]  # the last one only those that fail no other
    np.add.at(value, orders, removed)
    names = ["".join(filters[f] for f in order) for order in orders]
    columns = [
        total - removed.cumsum(axis=1), removed, fails[orders] - removed, alone[orders], good, toxic, value[orders],
    ]
    steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))
    keys = [pa.array([part] * len(steps)), pa.array(np.repeat(names, len(filters)).tolist(), pa.string()), pa.array(steps)]
    return pa.RecordBatch.from_arrays(
        [*keys, *(pa.array(c.ravel()) for c in columns)], names=[c.split()[0] for c in AUDIT.split(", ")]
    )


def audit_filters(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of each order of the ``filters`` does, for each part.

    ``failures`` has a row per document: ``part``, ``fails`` (a bit for each
    filter, the first the lowest), and ``good`` and ``toxic``, null as false.
    Each part gets a row for each order and step, zeros included: documents
    ``kept`` after the step and ``removed`` by it, those that fail its filter
    but went before (``redundant``) or fail no other (``unique_fails``), the
    good and toxic ones it removes, and what its filter removes over all
    orders (``shapley``). Without documents there are no rows.

    A task sends on three sums for each part, whatever the number of its
    documents, so a part that holds most of them is no larger than others.
    """
    size = FIELD.itemsize * (len(filters) * len(list(permutations(filters))) + 1)
    kinds = ("every", "good", "toxic")

    def flushed(sums: dict[str, list[int]]) -> Iterator[pa.RecordBatch]:
        for part, own in sums.items():
            yield pa.RecordBatch.from_pylist([{"part": part} | {k: x.to_bytes(size, "little") for k, x in zip(kinds, own, strict=True)}])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, sums = wide_counters(len(filters)), defaultdict(lambda: [0, 0, 0])
        for batch in batches:
            for part, fails, good, toxic in zip(*(batch.column(c).to_pylist() for c in ("part", "fails", "good", "toxic")), strict=True):
                own, counter = sums[part], counters[fails]
                own[0] += counter
                if good:
                    own[1] += counter
                if toxic:
                    own[2] += counter
        yield from flushed(sums)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: [0, 0, 0])
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["part"]] = [a + int.from_bytes(row[k], "little") for a, k in zip(sums[row["part"]], kinds, strict=True)]
        for part, own in sums.items():
            yield _report(part, own, filters)

    counted = failures.select("part", "fails", "good", "toxic").mapInArrow(count, "part string, every binary, good binary, toxic binary")
    return counted.repartition("part").mapInArrow(report, AUDIT)


def audit_text_filters(df: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_filters`` for the filters of ``text_failures``, with each source as a part.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is good or
    toxic if any of its rows there has a 1.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return audit_filters(join_by_id(text_failures(df), marks))
