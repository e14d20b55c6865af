"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets as similar as required share a shingle among the first few of each,
in any order that is the same for all; these few are a set's prefix. Rare
shingles come first, by counts of all shingles of the corpus in a table of
fixed size, so that few prefixes meet by chance.

Equal sets are one class. Classes of one size with identical prefixes are one
group, and groups are joined on prefix shingles. This happens in two steps.
First each group meets one group per shingle, and each class one of its
group, which finds most links at a cost that is linear even where thousands
of near copies meet. Then all remaining group pairs that size and position
allow are expanded, but only for classes that aren't connected yet. Pairs
whose sets differ in too many shingles, by a parity of each set and by the
prefixes alone, are left out; the others are verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyflow.llm.components import connected_components
from tidyflow.llm.hashing import Words, mixed, owners, steps, window_hashes
from tidyflow.llm.tables import documents, narrow_lookup, save, save_alone, save_each_alone

SHINGLE_WORDS = 5
PERCENT = 80
#: Shingles are counted in 2**COUNT_BITS slots.
COUNT_BITS = 20
COUNT_PARTS = 16


def _shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a column of texts, and the number before each text. Short texts have one of all words."""
    words = Words(column, lower=True)
    hashes = window_hashes(words.hashes, size)
    text = owners(words.first)
    counts = np.diff(words.first)
    ends = words.first[1:][text[: len(hashes)]]
    full, of = hashes[np.arange(len(hashes)) + size <= ends], text[: len(hashes)][np.arange(len(hashes)) + size <= ends]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [mixed(window_hashes(words.hashes[words.first[i] : words.first[i + 1]], counts[i]) + np.uint64(counts[i])) for i in short]
        of = np.concatenate((of, short))
        order = np.argsort(of, kind="stable")
        full, of = np.concatenate((full, *whole))[order], of[order]
    return full, np.searchsorted(of, np.arange(len(counts) + 1))


def count_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts fall in each slot."""
    length = (1 << COUNT_BITS) // COUNT_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for step in steps(batch):
                hashes, _ = _shingles(step.column("text"), size)
                total += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        yield _parts(range(COUNT_PARTS), total.reshape(COUNT_PARTS, -1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        if sums:
            yield _parts(sums, list(sums.values()))

    schema = "part int, counts binary"
    summed = texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    counts = np.zeros((COUNT_PARTS, length), np.int64)
    for row in summed.collect():
        counts[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(counts.reshape(-1), np.iinfo(np.uint32).max).astype(np.uint32)


def _parts(numbers: Iterator[int], counts: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(numbers), pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())], names=["part", "counts"]
    )


def _ordered(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shingles as positive numbers that put those with low counts first."""
    slot = (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
    rarity = np.minimum(counts[slot], (1 << 23) - 1).astype(np.uint64)
    return (rarity << np.uint64(40)) | (hashes & np.uint64((1 << 40) - 1))


def _set_rows(texts: DataFrame, size: int, percent: int, counts: np.ndarray | None) -> DataFrame:
    """(doc_id, n, h1, h2, shingles): each text's set by size and two hashes, which of 128 slots hold an odd
    number of its shingles, and its prefix if ``counts`` are given, else the whole set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch):
                hashes, first = _shingles(step.column("text"), size)
                sets, digests = [], []
                order = None if counts is None else _ordered(hashes, counts)
                for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                    own, where = np.unique(hashes[a:b], return_index=True)
                    slots = np.bincount((own & np.uint64(127)).astype(np.int64), minlength=128) & 1
                    odd = np.packbits(slots.astype(np.uint8)).view(np.uint64)
                    digests.append((len(own), mixed(own).sum(), mixed(own ^ np.uint64(0x5851F42D4C957F2D)).sum(), *odd))
                    if order is not None and len(own):
                        own = np.sort(order[a:b][where])[: len(own) + -percent * len(own) // 100 + 1]
                    sets.append(own)
                n, h1, h2, odd1, odd2 = np.array(digests, np.uint64).reshape(-1, 5).T.copy().view(np.int64)
                places = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [step.column("doc_id"), *map(pa.array, (n, h1, h2, odd1, odd2)), shingles],
                    names=["doc_id", "n", "h1", "h2", "odd1", "odd2", "shingles"],
                )

    return texts.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n long, h1 long, h2 long, odd1 long, odd2 long, shingles array<long>"
    )


def _few_differences(differences: Column, x: str, y: str, percent: int) -> Column:
    """Whether sets of ``x.n`` and ``y.n`` shingles may differ in so many and still be similar enough."""
    return differences * (100 + percent) <= (F.col(f"{x}.n") + F.col(f"{y}.n")) * (100 - percent)


def _possible(percent: int) -> Column:
    """What two entries x and y of one prefix shingle tell: sizes, positions and parities allow enough similarity."""
    smaller, larger = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
    shared = F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos"))
    odd = F.bit_count(F.col("x.odd1").bitwiseXOR(F.col("y.odd1"))) + F.bit_count(F.col("x.odd2").bitwiseXOR(F.col("y.odd2")))
    return (
        (smaller * 100 >= larger * percent)
        & (shared * (100 + percent) >= percent * (F.col("x.n") + F.col("y.n")))
        & F.coalesce(_few_differences(odd, "x", "y", percent), F.lit(True))
    )


def _plausible(pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The pairs (g, h) of groups whose prefixes don't already differ in too many shingles."""
    x = groups.select(F.col("group").alias("g"), "n", "shingles").alias("x")
    y = groups.select(F.col("group").alias("h"), "n", "shingles").alias("y")
    last = F.least(*(F.element_at(f"{t}.shingles", -1) for t in "xy"))  # prefixes are in ascending order
    a, b = (F.filter(f"{t}.shingles", lambda v: v <= last) for t in "xy")
    differences = F.size(a) + F.size(b) - 2 * F.size(F.array_intersect(a, b))
    return pairs.join(x, "g").join(y, "h").where(_few_differences(differences, "x", "y", percent)).select("g", "h")


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose whole sets are similar enough."""
    key = ["n", "h1", "h2"]
    pairs = save(pairs.distinct(), "pairs")
    either = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    wanted = save(either.join(classes.select("class", "first", *key), "class"), "paired-classes")
    ids = narrow_lookup(save(wanted.select(F.col("first").alias("doc_id")).distinct(), "paired-documents"))
    sets = save(
        _set_rows(texts.join(ids, "doc_id", "left_semi"), size, percent, None)
        .join(narrow_lookup(wanted.select("class", *key)), key)
        .dropDuplicates(["class"])
        .select("class", "shingles"),
        "shingle-sets",
    )
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    enough = common * (100 + percent) >= percent * (F.size("sa") + F.size("sb"))
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def _size_class(n: Column, percent: int) -> Column:
    return F.floor(F.log(n) / float(np.log(100 / percent)))


def link_similar(
    df: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link documents whose shingle sets share at least ``percent`` % of their union.

    Words are runs of characters other than ASCII white space, A to Z in
    lower case. A text with fewer words than a shingle has one shingle of all
    its words; one without words, or null, has none and links with nothing.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that the document reaches by links (its own if none). Rows without an id
    have no component and give their id to none; rows with the same text are
    linked. ``percent`` is from 1 to 100.
    """
    texts = documents(df, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    counts = count_shingles(texts, shingle_words)
    key = ["n", "h1", "h2"]

    def grouped() -> dict[str, DataFrame]:
        """The keys of all documents, the classes and the groups; of these, only groups keep the prefixes."""
        rows = save(_set_rows(texts, shingle_words, percent, counts), "shingle-prefixes")
        classes = save(
            rows.where("n > 0 and doc_id is not null")
            .groupBy(*key, "odd1", "odd2", "shingles")
            .agg(F.min("doc_id").alias("first"))
            .withColumn("class", F.monotonically_increasing_id()),
            "class-prefixes",
        )
        # the parities tell more than the prefix; a group has those of all its classes only if it has one
        alone = F.count(F.lit(1)) == 1
        groups = classes.groupBy("n", "shingles").agg(
            F.min("class").alias("group"),
            F.collect_list("class").alias("classes"),
            *(F.when(alone, F.max(c)).alias(c) for c in ("odd1", "odd2")),
        )
        return {
            "shingle-keys": rows.select("doc_id", *key),
            "shingle-classes": classes.select("class", "first", *key),
            "prefix-groups": groups,
        }

    rows, classes, groups = save_each_alone(grouped)
    entries = groups.select("group", "n", "odd1", "odd2", F.posexplode("shingles").alias("pos", "shingle"))
    meeting = (
        groups.select("group", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"))
        .where("low < high")
    )
    entries = save(entries.join(save(meeting.select("shingle"), "met-shingles"), "shingle"), "prefix-entries")

    # the hub of a shingle has the fewest rarer ones before it: of near copies, that with the fewest changes
    traits = ("n", "odd1", "odd2")
    sized = entries.withColumn("size", _size_class(F.col("n"), percent))
    hubs = sized.groupBy("shingle", "size").agg(F.min(F.struct("pos", F.xxhash64("group"), "group", *traits)).alias("hub"))
    hubs = hubs.select("shingle", "size", *(F.col(f"hub.{c}").alias(c) for c in ("pos", "group", *traits)))
    to_hub = (
        sized.alias("x")
        .join(hubs.alias("y"), ["shingle", "size"])
        .where((F.col("x.group") != F.col("y.group")) & _possible(percent))
        .select(F.least("x.group", "y.group").alias("g"), F.greatest("x.group", "y.group").alias("h"))
        .distinct()
    )
    first_pairs = _plausible(to_hub, groups, percent).select(F.col("g").alias("a"), F.col("h").alias("b")).unionByName(
        groups.where(F.size("classes") > 1)
        .select(F.col("group").alias("a"), F.explode("classes").alias("b"))
        .where("a <> b")
    )
    links = save_alone(lambda: _verified(first_pairs, classes, texts, shingle_words, percent), "links")
    members = groups.select("group", F.explode("classes").alias("class"))
    parts = save_alone(
        lambda: members.join(connected_components(links), F.col("class") == F.col("node"), "left").select(
            "class", "group", F.coalesce("component", "class").alias("part")
        ),
        "first-parts",
    )
    further = save_alone(
        lambda: _verified(_further_pairs(entries, groups, parts, percent), classes, texts, shingle_words, percent), "further-links"
    )
    linked = save_alone(
        lambda: classes.join(connected_components(links.unionByName(further)), F.col("class") == F.col("node"), "left").select(
            *key, "first", F.coalesce("component", "class").alias("component")
        ),
        "linked-classes",
    )
    smallest = save(linked.groupBy("component").agg(F.min("first").alias("component_id")), "component-ids")
    named = save(linked.join(smallest, "component").select(*key, "component_id"), "class-components")
    return rows.select("doc_id", *key).join(named, key, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def _further_pairs(entries: DataFrame, groups: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes in different parts that a common prefix shingle, their sizes and its positions allow."""
    spans = parts.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    placed = entries.join(spans, "group")
    split = placed.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l < h")
    placed = save(placed.join(save(split.select("shingle"), "open-shingles"), "shingle"), "open-entries")
    # of two entries in different parts, one at least isn't in the shingle's largest part
    sizes = placed.where("low = high").groupBy("shingle", "low").count()
    largest = save(sizes.groupBy("shingle").agg(F.max_by("low", F.struct("count", "low")).alias("main")), "main-parts")
    apart = save(
        placed.join(largest, "shingle", "left").where("main is null or low <> main or high <> main").drop("main"), "entries-apart"
    )
    x, y = apart.alias("x"), placed.alias("y")
    open_pair = (F.col("x.group") != F.col("y.group")) & (
        (F.col("x.low") != F.col("y.low")) | (F.col("x.high") != F.col("y.high")) | (F.col("x.low") != F.col("x.high"))
    )
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & open_pair & _possible(percent)).select(
        F.least("x.group", "y.group").alias("g"), F.greatest("x.group", "y.group").alias("h")
    )
    within = spans.where("low < high").select(F.col("group").alias("g"), F.col("group").alias("h"))
    a = parts.select(F.col("group").alias("g"), F.col("class").alias("a"), F.col("part").alias("pa"))
    b = parts.select(F.col("group").alias("h"), F.col("class").alias("b"), F.col("part").alias("pb"))
    return _plausible(pairs.distinct(), groups, percent).unionByName(within).join(a, "g").join(b, "h").where("pa <> pb").select("a", "b")
