"""Exact duplicates by naming blocks: equal documents end with the same integer.

Each text is cut into blocks of a fixed number of bytes. The distinct blocks
are sorted and numbered, so that two blocks have one name exactly if they
have the same bytes. Adjacent names are then paired and the distinct pairs
sorted and numbered again, halving the names of a document each time until
one is left. That name, with the number of halvings, identifies the whole
text; unlike a digest it can't collide.

A text whose length and 64-bit hash nobody shares has no equal, and is its
own identity without being cut. Everything else is decided by the names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyflow.llm.tables import documents, narrow_lookup, save

BLOCK_BYTES = 4096
NO_PARTNER = -1


def single_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, r"[ \t-\r]+", " ")


def _numbered(parts: DataFrame) -> DataFrame:
    """The distinct rows of ``parts`` in sorted order, each with its own integer ``name``."""
    distinct = parts.distinct().orderBy(*parts.columns)
    return save(distinct.withColumn("name", F.monotonically_increasing_id()), "names")


def _block_names(texts: DataFrame, block_bytes: int) -> DataFrame:
    """(row, left, pos, name): the name of every block; ``left`` counts the blocks of the row's text."""
    cut = texts.select("row", F.col("text").cast("binary").alias("b")).withColumn(
        "left", F.greatest(F.lit(1), F.ceil(F.octet_length("b") / block_bytes)).cast("int")
    )
    blocks = cut.select(
        "row",
        "left",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.col("left") - 1),
                lambda i: F.substring(F.col("b"), i * block_bytes + 1, F.lit(block_bytes)),
            )
        ).alias("pos", "block"),
    )
    names = _numbered(blocks.select("block"))
    return blocks.join(names, "block").select("row", "left", "pos", "name")


def _pair_names(names: DataFrame) -> DataFrame:
    """One level up: adjacent names of a row paired and named anew."""
    half = F.floor(F.col("pos") / 2).cast("int")
    second = F.col("pos") % 2 == 1
    pairs = save(
        names.groupBy("row", "left", half.alias("pair")).agg(
            F.max(F.when(~second, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(NO_PARTNER)).alias("b"),
        ),
        "pairs",
    )
    return pairs.join(_numbered(pairs.select("a", "b")), ["a", "b"]).select(
        "row", F.ceil(F.col("left") / 2).cast("int").alias("left"), F.col("pair").alias("pos"), "name"
    )


def text_identities(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row, level, name) for each (row, text): equal texts, and only they, share level and name."""
    names = save(_block_names(texts, block_bytes), "block-names")
    done = []
    level = 0
    while True:
        done.append(
            names.where(F.col("left") == 1).select("row", F.lit(level).alias("level"), "name")
        )
        names = names.where(F.col("left") > 1)
        if names.isEmpty():
            break
        names = save(_pair_names(names), "pair-names")
        level += 1
    identities = done[0]
    for more in done[1:]:
        identities = identities.unionByName(more)
    return identities


def exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal up to runs of white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id
    of its group), ``group_size``, ``kept`` (true for one row of the group,
    that with the smallest id) and ``text_sha256`` of the single-spaced text.

    Null text counts as empty, and empty texts are equal. Of rows with the
    same id one is kept. A null id loses to every other id. An empty table
    gives an empty result.
    """
    texts = documents(df, id_col, text_col).select("doc_id", single_spaced(F.col("text")).alias("text"))
    shape = [F.octet_length("text").alias("bytes"), F.xxhash64("text").alias("hash")]
    shared = save(
        texts.select(*shape).groupBy("bytes", "hash").count().where("count > 1").select("bytes", "hash"),
        "shared-hashes",
    ).withColumn("is_shared", F.lit(True))
    rows = save(
        texts.select("doc_id", *shape, F.sha2("text", 256).alias("text_sha256"), "text")
        .join(narrow_lookup(shared), ["bytes", "hash"], "left")
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_sha256",
            F.when(F.col("is_shared"), F.col("text")).alias("text"),
        ),
        "shared-texts",
    )
    alone = rows.where(F.col("text").isNull()).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    named = rows.where(F.col("text").isNotNull())
    members = save(
        text_identities(named.select("row", "text")).join(
            named.select("row", "doc_id", "text_sha256"), "row"
        ),
        "identities",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    groups = save(
        members.groupBy("level", "name").agg(first, F.count(F.lit(1)).alias("group_size")), "groups"
    )
    grouped = members.join(narrow_lookup(groups), ["level", "name"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
    return alone.unionByName(grouped)
