"""Benchmark passages in documents: which words of a document repeat an item's text.

An item is cut into windows of consecutive words. A window can only occur
where its rarest word does, so that word, by its count over all documents,
is the window's prefix: documents meet the windows through it alone. Around
each occurrence the window's position is known, and the words there are
compared one by one.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyflow.llm.tables import documents, join_by_id, save

WINDOW_WORDS = 10
#: Windows looked for in one pass over the documents; more are looked for in further passes.
WINDOWS_PER_PASS = 100_000


def alphanumeric_words(text: Column) -> Column:
    """ASCII letters in lower case; words of ASCII letters, digits and all non-ASCII characters."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(window, items): each distinct window with the ids of the items that hold it.

    An item of fewer than ``size`` words, but at least one, is one window.
    """
    words = items.select("item_id", alphanumeric_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (
        words.select(
            "item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, F.lit(size)))).alias("window")
        )
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _by_rarest_word(windows: DataFrame, texts: DataFrame, passes: int) -> DataFrame:
    """(word, part, windows): the windows that have ``word`` as their rarest, with its offset in each."""
    vocabulary = save(windows.select(F.explode("window").alias("word")).distinct(), "window-words")
    occurring = texts.select(F.explode(alphanumeric_words(F.col("text"))).alias("word"))
    parts = [vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == i) for i in range(passes)]
    counts = reduce(
        DataFrame.unionByName,
        [occurring.join(F.broadcast(part), "word").groupBy("word").count() for part in parts],
    )
    placed = windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
    ranked = placed.join(save(counts, "word-counts"), "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("rarest"),
        F.first("items").alias("items"),
    )
    return (
        ranked.where("rarest.count > 0")
        .groupBy(F.col("rarest.word").alias("word"))
        .agg(F.collect_list(F.struct(F.col("rarest.offset").alias("offset"), "window", "items")).alias("windows"))
        .withColumn("part", F.pmod(F.xxhash64("word"), F.lit(passes)))
    )


def benchmark_hits(
    df: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = WINDOW_WORDS,
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """The words of each document that lie in a benchmark window, and the items found.

    ``benchmark`` has ``item_id`` and ``text``. Returns one row per document:
    ``doc_id``, ``n_words``, ``hit_words`` (positions from 0, ascending) and
    ``items`` (the ids found, sorted as strings). Documents without a hit
    have empty lists; so have all if no item has a word. Null text has no
    words. Rows with the same id are taken for one document's.
    """
    texts = documents(df, id_col, text_col)
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    windows = save(item_windows(items, size), "windows")
    passes = max(1, math.ceil(windows.count() / windows_per_pass))
    keyed = save(_by_rarest_word(windows, texts, passes), "rarest-words")

    words = texts.select("doc_id", alphanumeric_words(F.col("text")).alias("w"))
    occurring = words.select("doc_id", F.posexplode("w").alias("pos", "word"))
    parts = [F.broadcast(keyed.where(F.col("part") == part).drop("part")) for part in range(passes)]
    places = save(
        reduce(DataFrame.unionByName, [occurring.join(part.select("word"), "word").select("doc_id", "pos") for part in parts])
        .groupBy("doc_id")
        .agg(F.collect_set("pos").alias("places")),
        "rare-word-places",
    )
    # the words around each place: the windows that may cover it lie within
    first = F.greatest(F.col("pos") - size + 1, F.lit(0))
    contexts = save(
        join_by_id(texts, places)
        .select("doc_id", "places", alphanumeric_words(F.col("text")).alias("w"))
        .select(
            "doc_id",
            F.size("w").cast("long").alias("n_words"),
            F.transform(
                "places",
                lambda p: F.struct(
                    p.alias("pos"),
                    F.element_at("w", p + 1).alias("word"),
                    F.slice("w", F.greatest(p - size + 1, F.lit(0)) + 1, F.lit(2 * size - 1)).alias("near"),
                ),
            ).alias("contexts"),
        ),
        "rare-word-contexts",
    )
    around = contexts.select("doc_id", F.explode("contexts").alias("x")).select("doc_id", "x.*")
    found = [
        around.join(part, "word").select(
            "doc_id",
            F.transform(
                F.filter(
                    "windows",
                    lambda x: F.when(
                        F.col("pos") >= x["offset"],
                        F.slice("near", F.col("pos") - first - x["offset"] + 1, F.size(x["window"])) == x["window"],
                    ).otherwise(False),
                ),
                lambda x: F.struct(
                    (F.col("pos") - x["offset"]).alias("start"), F.size(x["window"]).alias("length"), x["items"].alias("items")
                ),
            ).alias("hits"),
        ).where(F.size("hits") > 0)
        for part in parts
    ]
    per_document = (
        reduce(DataFrame.unionByName, found)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("hits")).alias("hits"))
        .select(
            "doc_id",
            F.array_sort(
                F.array_distinct(
                    F.flatten(
                        F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))
                    )
                )
            ).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"),
        )
    )
    nothing = F.array().cast("array<int>")
    return join_by_id(contexts.select("doc_id", "n_words"), save(per_document, "hits")).select(
        "doc_id",
        "n_words",
        F.coalesce("hit_words", nothing).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
