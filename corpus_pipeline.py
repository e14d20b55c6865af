"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns the documents that it keeps, with the columns
they came with. The last one returns the pieces of the training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm import contamination, language, naming, packing, similar
from tidyflow.llm.tables import narrow_lookup, read_documents, save, save_alone
from tidyflow.llm.tokens import default_tokenizer_path

END_OF_TEXT = 1


ROW = "_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, in the order of their ids, null last.

    Ids that are all there and unique are the keys. Otherwise rows are
    numbered and saved, so that a row keeps its number.
    """
    ids = docs.groupBy("doc_id").count()
    if ids.where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.rand(1))  # chance spreads rows of one id over the tasks
    return save(ordered.withColumn(ROW, F.monotonically_increasing_id()), "keyed-rows")


def _without(keyed: DataFrame, dropped: Callable[[], DataFrame]) -> DataFrame:
    """``keyed`` without the rows whose key is a ``doc_id`` in what ``dropped`` returns, and without the keys.

    Of all that is saved to find them, only these keys stay in the shared folder.
    """
    keys = save_alone(lambda: dropped().select(F.col("doc_id").alias(ROW)).distinct(), "dropped")
    return keyed.join(narrow_lookup(keys), ROW, "left_anti").select(*(c for c in keyed.columns if c != ROW))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and those without a letter."""
    keyed = _keyed(docs)

    def unknown() -> DataFrame:
        model = language.train(keyed, id_col=ROW) or language.ANY_LANGUAGE
        return language.identify(keyed, model, id_col=ROW).where(F.col("score") == 0)

    return _without(keyed, unknown)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text up to white space, keep that with the smallest id."""
    keyed = _keyed(docs)
    return _without(keyed, lambda: naming.exact_duplicates(keyed, id_col=ROW).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by 80 % similarity in five-word shingles, keep that with the smallest id."""
    keyed = _keyed(docs)
    return _without(keyed, lambda: similar.link_similar(keyed, id_col=ROW).where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or all of a shorter one."""
    keyed = _keyed(docs)
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(
        keyed, lambda: contamination.benchmark_hits(keyed, benchmark, id_col=ROW).where(F.size("hit_words") > 0)
    )


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences with their lexical neighbours."""
    return packing.pack_documents(docs, default_tokenizer_path(), END_OF_TEXT)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("keep known languages", keep_known_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("drop benchmark passages", drop_benchmark_passages),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what one keeps is written before the next reads it."""
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, tables_dir), "stage")
    return STAGES[-1][1](spark, docs, tables_dir)
