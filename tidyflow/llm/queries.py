"""Corpus jobs over a folder of tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm import (
    contamination,
    filter_audit,
    language,
    lattice,
    naming,
    near_vectors,
    packing,
    passages,
    private_data,
    similar,
    substrings,
    wavelet,
)
from tidyflow.llm.tables import bucket_of, read_documents
from tidyflow.llm.tokens import default_tokenizer_path
from tidyflow.sources.workspace import run_folder


def exact_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays of those with the same text."""
    return naming.exact_duplicates(read_documents(spark, tables_dir))


def benchmark_overlap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words found in benchmark windows, and a digest of the items."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    hits = contamination.benchmark_hits(read_documents(spark, tables_dir), benchmark)
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_shards_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids as wavelet matrices and read them back: place, length and checksum of each document."""
    path = run_folder(spark, "token-shards")
    wavelet.write_token_shards(read_documents(spark, tables_dir), path, default_tokenizer_path(), end_id=0)
    return wavelet.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences with their lexical neighbours: one row per piece."""
    pieces = packing.pack_documents(read_documents(spark, tables_dir), default_tokenizer_path(), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-word passages of earlier ones: words before, words removed, digest of the rest."""
    kept = passages.remove_repeated_passages(read_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three folds in four."""
    docs = read_documents(spark, tables_dir)
    held_out = bucket_of(F.col("doc_id"), 4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def private_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its private spans, and digest and counts of those found by their plain patterns."""
    found = private_data.find_private_data(read_documents(spark, tables_dir))
    plain = F.filter("spans", lambda s: s["plain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_probability_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a subword model of nine folds in ten, beside that of word counts."""
    held_out = bucket_of(F.col("doc_id"), 10) == 0
    return lattice.score_documents(
        read_documents(spark, tables_dir), held_out, default_tokenizer_path(), class_col="lang"
    )


def similar_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id reached by links of 90 % similarity in three-word shingles."""
    return similar.link_similar(read_documents(spark, tables_dir), shingle_words=3, percent=90)


def repeated_strings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur elsewhere too: bytes, removed bytes and runs, digest of the rest."""
    kept = substrings.remove_repeated_strings(read_documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from each source, at each step of all their orders."""
    return filter_audit.audit_text_filters(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with the number of its near copies and the smallest id that these reach."""
    return near_vectors.link_near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
