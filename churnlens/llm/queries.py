"""Corpus queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bpe, decontamination, importance, lines, packing, phrases, pii, similar, toxicity, urls, vectors, warc

VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packing.pack_documents(spark, table(spark, folder, "documents"), vocabulary)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of lines and of dropped lines, and a digest of what is left."""
    kept = lines.drop_repeated_lines(spark, table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of spans of each common kind and all spans with their places."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(pii.span_list(base), 256).alias("base_sha256"), pii.span_list(F.col("spans")).alias("spans")
    )


URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page."""
    return urls.judge_pages(table(spark, folder, "pages"), URL_RULES)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the extent of each overlap."""
    docs, benchmark = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    return decontamination.benchmark_overlaps(spark, docs, benchmark)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from the labelled ones."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score_severity(docs, toxicity.fit_severity(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", "severity", "toxic_chance", (F.col("toxic_chance") >= 0.5).alias("toxic"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list the records."""
    files = warc.write_archives(spark, table(spark, folder, "pages"))
    return warc.read_archives(spark, files, payload=False).drop("payload")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and its group of near duplicates."""
    return similar.near_duplicates(spark, table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of links and its group of near duplicates."""
    return vectors.near_vectors(spark, table(spark, folder, "embeddings"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of words and of removed words, and a digest of what is left."""
    kept = phrases.drop_repeated_passages(spark, table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark's language, and its rank if it was drawn."""
    return importance.resample(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def byte_tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of byte-level tokens, and digests of the ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    encoded = bpe.encode_documents(table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    ids = F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256)
    found = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"))
    return bpe.decode_documents(found, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
