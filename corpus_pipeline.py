"""Turn raw documents into packed training sequences, stage by stage.

Every stage reads all that the one before kept, from Parquet in the folder
that the cluster shares, so a run survives lost executors and a stage can be
looked at on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontamination, lines, packing, similar, toxicity
from churnlens.llm.queries import VOCABULARY, table
from churnlens.sources.storage import work_path, write_snapshot

TOXIC_CHANCE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, as learned from ``labels``."""
    model = toxicity.fit_severity(docs, table(spark, folder, "labels"))
    return toxicity.score_severity(docs, model).where(F.col("toxic_chance") < TOXIC_CHANCE).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that three or more documents share out of all but one of them."""
    kept = lines.drop_repeated_lines(spark, docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates."""
    copies = similar.near_duplicates(spark, docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold an item of ``benchmark``."""
    return decontamination.drop_contaminated(spark, docs, table(spark, folder, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all token pieces in training sequences."""
    return packing.pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the last one's result."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, folder), work_path(spark, name.replace(" ", "-")))
    return docs
