"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, documents that quote the benchmark go,
personal data is masked, and what is left is packed into training sequences. Every stage is written as
Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meteoflow.llm import corpus, packing, personal, phrases, simhash, toxicity
from meteoflow.session import work_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that score as toxic."""
    return toxicity.reject_toxic(docs, corpus.table(spark, tables, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near duplicates."""
    copies = simhash.near_duplicates(docs, shingle=3, distance=2).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def reject_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in benchmark items."""
    found = phrases.contamination(docs, corpus.table(spark, tables, "benchmark")).where("contaminated")
    return docs.join(found.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces personal data in the texts; every document stays."""
    return personal.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places every document in sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", reject_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents of a table folder."""
    docs = corpus.table(spark, tables, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
