"""Prepare a text corpus for training: filter, deduplicate and pack documents.

Each stage reads what the one before it wrote.  ``run`` writes the stages to
the folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.batches import join_narrow
from statframe.llm.packing import byte_level_ranks, pack_documents
from statframe.llm.passages import remove_passages, repeated_passages
from statframe.llm.quality_ledger import quality_ledger, rejected
from statframe.llm.shingle_join import similar_documents
from statframe.session import checkpoint_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the current policy."""
    failed = quality_ledger(docs).where(rejected("v1")).select("doc_id").distinct()
    return join_narrow(docs, failed, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    copies = similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return join_narrow(docs, copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document left without words goes."""
    cut = remove_passages(docs, repeated_passages(docs))
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1024 tokens."""
    ranks = byte_level_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(docs, ranks, end_id=2)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
