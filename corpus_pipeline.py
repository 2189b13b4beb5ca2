"""Clean a document corpus and pack it for training, in five stages that each keep what passed the last.

``run`` applies the stages to a folder's ``documents`` table.  Every stage's result is written as
Parquet and read again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.exact_dedup import exact_duplicates
from vaultline.llm.near_duplicate_join import near_duplicates
from vaultline.llm.packing import pack_documents
from vaultline.llm.quality_rules import judge_quality
from vaultline.llm.tables import fold, stored
from vaultline.llm.toxicity_model import score_toxicity


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs, carry=tuple(docs.columns)).filter("kept").select(*(F.col(f"carried_{c}").alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents scored as toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_toxicity(docs, labels, fold("doc_id", 5) != 0, carry=tuple(docs.columns)).filter("predicted = 0").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of equal texts."""
    return exact_duplicates(docs, carry=tuple(docs.columns)).filter("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    others = near_duplicates(docs).filter("class_id <> doc_id").select("doc_id")  # few, so the texts rarely move
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 1024)


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the packed pieces of what was kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
