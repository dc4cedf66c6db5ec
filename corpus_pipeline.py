"""From raw documents to training sequences, stage by stage.

``STAGES`` are applied in order.  Each takes what the one before has kept and is
written before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.packing import pack_documents
from mandiflow.llm.quality import fit_quality, score_quality
from mandiflow.llm.queries import training_labels, word_vocabulary
from mandiflow.llm.simhash import near_duplicates
from mandiflow.llm.toxicity import fit_toxicity, score_toxicity
from mandiflow.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are likelier toxic than ordinary; without labels to learn from, none."""
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)), score="_toxicity")
    return scored.where("_toxicity < 0.5").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are likelier good than bad."""
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, data_dir)), score="_quality")
    return scored.where("_quality >= 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id.

    Rows that repeat both id and text count as one.
    """
    groups = near_duplicates(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    found = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return found.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences of 4096 tokens."""
    return pack_documents(docs, word_vocabulary(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name)
    return docs
