"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it left and returns the next ones, with the
columns of the documents table; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import near_duplicates, packing, pii, quality_classifier, quality_rules
from playlens.llm.components import join_counted
from playlens.llm.queries import good_labels
from playlens.session import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.passing(docs)


def resample_towards_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by their likeness to the labelled good ones."""
    selection, _ = quality_classifier.select(docs, good_labels(spark, sf_dir))
    return docs.where(selection.keep(docs["doc_id"], docs["text"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near duplicates."""
    groups = near_duplicates.group_near_duplicates(docs)
    others = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "dropped")
    return join_counted(docs, others, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in place of the data."""
    clean = docs.withColumn("text", pii.redacted(F.col("text"), pii.train()))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of up to 4096 tokens, with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", resample_towards_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
