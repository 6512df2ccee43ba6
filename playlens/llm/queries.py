"""The operators applied to whole tables of a data folder, with production settings.

Each query takes ``(spark, data_dir)`` and returns one row per document, page or vector, or one
per piece of a packed document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import (
    byte_bpe, embedding_links, html_text, license_scan, near_duplicates, packing, pii, quality_classifier,
    quality_rules, sharding, top_k_search, whitening,
)
from playlens.llm.whole_vectors import whole_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, data_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures, whether it fails the basic limits, and the verdict."""
    measured = quality_rules.measure(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select("doc_id", *quality_rules.MEASURES, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and signatures of each document, with a score from 0 to 1."""
    found = license_scan.scan_licenses(_table(spark, data_dir, "documents"))
    starts = F.transform("places", lambda p: p["word"])
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    own = F.transform("detections", lambda d: d["label"])
    best = F.array_max(F.transform("detections", lambda d: d["score"]))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, own)), ",").alias("labels"),
        F.greatest(F.coalesce(best, F.lit(0.0)), F.when(F.size("places") > 0, 0.8).otherwise(0.0)).alias("score"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 4096 tokens, one row per piece."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's personal data in standard formats, and the places of all of it."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("bigint")

    found = pii.find_spans(_table(spark, data_dir, "documents"), pii.train())
    counts = [count(kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    base = listed(F.filter("spans", lambda s: s["base"]))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log weight towards the labelled good ones, and whether it was drawn."""
    return quality_classifier.select(_table(spark, data_dir, "documents"), good_labels(spark, data_dir))[1]


def good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of labelled documents, whether they are of good quality and not toxic, and their kind."""
    return _table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"),
        F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "bad").otherwise("good").alias("kind"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = html_text.extract_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding at a cosine of 0.95 or more, and the one kept of each component."""
    linked = embedding_links.link_vectors(_table(spark, data_dir, "embeddings"), 0.95)
    return linked.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are 75 percent alike or more."""
    return near_duplicates.group_near_duplicates(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = whole_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 256)
    return top_k_search.top_k(vectors, F.col("id") % 50 == 0, 5)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on the 32 directions of their greatest variance, each scaled to unit variance."""
    vectors = whole_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64, 1_000_000)
    return whitening.whiten(vectors, 32).withColumnRenamed("id", "vec_id")
