"""The corpus operators applied to a folder of tables, each (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.llm import (
    byte_pairs,
    license_scan,
    mixing,
    nearest,
    packing,
    quality_rules,
    simhash,
    span_dedup,
    suffix_tree,
    toxicity,
    url_filter,
)
from tablehaul.sources.files import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules.judge_quality(docs, quality_rules.fit_quality_rules(docs, read_table(spark, tables_dir, "labels")))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with later occurrences of repeated passages removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return span_dedup.remove_repeated_passages(docs, removed_count="removed_sentences")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it is in."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out of training."""
    return suffix_tree.score_held_out(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = nearest.nearest(vectors, F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block or allow for every page's address."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of every document's byte-level tokens, and of the text decoded from them."""
    return byte_pairs.token_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
