"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. ``run`` applies
them in order and writes what each returns to the shared work folder, so that a
later stage never recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablehaul.llm import mixing, packing, quality_rules, simhash, span_dedup
from tablehaul.llm.queries import tokenizer_file
from tablehaul.sinks.storage import run_folder
from tablehaul.sources.files import read_table


def reject_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the base rule and the learned quality rules reject."""
    rules = quality_rules.fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good_documents(docs, rules)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return span_dedup.remove_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take or repeat documents so that each source meets its target."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", reject_bad_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
