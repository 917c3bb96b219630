"""From raw documents to training batches, in five stages.

Each stage works on all documents that the one before it kept, and its result
is saved before the next begins. The first four return documents with the
columns they came with; the last returns the packed sequences with their token
ids, ready to train on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.llm import language_id, near_dedup, packing, quality_rules, substring_dedup
from shiplens.plans.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host mostly does."""
    return quality_rules.judge_documents(docs).where("kept").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in."""
    model = language_id.train_language_model(docs)
    return language_id.identify_languages(docs, model).where("accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that an earlier document contains out of the texts."""
    cut = substring_dedup.remove_repeats(docs).select(docs.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack_into_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the texts in padded training batches."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name)
    return docs
