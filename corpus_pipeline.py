"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and writes its own as
Parquet in the cluster's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import near_duplicates, packing, quality, repeats
from blotter.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the rated ones finds good; all of them if none is rated."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes that also start earlier."""
    shorter = repeats.without_repeats(docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
