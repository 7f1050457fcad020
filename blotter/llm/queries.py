"""The operators applied to a folder of tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import bpe, fingerprints, jaccard_join, language_model, licenses, neighbours, packing, quality, repeats, url_rules
from blotter.llm import near_duplicates as duplicates


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.encode_digests(_table(spark, tables_dir, "documents"), _vocabulary(tokenizer_dir))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _vocabulary(tokenizer_dir))


#: Host, path and verdict of the address rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the rules for its address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"))


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to train on."""
    return quality.grade_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return duplicates.near_duplicates(_table(spark, tables_dir, "documents"), width=4)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.fingerprint_documents(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that also start earlier."""
    return repeats.repeat_digests(_table(spark, tables_dir, "documents"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a model learned from nine tenths of the documents finds each of them."""
    return language_model.score_documents(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles, by signatures of parts of the sets."""
    return jaccard_join.similar_documents(_table(spark, tables_dir, "documents"))
