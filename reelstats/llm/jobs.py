"""The corpus jobs over a folder of tables: ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each is a function of the session and the folder, and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm import (
    byte_pairs,
    edit_matching,
    filter_audit,
    license_scan,
    manifest,
    near_duplicates,
    packing,
    personal_data,
    quality_ranking,
    repeated_spans,
    repetition,
    secret_scan,
    url_filter,
)

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def judge_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the repetition verdict of every document."""
    return repetition.repetition_rules(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.filter_urls(_table(spark, folder, "pages"))


def rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return quality_ranking.score_quality(docs, quality_ranking.train_quality_ranking(docs, _table(spark, folder, "labels")))


def find_leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return edit_matching.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, plain and disguised."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def remove_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long strings that occur elsewhere, too."""
    return repeated_spans.remove_repeated_spans(_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.scan_secrets(_table(spark, folder, "documents"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents."""
    return license_scan.find_licenses(_table(spark, folder, "documents"))


def verify_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle tree, and whether damage to its text is noticed."""
    return manifest.check_received_texts(_table(spark, folder, "documents"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove, per source, in every order they could run in."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def encode_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, and of the text that they decode to."""
    return byte_pairs.round_trip_digests(_table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER))
