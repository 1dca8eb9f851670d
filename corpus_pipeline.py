"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables. All but the last return documents with the
columns they came with, whatever their names. Null texts count as empty, an
empty table stays empty, and documents without a doc_id go through all stages
unless their text is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.edit_matching import drop_contaminated
from reelstats.llm.jobs import tokenizer_path
from reelstats.llm.near_duplicates import near_duplicate_groups
from reelstats.llm.packing import pack_documents
from reelstats.llm.personal_data import mask_personal_data
from reelstats.llm.quality_ranking import keep_good_documents, train_quality_ranking
from reelstats.session import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking puts below its cut. It learns from the labelled ones among them; without
    labels of both kinds, all stay. Empty texts are scored like others."""
    return keep_good_documents(docs, train_quality_ranking(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row of each id.

    Documents without words are in no group, and all stay.
    """
    surplus = near_duplicate_groups(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_surplus")).distinct()
    kept = docs.join(surplus, docs["doc_id"] == surplus["_surplus"], "left_anti")
    ids = docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_repeated")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialize(ids.where("_n > 1").select("_repeated"), "repeated-ids")
    if not repeated.take(1):
        return kept
    same = kept["doc_id"] == repeated["_repeated"]
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, edited or not. Empty texts contain none."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind. Null texts stay null; nothing is dropped."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and give every piece its place in a sequence. An empty text is one piece, its end mark."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("personal_data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each to the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
