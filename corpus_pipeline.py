"""Turns raw documents into piece ids to train on, one filter after the other.

Every stage gets the documents that the one before it kept, read from the
Parquet files written in between, so a lost executor or a restart costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mestolo.llm import decontaminate, pieces, quality, simhash, toxicity
from mestolo.llm.common import read_table, stored
from mestolo.llm.queries import GOOD_QUALITY, TOXIC


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of low quality, as learned from the labelled ones."""
    model = quality.learn_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model, out="_score").where(F.col("_score") >= GOOD_QUALITY).drop("_score")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the labelled ones."""
    lexicon = toxicity.learn_lexicon(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, lexicon, out="_score").where(F.col("_score") < TOXIC).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once if its row is repeated."""
    copies = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        docs = docs.join(repeated, "doc_id", "left_anti").unionByName(once)
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontaminate.remove_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode each text as piece ids."""
    return pieces.encode_pieces(docs).select("doc_id", "source", "lang", "piece_ids")


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near-duplicates", drop_near_duplicates),
          ("decontamination", drop_leaks), ("pieces", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
