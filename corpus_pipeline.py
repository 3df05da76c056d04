"""Prepares the documents table for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept.  Every result is written as Parquet and read back, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.llm import line_dedup, mixing, near_dedup, quality_rules, sampled_pieces, tables


def reject_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines.  Near copies are
    cut alike, so that the next stage still knows them."""
    groups = tables.saved(near_dedup.near_duplicates(docs))
    shorter = line_dedup.dedupe(docs, groups).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.keep_one_of_each(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target shares of domains ask for."""
    return mixing.keep_mixed(docs, tables.read(spark, tables_dir, "labels"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sampled pieces of every document."""
    return sampled_pieces.segment(docs, sampled_pieces.default_vocabulary())


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = tables.read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = tables.saved(stage(spark, docs, tables_dir))
    return docs
