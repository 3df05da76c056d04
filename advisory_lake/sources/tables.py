"""Readers for the landed input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder
given by the caller.  Only the columns a job selects are read: Parquet
column pruning and filter pushdown apply because nothing here forces a
projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def advisory_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed advisory files: source, batch_date, file_name, body, arrived_at."""
    return read_table(spark, tables_dir, "advisory_files")


def feed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured feeds: source, enabled, archive_url, added_on."""
    return read_table(spark, tables_dir, "feed_sources")


def feed_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded feed snapshots as a binary file listing: path, source,
    modification_time, length, content."""
    return read_table(spark, tables_dir, "feed_archives")


def lookup_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look-ups asked of the loaded tables: term_id, asked_at, kind, term."""
    return read_table(spark, tables_dir, "lookup_terms")
