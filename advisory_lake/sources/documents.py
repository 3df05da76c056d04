"""Advisory documents: landed files of configured feeds, one row per file.

Two layouts are supported.  The landed table (``advisory_files``) already
holds one row per file.  A raw file tree ``<root>/<source>/<yyyy>/<mm>/<dd>/
<name>.json`` is read with ``wholetext`` so a pretty-printed document stays
one row, never one row per line.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.plans.joins import join_configured

DOCUMENT_SUFFIX = ".json"


def enabled_sources(feed_sources: DataFrame) -> DataFrame:
    """Names of the feeds that daily loads fetch.  Used as the right side of
    semi and anti joins, where a repeated name changes nothing, so no
    distinct (and no shuffle) is needed."""
    return feed_sources.filter(F.col("enabled")).select("source")


def configured_documents(files: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Rows of ``files`` named ``*.json`` whose source is an enabled feed.

    Repeated rows are kept.  Sources compare exactly, so a feed that no
    configuration lists (or lists as disabled) contributes nothing.
    """
    named = files.filter(F.col("file_name").endswith(DOCUMENT_SUFFIX))
    return join_configured(named, enabled_sources(feed_sources), "source")


def raw_document_scan(files: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Whole documents of configured feeds: source, batch_date, file_name, body."""
    return configured_documents(files, feed_sources).select("source", "batch_date", "file_name", "body")


def read_day_folders(spark: SparkSession, root: str, sources: Iterable[str],
                     days: Iterable[date]) -> DataFrame:
    """Documents under ``<root>/<source>/<yyyy>/<mm>/<dd>/*.json``.

    Only files directly in a day folder are read (no recursion), the suffix
    test is case-sensitive, and a missing day folder gives no rows.  Each file
    is one row however it is formatted.  Returns source, batch_date,
    file_name, body.
    """
    sources = sorted(set(sources))
    days = sorted(set(days))
    hadoop_fs = _filesystem(spark, root)
    paths = []
    for s in sources:
        for d in days:
            folder = f"{root.rstrip('/')}/{s}/{d:%Y}/{d:%m}/{d:%d}"
            if hadoop_fs.exists(spark._jvm.org.apache.hadoop.fs.Path(folder)):
                paths.append(folder)
    if not paths:
        return spark.createDataFrame([], "source string, batch_date date, file_name string, body string")
    text = (spark.read.option("pathGlobFilter", "*" + DOCUMENT_SUFFIX)
            .text(paths, wholetext=True))
    folder_re = r"/([^/]+)/(\d{4})/(\d{2})/(\d{2})/[^/]+$"
    path = F.col("_metadata.file_path")
    return text.select(
        F.regexp_extract(path, folder_re, 1).alias("source"),
        F.make_date(
            F.regexp_extract(path, folder_re, 2).cast("int"),
            F.regexp_extract(path, folder_re, 3).cast("int"),
            F.regexp_extract(path, folder_re, 4).cast("int"),
        ).alias("batch_date"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("body"),
    )


def _filesystem(spark: SparkSession, root: str):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    return jvm.org.apache.hadoop.fs.Path(root).getFileSystem(conf)
