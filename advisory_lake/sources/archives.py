"""Zipped feed snapshots (``<source>/all.zip``) as rows.

An archive is read as a binary file (``binaryFile`` gives path,
modification_time, length and content).  Its batch date is the UTC day
before it was downloaded.  Archives are unpacked on the executors by a
Python table function that yields one row per member, so an archive is never
extracted to disk or passed through the driver; the member rows are then
spread over the cluster, since one archive arrives in one task.
"""

from __future__ import annotations

import io
import zipfile
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from advisory_lake.functions.dates import utc_date
from advisory_lake.plans.joins import join_configured, spread
from advisory_lake.sources.documents import DOCUMENT_SUFFIX, enabled_sources

BAD_ARCHIVE = "bad_archive"

# Archives of enabled feeds with their batch date, as SQL over the landed
# tables (DuckDB dialect); the archive job must return the same rows.
ENABLED_ARCHIVES_SQL = """
SELECT a.path, a.source,
       CAST(CAST(timezone('UTC', a.modification_time) AS DATE) - INTERVAL 1 DAY AS DATE) AS batch_date,
       a.length
FROM feed_archives a
WHERE a.source IN (SELECT source FROM feed_sources WHERE enabled)
"""

# Enabled feeds with no archive on a batch date that some archive serves.
MISSING_FEEDS_SQL = """
WITH served AS (
  SELECT DISTINCT CAST(CAST(timezone('UTC', modification_time) AS DATE) - INTERVAL 1 DAY AS DATE) AS batch_date,
         source
  FROM feed_archives
)
SELECT d.batch_date, f.source
FROM (SELECT DISTINCT batch_date FROM served) d
CROSS JOIN (SELECT source FROM feed_sources WHERE enabled) f
WHERE NOT EXISTS (SELECT 1 FROM served s WHERE s.batch_date = d.batch_date AND s.source = f.source)
"""


def read_archive_files(spark: SparkSession, root: str, pattern: str = "*/*/all.zip") -> DataFrame:
    """Archives stored as files under ``root``: path, modification_time,
    length, content, and source (the folder above the snapshot date)."""
    files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{pattern}")
    return (files.withColumnRenamed("modificationTime", "modification_time")
            .withColumn("source", F.regexp_extract("path", r"/([^/]+)/[^/]+/all\.zip$", 1)))


def with_batch_date(archives: DataFrame) -> DataFrame:
    """Adds batch_date: the UTC date of the download minus one day."""
    return archives.withColumn("batch_date", F.date_sub(utc_date(F.col("modification_time")), 1))


def archive_scan(archives: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Archives of enabled feeds with the batch date each serves.  Content is
    not read (only the listed columns reach the scan)."""
    enabled = join_configured(archives.select("path", "source", "modification_time", "length"),
                              enabled_sources(feed_sources), "source")
    return with_batch_date(enabled).select("path", "source", "batch_date", "length")


def missing_sources(archives: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """(batch_date, source) for every enabled feed with no archive on a batch
    date that some archive serves.  Unreadable archives count as present.

    The enabled feed names are configuration: one list, which a subquery puts
    beside each date.
    """
    feeds = enabled_sources(feed_sources).agg(F.collect_set("source")).scalar()
    present = with_batch_date(archives.select("source", "modification_time")).select("batch_date", "source").distinct()
    expected = present.select("batch_date").distinct().select("batch_date", F.explode(feeds).alias("source"))
    return expected.join(present, ["batch_date", "source"], "left_anti")


@udtf(returnType="member_name: string, body: string, member_bytes: bigint, error: string")
class ExpandArchive:
    """One row per file member of a zip archive; one error row when the
    archive's directory cannot be read.  Member bytes are decoded as strict
    UTF-8; undecodable and damaged members have a NULL body."""

    def eval(self, content: bytes):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = [m for m in archive.infolist() if not m.is_dir()]
        except (zipfile.BadZipFile, OSError, ValueError, EOFError, TypeError):
            yield None, None, None, BAD_ARCHIVE
            return
        for m in members:
            try:
                data = archive.read(m)
            except (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError):
                yield m.filename, None, m.file_size, None
                continue
            try:
                text = data.decode("utf-8")
            except UnicodeDecodeError:
                text = None
            yield m.filename, text, len(data), None


def archive_members(archives: DataFrame) -> DataFrame:
    """Unpack archives: path, source, batch_date, member_name, body,
    member_bytes, error (``bad_archive`` for an unreadable archive)."""
    dated = with_batch_date(archives.select("path", "source", "modification_time", "content"))
    expanded = dated.lateralJoin(ExpandArchive(F.col("content").outer()))
    return spread(expanded.select("path", "source", "batch_date", "member_name", "body", "member_bytes", "error"))


def archive_expand(archives: DataFrame) -> DataFrame:
    return archive_members(archives).select("path", "source", "batch_date", "member_name", "body", "error")


def is_document_member(name) -> F.Column:
    """A member is an advisory document when its name ends in ``.json``
    (case-sensitive) and it sits at the top of the archive."""
    return name.endswith(DOCUMENT_SUFFIX) & ~name.contains("/")


def archive_member_report(archives: DataFrame) -> DataFrame:
    """Per archive: members, documents, ignored and empty members, or its error.

    Counts come from the unpacked members and are joined back to the archive
    list, so a readable archive without members still gets its row (zeros).
    """
    m = archive_members(archives)
    doc = is_document_member(F.col("member_name"))
    counts = m.groupBy("path").agg(
        F.count("member_name").cast("int").alias("members"),
        F.count(F.when(doc, 1)).cast("int").alias("documents"),
        F.count(F.when(F.col("member_name").isNotNull() & ~doc, 1)).cast("int").alias("ignored"),
        F.count(F.when(doc & (F.col("member_bytes") == 0), 1)).cast("int").alias("empty_members"),
        F.max("error").alias("error"),
    )
    listed = archives.select("path", "source")
    joined = listed.join(counts, "path", "left")
    readable = F.col("error").isNull()
    return joined.select(
        "path", "source",
        *[F.when(readable, F.coalesce(F.col(c), F.lit(0))).cast("int").alias(c)
          for c in ("members", "documents", "ignored", "empty_members")],
        "error")
