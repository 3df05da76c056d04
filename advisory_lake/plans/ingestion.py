"""Daily ingestion from downloaded feed archives.

Archives of enabled feeds are unpacked once on the executors; every
top-level ``*.json`` member is judged against the archive's batch date
(bytes that are not UTF-8 are ``error``, an empty member is ``corrupt``),
landed unchanged in the zone store, and reported.  An archive that cannot be
opened gives one ``bad_archive`` report row, and enabled feeds without an
archive for a batch date are recorded, so nothing is skipped silently.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advisory_lake.functions.dates import parse_instant
from advisory_lake.functions.json import is_object_text, strict_json_value, string_member
from advisory_lake.operators import flatten, validate
from advisory_lake.plans.daily import TABLES, Lake, build_days, land_zones, read_table
from advisory_lake.plans.joins import join_configured
from advisory_lake.plans.storage import materialize
from advisory_lake.sinks import tables as sink
from advisory_lake.sources import archives as arch
from advisory_lake.sources.documents import enabled_sources

ARCHIVE_REPORT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("missing_fields", T.ArrayType(T.StringType())),
    T.StructField("batch_date", T.DateType()),
])


def archive_verdicts(members: DataFrame) -> DataFrame:
    """Verdict rows from unpacked members: path, source, batch_date,
    file_name, status, missing_fields, plus body for landing."""
    docs = (members.filter(F.col("error").isNull() & arch.is_document_member(F.col("member_name")))
            .select("path", "source", "batch_date", F.col("member_name").alias("file_name"), "body",
                    F.col("body").isNotNull().alias("readable")))
    judged = validate.judge(docs, readable="readable").select(
        "path", "source", "batch_date", "file_name", "status", "missing_fields", "body")
    bad = members.filter(F.col("error") == arch.BAD_ARCHIVE).select(
        "path", "source", "batch_date", F.lit(None).cast("string").alias("file_name"),
        F.lit(arch.BAD_ARCHIVE).alias("status"), F.lit(None).cast("array<string>").alias("missing_fields"),
        F.lit(None).cast("string").alias("body"))
    return judged.unionByName(bad)


def ingest_archives(spark: SparkSession, archives: DataFrame, feed_sources: DataFrame, lake: Lake) -> DataFrame:
    """Unpack, judge, land and report the archives of enabled feeds; returns
    the stored verdicts (path, source, batch_date, file_name, status,
    missing_fields)."""
    enabled = join_configured(archives, enabled_sources(feed_sources), "source")
    members = arch.archive_members(enabled).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        verdicts = archive_verdicts(members)
        listed = arch.with_batch_date(enabled.select("source", "modification_time"))
        days = sorted(r.batch_date for r in listed.select("batch_date").distinct().collect())

        docs = verdicts.filter(F.col("status") != arch.BAD_ARCHIVE)
        land_zones(spark, docs, lake.archive_zones, days)
        report = verdicts.select("path", "source", "file_name", "status", "missing_fields", "batch_date")
        sink.write_partitioned(report, f"{lake.root}/archive_report", by=("batch_date",))
        reported = {r.batch_date for r in report.select("batch_date").distinct().collect()}
        sink.clear_days(spark, f"{lake.root}/archive_report", [d for d in days if d not in reported],
                        ARCHIVE_REPORT_SCHEMA, ("batch_date",))
        missing = arch.missing_sources(archives, feed_sources)
        sink.write_partitioned(missing, f"{lake.root}/missing_sources", by=("batch_date",))
        still_missing = {r.batch_date for r in missing.select("batch_date").distinct().collect()}
        sink.clear_days(spark, f"{lake.root}/missing_sources", [d for d in days if d not in still_missing],
                        missing.schema, ("batch_date",))
    finally:
        members.unpersist()
    stored = spark.read.schema(ARCHIVE_REPORT_SCHEMA).option("basePath", f"{lake.root}/archive_report").parquet(
        f"{lake.root}/archive_report")
    return stored.select("path", "source", "batch_date", "file_name", "status", "missing_fields")


def newest_snapshots(enabled: DataFrame, unreadable: DataFrame) -> DataFrame:
    """source and snapshot: the latest batch date of which all archives can be read."""
    listed = arch.with_batch_date(enabled.select("source", "modification_time")).select("source", "batch_date").distinct()
    return listed.join(unreadable, ["source", "batch_date"], "left_anti").groupBy("source").agg(F.max("batch_date").alias("snapshot"))


def initial_load(spark: SparkSession, archives: DataFrame, feed_sources: DataFrame, landed: DataFrame, lake: Lake) -> DataFrame:
    """Fill a new lake: each feed's newest complete snapshot whole, whatever day its
    documents were modified on, then the valid documents ``landed`` after it.

    Both tables then hold this load alone; archives that cannot be read are listed in
    ``unreadable_archives`` beside them.  One row per loaded document: source,
    batch_date, vulnerability_id, modified and fixes (its rows in fixed_versions).
    Archives are unpacked once, and only documents fit to load are kept of them.
    """
    enabled = join_configured(archives, enabled_sources(feed_sources), "source")
    members = arch.archive_members(enabled).select(
        "path", "source", "batch_date", F.col("member_name").alias("file_name"), "body", "error", F.col("body").isNotNull().alias("readable"))
    judged = validate.judge(members, readable="readable")
    whole = (F.col("status") == "other_day") & (F.size(validate.missing_keys(F.col(validate.DOC))) == 0)
    loads = arch.is_document_member(F.col("file_name")) & ((F.col("status") == "valid") | whole)
    kept = F.when(F.col("error").isNotNull() | loads, F.array("body"))
    found = materialize(judged.select("path", "source", "batch_date", "file_name", "error", F.explode(kept).alias("body")), lake.scratch)
    unreadable = found.filter(F.col("error").isNotNull()).select("path", "source", "batch_date")
    unreadable.write.mode("overwrite").parquet(f"{lake.root}/unreadable_archives")

    newest = materialize(newest_snapshots(enabled, unreadable), lake.scratch)
    columns = ["source", "batch_date", "file_name", "body"]
    in_feed = found.filter(F.col("error").isNull()).join(newest, "source").filter(F.col("batch_date") == F.col("snapshot"))
    later = landed.join(newest, "source", "left").filter(F.col("snapshot").isNull() | (F.col("batch_date") > F.col("snapshot")))
    documents = materialize(in_feed.select(*columns).unionByName(later.select(*columns)), lake.scratch)
    days = {r.batch_date for r in documents.select("batch_date").distinct().collect()}
    for name in TABLES:
        days |= set(sink.days_of(read_table(spark, lake, name)))
    build_days(spark, lake, days, documents=documents)

    typed = flatten.read_advisory(validate.with_json(documents), ("id", "modified", "affected"), affected=("ranges",))
    events = F.flatten(F.transform("affected", flatten.entry_events))
    fixes = F.size(F.filter(events, lambda e: e.getItem("fixed").isNotNull()))
    return typed.select("source", "batch_date", F.col("id").alias("vulnerability_id"), "modified",
                        F.when(F.col("affected").isNull(), 0).otherwise(fixes).cast("long").alias("fixes"))


def reconcile_snapshots(archives: DataFrame, feed_sources: DataFrame, loaded: DataFrame, scratch: str) -> DataFrame:
    """Advisories whose loaded versions are out of step with their feed's newest
    complete snapshot: source, batch_date (of the snapshot), vulnerability_id and
    state (``missing``: never loaded, ``gone``: no longer in the feed, ``behind``:
    the feed has a later version).

    A snapshot is all archives of a feed and date, and complete if all can be read.
    ``loaded`` has source, batch_date, id and modified of valid documents; those
    later than the snapshot do not count.  Archives are unpacked once, and only ids
    and instants are kept of their members.
    """
    enabled = join_configured(archives, enabled_sources(feed_sources), "source")
    members = arch.archive_members(enabled)
    doc = F.when(is_object_text(F.col("body")), strict_json_value(F.col("body")))
    listed = F.coalesce(F.col("error").isNull() & arch.is_document_member(F.col("member_name")), F.lit(False))
    held = materialize(members.select(
        "source", "batch_date", "error", F.when(listed, doc).alias("doc")).select(
        "source", "batch_date", "error", string_member(F.col("doc"), "id").alias("id"),
        parse_instant(string_member(F.col("doc"), "modified")).alias("instant")), scratch)
    unreadable = held.filter(F.col("error").isNotNull()).select("source", "batch_date").distinct()
    newest = materialize(newest_snapshots(enabled, unreadable), scratch)
    there = held.join(newest, "source").filter(F.col("batch_date") == F.col("snapshot"))
    here = loaded.withColumn("instant", parse_instant(F.col("modified"))).join(newest, "source").filter(F.col("batch_date") <= F.col("snapshot"))
    columns = ["source", "snapshot", "id", "instant"]
    sides = (there.select(*columns, F.lit(True).alias("in_feed")).unionByName(here.select(*columns, F.lit(False).alias("in_feed")))
             .filter(F.col("id").isNotNull()).groupBy("source", "snapshot", "id").agg(
                 F.bool_or("in_feed").alias("held"), F.bool_or(~F.col("in_feed")).alias("loaded"),
                 F.max(F.when(F.col("in_feed"), F.col("instant"))).alias("held_at"),
                 F.max(F.when(~F.col("in_feed"), F.col("instant"))).alias("loaded_at")))
    behind = F.col("held_at").isNotNull() & (F.col("loaded_at").isNull() | (F.col("held_at") > F.col("loaded_at")))
    state = F.when(~F.col("loaded"), "missing").when(~F.col("held"), "gone").when(behind, "behind")
    return sides.select("source", F.col("snapshot").alias("batch_date"), F.col("id").alias("vulnerability_id"), state.alias("state")).filter(
        F.col("state").isNotNull())
