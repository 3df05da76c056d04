"""Restartable Structured Streaming jobs over a landing folder.

Landed advisory files arrive as Parquet files of ``advisory_files`` rows in a
landing folder.  Each job reads them as a file stream with a checkpoint, so
a stopped job resumes exactly after the last committed micro-batch, and
every sink is idempotent per micro-batch (a replayed batch overwrites what
it wrote before).  Jobs run with the ``availableNow`` trigger: they consume
whatever has landed and stop.  A micro-batch takes files up to BATCH_BYTES, since
each costs the same however little it holds: writing a few rows touches as many
folders as writing many.  ``max_files_per_trigger`` sets a number of files instead.

* ``stream_ingest``          verdict per file, landed by zone, report per day;
* ``stream_status_counts``   running counts per source, day and status;
* ``stream_dedup_landings``  each distinct landing once, with bounded state;
* ``stream_current_advisories``  current state per advisory id, upserted;
* ``incremental_load``       rebuild only the batch dates a micro-batch touches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advisory_lake.operators import flatten, history, validate
from advisory_lake.plans import daily
from advisory_lake.plans.current import CurrentState
from advisory_lake.plans.joins import join_configured
from advisory_lake.schema import ADVISORY_FILES
from advisory_lake.sinks import tables as sink
from advisory_lake.sources.documents import DOCUMENT_SUFFIX, enabled_sources

#: Size of the files of one micro-batch.
BATCH_BYTES = 1 << 30


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its checkpoint and output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files as a stream, oldest landing first."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(ADVISORY_FILES).option(*limit).parquet(landing)


def _documents(stream: DataFrame, feed_sources: DataFrame) -> DataFrame:
    named = stream.filter(F.col("file_name").endswith(DOCUMENT_SUFFIX))
    return join_configured(named, enabled_sources(feed_sources), "source")


def _run(query_builder, folders: StreamFolders) -> None:
    q = query_builder.option("checkpointLocation", folders.checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# --------------------------------------------------------------------------- verdicts

def stream_ingest(spark: SparkSession, landing: str, feed_sources: DataFrame, folders: StreamFolders,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge each landed document as it arrives against its own batch date.

    Each micro-batch lands its documents by zone and appends its report rows
    under the day they belong to, in a folder of its own batch id, so a
    replayed batch replaces its own output and nothing is reported twice.
    Returns the whole stored report.
    """
    docs = _documents(read_landing(spark, landing, max_files_per_trigger), feed_sources)
    judged = validate.judge(docs.select("source", "batch_date", "file_name", "body")).drop(validate.DOC)

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id))
        sink.write_partitioned(tagged.select("file_name", "body", "batch_date", "source", "status", "batch_id"),
                               f"{folders.output}/zones", by=("batch_date", "source", "status", "batch_id"),
                               spread_keys=("batch_date", "source"))
        sink.write_partitioned(tagged.select("source", "file_name", "status", "missing_fields", "batch_date", "batch_id"),
                               f"{folders.output}/report", by=("batch_date", "batch_id"))

    _run(judged.writeStream.foreachBatch(write), folders)
    report = f"{folders.output}/report"
    if not sink.path_exists(spark, report):
        return spark.createDataFrame([], daily.REPORT_SCHEMA).select("source", "batch_date", "file_name", "status", "missing_fields")
    return spark.read.parquet(report).select("source", "batch_date", "file_name", "status", "missing_fields")


def stream_status_counts(spark: SparkSession, landing: str, feed_sources: DataFrame, folders: StreamFolders,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Document counts per (source, batch_date, status), kept current as files
    land.  A stateful streaming aggregation holds the running totals (no
    watermark: a late file still updates its own day); each micro-batch
    writes the rows it changed, and the newest row per key is the count."""
    docs = _documents(read_landing(spark, landing, max_files_per_trigger), feed_sources)
    judged = validate.judge(docs.select("source", "batch_date", "file_name", "body"))
    counts = judged.groupBy("source", "batch_date", "status").agg(F.count(F.lit(1)).alias("documents"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{folders.output}/updates/batch_id={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(write), folders)
    updates = spark.read.parquet(f"{folders.output}/updates")
    latest = updates.groupBy("source", "batch_date", "status").agg(
        F.max_by("documents", "batch_id").alias("documents"))
    return latest


def stream_dedup_landings(spark: SparkSession, landing: str, folders: StreamFolders,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct landing once, whether its copies arrive in one
    micro-batch or several, and in whatever order files are read.

    Every stored landing carries a digest of its columns and is partitioned by
    its landing date.  A micro-batch is compared with the digests of the dates
    it holds only (landings without a time have a partition of their own).  A
    micro-batch that is replayed ignores and replaces what it wrote before.
    """
    stored = f"{folders.output}/landings"
    columns = ADVISORY_FILES.fieldNames()
    schema = T.StructType([*ADVISORY_FILES.fields, T.StructField("digest", T.StringType()),
                           T.StructField("batch_id", T.LongType()), T.StructField("landed_on", T.DateType())])
    digest = F.sha2(F.to_json(F.struct("source", "batch_date", "file_name", "body", F.unix_micros("arrived_at").alias("at"))), 256)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns, digest.alias("digest"), F.to_date("arrived_at").alias("landed_on")).persist()
        try:
            fresh = rows.dropDuplicates(["digest"])
            if sink.path_exists(spark, stored):
                dates = [r.landed_on for r in rows.select("landed_on").distinct().collect()]
                held = F.col("landed_on").isin([d for d in dates if d]) | (F.col("landed_on").isNull() & F.lit(None in dates))
                seen = spark.read.schema(schema).parquet(stored).filter((F.col("batch_id") != batch_id) & held)
                fresh = fresh.join(seen.select("digest"), "digest", "left_anti")
            fresh.write.mode("overwrite").partitionBy("landed_on").parquet(f"{stored}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    _run(read_landing(spark, landing, max_files_per_trigger).writeStream.foreachBatch(write), folders)
    return spark.read.schema(schema).parquet(stored).select(*columns)


def stream_current_advisories(spark: SparkSession, landing: str, feed_sources: DataFrame,
                              folders: StreamFolders, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current state per advisory id, upserted micro-batch by micro-batch;
    versions may land in any order."""
    docs = _documents(read_landing(spark, landing, max_files_per_trigger), feed_sources)
    state = CurrentState(f"{folders.output}/current")

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = validate.valid_documents(batch.select("source", "batch_date", "file_name", "body"))
        changes = history.latest_key(flatten.read_advisory(valid, fields=("id", "modified", "summary")))
        state.merge(spark, changes)

    _run(docs.writeStream.foreachBatch(write), folders)
    return state.read(spark).drop("instant")


# --------------------------------------------------------------------------- incremental table load

def incremental_load(spark: SparkSession, landing: str, feed_sources: DataFrame, folders: StreamFolders,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Load whatever landed since the last run, rebuilding only the batch
    dates that new or late files touch.

    Micro-batches only store their documents in the raw store, each under its own
    batch id (idempotent on replay).  Once all are in, every batch date that they
    touch is rebuilt from all raw documents of that date: ingestion (zones, report)
    and table build (both tables, run summary).  The last batch id built is noted
    after that, so dates left over by a stopped run are built by the next one.
    Returns stored rows per (batch_date, table_name).
    """
    docs = _documents(read_landing(spark, landing, max_files_per_trigger), feed_sources)
    lake = daily.Lake(f"{folders.output}/lake")
    raw, built = f"{folders.output}/raw", f"{folders.output}/built"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("source", "file_name", "body", "batch_date").withColumn("batch_id", F.lit(batch_id))
        sink.write_partitioned(rows, raw, by=("batch_date", "batch_id"), spread_keys=("batch_date", "source"))

    _run(docs.writeStream.foreachBatch(write), folders)
    if sink.path_exists(spark, raw):
        landed = spark.read.schema("source string, file_name string, body string, batch_date date, batch_id long").parquet(raw)
        last = spark.read.schema("batch_id long").parquet(built).agg(F.max("batch_id")).first()[0] if sink.path_exists(spark, built) else -1
        touched = landed.filter(F.col("batch_id") > last).groupBy("batch_date").agg(F.max("batch_id").alias("newest")).collect()
        for days in daily.plan_runs(landed, [r.batch_date for r in touched]) if touched else []:
            daily.ingest_days(spark, landed, lake, days)
            daily.build_days(spark, lake, days)
        if touched:
            spark.createDataFrame([(max(r.newest for r in touched),)], "batch_id long").write.mode("append").parquet(built)
    return daily.stored_counts(spark, lake).filter(F.col("rows") > 0)
