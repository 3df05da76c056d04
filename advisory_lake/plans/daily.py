"""Daily ingestion and table build, for one batch date or a list of them.

``ingest_days``   judges every landed document of the given dates, lands it
                  unchanged in the zone store (``batch_date / source /
                  status``) and writes the validation report;
``build_days``    parses the validated documents of the given dates once,
                  writes ``vulnerabilities`` and ``fixed_versions`` and, last,
                  the run summary that marks the days complete;
``backfill``      runs both for an explicit list of dates.

Dates are always arguments, never the wall clock.  Rerunning a date replaces
what the previous run wrote for it; dates outside the list are not touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advisory_lake.functions.dates import date_from_stamps
from advisory_lake.operators import flatten, validate
from advisory_lake.schema import FIXED_VERSIONS, REQUIRED_KEYS, VULNERABILITIES
from advisory_lake.sinks import tables as sink

REPORT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("missing_fields", T.ArrayType(T.StringType())),
    T.StructField("batch_date", T.DateType()),
])

# Landed documents; ``path`` is the archive a member came from (NULL for
# loose files).
ZONE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("status", T.StringType()),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("documents_loaded", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("batch_date", T.DateType()),
])

TABLES = ("vulnerabilities", "fixed_versions")
MAX_PARALLEL_DAYS = 8


@dataclass(frozen=True)
class Lake:
    """Folders of one advisory lake under ``root``."""

    root: str

    @property
    def zones(self) -> str:
        return f"{self.root}/zones"

    @property
    def archive_zones(self) -> str:
        """Documents from archives, apart from loose files: each kind of run
        replaces only what runs of its kind have written."""
        return f"{self.root}/archive_zones"

    @property
    def report(self) -> str:
        return f"{self.root}/validation_report"

    @property
    def vulnerabilities(self) -> str:
        return f"{self.root}/vulnerabilities"

    @property
    def fixed_versions(self) -> str:
        return f"{self.root}/fixed_versions"

    @property
    def run_summary(self) -> str:
        return f"{self.root}/run_summary"

    @property
    def retractions(self) -> str:
        """Days of feeds that were taken back; their documents stay in the zones."""
        return f"{self.root}/retractions"

    @property
    def scratch(self) -> str:
        return f"{self.root}/_scratch"

    def table(self, name: str) -> str:
        return {"vulnerabilities": self.vulnerabilities, "fixed_versions": self.fixed_versions}[name]


def _each_day(days: Sequence[date], work) -> None:
    """Run ``work(day)`` for every day, several Spark jobs at a time."""
    if len(days) <= 1:
        for d in days:
            work(d)
        return
    with ThreadPoolExecutor(max_workers=min(MAX_PARALLEL_DAYS, len(days))) as pool:
        list(pool.map(work, days))


# --------------------------------------------------------------------------- ingestion

def ingest_days(spark: SparkSession, documents: DataFrame, lake: Lake, days: Iterable[date],
                required: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Judge, land and report the documents of ``days``.

    ``documents`` has source, batch_date, file_name, body and optionally
    ``readable`` (false for bytes that are not UTF-8) and ``path`` (the
    archive of a member); only the listed dates are used.  Every document is
    judged once; both the zone store and the report are written in one job
    each, replacing the listed days as a whole, so a rerun leaves exactly
    one copy.  Returns the stored report rows of those days.
    """
    days = sorted(set(days))
    todo = documents.filter(F.col("batch_date").isin(days))
    cols = ["source", "batch_date", "file_name", "body"] + [c for c in ("readable", "path") if c in documents.columns]
    readable = "readable" if "readable" in documents.columns else None
    judged = validate.judge(todo.select(*cols), required, readable=readable)
    judged = judged.drop(validate.DOC).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = land_zones(spark, judged, lake.zones, days)
        report = judged.select("source", "batch_date", "file_name", "status", "missing_fields")
        sink.write_partitioned(report, lake.report, by=("batch_date",))
    finally:
        judged.unpersist()
    present = {d for d, _, _ in written}
    sink.clear_days(spark, lake.report, [d for d in days if d not in present], REPORT_SCHEMA, ("batch_date",))
    return read_report(spark, lake).filter(F.col("batch_date").isin(days))


ZONE_KEYS = ("batch_date", "source", "status")


def land_zones(spark: SparkSession, judged: DataFrame, zones: str, days: Sequence[date]) -> set[tuple]:
    """Write judged documents unchanged to ``batch_date/source/status`` folders
    under ``zones``.

    One dynamic-overwrite write replaces every (day, source, status) folder
    that receives documents; folders of the listed days that this run leaves
    without documents (a status that no longer occurs) are then replaced by
    empty ones, so each listed day holds exactly this run's documents.
    Returns the (batch_date, source, status) keys written.
    """
    cols = ["file_name", "body"] + (["path"] if "path" in judged.columns else [])
    zone = judged.select(*cols, *ZONE_KEYS)
    sink.write_partitioned(zone, zones, by=ZONE_KEYS, spread_keys=("batch_date", "source"))
    written = {(r.batch_date, r.source, r.status)
               for r in judged.select(*ZONE_KEYS).distinct().collect()}
    data_schema = T.StructType([f for f in ZONE_SCHEMA.fields if f.name not in ZONE_KEYS])
    empty = spark.createDataFrame([], data_schema)
    for d in days:
        for source, status in sink.leaf_folders(spark, sink.day_folder(zones, d, ("batch_date",))):
            if (d, source, status) not in written:
                folder = f"{sink.day_folder(zones, d, ('batch_date',))}/source={source}/status={status}"
                empty.write.mode("overwrite").parquet(folder)
    return written


def read_report(spark: SparkSession, lake: Lake) -> DataFrame:
    if not sink.path_exists(spark, lake.report):
        return spark.createDataFrame([], REPORT_SCHEMA).select("source", "batch_date", "file_name", "status", "missing_fields")
    return spark.read.schema(REPORT_SCHEMA).option("basePath", lake.report).parquet(lake.report).select(
        "source", "batch_date", "file_name", "status", "missing_fields")


def read_zones(spark: SparkSession, lake: Lake) -> DataFrame:
    """All landed documents, loose or from archives: source, batch_date,
    file_name, status, body."""
    landed = spark.createDataFrame([], ZONE_SCHEMA)
    stores = [zones for zones in (lake.zones, lake.archive_zones) if sink.path_exists(spark, zones)]
    for k, zones in enumerate(stores):
        found = spark.read.schema(ZONE_SCHEMA).option("basePath", zones).parquet(zones)
        landed = landed.unionByName(found) if k else found
    return landed.select("source", "batch_date", "file_name", "status", "body")


RETRACTIONS = "source string, first_day date, last_day date"


def retracted(spark: SparkSession, lake: Lake) -> Column:
    """Whether a document's feed was rolled back on its batch date.  There is one
    small row per rollback."""
    found = F.lit(False)
    if sink.path_exists(spark, lake.retractions):
        for r in spark.read.schema(RETRACTIONS).parquet(lake.retractions).distinct().collect():
            found = found | (F.col("source").eqNullSafe(r.source) & F.col("batch_date").between(r.first_day, r.last_day))
    return found


def validated_documents(spark: SparkSession, lake: Lake, days: Iterable[date]) -> DataFrame:
    """Valid documents of ``days`` from the zone store, without those of feeds rolled
    back; the filters prune partitions, so only the folders needed are read."""
    zones = read_zones(spark, lake)
    return zones.filter((F.col("status") == "valid") & F.col("batch_date").isin(sorted(set(days))) & ~retracted(spark, lake))


# --------------------------------------------------------------------------- table build

def build_days(spark: SparkSession, lake: Lake, days: Iterable[date], mode: str = sink.REPLACE,
               pair_introduced: bool = False, documents: DataFrame | None = None) -> DataFrame:
    """Build both tables for ``days`` from their valid documents and record
    the run summary; returns the summary rows of this run.

    Documents come from the zone store unless ``documents`` (source,
    batch_date, file_name, body; already valid) is given.  They are parsed
    once and kept for both writes.  On failure the summary records outcome
    ``failed`` for the days and the error is raised; days outside the list
    are never touched.
    """
    days = sorted(set(days))
    run_id = uuid.uuid4().hex
    valid = documents if documents is not None else validated_documents(spark, lake, days)
    parsed = flatten.read_advisory(validate.with_json(valid.select("source", "batch_date", "file_name", "body")),
                                   affected=("package", "ranges"))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        built = {
            "vulnerabilities": flatten.vulnerabilities(parsed),
            "fixed_versions": flatten.fixed_versions(parsed, pair_introduced=pair_introduced),
        }
        counts: dict[tuple[date, str], int] = {}
        for name, rows in built.items():
            sink.write_partitioned(rows, lake.table(name), mode=mode)
            per_day = rows.groupBy("year", "month", "day").count().collect()
            for r in per_day:
                counts[(date(int(r.year), int(r.month), int(r.day)), name)] = r["count"]
            if mode == sink.REPLACE:
                empty = [d for d in days if (d, name) not in counts]
                sink.clear_days(spark, lake.table(name), empty, VULNERABILITIES if name == "vulnerabilities" else FIXED_VERSIONS)
        loaded = {r.batch_date: r["count"] for r in parsed.groupBy("batch_date").count().collect()}
        summary = [(d, name, counts.get((d, name), 0), loaded.get(d, 0), "success") for d in days for name in TABLES]
    except Exception:
        failed = [(d, name, 0, 0, "failed") for d in days for name in TABLES]
        _write_summary(spark, lake, failed, run_id)
        raise
    finally:
        parsed.unpersist()
    return _write_summary(spark, lake, summary, run_id)


def _write_summary(spark: SparkSession, lake: Lake, rows: list[tuple], run_id: str) -> DataFrame:
    now = datetime.now(timezone.utc)
    data = [(t, int(n), int(docs), outcome, run_id, now, d) for d, t, n, docs, outcome in rows]
    df = spark.createDataFrame(data, SUMMARY_SCHEMA)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(lake.run_summary)
    return read_summary(spark, lake).filter(F.col("run_id") == run_id).drop("run_id", "finished_at")


def read_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).option("basePath", lake.run_summary).parquet(lake.run_summary).select(
        "batch_date", "table_name", "rows_written", "documents_loaded", "outcome", "run_id", "finished_at")


def read_table(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    schema = VULNERABILITIES if name == "vulnerabilities" else FIXED_VERSIONS
    path = lake.table(name)
    if not sink.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def stored_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Stored rows per (batch_date, table_name) for both tables."""
    parts = []
    for name in TABLES:
        t = read_table(spark, lake, name)
        parts.append(t.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
                     .select(date_from_stamps(F.col("year"), F.col("month"), F.col("day")).alias("batch_date"),
                             F.lit(name).alias("table_name"), "rows"))
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------------------- both stages

# Largest number of landed documents one run ingests and builds at once; a
# backfill over more is split into runs of consecutive dates.
DOCUMENTS_PER_RUN = 50_000_000


def plan_runs(documents: DataFrame, days: Sequence[date] | None = None,
              limit: int = DOCUMENTS_PER_RUN) -> list[list[date]]:
    """Split ``days`` (default: every date present) into runs of consecutive
    dates holding at most ``limit`` documents each (a single larger day is a
    run of its own).  Only the per-day counts come back to the driver: one
    small row per date."""
    scoped = documents if days is None else documents.filter(F.col("batch_date").isin(list(days)))
    counts = {r.batch_date: r["count"] for r in scoped.groupBy("batch_date").count().collect()}
    if days is None:
        days = sorted(counts)
    runs: list[list[date]] = []
    current: list[date] = []
    size = 0
    for d in sorted(days):
        n = counts.get(d, 0)
        if current and size + n > limit:
            runs.append(current)
            current, size = [], 0
        current.append(d)
        size += n
    if current:
        runs.append(current)
    return runs


def backfill(spark: SparkSession, documents: DataFrame, lake: Lake, days: Iterable[date],
             mode: str = sink.REPLACE, documents_per_run: int = DOCUMENTS_PER_RUN) -> DataFrame:
    """Ingest then build each listed date, in runs of consecutive dates sized
    by ``documents_per_run``, so what a run keeps for its two writes stays
    bounded however long the list is.  One row per listed date:
    batch_date, documents, valid, vulnerabilities_rows, fixed_versions_rows
    (zeros for a date without documents)."""
    days = sorted(set(days))
    if not days:
        return spark.createDataFrame([], "batch_date date, documents long, valid long, vulnerabilities_rows long, fixed_versions_rows long")
    for run in plan_runs(documents, days, documents_per_run):
        ingest_days(spark, documents, lake, run)
        build_days(spark, lake, run, mode=mode)
    report = read_report(spark, lake).filter(F.col("batch_date").isin(days))
    summary = read_summary(spark, lake).filter(F.col("batch_date").isin(days))
    verdicts = report.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("status") == "valid", 1)).alias("valid"))
    built = summary.groupBy("batch_date").agg(
        F.sum(F.when(F.col("table_name") == "vulnerabilities", F.col("rows_written"))).alias("vulnerabilities_rows"),
        F.sum(F.when(F.col("table_name") == "fixed_versions", F.col("rows_written"))).alias("fixed_versions_rows"))
    listed = spark.createDataFrame([(d,) for d in days], "batch_date date")
    return (listed.join(verdicts, "batch_date", "left").join(built, "batch_date", "left")
            .select("batch_date",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("documents", "valid", "vulnerabilities_rows", "fixed_versions_rows")]))
