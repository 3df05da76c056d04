"""One job per question asked of the advisory feeds.

Every function takes a SparkSession and the folder holding the landed tables
(``advisory_files``, ``feed_sources``, ``feed_archives``, ``lookup_terms``)
and returns a lazy DataFrame.  Jobs that store tables write them under the
session's storage root (see ``plans.storage``).
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.functions.json import string_member
from advisory_lake.functions.text import url_host
from advisory_lake.operators import (
    flatten,
    graph,
    history,
    lookup,
    packages,
    profile,
    severity,
    similarity,
    validate,
    versions,
)
from advisory_lake.plans import current, daily, ingestion, rollback, storage
from advisory_lake.plans.joins import join_configured
from advisory_lake.schema import AFFECTED_PARTS, FIXED_VERSIONS, VULNERABILITIES
from advisory_lake.sinks import tables as sink
from advisory_lake.sources import archives, documents, tables

BATCH_DAY = "2025-02-28"


# --------------------------------------------------------------------------- inputs

def landed_documents(spark: SparkSession, tables_dir: str, days: list[date] | None = None) -> DataFrame:
    """Advisory files of enabled feeds named ``*.json``, optionally of some
    batch dates only (the date filter reaches the Parquet scan)."""
    files = tables.advisory_files(spark, tables_dir)
    if days is not None:
        files = files.filter(F.col("batch_date").isin(list(days)))
    return documents.configured_documents(files, tables.feed_sources(spark, tables_dir))


def valid_advisories(spark: SparkSession, tables_dir: str, affected: tuple[str, ...] = tuple(AFFECTED_PARTS)) -> DataFrame:
    """Valid documents of all batch dates with the typed advisory columns, of
    affected entries only the parts in ``affected``."""
    docs = landed_documents(spark, tables_dir).select("source", "batch_date", "file_name", "body")
    return flatten.read_advisory(validate.valid_documents(docs), affected=affected)


# --------------------------------------------------------------------------- scans and verdicts

def raw_document_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_documents(spark, tables_dir).select("source", "batch_date", "file_name", "body")


def advisory_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.advisory_scan(landed_documents(spark, tables_dir).select("source", "batch_date", "file_name", "body"))


def reject_corrupt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.reject_corrupt(landed_documents(spark, tables_dir))


def require_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.require_fields(landed_documents(spark, tables_dir))


def modified_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.modified_on_day(landed_documents(spark, tables_dir))


def route_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.route_documents(landed_documents(spark, tables_dir))


def validation_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The stored verdicts, partitioned by batch date under ``path`` (by default
    a new folder).  Writing to the same folder again replaces each day."""
    path = path or storage.new_job_folder(spark, "validation_report")
    report = validate.validation_report(landed_documents(spark, tables_dir))
    sink.write_partitioned(report, path, by=["batch_date"])
    return sink.read_partitioned(spark, path, report.schema, by=["batch_date"]).select(*report.columns)


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.status_counts(validate.judge(landed_documents(spark, tables_dir)))


# --------------------------------------------------------------------------- flattened tables

def vulnerabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.vulnerabilities(valid_advisories(spark, tables_dir))


def stamp_batch_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    adv = valid_advisories(spark, tables_dir)
    return flatten.stamp_batch_date(adv).select(
        F.col("id").alias("vulnerability_id"), "batch_date", "year", "month", "day")


def explode_affected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.explode_affected(valid_advisories(spark, tables_dir, ("package",))).drop("entry")


def explode_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = flatten.explode_affected(valid_advisories(spark, tables_dir, ("package", "ranges")))
    return flatten.explode_ranges(entries).select(
        "vulnerability_id", "batch_date", "entry_index", "range_index", "range_type", "event_count")


def explode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.all_events(valid_advisories(spark, tables_dir, ("package", "ranges"))).select(
        "vulnerability_id", "batch_date", "entry_index", "range_index", "event_index",
        "introduced", "fixed", "last_affected")


def event_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.event_columns(valid_advisories(spark, tables_dir, ("package", "ranges")))


def fixed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.fixed_versions(valid_advisories(spark, tables_dir, ("package", "ranges")))


def fixed_versions_paired(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.fixed_versions(valid_advisories(spark, tables_dir, ("package", "ranges")), pair_introduced=True)


def affected_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.affected_versions(valid_advisories(spark, tables_dir, ("package", "versions")))


def git_fix_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.git_fix_commits(valid_advisories(spark, tables_dir, ("package", "ranges")))


def severity_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.severity_vectors(valid_advisories(spark, tables_dir))


def unfixed_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.unfixed_packages(valid_advisories(spark, tables_dir, ("package", "ranges")))


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    adv = valid_advisories(spark, tables_dir)
    return adv.groupBy("batch_date").agg(F.count(F.lit(1)).alias("records"))


# --------------------------------------------------------------------------- look-ups

def lookup_by_id(spark: SparkSession, tables_dir: str, advisory_id: str = "CVE-2025-27140") -> DataFrame:
    return lookup.lookup_by_id(vulnerabilities(spark, tables_dir), advisory_id)


def lookup_by_alias(spark: SparkSession, tables_dir: str, term: str = "CVE-2025-27140") -> DataFrame:
    return lookup.lookup_by_alias(vulnerabilities(spark, tables_dir), term)


def search_package(spark: SparkSession, tables_dir: str, text: str = "golang") -> DataFrame:
    return lookup.search_package(fixed_versions(spark, tables_dir), text)


def alias_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.alias_index(vulnerabilities(spark, tables_dir))


def batch_lookup_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.batch_lookup_ids(tables.lookup_terms(spark, tables_dir), vulnerabilities(spark, tables_dir))


def batch_lookup_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.batch_lookup_aliases(tables.lookup_terms(spark, tables_dir), vulnerabilities(spark, tables_dir))


def batch_search_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    fixes = storage.materialize(
        fixed_versions(spark, tables_dir).select("vulnerability_id", "package_name", "ecosystem", "fixed_version"),
        storage.new_job_folder(spark, "batch_search_packages"))
    return lookup.batch_search_packages(tables.lookup_terms(spark, tables_dir), fixes)


# --------------------------------------------------------------------------- profiles of landed files

def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.late_arrivals(tables.advisory_files(spark, tables_dir))


def repeated_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.repeated_landings(tables.advisory_files(spark, tables_dir))


def body_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.body_size_quantiles(landed_documents(spark, tables_dir))


def field_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.field_presence(landed_documents(spark, tables_dir))


def unknown_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.unknown_fields(landed_documents(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = tables.advisory_files(spark, tables_dir)
    feeds = tables.feed_sources(spark, tables_dir)
    listed = join_configured(files.filter(F.col("file_name").endswith(documents.DOCUMENT_SUFFIX)),
                             feeds.select("source"), "source")
    judged = validate.judge(listed.select("source", "batch_date", "body"))
    return profile.source_freshness(feeds, judged, files)


# --------------------------------------------------------------------------- history and packages

def advisory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.advisory_history(valid_advisories(spark, tables_dir))


def cross_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.cross_source_ids(valid_advisories(spark, tables_dir))


def new_advisories_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.new_advisories_per_day(valid_advisories(spark, tables_dir))


def feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = validate.valid_documents(landed_documents(spark, tables_dir))
    return history.feed_overlap(flatten.read_advisory(valid, ("id",)).select("id", "source", "arrived_at"))


def schema_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.schema_version_counts(valid_advisories(spark, tables_dir))


def withdrawn_advisories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.withdrawn_advisories(valid_advisories(spark, tables_dir))


def disclosure_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.disclosure_lag(valid_advisories(spark, tables_dir))


def version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = landed_documents(spark, tables_dir).select("source", "batch_date", "file_name", "body")
    valid = validate.valid_documents(docs)
    with_text = valid.withColumns({
        "id": string_member(F.col(validate.DOC), "id"),
        "modified": string_member(F.col(validate.DOC), "modified"),
    })
    return history.version_changes(with_text, storage.new_job_folder(spark, "version_changes"))


def package_advisory_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packages.package_advisory_counts(explode_affected(spark, tables_dir))


def top_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packages.top_packages(package_advisory_counts(spark, tables_dir))


def ecosystem_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packages.ecosystem_summary(explode_affected(spark, tables_dir), fixed_versions(spark, tables_dir))


def first_fix_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packages.first_fix_seen(fixed_versions(spark, tables_dir))


def fix_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packages.fix_latency(explode_affected(spark, tables_dir), fixed_versions(spark, tables_dir))


def approx_distinct_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packages.approx_distinct_packages(explode_affected(spark, tables_dir))


def approx_top_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packages.approx_top_packages(explode_affected(spark, tables_dir))


def reference_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    adv = valid_advisories(spark, tables_dir)
    refs = adv.select(F.col("id").alias("vulnerability_id"), F.explode("references").alias("r"))
    hosts = refs.select("vulnerability_id", url_host(F.col("r.url")).alias("host")).filter(F.col("host").isNotNull())
    fine = hosts.groupBy("host", "vulnerability_id").agg(F.count(F.lit(1)).alias("n"))
    return fine.groupBy("host").agg(F.sum("n").alias("references"),
                                    F.count("vulnerability_id").alias("advisories"))


# --------------------------------------------------------------------------- severity

def cvss_base_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return severity.cvss_base_scores(severity_vectors(spark, tables_dir))


def severity_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return severity.severity_ratings(valid_advisories(spark, tables_dir))


def severity_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return severity.severity_from_text(valid_advisories(spark, tables_dir))


# --------------------------------------------------------------------------- linked advisories

def alias_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parses the documents once, for their ids and aliases only."""
    folder = storage.new_job_folder(spark, "alias_clusters")
    valid = validate.valid_documents(landed_documents(spark, tables_dir).select("source", "batch_date", "body"))
    linked = storage.materialize(flatten.read_advisory(valid, ("id", "aliases")).select("id", "aliases").distinct(), folder)
    return graph.connected_components(*graph.alias_graph(linked), folder)


def cluster_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.cluster_fixes(alias_clusters(spark, tables_dir), fixed_versions(spark, tables_dir))


def alias_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.alias_conflicts(alias_index(spark, tables_dir), fixed_versions(spark, tables_dir))


def open_exposure_by_ecosystem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parses the documents once; the alias graph and the entries share the result."""
    folder = storage.new_job_folder(spark, "open_exposure")
    advisories = storage.materialize(
        valid_advisories(spark, tables_dir, ("package", "ranges")).select("id", "aliases", "batch_date", "affected"), folder)
    clusters = graph.connected_components(*graph.alias_graph(advisories), folder)
    entries = flatten.explode_affected(advisories).withColumn(
        "has_fix", flatten.names_fix(flatten.entry_events(F.col("entry"))))
    return packages.open_exposure(entries, clusters, advisories.select("batch_date"))


def repo_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages that source repositories stand for; documents are parsed once."""
    folder = storage.new_job_folder(spark, "repo_packages")
    advisories = storage.materialize(valid_advisories(spark, tables_dir, ("package", "ranges")).select("id", "aliases", "affected"), folder)
    clusters = graph.connected_components(*graph.alias_graph(advisories), folder)
    return graph.repo_packages(flatten.explode_affected(advisories, keep=()), clusters, folder)


def flaw_catalog(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The catalog of flaws, stored under ``path`` (by default a new folder) in place
    of the one before."""
    path = path or storage.new_job_folder(spark, "flaw_catalog")
    newest = storage.materialize(current_advisory_documents(spark, tables_dir, f"{path}_steps"), f"{path}_steps")
    catalog = graph.flaw_catalog(newest, alias_clusters(spark, tables_dir))
    catalog.write.mode("overwrite").parquet(path)
    return spark.read.schema(catalog.schema).parquet(path)


def near_duplicate_advisories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.near_duplicate_advisories(valid_advisories(spark, tables_dir))


# --------------------------------------------------------------------------- affected versions

def current_advisory_documents(spark: SparkSession, tables_dir: str, scratch: str) -> DataFrame:
    """The newest document of every advisory, typed and stored once."""
    valid = validate.valid_documents(landed_documents(spark, tables_dir).select("source", "batch_date", "body"))
    newest = storage.materialize(history.current_documents(flatten.read_advisory(valid, ("id", "modified", "summary"))), scratch)
    return flatten.read_advisory(validate.with_json(newest))


def _versions_and_entries(spark: SparkSession, tables_dir: str, scratch: str) -> tuple[DataFrame, DataFrame]:
    listed = affected_versions(spark, tables_dir).select(*versions.VERSION).dropna().distinct()
    entries = versions.affected_entries(current_advisory_documents(spark, tables_dir, scratch))
    return storage.materialize(listed, scratch), storage.materialize(entries, scratch)


def match_versions(spark: SparkSession, tables_dir: str, installed: DataFrame | None = None) -> DataFrame:
    """Advisories that affect each installed version (ecosystem, package_name,
    version; by default all versions that advisories list)."""
    scratch = storage.new_job_folder(spark, "match_versions")
    listed, entries = _versions_and_entries(spark, tables_dir, scratch)
    return versions.match_versions(listed if installed is None else installed, entries, scratch)


def safe_upgrades(spark: SparkSession, tables_dir: str, installed: DataFrame | None = None) -> DataFrame:
    """The nearest higher version without a known flaw for each affected one."""
    scratch = storage.new_job_folder(spark, "safe_upgrades")
    listed, entries = _versions_and_entries(spark, tables_dir, scratch)
    return versions.safe_upgrades(listed if installed is None else installed, entries, scratch)


def affected_changes(spark: SparkSession, tables_dir: str, watched: DataFrame | None = None,
                     days: list[date] | None = None, path: str | None = None) -> DataFrame:
    """Changes in what affects the watched versions (by default all that advisories
    list), kept as a table by batch date under ``path`` (by default a new folder).

    With ``days`` only the changes of these dates are worked out, in place of what the
    table had for them.  A document that lands for an earlier date can alter later
    dates too, which then belong in the list.
    """
    path = path or storage.new_job_folder(spark, "affected_changes")
    scratch = f"{path}_steps"
    docs = landed_documents(spark, tables_dir)
    days = _days(docs) if days is None else days
    states = history.document_states(flatten.read_advisory(
        validate.valid_documents(docs.select("source", "batch_date", "body")), ("id", "modified", "summary")))
    touched = storage.materialize(states.filter(F.col("valid_from").isin(days) | F.col("valid_to").isin(days)), scratch)
    typed = storage.materialize(flatten.read_advisory(
        validate.with_json(touched), ("withdrawn", "affected"), ("package", "ranges", "versions")).drop("body"), scratch)
    if watched is None:
        watched = affected_versions(spark, tables_dir).select(*versions.VERSION).dropna()
    changes = storage.materialize(versions.affected_changes(watched, typed, scratch).filter(F.col("batch_date").isin(days)), scratch)
    sink.write_partitioned(changes, path, by=("batch_date",))
    sink.clear_days(spark, path, set(days) - set(_days(changes)), changes.schema, ("batch_date",))
    return sink.read_partitioned(spark, path, changes.schema, ("batch_date",)).select(*changes.columns)


# --------------------------------------------------------------------------- archives

def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_scan(tables.feed_archives(spark, tables_dir), tables.feed_sources(spark, tables_dir))


def missing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.missing_sources(tables.feed_archives(spark, tables_dir), tables.feed_sources(spark, tables_dir))


def archive_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_expand(tables.feed_archives(spark, tables_dir))


def archive_member_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_member_report(tables.feed_archives(spark, tables_dir))


def ingest_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = daily.Lake(storage.new_job_folder(spark, "ingest_archives"))
    feeds = tables.feed_sources(spark, tables_dir)
    return ingestion.ingest_archives(spark, tables.feed_archives(spark, tables_dir), feeds, lake)


def initial_load(spark: SparkSession, tables_dir: str, lake: daily.Lake | None = None) -> DataFrame:
    """Fill a lake (by default a new one) from full snapshots and the days after them."""
    valid = validate.valid_documents(landed_documents(spark, tables_dir).select("source", "batch_date", "file_name", "body"))
    return ingestion.initial_load(spark, tables.feed_archives(spark, tables_dir), tables.feed_sources(spark, tables_dir),
                                  valid.drop(validate.DOC), lake or _lake(spark, "initial_load"))


def reconcile_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = validate.valid_documents(landed_documents(spark, tables_dir).select("source", "batch_date", "body"))
    return ingestion.reconcile_snapshots(
        tables.feed_archives(spark, tables_dir), tables.feed_sources(spark, tables_dir),
        flatten.read_advisory(valid, ("id", "modified")), storage.new_job_folder(spark, "reconcile_snapshots"))


# --------------------------------------------------------------------------- stored tables

def _lake(spark: SparkSession, job: str) -> daily.Lake:
    return daily.Lake(storage.new_job_folder(spark, job))


def _days(docs: DataFrame) -> list[date]:
    """Distinct batch dates (one small row per day)."""
    return sorted(r.batch_date for r in docs.select("batch_date").distinct().collect())


def ingest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = landed_documents(spark, tables_dir)
    return daily.ingest_days(spark, docs, _lake(spark, "ingest_day"), _days(docs))


def _built_lake(spark: SparkSession, tables_dir: str, job: str) -> tuple[daily.Lake, DataFrame]:
    """Ingest and build every batch date, in runs of bounded size."""
    lake = _lake(spark, job)
    docs = landed_documents(spark, tables_dir)
    for run in daily.plan_runs(docs):
        daily.ingest_days(spark, docs, lake, run)
        daily.build_days(spark, lake, run)
    summary = daily.read_summary(spark, lake).drop("run_id", "finished_at")
    return lake, summary


def process_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, summary = _built_lake(spark, tables_dir, "process_day")
    return summary.filter(F.col("documents_loaded") > 0).select("batch_date", "table_name", "rows_written", "outcome")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake, _ = _built_lake(spark, tables_dir, "run_summary")
    return daily.read_summary(spark, lake).filter(F.col("documents_loaded") > 0).select(
        "batch_date", "table_name", "rows_written", "documents_loaded", "outcome")


def backfill_days(spark: SparkSession, tables_dir: str, days: list[date] | None = None) -> DataFrame:
    docs = landed_documents(spark, tables_dir)
    if days is None:
        days = _days(tables.advisory_files(spark, tables_dir))
    return daily.backfill(spark, docs, _lake(spark, "backfill_days"), days)


def rerun_day(spark: SparkSession, tables_dir: str, empty_day: str = BATCH_DAY) -> DataFrame:
    lake, _ = _built_lake(spark, tables_dir, "rerun_day")
    days = _days(daily.read_zones(spark, lake))
    daily.build_days(spark, lake, days)
    no_documents = daily.read_zones(spark, lake).limit(0)
    daily.build_days(spark, lake, [date.fromisoformat(empty_day)], documents=no_documents)
    return daily.stored_counts(spark, lake)


def rollback_feed(spark: SparkSession, tables_dir: str, source: str = "npm", first_day: str = BATCH_DAY) -> DataFrame:
    """Build all tables, then take back what one feed published from a day on."""
    lake, _ = _built_lake(spark, tables_dir, "rollback_feed")
    state = current.CurrentState(f"{lake.root}/current")
    advisories = storage.materialize(
        valid_advisories(spark, tables_dir).select("id", "source", "batch_date", "modified", "summary"), lake.scratch)
    state.merge(spark, history.latest_key(advisories))
    return rollback.rollback_feed(spark, lake, state, source, date.fromisoformat(first_day), advisories)


def _written_twice(spark: SparkSession, rows: DataFrame, job: str) -> str:
    path = storage.new_job_folder(spark, job)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    sink.write_partitioned(rows, path)
    sink.write_partitioned(rows, path)
    rows.unpersist()
    return path


def write_vulnerabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _written_twice(spark, vulnerabilities(spark, tables_dir), "write_vulnerabilities")
    return sink.read_partitioned(spark, path, VULNERABILITIES)


def write_fixed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _written_twice(spark, fixed_versions(spark, tables_dir), "write_fixed_versions")
    return sink.read_partitioned(spark, path, FIXED_VERSIONS)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = storage.new_job_folder(spark, "table_scan")
    sink.write_partitioned(vulnerabilities(spark, tables_dir), path)
    return sink.read_partitioned(spark, path, VULNERABILITIES)


def schema_evolution(spark: SparkSession, tables_dir: str, first_new_day: str = "2025-03-01") -> DataFrame:
    path = storage.new_job_folder(spark, "schema_evolution")
    rows = vulnerabilities(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    cut = F.lit(date.fromisoformat(first_new_day))
    sink.write_partitioned(rows.filter(day < cut).drop("schema_version"), path)
    sink.write_partitioned(rows.filter(day >= cut), path)
    rows.unpersist()
    return sink.read_partitioned(spark, path).select(*VULNERABILITIES.fieldNames())


def write_layout(spark: SparkSession, tables_dir: str, max_rows_per_file: int = 1000) -> DataFrame:
    path = storage.new_job_folder(spark, "write_layout")
    sink.write_partitioned(fixed_versions(spark, tables_dir), path, max_records_per_file=max_rows_per_file)
    stored = sink.read_partitioned(spark, path, FIXED_VERSIONS)
    per_file = stored.groupBy("year", "month", "day", F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("year", "month", "day").agg(
        F.sum("n").alias("rows"), F.max("n").alias("max_file_rows"))


def compact_partition(spark: SparkSession, tables_dir: str, small_file_rows: int = 100) -> DataFrame:
    path = storage.new_job_folder(spark, "compact_partition")
    sink.write_partitioned(fixed_versions(spark, tables_dir), path, max_records_per_file=small_file_rows)
    stored = sink.read_partitioned(spark, path, FIXED_VERSIONS)
    scratch = f"{path}_scratch"
    days = sink.days_of(stored)
    daily._each_day(days, lambda d: sink.compact_day(spark, path, d, FIXED_VERSIONS, scratch))
    return sink.read_partitioned(spark, path, FIXED_VERSIONS)


def zone_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _lake(spark, "zone_write")
    docs = landed_documents(spark, tables_dir)
    days = _days(docs)
    daily.ingest_days(spark, docs, lake, days)
    daily.ingest_days(spark, docs, lake, days)
    return daily.read_zones(spark, lake).select("source", "batch_date", "file_name", "status", "body")


def day_scan(spark: SparkSession, tables_dir: str, day: str = BATCH_DAY) -> DataFrame:
    docs = landed_documents(spark, tables_dir, [date.fromisoformat(day)])
    valid = validate.valid_documents(docs.select("source", "batch_date", "file_name", "body"))
    return valid.select("source", "file_name", "body")


def sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.sql_join(spark, vulnerabilities(spark, tables_dir), fixed_versions(spark, tables_dir))


def current_advisories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every advisory, all days merged at once."""
    state = current.CurrentState(storage.new_job_folder(spark, "current_advisories"))
    state.merge(spark, history.latest_key(valid_advisories(spark, tables_dir)))
    return state.read(spark).drop("instant")


def advisory_validity(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every state of each advisory with the dates it was in force, kept as a table
    under ``path`` (by default a new folder).  Merging the same days again changes
    nothing."""
    states = current.StateHistory(path or storage.new_job_folder(spark, "advisory_validity"))
    states.merge(spark, history.latest_key(valid_advisories(spark, tables_dir)))
    return states.validity(spark)


def store_tables(spark: SparkSession, tables_dir: str, path: str, table_format: str = "parquet") -> None:
    """Write both advisory tables under ``path``, replacing the days they have.
    Documents are parsed once."""
    typed = storage.materialize(valid_advisories(spark, tables_dir, ("package", "ranges")).select(
        "batch_date", "id", "summary", "details", "aliases", "modified", "published", "schema_version", "affected"), f"{path}/steps")
    sink.write_partitioned(flatten.vulnerabilities(typed), f"{path}/vulnerabilities", table_format=table_format)
    sink.write_partitioned(flatten.fixed_versions(typed), f"{path}/fixed_versions", table_format=table_format)


def serve_lookups(spark: SparkSession, tables_dir: str, table_format: str = "parquet", path: str | None = None) -> DataFrame:
    """Answers to all logged look-ups, from tables stored in ``table_format``; SQL
    finds the tables as ``vulnerabilities`` and ``fixed_versions``."""
    path = path or storage.new_job_folder(spark, "serve_lookups")
    store_tables(spark, tables_dir, path, table_format)
    headers = sink.read_partitioned(spark, f"{path}/vulnerabilities", VULNERABILITIES, table_format=table_format)
    fixes = sink.read_partitioned(spark, f"{path}/fixed_versions", FIXED_VERSIONS, table_format=table_format)
    lookup.register_views(headers, fixes)
    return lookup.served_lookups(tables.lookup_terms(spark, tables_dir), headers, fixes)
