"""Streaming jobs: land files in two phases with a stop in between and
compare the final state with the batch jobs over the same rows."""

from collections import Counter
from pathlib import Path

import pytest
from conftest import SMALL, bag
from pyspark.sql import functions as F

from advisory_lake.plans import jobs, storage
from advisory_lake.sources import tables
from advisory_lake.streaming import feeds


def _phases(spark, landing):
    """Two callables, each appending half of the files in landing order."""
    files = tables.advisory_files(spark, SMALL)
    t = F.unix_micros("arrived_at")
    cut = files.select(F.percentile(t, 0.5).alias("m")).first().m
    first = files.filter(F.col("arrived_at").isNull() | (t <= F.lit(int(cut))))
    second = files.filter(F.col("arrived_at").isNotNull() & (t > F.lit(int(cut))))
    return (lambda: first.write.mode("append").parquet(landing),
            lambda: second.write.mode("append").parquet(landing))


def _run_twice(spark, job, run):
    folders = feeds.StreamFolders(storage.new_job_folder(spark, job))
    landing = f"{folders.root}/landing"
    a, b = _phases(spark, landing)
    a()
    run(landing, folders)
    b()
    result = run(landing, folders)
    again = run(landing, folders)
    return result, again


@pytest.fixture(scope="module")
def sources(spark):
    return tables.feed_sources(spark, SMALL)


def test_stream_ingest_equals_report(spark, sources):
    result, again = _run_twice(spark, "t_stream_ingest", lambda l, f: feeds.stream_ingest(spark, l, sources, f, 2))
    expected = bag(jobs.validation_report(spark, SMALL))
    assert bag(result) == expected
    assert bag(again) == expected


def test_stream_status_counts(spark, sources):
    result, _ = _run_twice(spark, "t_stream_counts", lambda l, f: feeds.stream_status_counts(spark, l, sources, f, 2))
    assert bag(result) == bag(jobs.status_counts(spark, SMALL))


def test_stream_dedup_landings(spark):
    result, _ = _run_twice(spark, "t_stream_dedup", lambda l, f: feeds.stream_dedup_landings(spark, l, f, 2))
    files = tables.advisory_files(spark, SMALL)
    expected = Counter({k: 1 for k in bag(files, ["source", "batch_date", "file_name", "body", "arrived_at"])})
    assert bag(result, ["source", "batch_date", "file_name", "body", "arrived_at"]) == expected


def test_stream_current_advisories(spark, sources):
    result, _ = _run_twice(spark, "t_stream_current",
                           lambda l, f: feeds.stream_current_advisories(spark, l, sources, f, 2))
    assert bag(result) == bag(jobs.current_advisories(spark, SMALL))


def test_incremental_load(spark, sources):
    result, again = _run_twice(spark, "t_incremental", lambda l, f: feeds.incremental_load(spark, l, sources, f, 3))
    summary = jobs.process_day(spark, SMALL).filter(F.col("rows_written") > 0)
    expected = bag(summary, ["batch_date", "table_name", "rows_written"])
    assert bag(result) == expected
    assert bag(again) == expected


def test_dedup_keeps_landings_of_many_files_in_any_order(spark):
    """Six files, each holding landings of all days, with repeats across files."""
    folders = feeds.StreamFolders(storage.new_job_folder(spark, "t_dedup_shuffled"))
    landing = f"{folders.root}/landing"
    files = tables.advisory_files(spark, SMALL)
    part = F.pmod(F.xxhash64("file_name", "source"), F.lit(6))
    for k in (4, 0, 5):
        files.filter(part == k).coalesce(1).write.mode("append").parquet(landing)
    feeds.stream_dedup_landings(spark, landing, folders, 1)
    for k in (2, 1, 3, 5):
        files.filter(part == k).coalesce(1).write.mode("append").parquet(landing)
    result = feeds.stream_dedup_landings(spark, landing, folders, 1)
    assert bag(result, files.columns) == Counter(set(bag(files)))


@pytest.mark.parametrize("job", [
    "stream_ingest",
    "stream_current_advisories",
    "stream_status_counts",
    "stream_dedup_landings",
])
def test_small_files_share_a_micro_batch(spark, sources, job):
    folders = feeds.StreamFolders(storage.new_job_folder(spark, f"t_{job}_batches"))
    landing = f"{folders.root}/landing"
    tables.advisory_files(spark, SMALL).repartition(5).write.parquet(landing)
    getattr(feeds, job)(spark, landing, *([] if job == "stream_dedup_landings" else [sources]), folders)
    assert [f.name for f in Path(folders.checkpoint, "commits").iterdir() if f.name.isdigit()] == ["0"]


def test_incremental_load_builds_each_day_once_a_run(spark, sources, monkeypatch):
    """A run that stops before its days are built leaves them to the next one."""
    folders = feeds.StreamFolders(storage.new_job_folder(spark, "t_incremental_once"))
    landing = f"{folders.root}/landing"
    tables.advisory_files(spark, SMALL).repartition(3).write.parquet(landing)
    build, asked = feeds.daily.build_days, []

    def counted(session, lake, days, **options):
        asked.extend(days)
        if len(set(asked)) == len(asked):
            raise InterruptedError
        return build(session, lake, days, **options)

    monkeypatch.setattr(feeds.daily, "build_days", counted)
    with pytest.raises(InterruptedError):
        feeds.incremental_load(spark, landing, sources, folders, 1)
    first = list(asked)
    for _ in range(2):
        result = feeds.incremental_load(spark, landing, sources, folders, 1)
    assert len(set(first)) == len(first) > 1 and asked == first * 2
    summary = jobs.process_day(spark, SMALL).filter(F.col("rows_written") > 0)
    assert bag(result) == bag(summary, ["batch_date", "table_name", "rows_written"])
