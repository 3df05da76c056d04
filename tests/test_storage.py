"""Stored tables: replace-a-day writes, empty reruns, schema growth,
compaction, layout, zones, daily runs and backfills."""

import zipfile
from collections import Counter
from datetime import date

import brute_force as bf
import pytest
from conftest import MEDIUM, ODD, SMALL, bag, docs_frame
from pyspark.sql import functions as F

from advisory_lake.plans import daily, jobs, storage
from advisory_lake.schema import FIXED_VERSIONS, VULNERABILITIES
from advisory_lake.sinks import tables as sink


@pytest.fixture(scope="module")
def valid():
    return bf.valid_advisories(SMALL)


def _vulns(valid):
    return Counter((a["id"], a["summary"], a["details"], None if a["aliases"] is None else tuple(a["aliases"]),
                    a["modified"], a["published"], a["schema_version"], *bf.stamps(a["batch_date"])) for a in valid)


def test_write_vulnerabilities_replaces_days(spark, valid):
    got = jobs.write_vulnerabilities(spark, SMALL)
    assert got.schema == VULNERABILITIES
    assert bag(got) == _vulns(valid)


def test_write_fixed_versions_keeps_text_partitions(spark, valid):
    got = jobs.write_fixed_versions(spark, SMALL)
    assert got.schema == FIXED_VERSIONS
    assert bag(got) == bf.fixed_versions(valid)
    assert all(len(r.month) == 2 and len(r.day) == 2 for r in got.select("month", "day").collect())


def test_append_mode_doubles(spark):
    rows = jobs.vulnerabilities(spark, SMALL)
    path = storage.new_job_folder(spark, "append_test")
    sink.write_partitioned(rows, path, mode=sink.APPEND)
    sink.write_partitioned(rows, path, mode=sink.APPEND)
    assert sink.read_partitioned(spark, path, VULNERABILITIES).count() == 2 * rows.count()


def test_empty_rerun_clears_only_that_day(spark):
    rows = jobs.vulnerabilities(spark, SMALL)
    path = storage.new_job_folder(spark, "empty_rerun")
    sink.write_partitioned(rows, path)
    day = date(2025, 2, 28)
    before = sink.read_partitioned(spark, path, VULNERABILITIES)
    others = before.filter(~((F.col("month") == "02") & (F.col("day") == "28"))).count()
    sink.clear_days(spark, path, [day], VULNERABILITIES)
    after = sink.read_partitioned(spark, path, VULNERABILITIES)
    assert after.filter((F.col("month") == "02") & (F.col("day") == "28")).count() == 0
    assert after.count() == others


def test_table_scan_round_trip(spark, valid):
    assert bag(jobs.table_scan(spark, SMALL)) == _vulns(valid)


def test_schema_evolution(spark, valid):
    got = jobs.schema_evolution(spark, SMALL)
    expected = Counter()
    for (vid, s, d, al, m, p, sv, y, mo, dd), n in _vulns(valid).items():
        expected[(vid, s, d, al, m, p, sv if (y, mo) >= ("2025", "03") else None, y, mo, dd)] += n
    assert bag(got) == expected
    assert {r.month for r in got.select("month").distinct().collect()} <= {"02", "03"}


def test_write_layout_caps_files(spark, valid):
    got = jobs.write_layout(spark, SMALL, max_rows_per_file=5)
    per_day = Counter()
    for k, n in bf.fixed_versions(valid).items():
        per_day[k[5:]] += n
    assert {(r.year, r.month, r.day): r.rows for r in got.collect()} == dict(per_day)
    assert all(r.max_file_rows <= 5 for r in got.collect())


def test_compact_partition_keeps_rows_and_reduces_files(spark, valid):
    rows = jobs.fixed_versions(spark, SMALL)
    path = storage.new_job_folder(spark, "compact_test")
    sink.write_partitioned(rows, path, max_records_per_file=3)
    day = sink.days_of(sink.read_partitioned(spark, path, FIXED_VERSIONS))[0]
    folder = sink.day_folder(path, day)
    files_before = len(spark.read.parquet(folder).inputFiles())
    other_before = bag(sink.read_partitioned(spark, path, FIXED_VERSIONS))
    sink.compact_day(spark, path, day, FIXED_VERSIONS, path + "_scratch")
    assert len(spark.read.parquet(folder).inputFiles()) <= files_before
    assert bag(sink.read_partitioned(spark, path, FIXED_VERSIONS)) == other_before
    assert bag(jobs.compact_partition(spark, SMALL)) == bf.fixed_versions(valid)


def test_zone_write_is_idempotent(spark):
    got = jobs.zone_write(spark, SMALL)
    expected = Counter()
    for r in bf.documents(SMALL):
        expected[(r["source"], r["batch_date"], r["file_name"], bf.judge(r["body"], r["batch_date"])[0], r["body"])] += 1
    assert bag(got) == expected


def test_zone_rerun_removes_stale_status(spark):
    # Documents made up for the test; "{" is deliberately broken JSON.
    lake = daily.Lake(storage.new_job_folder(spark, "stale_zone"))
    good = '{"id":"A","aliases":[],"affected":[],"modified":"2025-02-28"}'
    first = docs_frame(spark, [("Go", "2025-02-28", "a.json", good), ("Go", "2025-02-28", "b.json", "{")])
    daily.ingest_days(spark, first, lake, [date(2025, 2, 28)])
    second = docs_frame(spark, [("Go", "2025-02-28", "a.json", good)])
    daily.ingest_days(spark, second, lake, [date(2025, 2, 28)])
    zones = daily.read_zones(spark, lake).collect()
    assert [(r.file_name, r.status) for r in zones] == [("a.json", "valid")]


def test_process_day_and_rerun(spark, valid):
    summary = {(r.batch_date, r.table_name): r.rows_written for r in jobs.process_day(spark, SMALL).collect()}
    vul = Counter(a["batch_date"] for a in valid)
    fix = Counter()
    for k, n in bf.fixed_versions(valid).items():
        fix[date(int(k[5]), int(k[6]), int(k[7]))] += n
    expected = {}
    for d in vul:
        expected[(d, "vulnerabilities")] = vul[d]
        expected[(d, "fixed_versions")] = fix.get(d, 0)
    assert summary == expected
    state = {(r.batch_date, r.table_name): r.rows for r in jobs.rerun_day(spark, SMALL).collect()}
    expected_state = {k: v for k, v in expected.items() if v > 0 and k[0] != date(2025, 2, 28)}
    assert state == expected_state


def test_backfill_lists_every_date(spark, valid):
    got = {r.batch_date: r for r in jobs.backfill_days(spark, SMALL).collect()}
    all_days = {r["batch_date"] for r in bf.rows(SMALL, "advisory_files")}
    assert set(got) == all_days
    docs = Counter(r["batch_date"] for r in bf.documents(SMALL))
    vul = Counter(a["batch_date"] for a in valid)
    for d, r in got.items():
        assert (r.documents, r.valid, r.vulnerabilities_rows) == (docs.get(d, 0), vul.get(d, 0), vul.get(d, 0))


def test_failed_build_records_failure(spark):
    lake = daily.Lake(storage.new_job_folder(spark, "failing"))
    broken = spark.createDataFrame([("Go", date(2025, 2, 28), "a.json", "{}")], "source string, batch_date date, file_name string, body string")
    bad = broken.withColumn("body", F.raise_error(F.lit("storage unavailable")).cast("string"))
    with pytest.raises(Exception):
        daily.build_days(spark, lake, [date(2025, 2, 28)], documents=bad)
    outcomes = {r.outcome for r in daily.read_summary(spark, lake).collect()}
    assert outcomes == {"failed"}


def test_read_day_folders(spark, tmp_path):
    # A day folder made up for the test, with names that must be skipped.
    root = tmp_path / "raw"
    day = root / "Go" / "2025" / "02" / "28"
    day.mkdir(parents=True)
    (day / "A.json").write_text('{\n  "id": "A"\n}\n')
    (day / "B.JSON").write_text("{}")
    (day / "c.json.tmp").write_text("{}")
    (day / "sub").mkdir()
    (day / "sub" / "d.json").write_text("{}")
    from advisory_lake.sources.documents import read_day_folders
    got = read_day_folders(spark, str(root), ["Go", "Hex"], [date(2025, 2, 28), date(2025, 3, 1)]).collect()
    assert [(r.source, r.batch_date, r.file_name, r.body) for r in got] == [
        ("Go", date(2025, 2, 28), "A.json", '{\n  "id": "A"\n}\n')]


def test_archives_from_zip_files(spark, tmp_path):
    # Archives made up for the test: members with odd names, an empty member,
    # bytes that are not UTF-8, an empty archive and a truncated one.
    from advisory_lake.sources import archives
    good = tmp_path / "feeds" / "Go" / "2025-03-01" / "all.zip"
    good.parent.mkdir(parents=True)
    with zipfile.ZipFile(good, "w") as z:
        z.writestr("A.json", '{"id":"A","aliases":[],"affected":[],"modified":"2025-02-28"}')
        z.writestr("empty.json", "")
        z.writestr("README.txt", "made up for the test")
        z.writestr("extra/B.json", "{}")
        z.writestr("C.JSON", "{}")
        z.writestr("latin.json", b"\xff\xfe{}")
    empty = tmp_path / "feeds" / "Pub" / "2025-03-01" / "all.zip"
    empty.parent.mkdir(parents=True)
    with zipfile.ZipFile(empty, "w"):
        pass
    bad = tmp_path / "feeds" / "Hex" / "2025-03-01" / "all.zip"
    bad.parent.mkdir(parents=True)
    bad.write_bytes(good.read_bytes()[:40])
    import os
    from datetime import datetime, timezone
    downloaded = datetime(2025, 3, 1, 1, 0, tzinfo=timezone.utc).timestamp()
    for f in (good, bad, empty):
        os.utime(f, (downloaded, downloaded))
    found = archives.read_archive_files(spark, str(tmp_path / "feeds"))
    members = {(r.source, r.member_name): (r.body, r.error) for r in archives.archive_expand(found).collect()}
    assert members[("Hex", None)] == (None, "bad_archive")
    assert members[("Go", "empty.json")] == ("", None)
    assert members[("Go", "latin.json")] == (None, None)
    assert len([k for k in members if k[0] == "Go"]) == 6
    report = {r.source: r for r in archives.archive_member_report(found).collect()}
    assert (report["Go"].members, report["Go"].documents, report["Go"].ignored, report["Go"].empty_members) == (6, 3, 3, 1)
    assert report["Hex"].error == "bad_archive" and report["Hex"].members is None
    assert (report["Pub"].members, report["Pub"].documents, report["Pub"].error) == (0, 0, None)
    feeds = spark.createDataFrame([("Go", True), ("Hex", True), ("Pub", True)], "source string, enabled boolean")
    from advisory_lake.plans import ingestion
    lake = daily.Lake(storage.new_job_folder(spark, "zip_ingest"))
    verdicts = {(r.source, r.file_name): r.status for r in ingestion.ingest_archives(spark, found, feeds, lake).collect()}
    assert verdicts == {("Go", "A.json"): "valid", ("Go", "empty.json"): "corrupt",
                        ("Go", "latin.json"): "error", ("Hex", None): "bad_archive"}
    missing = {(r.batch_date, r.source) for r in archives.missing_sources(found, feeds).collect()}
    assert missing == set()
    more = spark.createDataFrame([("Go", True), ("Hex", True), ("Pub", True), ("npm", True)], "source string, enabled boolean")
    missing = {(r.batch_date, r.source) for r in archives.missing_sources(found, more).collect()}
    assert missing == {(date(2025, 2, 28), "npm")}


def test_archive_jobs_on_tables(spark):
    rows = bf.rows(SMALL, "feed_archives")
    on = bf.enabled(SMALL)
    scan = {r.path for r in jobs.archive_scan(spark, SMALL).collect()}
    assert scan == {r["path"] for r in rows if r["source"] in on}
    expanded = jobs.archive_expand(spark, SMALL).collect()
    import io
    count = 0
    for r in rows:
        try:
            z = zipfile.ZipFile(io.BytesIO(r["content"]))
            count += len([m for m in z.infolist() if not m.is_dir()])
        except zipfile.BadZipFile:
            count += 1
    assert len(expanded) == count


@pytest.mark.parametrize("tables_dir", [SMALL, MEDIUM, ODD], ids=["sf0.001", "sf0.01", "odd"])
def test_archive_member_report_on_tables(spark, tables_dir):
    import io
    expected = {}
    for r in bf.rows(tables_dir, "feed_archives"):
        try:
            z = zipfile.ZipFile(io.BytesIO(r["content"]))
            names = [(m.filename, m.file_size) for m in z.infolist() if not m.is_dir()]
        except zipfile.BadZipFile:
            expected[r["path"]] = (r["source"], None, None, None, None, "bad_archive")
            continue
        docs = [(n, size) for n, size in names if n.endswith(".json") and "/" not in n]
        expected[r["path"]] = (r["source"], len(names), len(docs), len(names) - len(docs),
                               sum(1 for _, size in docs if size == 0), None)
    got = {r.path: (r.source, r.members, r.documents, r.ignored, r.empty_members, r.error)
           for r in jobs.archive_member_report(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("tables_dir", [SMALL, MEDIUM, ODD], ids=["sf0.001", "sf0.01", "odd"])
def test_ingest_archives_on_tables(spark, tables_dir):
    import io
    from datetime import timedelta, timezone
    on = bf.enabled(tables_dir)
    expected = Counter()
    for r in bf.rows(tables_dir, "feed_archives"):
        if r["source"] not in on:
            continue
        ts = r["modification_time"]
        ts = ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
        day = bf.utc_day(ts) - timedelta(days=1)
        try:
            z = zipfile.ZipFile(io.BytesIO(r["content"]))
            members = [m for m in z.infolist() if not m.is_dir()]
        except zipfile.BadZipFile:
            expected[(r["path"], r["source"], day, None, "bad_archive", None)] += 1
            continue
        for m in members:
            if not m.filename.endswith(".json") or "/" in m.filename:
                continue
            data = z.read(m)
            try:
                text = data.decode("utf-8")
            except UnicodeDecodeError:
                expected[(r["path"], r["source"], day, m.filename, "error", None)] += 1
                continue
            status, missing = bf.judge(text, day)
            expected[(r["path"], r["source"], day, m.filename, status, None if missing is None else tuple(missing))] += 1
    assert bag(jobs.ingest_archives(spark, tables_dir)) == expected


def test_backfill_in_small_runs_equals_one_run(spark):
    docs = jobs.landed_documents(spark, SMALL)
    days = jobs._days(docs)
    runs = daily.plan_runs(docs, days, limit=30)
    assert len(runs) > 1 and sorted(d for r in runs for d in r) == days
    small = daily.backfill(spark, docs, daily.Lake(storage.new_job_folder(spark, "bf_small")), days, documents_per_run=30)
    whole = daily.backfill(spark, docs, daily.Lake(storage.new_job_folder(spark, "bf_whole")), days)
    assert bag(small) == bag(whole)


def test_ingest_from_day_folders_matches_table(spark, tmp_path):
    from collections import defaultdict

    from advisory_lake.sources.documents import read_day_folders
    root = tmp_path / "landed"
    groups = defaultdict(list)
    for r in bf.documents(SMALL):
        groups[(r["source"], r["batch_date"], r["file_name"])].append(r["body"])
    written = Counter()
    for (source, day, name), bodies in groups.items():
        if len(bodies) != 1 or "/" in name or name.startswith((".", "_")) or bodies[0] == "":
            continue
        folder = root / source / f"{day:%Y}" / f"{day:%m}" / f"{day:%d}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(bodies[0].encode("utf-8"))
        status, missing = bf.judge(bodies[0], day)
        written[(source, day, name, status, None if missing is None else tuple(missing))] += 1
    days = sorted({k[1] for k in groups})
    docs = read_day_folders(spark, str(root), bf.enabled(SMALL), days)
    lake = daily.Lake(storage.new_job_folder(spark, "day_folders"))
    assert bag(daily.ingest_days(spark, docs, lake, days)) == written
