"""State history, stored look-ups, flaw catalog and snapshot comparison against plain Python."""

import io
import zipfile
import zlib
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import brute_force as bf
import pytest
from conftest import MEDIUM, ODD, SMALL, bag
from pyspark.sql import functions as F

from advisory_lake.operators import history
from advisory_lake.plans import current, daily, ingestion, jobs

BOTH = pytest.mark.parametrize("tables_dir", [SMALL, ODD])


def state_key(a):
    return bf.instant(a["modified"]), a["batch_date"], a["source"], a["modified"], a["summary"] is not None, a["summary"] or ""


def states(advisories):
    """{id: document} with the current document of each id."""
    newest = {}
    for a in advisories:
        if a["id"] is not None and bf.instant(a["modified"]):
            key = (*state_key(a), a["body"])
            if a["id"] not in newest or newest[a["id"]][0] < key:
                newest[a["id"]] = key, a
    return {i: a for i, (_, a) in newest.items()}


@BOTH
def test_history_gives_the_state_of_every_day(spark, tables_dir, tmp_path):
    found = jobs.advisory_validity(spark, tables_dir, str(tmp_path / "h")).collect()
    assert sorted(map(str, jobs.advisory_validity(spark, tables_dir, str(tmp_path / "h")).collect())) == sorted(map(str, found))
    advisories = bf.valid_advisories(tables_dir)
    for day in sorted({a["batch_date"] for a in advisories}):
        held = {r.vulnerability_id: (r.valid_from, r.source, r.modified, r.summary) for r in found
                if r.valid_from <= day and (r.valid_to is None or r.valid_to > day)}
        assert held == {i: (a["batch_date"], a["source"], a["modified"], a["summary"])
                        for i, a in states([a for a in advisories if a["batch_date"] <= day]).items()}


def test_states_do_not_depend_on_the_order_of_merges(spark, tmp_path):
    rows = history.latest_key(jobs.valid_advisories(spark, SMALL)).persist()
    days = sorted(r.batch_date for r in rows.select("batch_date").distinct().collect())
    late_first = [days[1::2], days[::2], days[:3]]
    for kind in (current.CurrentState, current.StateHistory):
        once, parts = kind(str(tmp_path / f"{kind.__name__}1")), kind(str(tmp_path / f"{kind.__name__}2"))
        once.merge(spark, rows)
        for some in late_first:
            parts.merge(spark, rows.filter(F.col("batch_date").isin(some)))
        assert bag(once.read(spark)) == bag(parts.read(spark))
    rows.unpersist()


def test_a_merge_rewrites_only_touched_buckets(spark, tmp_path):
    table = current.CurrentState(str(tmp_path / "t"))
    changes = history.latest_key(jobs.valid_advisories(spark, SMALL))
    assert table.merge(spark, changes.limit(0)) == 0 and table.read(spark).count() == 0
    table.merge(spark, changes)
    before = bag(table.read(spark))
    one = changes.orderBy("vulnerability_id").limit(1)
    assert table.merge(spark, one) == 2 and bag(table.read(spark)) == before
    assert len(list((tmp_path / "t" / "v=000002").glob("bucket=*"))) == 1
    (tmp_path / "t" / "v=000003").mkdir()  # a merge that did not end
    assert bag(table.read(spark)) == before


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
@BOTH
def test_lookups_from_stored_tables(spark, tables_dir, table_format, tmp_path):
    jobs.store_tables(spark, tables_dir, str(tmp_path / "t"), table_format)
    answers = jobs.serve_lookups(spark, tables_dir, table_format, str(tmp_path / "t"))
    plan = answers._jdf.queryExecution().toString()
    assert "body" not in plan and "parse_json" not in plan
    advisories = bf.valid_advisories(tables_dir)
    fixes = [(f[1], date(*map(int, f[5:8]))) for f, n in bf.fixed_versions(advisories).items() for _ in range(n)]
    expected = {}
    for t in bf.rows(tables_dir, "lookup_terms"):
        days = []
        if t["kind"] == "id" and t["term"] is not None:
            days = [a["batch_date"] for a in advisories if a["id"] == t["term"]]
        elif t["kind"] == "package" and t["term"]:
            days = [day for name, day in fixes if name is not None and t["term"] in name]
        expected[t["term_id"], t["kind"], len(days), max(days, default=None)] = 1
    assert set(bag(answers)) == set(expected)
    assert spark.sql("SELECT count(*) FROM vulnerabilities").first()[0] == len(advisories)
    assert spark.sql("SELECT count(*) FROM fixed_versions").first()[0] == len(fixes)


@BOTH
def test_catalog_merges_clusters(spark, tables_dir, tmp_path):
    advisories = bf.valid_advisories(tables_dir)
    links = [(a["id"], x) for a in advisories for x in a["aliases"] or [] if a["id"] is not None and x is not None]
    cluster_of = bf.union_find(links, {a["id"] for a in advisories if a["id"] is not None} | {x for _, x in links})
    scores = defaultdict(set)
    for r in jobs.cvss_base_scores(spark, tables_dir).filter("base_score is not null").collect():
        scores[r.vector].add(r.base_score)
    members = defaultdict(dict)
    for i, a in states(advisories).items():
        members[cluster_of[i][0]][i] = a
    expected = set()
    for cluster, found in members.items():
        latest = min(((-bf.instant(a["modified"]).timestamp(), i, a["summary"]) for i, a in found.items() if a["summary"] is not None), default=[None])
        entries = [(p.get("ecosystem"), p["name"], any(ev and ev.get("fixed") is not None for r in e["ranges"] or [] if r for ev in r["events"] or []))
                   for a in found.values() for e in a["affected"] or [] if e for p in [e["package"] or {}] if p.get("name") is not None]
        score = max((x for a in found.values() for s in a["severity"] or [] if s and s["type"] == "CVSS_V3" for x in scores[s["score"]]), default=None)
        expected.add((cluster, tuple(sorted(found)), tuple(sorted({a["source"] for a in found.values()})), latest[-1], score,
                      len({e[:2] for e in entries}), len({e[:2] for e in entries if e[2]}), all(a["withdrawn"] is not None for a in found.values())))
    for _ in range(2):
        catalog = bag(jobs.flaw_catalog(spark, tables_dir, str(tmp_path / "c")))
        assert set(catalog) == expected and max(catalog.values()) == 1


@pytest.mark.parametrize("tables_dir", [MEDIUM, ODD])
def test_snapshots_and_loaded_advisories(spark, tables_dir):
    enabled, held, complete = bf.enabled(tables_dir), defaultdict(dict), {}
    for a in bf.rows(tables_dir, "feed_archives"):
        if a["source"] not in enabled:
            continue
        key = a["source"], a["modification_time"].replace(tzinfo=timezone.utc).date() - timedelta(days=1)
        complete.setdefault(key, True)
        try:
            archive = zipfile.ZipFile(io.BytesIO(a["content"]))
        except zipfile.BadZipFile:
            complete[key] = False
            continue
        for m in archive.infolist():
            if m.filename.endswith(".json") and "/" not in m.filename:
                try:
                    doc = bf.strict_loads(archive.read(m).decode())
                except (bf.Invalid, UnicodeDecodeError, zlib.error, zipfile.BadZipFile):
                    continue
                if isinstance(doc, dict) and isinstance(doc.get("id"), str):
                    held[key].setdefault(doc["id"], []).append(bf.instant(doc.get("modified")))
    newest = {s: max(d for (x, d), ok in complete.items() if ok and x == s) for s in {s for (s, _), ok in complete.items() if ok}}
    loaded = defaultdict(dict)
    for a in bf.valid_advisories(tables_dir):
        if a["id"] is not None and a["batch_date"] <= newest.get(a["source"], date.min):
            loaded[a["source"]].setdefault(a["id"], []).append(bf.instant(a["modified"]))
    expected = set()
    for source, day in newest.items():
        for i in held[source, day].keys() | loaded[source].keys():
            theirs, ours = (max(filter(None, x.get(i, [])), default=None) for x in (held[source, day], loaded[source]))
            state = ("missing" if i not in loaded[source] else "gone" if i not in held[source, day]
                     else "behind" if theirs and (not ours or theirs > ours) else None)
            if state:
                expected.add((source, day, i, state))
    found = bag(jobs.reconcile_snapshots(spark, tables_dir))
    assert set(found) == expected and max(found.values(), default=1) == 1 and (expected or tables_dir == ODD)


def test_a_feed_that_arrives_late_is_no_longer_missing(spark, tmp_path):
    """One feed's archive first, then those of both; the archives are made up."""
    def archive(source):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as z:
            z.writestr("A.json", "{}")
        return f"feeds/{source}/all.zip", source, datetime(2025, 3, 2, 1), data.tell(), data.getvalue()

    lake = daily.Lake(str(tmp_path / "lake"))
    feeds = spark.createDataFrame([(s, True, "", date(2025, 1, 1)) for s in ("Go", "Hex")], "source string, enabled boolean, archive_url string, added_on date")
    for sources, missing in ((["Go"], ["Hex"]), (["Go", "Hex"], [])):
        archives = spark.createDataFrame([archive(s) for s in sources], "path string, source string, modification_time timestamp, length long, content binary")
        ingestion.ingest_archives(spark, archives, feeds, lake)
        stored = spark.read.schema("source string, batch_date date").parquet(f"{lake.root}/missing_sources")
        assert [r.source for r in stored.collect()] == missing


def test_no_days_to_load(spark, tmp_path):
    assert jobs.backfill_days(spark, SMALL, []).count() == 0
