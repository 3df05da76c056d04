"""Initial load, rollback of a feed, changes in affected versions and repositories of packages, against plain Python."""

import io
import json
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import date, timedelta, timezone

import brute_force as bf
import pytest
from conftest import MEDIUM, ODD, SMALL, bag, docs_frame
from pyspark.sql import functions as F
from test_stored_answers import states

from advisory_lake.operators import flatten, history, validate
from advisory_lake.plans import current, daily, jobs, rollback

BOTH = pytest.mark.parametrize("tables_dir", [SMALL, ODD])


def fix_rows(advisories):
    return Counter(f for f, n in bf.fixed_versions(advisories).items() for _ in range(n))


@BOTH
def test_repositories_and_their_packages(spark, tables_dir):
    advisories = [a for a in bf.valid_advisories(tables_dir) if a["id"] is not None]
    links = [(a["id"], x) for a in advisories for x in a["aliases"] or [] if x is not None]
    cluster_of = bf.union_find(links, {a["id"] for a in advisories} | {x for _, x in links})
    repos, packages, named = defaultdict(set), defaultdict(set), set()
    naming = defaultdict(set)
    for a in advisories:
        for e in filter(None, a["affected"] or []):
            name, ecosystem, _ = bf.package_of(e)
            if name is not None:
                packages[cluster_of[a["id"]][0]].add((ecosystem, name))
                named.add(a["id"])
            for r in filter(None, e["ranges"] or []):
                if r["type"] == "GIT" and r["repo"] is not None:
                    repos[cluster_of[a["id"]][0]].add(r["repo"])
                    naming[r["repo"]].add(a["id"])
    together = Counter((repo, *p) for c, found in repos.items() for repo in found for p in packages[c])
    reached = Counter(repo for c, found in repos.items() if packages[c] for repo in found)
    expected = {(*k, n, reached[k[0]], len(naming[k[0]] - named)) for k, n in together.items()}
    found = bag(jobs.repo_packages(spark, tables_dir))
    assert set(found) == expected and max(found.values(), default=1) == 1


@BOTH
def test_rollback_equals_a_build_without_the_feed(spark, tables_dir, tmp_path):
    advisories = bf.valid_advisories(tables_dir)
    source = Counter(a["source"] for a in advisories).most_common(1)[0][0]
    days = sorted({a["batch_date"] for a in advisories if a["source"] == source})
    first = days[len(days) // 2]
    def is_bad(a):
        return a["source"] == source and a["batch_date"] >= first

    good = [a for a in advisories if not is_bad(a)]
    before, after = states(advisories), states(good)
    lake, state = daily.Lake(str(tmp_path / "lake")), current.CurrentState(str(tmp_path / "current"))
    docs = jobs.landed_documents(spark, tables_dir)
    daily.backfill(spark, docs, lake, jobs._days(docs))
    state.merge(spark, history.latest_key(jobs.valid_advisories(spark, tables_dir)))
    expected = Counter((i, a["batch_date"], a["modified"], *(after[i][c] if i in after else None for c in ("source", "batch_date", "modified")))
                       for i, a in before.items() if is_bad(a))
    for k in range(2):
        found = bag(rollback.rollback_feed(spark, lake, state, source, first))
        assert found == (Counter() if k else expected) and expected
        assert bag(state.read(spark).drop("instant")) == Counter((i, a["source"], a["batch_date"], a["modified"], a["summary"]) for i, a in after.items())
        assert bag(daily.read_table(spark, lake, "fixed_versions")) == fix_rows(good)
        stored = daily.read_table(spark, lake, "vulnerabilities").select("vulnerability_id", "modified", "year", "month", "day")
        assert bag(stored) == Counter((a["id"], a["modified"], *bf.stamps(a["batch_date"])) for a in good)


def test_rollback_with_advisories_read_before(spark, tmp_path):
    def landed(source, day):  # made up for this test
        body = {k: [] for k in ("aliases", "affected", "references")} | {
            "id": "A-1", "summary": source, "details": "", "modified": f"{day}T00:00:00Z", "published": day, "schema_version": "1", "database_specific": {}}
        return source, day, "A-1.json", json.dumps(body)

    docs = docs_frame(spark, [landed("Go", "2025-03-01"), landed("npm", "2025-03-02")])
    lake, state = daily.Lake(str(tmp_path / "lake")), current.CurrentState(str(tmp_path / "current"))
    daily.backfill(spark, docs, lake, jobs._days(docs))
    advisories = flatten.read_advisory(validate.valid_documents(docs)).select("id", "source", "batch_date", "modified", "summary")
    state.merge(spark, history.latest_key(advisories))
    found = rollback.rollback_feed(spark, lake, state, "npm", date(2025, 3, 2), advisories).collect()
    assert [(r.vulnerability_id, r.bad_batch_date, r.restored_source) for r in found] == [("A-1", date(2025, 3, 2), "Go")]
    assert [r.summary for r in state.read(spark).collect()] == ["Go"]


@pytest.mark.parametrize("tables_dir", [MEDIUM, ODD])
def test_initial_load(spark, tables_dir, tmp_path):
    enabled, held, complete, unreadable = bf.enabled(tables_dir), defaultdict(list), {}, set()
    for a in bf.rows(tables_dir, "feed_archives"):
        if a["source"] not in enabled:
            continue
        key = a["source"], a["modification_time"].replace(tzinfo=timezone.utc).date() - timedelta(days=1)
        complete.setdefault(key, True)
        try:
            archive = zipfile.ZipFile(io.BytesIO(a["content"]))
        except zipfile.BadZipFile:
            complete[key] = False
            unreadable.add(a["path"])
            continue
        for m in archive.infolist():
            if m.filename.endswith(".json") and "/" not in m.filename:
                try:
                    body = archive.read(m).decode()
                except (UnicodeDecodeError, zlib.error, zipfile.BadZipFile):
                    continue
                status, _ = bf.judge(body, key[1])
                if status == "valid" or status == "other_day" and {"id", "aliases", "affected", "modified"} <= bf.strict_loads(body).keys():
                    held[key].append(bf.typed(bf.strict_loads(body)) | {"source": key[0], "batch_date": key[1]})
    newest = {s: max(d for (x, d), ok in complete.items() if ok and x == s) for s in {s for (s, _), ok in complete.items() if ok}}
    loaded = [a for key in newest.items() for a in held[key]]
    loaded += [a for a in bf.valid_advisories(tables_dir) if a["source"] not in newest or a["batch_date"] > newest[a["source"]]]
    expected = Counter((a["source"], a["batch_date"], a["id"], a["modified"], sum(bf.fixed_versions([a]).values())) for a in loaded)
    lake = daily.Lake(str(tmp_path / "lake"))
    for _ in range(2):
        assert bag(jobs.initial_load(spark, tables_dir, lake)) == expected
        assert bag(daily.read_table(spark, lake, "fixed_versions")) == fix_rows(loaded)
        assert daily.read_table(spark, lake, "vulnerabilities").count() == len(loaded)
        assert {r.path for r in spark.read.parquet(f"{lake.root}/unreadable_archives").select(F.col("path")).collect()} == unreadable
