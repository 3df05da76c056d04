"""Whole-table jobs compared with the plain-Python model on real tables.

Each job runs over every row of the sf0.01 tables and of the odd copy
(nulls, repeated rows and keys), and must equal the brute-force result as a
bag of rows.
"""

from collections import Counter, defaultdict

import brute_force as bf
import pytest
from conftest import MEDIUM, ODD, bag

from advisory_lake.plans import jobs

SETS = [MEDIUM, ODD]


@pytest.fixture(scope="module", params=SETS, ids=["sf0.01", "odd"])
def tables_dir(request):
    return request.param


@pytest.fixture(scope="module")
def valid(tables_dir):
    return bf.valid_advisories(tables_dir)


def test_route_documents(spark, tables_dir):
    expected = Counter()
    for r in bf.documents(tables_dir):
        status, missing = bf.judge(r["body"], r["batch_date"])
        expected[(r["source"], r["batch_date"], r["file_name"], status, None if missing is None else tuple(missing))] += 1
    assert bag(jobs.validation_report(spark, tables_dir)) == expected


def test_report_replaces_days(spark, tmp_path):
    once = bag(jobs.validation_report(spark, ODD, str(tmp_path / "report")))
    assert bag(jobs.validation_report(spark, ODD, str(tmp_path / "report"))) == once


def test_raw_document_scan(spark, tables_dir):
    expected = Counter((r["source"], r["batch_date"], r["file_name"], r["body"]) for r in bf.documents(tables_dir))
    assert bag(jobs.raw_document_scan(spark, tables_dir)) == expected


def test_vulnerabilities(spark, tables_dir, valid):
    expected = Counter(
        (a["id"], a["summary"], a["details"], None if a["aliases"] is None else tuple(a["aliases"]),
         a["modified"], a["published"], a["schema_version"], *bf.stamps(a["batch_date"]))
        for a in valid)
    assert bag(jobs.vulnerabilities(spark, tables_dir)) == expected


def test_fixed_versions(spark, tables_dir, valid):
    assert bag(jobs.fixed_versions(spark, tables_dir)) == bf.fixed_versions(valid)


def test_fixed_versions_paired(spark, tables_dir, valid):
    assert bag(jobs.fixed_versions_paired(spark, tables_dir)) == bf.fixed_versions(valid, paired=True)


def test_explode_events(spark, tables_dir, valid):
    expected = Counter()
    for a in valid:
        for ei, e, ri, r, vi, ev in bf.events(a):
            ev = ev or {}
            expected[(a["id"], a["batch_date"], ei, ri, vi, ev.get("introduced"), ev.get("fixed"), ev.get("last_affected"))] += 1
    assert bag(jobs.explode_events(spark, tables_dir)) == expected


def test_explode_ranges(spark, tables_dir, valid):
    expected = Counter()
    for a in valid:
        for ei, e in enumerate(a["affected"] or []):
            for ri, r in enumerate((e or {}).get("ranges") or []):
                r = r or {}
                expected[(a["id"], a["batch_date"], ei, ri, r.get("type"), len(r.get("events") or []))] += 1
    assert bag(jobs.explode_ranges(spark, tables_dir)) == expected


def test_explode_affected(spark, tables_dir, valid):
    expected = Counter()
    for a in valid:
        for ei, e in enumerate(a["affected"] or []):
            expected[(a["id"], a["batch_date"], ei, *bf.package_of(e))] += 1
    assert bag(jobs.explode_affected(spark, tables_dir)) == expected


def test_affected_versions(spark, tables_dir, valid):
    expected = Counter()
    for a in valid:
        for e in a["affected"] or []:
            name, eco, _ = bf.package_of(e)
            for v in (e or {}).get("versions") or []:
                expected[(a["id"], a["batch_date"], name, eco, v)] += 1
    assert bag(jobs.affected_versions(spark, tables_dir)) == expected


def test_git_fix_commits(spark, tables_dir, valid):
    expected = Counter()
    for a in valid:
        for ei, e, ri, r, vi, ev in bf.events(a):
            if r.get("type") == "GIT" and ev and ev.get("fixed") is not None:
                expected[(a["id"], a["batch_date"], r.get("repo"), ev["fixed"])] += 1
    assert bag(jobs.git_fix_commits(spark, tables_dir)) == expected


def test_unfixed_packages(spark, tables_dir, valid):
    expected = Counter()
    for a in valid:
        for e in a["affected"] or []:
            name, eco, _ = bf.package_of(e)
            if name is None:
                continue
            evs = [ev for r in (e.get("ranges") or []) if r for ev in (r.get("events") or []) if ev]
            if any(ev.get("fixed") is not None for ev in evs):
                continue
            la = [ev["last_affected"] for ev in evs if ev.get("last_affected") is not None]
            expected[(a["id"], a["batch_date"], name, eco, la[-1] if la else None)] += 1
    assert bag(jobs.unfixed_packages(spark, tables_dir)) == expected


def test_severity_vectors(spark, tables_dir, valid):
    expected = Counter((a["id"], a["batch_date"], (s or {}).get("type"), (s or {}).get("score"))
                       for a in valid for s in (a["severity"] or []))
    assert bag(jobs.severity_vectors(spark, tables_dir)) == expected


def test_advisory_history(spark, tables_dir, valid):
    by_id = defaultdict(list)
    for a in valid:
        by_id[a["id"]].append(a)
    expected = Counter((i, len(v), len({x["batch_date"] for x in v}), len({x["source"] for x in v}),
                        min(x["batch_date"] for x in v), max(x["batch_date"] for x in v)) for i, v in by_id.items())
    assert bag(jobs.advisory_history(spark, tables_dir)) == expected


def test_cross_source_ids(spark, tables_dir, valid):
    sources = defaultdict(set)
    for a in valid:
        sources[a["id"]].add(a["source"])
    expected = Counter((i, tuple(sorted(s))) for i, s in sources.items() if len(s) >= 2)
    assert bag(jobs.cross_source_ids(spark, tables_dir)) == expected


def test_new_advisories_per_day(spark, tables_dir, valid):
    first = {}
    docs = Counter()
    for a in valid:
        docs[a["batch_date"]] += 1
        first[a["id"]] = min(first.get(a["id"], a["batch_date"]), a["batch_date"])
    new = Counter(first.values())
    expected = Counter((d, n, new.get(d, 0)) for d, n in docs.items())
    assert bag(jobs.new_advisories_per_day(spark, tables_dir)) == expected


def test_alias_index_and_lookups(spark, tables_dir, valid):
    expected = Counter({(al, a["id"]): 1 for a in valid for al in (a["aliases"] or []) if al is not None})
    assert bag(jobs.alias_index(spark, tables_dir)) == expected
    terms = [t for t in bf.rows(tables_dir, "lookup_terms") if t["kind"] == "id" and t["term"] is not None]
    ids = Counter()
    aliases = Counter()
    for t in terms:
        for a in valid:
            if a["id"] == t["term"]:
                ids[(t["term_id"], a["id"], a["summary"], a["modified"])] += 1
            if a["id"] == t["term"] or t["term"] in (a["aliases"] or []):
                aliases[(t["term_id"], a["id"], a["modified"])] += 1
    assert bag(jobs.batch_lookup_ids(spark, tables_dir)) == ids
    assert bag(jobs.batch_lookup_aliases(spark, tables_dir)) == aliases


def test_batch_search_packages(spark, tables_dir, valid):
    fixes = bf.fixed_versions(valid)
    terms = [t for t in bf.rows(tables_dir, "lookup_terms") if t["kind"] == "package" and t["term"]]
    expected = Counter()
    for t in terms:
        for (vid, name, eco, fv, *_), n in fixes.items():
            if name is not None and t["term"] in name:
                expected[(t["term_id"], vid, name, eco, fv)] += n
    assert bag(jobs.batch_search_packages(spark, tables_dir)) == expected


def test_current_advisories(spark, tables_dir, valid):
    best = {}
    for a in valid:
        t = bf.instant(a["modified"])
        if t is None or a["id"] is None:
            continue
        key = (t, a["batch_date"], a["source"], a["modified"], (a["summary"] is not None, a["summary"] or ""))
        if a["id"] not in best or key > best[a["id"]][0]:
            best[a["id"]] = (key, a)
    expected = Counter((i, a["source"], a["batch_date"], a["modified"], a["summary"]) for i, (_, a) in best.items())
    assert bag(jobs.current_advisories(spark, tables_dir)) == expected


def test_disclosure_lag(spark, tables_dir, valid):
    lags = defaultdict(list)
    for a in valid:
        m, p = bf.instant(a["modified"]), bf.instant(a["published"])
        if m and p:
            lags[a["source"]].append((bf.utc_day(m) - bf.utc_day(p)).days)
    got = {r.source: r for r in jobs.disclosure_lag(spark, tables_dir).collect()}
    assert set(got) == set(lags)
    for s, v in lags.items():
        r = got[s]
        assert (r.documents, r.min_days, r.max_days) == (len(v), min(v), max(v))
        assert bf.approx_equal(r.mean_days, sum(v) / len(v))


def test_advisory_scan(spark, tables_dir):
    expected = Counter()
    for r in bf.documents(tables_dir):
        try:
            d = bf.strict_loads(r["body"])
        except bf.Invalid:
            d = None
        if not isinstance(d, dict):
            expected[(r["source"], r["batch_date"], r["file_name"], None, None, None, None, None, None)] += 1
            continue
        t = bf.typed(d)
        aff = d.get("affected")
        expected[(r["source"], r["batch_date"], r["file_name"], t["id"], t["modified"], t["published"],
                  t["schema_version"], None if t["aliases"] is None else tuple(t["aliases"]),
                  len(aff) if isinstance(aff, list) else None)] += 1
    assert bag(jobs.advisory_scan(spark, tables_dir)) == expected


def test_version_changes(spark, tables_dir, valid):
    fields = ("summary", "details", "aliases", "affected", "severity", "published", "withdrawn")
    by_id = defaultdict(list)
    for a in valid:
        t = bf.instant(a["modified"])
        if t is None or a["id"] is None:
            continue
        raw = bf.strict_loads(a["body"])
        by_id[a["id"]].append(((t, a["batch_date"], a["source"], a["file_name"], a["body"]), a["batch_date"], raw))
    expected = Counter()
    for vid, versions in by_id.items():
        versions.sort(key=lambda v: v[0])
        for prev, cur in zip(versions, versions[1:]):
            changed = tuple(k for k in fields if prev[2].get(k) != cur[2].get(k))
            expected[(vid, cur[1], prev[1], changed)] += 1
    assert bag(jobs.version_changes(spark, tables_dir)) == expected


def test_simple_counts_and_projections(spark, tables_dir, valid):
    assert bag(jobs.schema_version_counts(spark, tables_dir)) == Counter(
        {(s, v, n): 1 for (s, v), n in Counter((a["source"], a["schema_version"]) for a in valid).items()})
    assert bag(jobs.withdrawn_advisories(spark, tables_dir)) == Counter(
        (a["id"], a["source"], a["batch_date"], a["withdrawn"]) for a in valid if a["withdrawn"] is not None)
    assert bag(jobs.record_count(spark, tables_dir)) == Counter(
        {(d, n): 1 for d, n in Counter(a["batch_date"] for a in valid).items()})
    assert bag(jobs.stamp_batch_date(spark, tables_dir)) == Counter(
        (a["id"], a["batch_date"], *bf.stamps(a["batch_date"])) for a in valid)
    events = Counter()
    for a in valid:
        for ei, e, ri, r, vi, ev in bf.events(a):
            name, eco, _ = bf.package_of(e)
            ev = ev or {}
            events[(a["id"], name, eco, ev.get("fixed"), ev.get("introduced"))] += 1
    assert bag(jobs.event_columns(spark, tables_dir)) == events


def test_text_level_checks(spark, tables_dir):
    parses = Counter()
    required = Counter()
    on_day = Counter()
    for r in bf.documents(tables_dir):
        key = (r["source"], r["batch_date"], r["file_name"])
        try:
            d = bf.strict_loads(r["body"])
            ok = True
        except bf.Invalid:
            ok = False
        parses[(*key, ok)] += 1
        if ok and isinstance(d, dict):
            required[(*key, tuple(k for k in bf.REQUIRED if k not in d))] += 1
            m = d.get("modified")
            if isinstance(m, str) and m.split("T")[0] == r["batch_date"].isoformat():
                on_day[(*key, m)] += 1
    assert bag(jobs.reject_corrupt(spark, tables_dir)) == parses
    assert bag(jobs.require_fields(spark, tables_dir)) == required
    assert bag(jobs.modified_on_day(spark, tables_dir)) == on_day


def test_day_scan_and_single_lookups(spark, tables_dir, valid):
    from datetime import date
    day = date(2025, 2, 28)
    expected = Counter((a["source"], a["file_name"], a["body"]) for a in valid if a["batch_date"] == day)
    assert bag(jobs.day_scan(spark, tables_dir)) == expected
    some = next(a for a in valid if a["id"] is not None and a["aliases"])
    alias = next(al for al in some["aliases"] if al is not None)
    by_id = Counter((a["id"], a["summary"], a["details"], a["modified"]) for a in valid if a["id"] == some["id"])
    assert bag(jobs.lookup_by_id(spark, tables_dir, some["id"])) == by_id
    by_alias = Counter((a["id"], a["summary"], a["details"], a["modified"]) for a in valid
                       if a["id"] == alias or alias in (a["aliases"] or []))
    assert bag(jobs.lookup_by_alias(spark, tables_dir, alias)) == by_alias


def test_sql_views(spark, tables_dir, valid):
    fixes = bf.fixed_versions(valid)
    by_key = defaultdict(list)
    for (vid, name, eco, fv, intro, y, m, d), n in fixes.items():
        by_key[(vid, y, m, d)].extend([fv] * n)
    expected = Counter()
    for a in valid:
        for fv in by_key.get((a["id"], *bf.stamps(a["batch_date"])), []):
            expected[(a["id"], a["modified"], fv)] += 1
    assert bag(jobs.sql_views(spark, tables_dir)) == expected
