"""Feed profiles, package summaries, severity and sketches against brute force."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import brute_force as bf
import pytest
from conftest import MEDIUM, ODD, bag

from advisory_lake.functions.cvss import score_of
from advisory_lake.plans import jobs


@pytest.fixture(scope="module", params=[MEDIUM, ODD], ids=["sf0.01", "odd"])
def tables_dir(request):
    return request.param


@pytest.fixture(scope="module")
def valid(tables_dir):
    return bf.valid_advisories(tables_dir)


def _aware(ts):
    return None if ts is None else (ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc))


def test_late_arrivals(spark, tables_dir):
    expected = Counter()
    for r in bf.rows(tables_dir, "advisory_files"):
        at = _aware(r["arrived_at"])
        if at is None:
            continue
        deadline = datetime(r["batch_date"].year, r["batch_date"].month, r["batch_date"].day, tzinfo=timezone.utc) + timedelta(days=2)
        if at >= deadline:
            expected[(r["source"], r["batch_date"], r["file_name"], (bf.utc_day(at) - r["batch_date"]).days - 1)] += 1
    got = Counter((r.source, r.batch_date, r.file_name, r.days_late) for r in jobs.late_arrivals(spark, tables_dir).collect())
    assert got == expected


def test_repeated_landings(spark, tables_dir):
    counts = Counter((r["source"], r["batch_date"], r["file_name"], r["body"], _aware(r["arrived_at"]))
                     for r in bf.rows(tables_dir, "advisory_files"))
    expected = Counter({k: 1 for k, n in counts.items() if n > 1})
    got = Counter((r.source, r.batch_date, r.file_name, r.body, _aware(r.arrived_at)) for r in
                  jobs.repeated_landings(spark, tables_dir).collect())
    assert got == expected
    copies = {(r.source, r.file_name, r.body): r.copies for r in jobs.repeated_landings(spark, tables_dir).collect()}
    assert sum(copies.values()) == sum(n for n in counts.values() if n > 1)


def test_field_presence_and_unknown_fields(spark, tables_dir):
    considered = Counter()
    present = Counter()
    unknown = Counter()
    known_top = {"id", "summary", "details", "aliases", "modified", "published", "database_specific",
                 "references", "affected", "schema_version", "severity"}
    for r in bf.documents(tables_dir):
        try:
            d = bf.strict_loads(r["body"])
        except bf.Invalid:
            continue
        if not isinstance(d, dict):
            continue
        considered[r["source"]] += 1
        for k in d:
            present[(r["source"], k)] += 1
        found = {k for k in d if k not in known_top}
        for e in d.get("affected") if isinstance(d.get("affected"), list) else []:
            if isinstance(e, dict):
                found |= {"affected[]." + k for k in e if k not in ("package", "ranges", "versions", "database_specific")}
                if isinstance(e.get("package"), dict):
                    found |= {"affected[].package." + k for k in e["package"] if k not in ("name", "ecosystem", "purl")}
                for rg in e.get("ranges") if isinstance(e.get("ranges"), list) else []:
                    if isinstance(rg, dict):
                        found |= {"affected[].ranges[]." + k for k in rg if k not in ("type", "events")}
        for place, allowed in (("references", ("type", "url")), ("severity", ("type", "score"))):
            for x in d.get(place) if isinstance(d.get(place), list) else []:
                if isinstance(x, dict):
                    found |= {f"{place}[]." + k for k in x if k not in allowed}
        for f in found:
            unknown[(r["source"], f)] += 1
    got = {(r.source, r.field): (r.documents, r.share) for r in jobs.field_presence(spark, tables_dir).collect()}
    assert set(got) == set(present)
    for k, n in present.items():
        assert got[k][0] == n and bf.approx_equal(got[k][1], n / considered[k[0]])
    assert bag(jobs.unknown_fields(spark, tables_dir)) == Counter({(s, f, n): 1 for (s, f), n in unknown.items()})


def test_body_size_quantiles_rank_error(spark, tables_dir):
    sizes = defaultdict(list)
    for r in bf.documents(tables_dir):
        sizes[r["source"]].append(len(r["body"].encode("utf-8")))
    got = {r.source: r for r in jobs.body_size_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(sizes)
    for s, v in sizes.items():
        v.sort()
        n = len(v)
        assert got[s].documents == n
        for q, value in ((0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)):
            lo = sum(1 for x in v if x < value)
            hi = sum(1 for x in v if x <= value)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (s, q)


def test_source_freshness(spark, tables_dir):
    feeds = bf.rows(tables_dir, "feed_sources")
    files = bf.rows(tables_dir, "advisory_files")
    got = {r.source: r for r in jobs.source_freshness(spark, tables_dir).collect()}
    assert set(got) == {f["source"] for f in feeds}
    for f in feeds:
        own = [r for r in files if r["source"] == f["source"]]
        valid_days = [r["batch_date"] for r in own if r["file_name"].endswith(".json")
                      and bf.judge(r["body"], r["batch_date"])[0] == "valid"]
        arrived = [_aware(r["arrived_at"]) for r in own if r["arrived_at"] is not None]
        late = sum(1 for r in own if r["arrived_at"] is not None and _aware(r["arrived_at"]) >= datetime(
            r["batch_date"].year, r["batch_date"].month, r["batch_date"].day, tzinfo=timezone.utc) + timedelta(days=2))
        g = got[f["source"]]
        assert g.enabled == f["enabled"]
        assert g.last_valid_date == (max(valid_days) if valid_days else None)
        assert _aware(g.last_arrived_at) == (max(arrived) if arrived else None)
        assert g.late_files == late


def test_package_counts_top_and_summary(spark, tables_dir, valid):
    entries = [(a["id"], *bf.package_of(e)[:2]) for a in valid for e in (a["affected"] or [])]
    advisories = defaultdict(set)
    count = Counter()
    for vid, name, eco in entries:
        if name is not None:
            advisories[(eco, name)].add(vid)
            count[(eco, name)] += 1
    expected = Counter({(eco, name, len(advisories[(eco, name)]), count[(eco, name)]): 1 for eco, name in count})
    assert bag(jobs.package_advisory_counts(spark, tables_dir)) == expected
    by_eco = defaultdict(list)
    for (eco, name), ids in advisories.items():
        if eco is not None:
            by_eco[eco].append((-len(ids), name.encode("utf-8"), name, len(ids)))
    top = Counter()
    for eco, items in by_eco.items():
        for rank, (_, _, name, n) in enumerate(sorted(items)[:10], start=1):
            top[(eco, rank, name, n)] += 1
    assert bag(jobs.top_packages(spark, tables_dir)) == top
    fixes = bf.fixed_versions(valid)
    summary = Counter()
    ecos = {eco for _, _, eco in entries if eco is not None}
    for eco in ecos:
        summary[(eco, len({v for v, n, e in entries if e == eco}),
                 len({n for v, n, e in entries if e == eco and n is not None}),
                 sum(c for k, c in fixes.items() if k[2] == eco))] += 1
    assert bag(jobs.ecosystem_summary(spark, tables_dir)) == summary


def test_first_fix_seen(spark, tables_dir, valid):
    groups = defaultdict(list)
    for (vid, name, eco, fv, _, y, m, d), n in bf.fixed_versions(valid).items():
        if name is not None:
            groups[(eco, name, fv)].append((vid, f"{y}-{m}-{d}", n))
    expected = Counter()
    for k, v in groups.items():
        expected[(*k, min(x[1] for x in v), len({x[0] for x in v}), sum(x[2] for x in v))] += 1
    got = Counter((r.ecosystem, r.package_name, r.fixed_version, r.first_batch_date.isoformat(), r.advisories, r.rows)
                  for r in jobs.first_fix_seen(spark, tables_dir).collect())
    assert got == expected


def test_approximations_within_bounds(spark, tables_dir, valid):
    names = defaultdict(Counter)
    for a in valid:
        for e in a["affected"] or []:
            name, eco, _ = bf.package_of(e)
            if name is not None and eco is not None:
                names[eco][name] += 1
    est = {r.ecosystem: r.packages_estimate for r in jobs.approx_distinct_packages(spark, tables_dir).collect()}
    assert set(est) == set(names)
    for eco, c in names.items():
        assert abs(est[eco] - len(c)) <= 0.05 * len(c)
    top = {(r.ecosystem, r.package_name): r.entries_estimate for r in jobs.approx_top_packages(spark, tables_dir).collect()}
    for eco, c in names.items():
        n = sum(c.values())
        for name, k in c.items():
            share = k / n
            if share >= 0.01:
                assert (eco, name) in top
            if share < 0.005:
                assert (eco, name) not in top
            if (eco, name) in top:
                assert abs(top[(eco, name)] - k) <= 0.05 * k


def test_reference_hosts(spark, tables_dir, valid):
    refs = Counter()
    ids = defaultdict(set)
    for a in valid:
        for r in a["references"] or []:
            url = (r or {}).get("url")
            if url is None or "://" not in url:
                continue
            rest = url.split("://", 1)[1]
            host = rest
            for c in "/:?#":
                host = host.split(c, 1)[0]
            host = host.lower()
            if host:
                refs[host] += 1
                ids[host].add(a["id"])
    expected = Counter({(h, n, len({i for i in ids[h] if i is not None})): 1 for h, n in refs.items()})
    assert bag(jobs.reference_hosts(spark, tables_dir)) == expected


def _score(vector):
    if not isinstance(vector, str) or vector[:9] not in ("CVSS:3.0/", "CVSS:3.1/"):
        return None
    parts = [p.split(":", 1) for p in vector[9:].split("/") if ":" in p]
    metrics = defaultdict(list)
    for k, v in parts:
        metrics[k].append(v)
    legal = {"AV": "NALP", "AC": "LH", "PR": "NLH", "UI": "NR", "S": "UC", "C": "HLN", "I": "HLN", "A": "HLN"}
    values = []
    for k, allowed in legal.items():
        if len(metrics[k]) != 1 or len(metrics[k][0]) != 1 or metrics[k][0] not in allowed:
            return None
        values.append(metrics[k][0])
    return score_of(*values)


def test_cvss_scores_and_ratings(spark, tables_dir, valid):
    expected = Counter()
    best = Counter()
    for a in valid:
        scores = []
        for s in a["severity"] or []:
            if s and s.get("type") == "CVSS_V3":
                sc = _score(s.get("score"))
                expected[(a["id"], a["batch_date"], s.get("score"), sc)] += 1
                if sc is not None:
                    scores.append(sc)
        top = max(scores) if scores else None
        best[(a["source"], "Unscored" if top is None else _band(top))] += 1
    got = Counter((r.vulnerability_id, r.batch_date, r.vector, r.base_score) for r in jobs.cvss_base_scores(spark, tables_dir).collect())
    assert got == expected
    assert bag(jobs.severity_ratings(spark, tables_dir)) == Counter({(s, r, n): 1 for (s, r), n in best.items()})


def _band(score):
    for name, upper in (("None", 0.0), ("Low", 3.9), ("Medium", 6.9), ("High", 8.9), ("Critical", 10.0)):
        if score <= upper:
            return name


def test_known_cvss_vectors():
    assert score_of("N", "L", "N", "N", "U", "H", "H", "H") == 9.8
    assert score_of("N", "L", "N", "N", "C", "H", "H", "H") == 10.0
    assert score_of("L", "L", "L", "N", "U", "H", "N", "N") == 5.5
    assert score_of("N", "H", "N", "R", "U", "L", "N", "N") == 3.1
    assert score_of("N", "L", "L", "N", "C", "L", "L", "N") == 6.4
    assert score_of("P", "H", "H", "R", "U", "N", "N", "N") == 0.0
    # impact 6.42 * (1 - 0.78**3) = 3.373; exploitability 8.22*0.62*0.77*0.85*0.62 = 2.068
    assert math.isclose(score_of("A", "L", "N", "R", "U", "L", "L", "L"), 5.5)


def test_fix_latency(spark, tables_dir, valid):
    seen = {}
    for a in valid:
        for e in a["affected"] or []:
            name, eco, _ = bf.package_of(e)
            if name is None or a["id"] is None:
                continue
            k = (a["id"], eco, name)
            seen[k] = min(seen.get(k, a["batch_date"]), a["batch_date"])
    fixed = {}
    for (vid, name, eco, fv, _, y, m, d), _n in bf.fixed_versions(valid).items():
        if name is None or vid is None:
            continue
        day = date(int(y), int(m), int(d))
        k = (vid, eco, name)
        fixed[k] = min(fixed.get(k, day), day)
    expected = Counter()
    for k, first in seen.items():
        f = fixed.get(k)
        expected[(*k, first, f, None if f is None else (f - first).days)] += 1
    assert bag(jobs.fix_latency(spark, tables_dir)) == expected
