"""Alias clusters, cluster fixes, near-duplicate texts and the text model."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import zlib

import brute_force as bf
import pytest
from conftest import MEDIUM, ODD, bag
from test_profiles_and_packages import _band, _score

from advisory_lake.plans import jobs


@pytest.fixture(scope="module", params=[MEDIUM, ODD], ids=["sf0.01", "odd"])
def tables_dir(request):
    return request.param


@pytest.fixture(scope="module")
def valid(tables_dir):
    return bf.valid_advisories(tables_dir)


def _clusters(valid):
    nodes = set()
    pairs = []
    for a in valid:
        if a["id"] is None:
            continue
        nodes.add(a["id"])
        for al in a["aliases"] or []:
            if al is not None:
                nodes.add(al)
                pairs.append((a["id"], al))
    return bf.union_find(pairs, nodes)


def test_alias_clusters(spark, tables_dir, valid):
    expected = Counter({(n, c, s): 1 for n, (c, s) in _clusters(valid).items()})
    assert bag(jobs.alias_clusters(spark, tables_dir)) == expected


def test_cluster_fixes(spark, tables_dir, valid):
    comp = _clusters(valid)
    groups = defaultdict(set)
    for (vid, name, eco, fv, *_), _n in bf.fixed_versions(valid).items():
        if vid in comp:
            groups[(comp[vid][0], name, eco, fv)].add(vid)
    expected = Counter({(*k, len(v)): 1 for k, v in groups.items()})
    assert bag(jobs.cluster_fixes(spark, tables_dir)) == expected


def test_open_exposure(spark, tables_dir, valid):
    comp = _clusters(valid)
    opened, closed = {}, {}
    for a in valid:
        for entry in a["affected"] or []:
            name, ecosystem = bf.package_of(entry)[:2]
            if a["id"] is None or name is None or ecosystem is None:
                continue
            key = (comp[a["id"]][0], ecosystem, name)
            opened[key] = min(opened.get(key, a["batch_date"]), a["batch_date"])
    for (vid, name, ecosystem, _, _, *day), _n in bf.fixed_versions(valid).items():
        if vid is not None and name is not None and ecosystem is not None:
            key, day = (comp[vid][0], ecosystem, name), date(*map(int, day))
            closed[key] = min(closed.get(key, day), day)
    expected = Counter({(e, d): 0 for _, e, _ in opened for d in {a["batch_date"] for a in valid}})
    for key, first in opened.items():
        for e, d in list(expected):
            expected[e, d] += e == key[1] and first <= d and d < closed.get(key, date.max)
    found = jobs.open_exposure_by_ecosystem(spark, tables_dir).collect()
    assert {(r.ecosystem, r.batch_date): r.open_packages for r in found} == dict(expected)
    assert len(found) == len(expected)


def test_feed_overlap(spark, tables_dir, valid):
    landed = defaultdict(lambda: defaultdict(list))
    for a in valid:
        if a["id"] is not None:
            landed[a["id"]][a["source"]] += [a["arrived_at"]] if a["arrived_at"] else []
    shared = defaultdict(list)
    for feeds in landed.values():
        for a, b in combinations(sorted(feeds), 2):
            known = feeds[a] and feeds[b]
            shared[a, b].append(abs((bf.utc_day(min(feeds[a])) - bf.utc_day(min(feeds[b]))).days) if known else None)
    found = {(r.source_a, r.source_b): r for r in jobs.feed_overlap(spark, tables_dir).collect()}
    assert found.keys() == shared.keys()
    for pair, days in shared.items():
        known = [d for d in days if d is not None]
        r = found[pair]
        assert (r.advisories, r.min_days, r.max_days) == (len(days), min(known, default=None), max(known, default=None))
        assert r.mean_days == (pytest.approx(sum(known) / len(known)) if known else None)


def _shingles(text):
    words = [w for w in text.lower().split() if w]
    if not words:
        return set()
    if len(words) < 5:
        return {" ".join(words)}
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_meet_bounds(spark, tables_dir, valid):
    texts = defaultdict(set)
    for a in valid:
        if a["id"] is not None and a["details"] is not None:
            sh = frozenset(_shingles(a["details"]))
            if sh:
                texts[a["id"]].add(sh)
    best = {}
    ids = sorted(texts)
    for x, y in combinations(ids, 2):
        j = max(len(s & t) / len(s | t) for s in texts[x] for t in texts[y])
        if j >= 0.7:
            best[(min(x, y), max(x, y))] = j
    got = {(r.id_a, r.id_b): r.jaccard for r in jobs.near_duplicate_advisories(spark, tables_dir).collect()}
    for pair, j in best.items():
        if j >= 0.9:
            assert pair in got, pair
    for pair, j in got.items():
        assert pair[0] < pair[1]
        assert pair in best, pair
        assert abs(j - best[pair]) <= 0.1 * best[pair]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_severity_from_text_beats_majority(spark, scale):
    from conftest import DATA
    tables = str(DATA / scale)
    rows = jobs.severity_from_text(spark, tables).collect()
    valid = bf.valid_advisories(tables)
    assert len(rows) == len(valid)
    rated = {}
    for a in valid:
        scores = [_score(s.get("score")) for s in a["severity"] or [] if s and s.get("type") == "CVSS_V3"]
        scores = [s for s in scores if s is not None]
        rated[(a["id"], a["source"], a["batch_date"], a["file_name"])] = _band(max(scores)) if scores else None
    train = Counter(r for (i, *_), r in rated.items() if r is not None and zlib.crc32(i.encode()) % 5 != 0)
    majority = max(train.values()) / sum(train.values())
    by_key = defaultdict(list)
    for (i, s, d, _f), r in rated.items():
        by_key[(i, s, d)].append(r)
    hits = total = 0
    for r in rows:
        assert r.held_out == (zlib.crc32(r.vulnerability_id.encode()) % 5 == 0)
        assert r.predicted_rating in ("None", "Low", "Medium", "High", "Critical")
        if r.held_out:
            label = by_key[(r.vulnerability_id, r.source, r.batch_date)][0]
            if label is not None:
                total += 1
                hits += r.predicted_rating == label
    assert total > 0
    assert hits / total >= majority + 0.05


def test_alias_conflicts(spark, tables_dir, valid):
    fix_sets = defaultdict(set)
    for (vid, name, eco, fv, *_), _n in bf.fixed_versions(valid).items():
        if name is not None:
            fix_sets[(vid, eco, name)].add(fv)
    named = defaultdict(set)
    for a in valid:
        for al in a["aliases"] or []:
            if al is not None:
                named[al].add(a["id"])
    expected = Counter()
    for al, ids in named.items():
        groups = defaultdict(dict)
        for (vid, eco, name), fvs in fix_sets.items():
            if vid in ids:
                groups[(eco, name)][vid] = tuple(sorted(fvs))
        for (eco, name), per in groups.items():
            if len(set(per.values())) > 1:
                for vid, fvs in per.items():
                    expected[(al, eco, name, vid, fvs)] += 1
    assert bag(jobs.alias_conflicts(spark, tables_dir)) == expected


def test_alias_conflicts_on_made_up_rows(spark):
    from advisory_lake.operators import graph
    # Advisories and fixes made up for the test.
    aliases = spark.createDataFrame(
        [("CVE-1", "A"), ("CVE-1", "B"), ("CVE-1", "C"), ("CVE-2", "A"), ("CVE-2", "D")],
        "alias string, vulnerability_id string")
    fixes = spark.createDataFrame(
        [("A", "pkg", "npm", "1.0", None, "2025", "02", "28"),
         ("A", "pkg", "npm", "1.0", None, "2025", "03", "01"),
         ("B", "pkg", "npm", "1.0", None, "2025", "02", "28"),
         ("C", "pkg", "npm", "2.0", None, "2025", "02", "28"),
         ("D", "pkg", "npm", "1.0", None, "2025", "02", "28"),
         ("A", "other", None, "3", None, "2025", "02", "28"),
         ("D", "other", None, "4", None, "2025", "02", "28")],
        "vulnerability_id string, package_name string, ecosystem string, fixed_version string, "
        "introduced_version string, year string, month string, day string")
    got = bag(graph.alias_conflicts(aliases, fixes))
    assert got == Counter({
        ("CVE-1", "npm", "pkg", "A", ("1.0",)): 1,
        ("CVE-1", "npm", "pkg", "B", ("1.0",)): 1,
        ("CVE-1", "npm", "pkg", "C", ("2.0",)): 1,
        ("CVE-2", None, "other", "A", ("3",)): 1,
        ("CVE-2", None, "other", "D", ("4",)): 1,
    })


@pytest.mark.parametrize("job", [
    "alias_clusters",
    "near_duplicate_advisories",
])
def test_documents_are_not_parsed_again(spark, job):
    """What the job returns comes from its stored steps alone."""
    assert not [f for f in getattr(jobs, job)(spark, ODD).inputFiles() if "advisory_files" in f]
