"""Affected versions and safe upgrades against a plain-Python model."""

import random
import re
from collections import defaultdict
from functools import cmp_to_key

import pytest
from brute_force import instant, valid_advisories
from conftest import ODD, SMALL, bag
from advisory_lake.plans import jobs

# Ascending; versions of one line have equal precedence.
ORDERED = [["0.0.0-0"], ["0.0.1"], ["1.0.0-1"], ["1.0.0-2"], ["1.0.0-10"], ["1.0.0--"], ["1.0.0-alpha"], ["1.0.0-alpha.1"],
           ["1.0.0-alpha.beta"], ["1.0.0-alpha1"], ["1.0.0-beta"], ["1.0.0-beta.2"], ["1.0.0-beta.11"], ["1.0.0-rc.1", "1.0.0-rc.1+b.01"],
           ["1.0.0", "1.0.0+x", "1.0.0+x-y"], ["1.0.1"], ["1.2.0"], ["1.10.0"], ["2.0.0"], ["10.0.0"], ["123456789012345678901.0.0"]]
RANK = {v: k for k, line in enumerate(ORDERED) for v in line}
NOT_SEMVER = ["", "1.0", "01.0.0", "1.0.0-01", "1.0.0-", "1.0.0+", "v1.0.0", "1.0.0\n", "1.0.0-a..b", "0"]


def parsed(version):
    """(numbers, identifiers or None) of a semantic version, None for other texts."""
    m = re.fullmatch(r"(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)(?:-([0-9A-Za-z.-]+))?(?:\+([0-9A-Za-z.-]+))?", version)
    if not m:
        return None
    before = m[4].split(".") if m[4] else None
    if (before and any(not i or i.isdigit() and i != str(int(i)) for i in before)) or (m[5] and "" in m[5].split(".")):
        return None
    return [int(m[k]) for k in (1, 2, 3)], before


def compare(a, b):
    (na, ia), (nb, ib) = a, b
    if na != nb:
        return -1 if na < nb else 1
    if ia is None or ib is None:
        return (ia is None) - (ib is None)
    for x, y in zip(ia, ib, strict=False):
        if x != y:
            if x.isdigit() and y.isdigit():
                return -1 if int(x) < int(y) else 1
            if x.isdigit() != y.isdigit():
                return -1 if x.isdigit() else 1
            return -1 if x < y else 1
    return (len(ia) > len(ib)) - (len(ia) < len(ib))


LOWEST = ([-1], None)


def covers(events, version):
    """The rule as stated: of the bounds at or below the version, the highest is an introduced alone."""
    bounds = []
    for e in filter(None, events or []):
        for kind in ("introduced", "fixed", "last_affected"):
            if e.get(kind) is not None:
                at = LOWEST if kind == "introduced" and e[kind] == "0" else parsed(e[kind])
                if at is None:
                    return False
                bounds.append((kind, at))
    reached = [(k, at) for k, at in bounds if compare(at, version) < (k != "last_affected")]
    if not reached:
        return False
    top = max((at for _, at in reached), key=cmp_to_key(compare))
    return {k for k, at in reached if compare(at, top) == 0} == {"introduced"}


def plain_matches(triples, entries):
    """{triple: advisories}; entries are (id, ecosystem, name, versions, ranges)."""
    by_package = defaultdict(list)
    for e in entries:
        by_package[e[1], e[2]].append(e)
    out = defaultdict(set)
    for eco, name, version in triples:
        at = parsed(version)
        for id_, _, _, listed, ranges in by_package[eco, name]:
            if version in (listed or []) or at and any(r and r["type"] == "SEMVER" and covers(r["events"], at) for r in ranges or []):
                out[eco, name, version].add(id_)
    return out


def plain_upgrades(triples, entries):
    fixes = defaultdict(set)
    for _, eco, name, _, ranges in entries:
        for r in filter(None, ranges or []):
            for e in filter(None, r["events"] or []) if r["type"] == "SEMVER" else []:
                if e.get("fixed") and parsed(e["fixed"]):
                    fixes[eco, name].add(e["fixed"])
    bad = plain_matches({(*p, v) for p, found in fixes.items() for v in found}, entries)
    out = set()
    for (eco, name, version), ids in plain_matches([t for t in triples if parsed(t[2])], entries).items():
        higher = [v for v in fixes[eco, name] if not bad.get((eco, name, v)) and compare(parsed(v), parsed(version)) > 0]
        best = min(higher, key=cmp_to_key(lambda a, b: compare(parsed(a), parsed(b)) or (a > b) - (a < b)), default=None)
        out.add((eco, name, version, len(ids), best))
    return out


@pytest.fixture(scope="module")
def made_up():
    """One package with most of the versions and ranges, and some small ones."""
    rng = random.Random(6)
    texts = [*RANK, *[f"{rng.randint(0, 3)}.{rng.randint(0, 5)}.{rng.randint(0, 9)}" for _ in range(300)]]

    def event():
        kind = rng.choice(["introduced", "introduced", "fixed", "last_affected"])
        return {kind: rng.choice(texts) if rng.random() > 0.03 else rng.choice(["0", "1.x"])} if rng.random() > 0.03 else {kind: None}

    entries = [(f"A{rng.randint(0, 150)}", "eco", "hot" if rng.random() < 0.8 else f"p{rng.randint(1, 9)}",
                rng.sample([*texts, "odd text"], 2) if rng.random() < 0.3 else None,
                [{"type": rng.choice(["SEMVER", "SEMVER", "GIT"]), "repo": None, "events": [event() for _ in range(rng.randint(0, 5))]}
                 for _ in range(rng.randint(0, 2))] or None) for _ in range(300)]
    for k in range(1, 60):  # closed intervals leave some fixes safe
        low, high = sorted(rng.sample(list(RANK), 2), key=RANK.get)
        entries.append((f"B{k}", "eco", f"q{k % 20}", None, [{"type": "SEMVER", "repo": None, "events": [{"fixed": high}, {"introduced": low}]}]))
    triples = {("eco", name, v) for name in ["hot", *[f"p{k}" for k in range(10)], *[f"q{k}" for k in range(20)]] for v in [*texts, "odd text"]}
    return sorted(triples), entries


def _frames(spark, made_up):
    triples, entries = made_up
    kind = ("vulnerability_id string, ecosystem string, package_name string, entry struct<versions:array<string>,"
            "ranges:array<struct<type:string,repo:string,events:array<map<string,string>>>>>")
    return (spark.createDataFrame(triples, "ecosystem string, package_name string, version string"),
            spark.createDataFrame([(i, e, n, {"versions": v, "ranges": r}) for i, e, n, v, r in entries], kind))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def current_entries(tables_dir):
    newest = {}
    for a in valid_advisories(tables_dir):
        at = instant(a["modified"])
        if a["id"] is not None and at:
            key = (at, a["batch_date"], a["source"], a["modified"], a["summary"] is not None, a["summary"] or "", a["body"])
            if a["id"] not in newest or newest[a["id"]][0] < key:
                newest[a["id"]] = (key, a)
    return [(i, p["ecosystem"], p["name"], e["versions"], e["ranges"]) for i, (_, a) in newest.items() if a["withdrawn"] is None
            for e in a["affected"] or [] if e for p in [e["package"] or {}] if p.get("ecosystem") is not None and p.get("name") is not None]


@pytest.mark.parametrize("tables_dir", [SMALL, ODD])
def test_jobs_on_landed_advisories(spark, tables_dir):
    triples = {(p.get("ecosystem"), p.get("name"), v) for a in valid_advisories(tables_dir) for e in a["affected"] or [] if e
               for p in [e["package"] or {}] for v in e["versions"] or []}
    triples = sorted(t for t in triples if None not in t)
    entries = current_entries(tables_dir)
    assert set(bag(jobs.match_versions(spark, tables_dir))) == {(*t, i) for t, ids in plain_matches(triples, entries).items() for i in ids}
    assert set(bag(jobs.safe_upgrades(spark, tables_dir))) == plain_upgrades(triples, entries)
