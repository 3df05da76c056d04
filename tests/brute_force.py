"""Plain-Python statement of what the jobs compute, used as a test oracle.

Everything here works row by row on Python objects read with pyarrow, with
no Spark involved, so it checks the Spark plans independently.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq

REQUIRED = ("id", "aliases", "affected", "modified")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


class Invalid(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated key")
    return dict(pairs)


def _constant(name):
    raise Invalid(name)


def strict_loads(text):
    """The single strict JSON value of ``text``; raises Invalid otherwise."""
    if text is None:
        raise Invalid("null")
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_constant=_constant)
    except (json.JSONDecodeError, RecursionError) as e:
        raise Invalid(str(e)) from e


def judge(body: str, batch_date: date, required=REQUIRED):
    """(status, missing_fields) of one document."""
    try:
        doc = strict_loads(body)
    except Invalid:
        return "corrupt", None
    if not isinstance(doc, dict) or ("modified" in doc and not isinstance(doc["modified"], str)):
        return "error", None
    if "modified" not in doc or doc["modified"].split("T")[0] != batch_date.isoformat():
        return "other_day", None
    missing = [k for k in required if k not in doc]
    if missing:
        return "missing_fields", missing
    return "valid", []


def enabled(tables_dir: str) -> set[str]:
    return {r["source"] for r in rows(tables_dir, "feed_sources") if r["enabled"]}


def documents(tables_dir: str) -> list[dict]:
    on = enabled(tables_dir)
    return [r for r in rows(tables_dir, "advisory_files")
            if r["source"] in on and r["file_name"].endswith(".json")]


def _text(v):
    return v if isinstance(v, str) else None


def _list(v):
    return v if isinstance(v, list) else None


def _obj(v):
    return v if isinstance(v, dict) else None


def typed(doc: dict) -> dict:
    """The advisory read with the schema: wrong JSON types read as None."""
    out = {k: _text(doc.get(k)) for k in ("id", "summary", "details", "modified", "published", "schema_version", "withdrawn")}
    aliases = _list(doc.get("aliases"))
    out["aliases"] = None if aliases is None else [a if isinstance(a, str) else None for a in aliases]
    affected = _list(doc.get("affected"))
    entries = None
    if affected is not None:
        entries = []
        for e in affected:
            e = _obj(e)
            if e is None:
                entries.append(None)
                continue
            pkg = _obj(e.get("package"))
            ranges = _list(e.get("ranges"))
            rs = None
            if ranges is not None:
                rs = []
                for r in ranges:
                    r = _obj(r)
                    if r is None:
                        rs.append(None)
                        continue
                    events = _list(r.get("events"))
                    rs.append({"type": _text(r.get("type")), "repo": _text(r.get("repo")),
                               "events": None if events is None else [
                                   None if not isinstance(ev, dict) else
                                   {k: (v if isinstance(v, str) or v is None else json.dumps(v)) for k, v in ev.items()}
                                   for ev in events]})
            versions = _list(e.get("versions"))
            entries.append({
                "package": None if pkg is None else {k: _text(pkg.get(k)) for k in ("name", "ecosystem", "purl")},
                "ranges": rs,
                "versions": versions,
            })
    out["affected"] = entries
    sev = _list(doc.get("severity"))
    out["severity"] = None if sev is None else [
        None if not isinstance(s, dict) else {"type": _text(s.get("type")), "score": _text(s.get("score"))} for s in sev]
    refs = _list(doc.get("references"))
    out["references"] = None if refs is None else [
        None if not isinstance(r, dict) else {"type": _text(r.get("type")), "url": _text(r.get("url"))} for r in refs]
    return out


def valid_advisories(tables_dir: str) -> list[dict]:
    """Typed valid documents with source, batch_date, file_name, body."""
    out = []
    for r in documents(tables_dir):
        status, _ = judge(r["body"], r["batch_date"])
        if status == "valid":
            t = typed(strict_loads(r["body"]))
            t.update(source=r["source"], batch_date=r["batch_date"], file_name=r["file_name"], body=r["body"],
                     arrived_at=r["arrived_at"])
            out.append(t)
    return out


def stamps(d: date) -> tuple[str, str, str]:
    return f"{d:%Y}", f"{d:%m}", f"{d:%d}"


def events(adv: dict):
    """(entry_index, entry, range_index, range, event_index, event) of one advisory."""
    for ei, e in enumerate(adv["affected"] or []):
        if e is None:
            continue
        for ri, r in enumerate(e["ranges"] or []):
            if r is None:
                continue
            for vi, ev in enumerate(r["events"] or []):
                yield ei, e, ri, r, vi, ev


def package_of(entry):
    pkg = (entry or {}).get("package") or {}
    return pkg.get("name"), pkg.get("ecosystem"), pkg.get("purl")


def fixed_versions(advs: list[dict], paired: bool = False) -> Counter:
    out = Counter()
    for a in advs:
        for ei, e, ri, r, vi, ev in events(a):
            if ev is None or ev.get("fixed") is None:
                continue
            name, eco, _ = package_of(e)
            if paired:
                starts = [x.get("introduced") for x in r["events"][: vi + 1] if x is not None and x.get("introduced") is not None]
                intro = starts[-1] if starts else None
            else:
                intro = ev.get("introduced")
            out[(a["id"], name, eco, ev["fixed"], intro, *stamps(a["batch_date"]))] += 1
    return out


_INSTANT = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?)?$")


def instant(text):
    if not isinstance(text, str):
        return None
    m = _INSTANT.match(text)
    if not m:
        return None
    day, clock, frac, off = m.groups()
    try:
        base = datetime.fromisoformat(f"{day}T{clock or '00:00:00'}")
    except ValueError:
        return None
    micros = int((frac or "0")[:6].ljust(6, "0"))
    base = base.replace(microsecond=micros)
    if off in (None, "Z"):
        tz = timezone.utc
    else:
        sign = 1 if off[0] == "+" else -1
        h, mnt = int(off[1:3]), int(off[4:6])
        if h > 18 or mnt > 59:
            return None
        tz = timezone(sign * timedelta(hours=h, minutes=mnt))
    return base.replace(tzinfo=tz)


def utc_day(ts: datetime) -> date:
    return ts.astimezone(timezone.utc).date()


def approx_equal(a: float, b: float, rel: float = 1e-9) -> bool:
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def union_find(pairs, nodes) -> dict:
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for n in nodes:
        comps[find(n)].append(n)
    out = {}
    for members in comps.values():
        root = min(members, key=lambda s: s.encode("utf-8"))
        for n in members:
            out[n] = (root, len(members))
    return out
