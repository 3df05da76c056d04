"""Typed read of valid advisories and the flattened tables built from it.

The parsed VARIANT of each valid document is read once with the advisory
schema: a value of the wrong JSON type reads as NULL and unknown keys are
ignored.  Nested lists are flattened with ``posexplode`` so positions are
kept; everything stays inside one narrow stage (no shuffle) from the scan
to the table rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advisory_lake.functions.dates import date_stamps
from advisory_lake.functions.json import string_member, typed_member
from advisory_lake.operators.validate import DOC
from advisory_lake.schema import AFFECTED_PARTS, REFERENCES_TYPE, SEVERITY_TYPE, affected_type

HEADER_TEXT_FIELDS = ("id", "summary", "details", "modified", "published", "schema_version", "withdrawn")


def read_advisory(valid: DataFrame, fields: tuple[str, ...] = (),
                  affected: tuple[str, ...] = tuple(AFFECTED_PARTS)) -> DataFrame:
    """Adds typed advisory columns read from ``_doc`` and drops ``_doc``.

    Text fields (``id``, ``summary``, ...) are NULL unless they hold a JSON
    string.  ``aliases`` is an array of text (a bare string reads as NULL);
    ``affected``, ``severity`` and ``references`` are typed lists.  Pass
    ``fields`` to read only some of them; Catalyst drops any that a later
    projection does not use.  ``affected`` names the parts of affected entries to
    read: every part costs time, long version lists most.
    """
    doc = F.col(DOC)
    columns: dict[str, Column] = {f: string_member(doc, f) for f in HEADER_TEXT_FIELDS}
    columns["aliases"] = typed_member(doc, "aliases", "array<string>")
    columns["affected"] = typed_member(doc, "affected", affected_type(affected))
    columns["severity"] = typed_member(doc, "severity", SEVERITY_TYPE)
    columns["references"] = typed_member(doc, "references", REFERENCES_TYPE)
    if fields:
        columns = {k: v for k, v in columns.items() if k in fields}
    return valid.withColumns(columns).drop(DOC)


def stamp_batch_date(df: DataFrame, batch_date: str = "batch_date") -> DataFrame:
    """Adds ``year``, ``month``, ``day``: the batch date as zero-padded text."""
    return df.withColumns(date_stamps(F.col(batch_date)))


def vulnerabilities(advisories: DataFrame) -> DataFrame:
    """The header table: one row per valid document, no deduplication."""
    return stamp_batch_date(advisories).select(
        F.col("id").alias("vulnerability_id"),
        "summary", "details", "aliases", "modified", "published", "schema_version",
        "year", "month", "day",
    )


def explode_affected(advisories: DataFrame, keep: tuple[str, ...] = ("batch_date",)) -> DataFrame:
    """One row per element of ``affected`` (none for NULL or []):
    vulnerability_id, entry_index, package_name, ecosystem, purl, entry, plus
    the ``keep`` columns."""
    exploded = advisories.select(
        F.col("id").alias("vulnerability_id"), *keep,
        F.posexplode("affected").alias("entry_index", "entry"),
    )
    return exploded.select(
        "vulnerability_id", *keep, "entry_index",
        F.col("entry.package.name").alias("package_name"),
        F.col("entry.package.ecosystem").alias("ecosystem"),
        F.col("entry.package.purl").alias("purl"),
        "entry",
    )


def _event_size(events: Column, null_as: int | None = 0) -> Column:
    """Elements of an array; ``null_as`` for a NULL array, whatever the
    session's ANSI setting (``size(NULL)`` is -1 without ANSI)."""
    return F.when(events.isNull(), F.lit(null_as)).otherwise(F.size(events))


def explode_ranges(entries: DataFrame, keep: tuple[str, ...] = ("batch_date",)) -> DataFrame:
    """One row per element of ``entry.ranges``; entries without ranges vanish."""
    exploded = entries.select(
        "vulnerability_id", *keep, "entry_index", "package_name", "ecosystem",
        F.posexplode("entry.ranges").alias("range_index", "range"),
    )
    return exploded.withColumns({
        "range_type": F.col("range.type"),
        "event_count": _event_size(F.col("range.events")).cast("int"),
    })


def explode_events(ranges: DataFrame, keep: tuple[str, ...] = ("batch_date",),
                   pair_introduced: bool = False) -> DataFrame:
    """One row per event of each range with event_index and the event's own
    ``introduced``, ``fixed`` and ``last_affected`` values.

    With ``pair_introduced`` an extra ``interval_start`` column holds the
    ``introduced`` value of the last event at or before this one, within the
    same range, that has one.  It is computed from the range's own event
    list, so no shuffle or window is needed.
    """
    events = F.col("range.events")
    if pair_introduced:
        annotated = F.transform(events, lambda e, i: F.struct(
            e.alias("event"),
            F.try_element_at(
                F.filter(F.transform(F.slice(events, 1, i + 1), lambda x: x.getItem("introduced")),
                         lambda v: v.isNotNull()),
                F.lit(-1),
            ).alias("interval_start"),
        ))
    else:
        annotated = F.transform(events, lambda e: F.struct(e.alias("event")))
    exploded = ranges.select(
        "vulnerability_id", *keep, "entry_index", "range_index", "package_name", "ecosystem",
        F.col("range.type").alias("range_type"), F.col("range.repo").alias("repo"),
        F.posexplode(annotated).alias("event_index", "ev"),
    )
    cols = {
        "introduced": F.col("ev.event").getItem("introduced"),
        "fixed": F.col("ev.event").getItem("fixed"),
        "last_affected": F.col("ev.event").getItem("last_affected"),
    }
    if pair_introduced:
        cols["interval_start"] = F.col("ev.interval_start")
    return exploded.withColumns(cols).drop("ev")


def all_events(advisories: DataFrame, keep: tuple[str, ...] = ("batch_date",),
               pair_introduced: bool = False) -> DataFrame:
    """Entries, ranges and events flattened in one pass."""
    return explode_events(explode_ranges(explode_affected(advisories, keep), keep), keep, pair_introduced)


def event_columns(advisories: DataFrame) -> DataFrame:
    """Each event projected to the fix-table columns, before any filter."""
    return all_events(advisories, keep=()).select(
        "vulnerability_id", "package_name", "ecosystem",
        F.col("fixed").alias("fixed_version"), F.col("introduced").alias("introduced_version"),
    )


def fixed_versions(advisories: DataFrame, pair_introduced: bool = False) -> DataFrame:
    """The fix table: one row per event naming a fixed version.

    ``introduced_version`` is the same event's ``introduced`` value (so NULL
    for one-key events) unless ``pair_introduced`` is set, in which case each
    fix is paired with the start of its interval.
    """
    events = all_events(advisories, keep=("batch_date",), pair_introduced=pair_introduced)
    introduced = F.col("interval_start") if pair_introduced else F.col("introduced")
    fixes = events.filter(F.col("fixed").isNotNull())
    return stamp_batch_date(fixes).select(
        "vulnerability_id", "package_name", "ecosystem",
        F.col("fixed").alias("fixed_version"), introduced.alias("introduced_version"),
        "year", "month", "day",
    )


def affected_versions(advisories: DataFrame) -> DataFrame:
    """Explicitly listed affected versions, one row per list element."""
    entries = explode_affected(advisories)
    return entries.select(
        "vulnerability_id", "batch_date", "package_name", "ecosystem",
        F.explode("entry.versions").alias("version"),
    )


def git_fix_commits(advisories: DataFrame) -> DataFrame:
    """Fixing commits of ranges of type ``GIT`` with their repository."""
    events = all_events(advisories)
    return events.filter((F.col("range_type") == "GIT") & F.col("fixed").isNotNull()).select(
        "vulnerability_id", "batch_date", "repo", F.col("fixed").alias("fixed_commit"),
    )


def severity_vectors(advisories: DataFrame, keep: tuple[str, ...] = ("batch_date",)) -> DataFrame:
    """One row per severity entry: vulnerability_id, severity_type, score."""
    return advisories.select(
        F.col("id").alias("vulnerability_id"), *keep, F.explode("severity").alias("s"),
    ).select("vulnerability_id", *keep,
             F.col("s.type").alias("severity_type"), F.col("s.score").alias("score"))


def entry_events(entry: Column) -> Column:
    """All events of an affected entry's ranges, in order."""
    none = F.array().cast("array<map<string,string>>")
    ranges = F.coalesce(F.transform(entry["ranges"], lambda r: F.coalesce(r["events"], none)), F.array(none))
    return F.flatten(ranges)


def names_fix(events: Column) -> Column:
    return F.exists(events, lambda e: e.getItem("fixed").isNotNull())


def unfixed_packages(advisories: DataFrame) -> DataFrame:
    """Affected packages none of whose range events names a fix, with the last
    ``last_affected`` value over their ranges and events in order."""
    entries = explode_affected(advisories).filter(F.col("package_name").isNotNull())
    events = entry_events(F.col("entry"))
    last_affected = F.try_element_at(
        F.filter(F.transform(events, lambda e: e.getItem("last_affected")), lambda v: v.isNotNull()),
        F.lit(-1),
    )
    return entries.filter(~names_fix(events)).select(
        "vulnerability_id", "batch_date", "package_name", "ecosystem",
        last_affected.alias("last_affected"),
    )


def advisory_scan(docs: DataFrame) -> DataFrame:
    """Every document parsed with the advisory schema, whatever its status:
    source, batch_date, file_name, id, modified, published, schema_version,
    aliases and affected_count.  A body that is not one strict JSON object
    gives NULL in all parsed columns."""
    from advisory_lake.functions.json import is_object_text, member
    from advisory_lake.operators.validate import with_json

    parsed = with_json(docs)
    doc = F.when(is_object_text(F.col("body")), F.col(DOC))
    return parsed.select(
        "source", "batch_date", "file_name",
        *[string_member(doc, k).alias(k) for k in ("id", "modified", "published", "schema_version")],
        typed_member(doc, "aliases", "array<string>").alias("aliases"),
        _event_size(F.try_variant_get(member(doc, "affected"), "$", "array<variant>"), null_as=None)
        .cast("int").alias("affected_count"),
    )
