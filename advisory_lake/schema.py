"""Schemas of the advisory documents and of the tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# Top-level keys a document must carry (presence only) to be loaded.
REQUIRED_KEYS: tuple[str, ...] = ("id", "aliases", "affected", "modified")

# Typed read of the nested ``affected`` list.  ``repo`` is not part of the
# advisory schema proper but is kept so GIT fix commits can be reported.
AFFECTED_PARTS: dict[str, str] = {
    "package": "struct<name:string,ecosystem:string,purl:string>",
    "ranges": "array<struct<type:string,repo:string,events:array<map<string,string>>>>",
    "versions": "array<string>",
    "database_specific": "map<string,string>",
}


def affected_type(parts: tuple[str, ...] = tuple(AFFECTED_PARTS)) -> str:
    """Type of the ``affected`` list with only some parts of its entries."""
    return f"array<struct<{','.join(f'{p}:{AFFECTED_PARTS[p]}' for p in parts)}>>"


SEVERITY_TYPE = "array<struct<type:string,score:string>>"
REFERENCES_TYPE = "array<struct<type:string,url:string>>"

# Keys the typed advisory schema knows, per place in the document.  Anything
# else is dropped silently by a typed read and is reported as schema drift.
KNOWN_KEYS: dict[str, tuple[str, ...]] = {
    "": (
        "id", "summary", "details", "aliases", "modified", "published",
        "database_specific", "references", "affected", "schema_version", "severity",
    ),
    "affected[].": ("package", "ranges", "versions", "database_specific"),
    "affected[].package.": ("name", "ecosystem", "purl"),
    "affected[].ranges[].": ("type", "events"),
    "references[].": ("type", "url"),
    "severity[].": ("type", "score"),
}

ADVISORY_FILES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

VULNERABILITIES = T.StructType([
    T.StructField("vulnerability_id", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("aliases", T.ArrayType(T.StringType())),
    T.StructField("modified", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])

FIXED_VERSIONS = T.StructType([
    T.StructField("vulnerability_id", T.StringType()),
    T.StructField("package_name", T.StringType()),
    T.StructField("ecosystem", T.StringType()),
    T.StructField("fixed_version", T.StringType()),
    T.StructField("introduced_version", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])

DATE_PARTITIONS: tuple[str, ...] = ("year", "month", "day")
