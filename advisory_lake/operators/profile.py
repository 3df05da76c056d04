"""Feed-health profiles over landed files and documents.

All of these are narrow per-row expressions followed by one grouped
aggregation, which Spark combines map-side before the shuffle, so a feed
carrying a large share of the files adds no hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisory_lake.functions.dates import utc_date, utc_midnight_seconds
from advisory_lake.functions.json import is_object_text, object_keys, typed_member
from advisory_lake.operators.validate import DOC, parses, with_json
from advisory_lake.schema import KNOWN_KEYS

LATE_AFTER_DAYS = 2


def late_flags(files: DataFrame) -> DataFrame:
    """Adds ``is_late`` and ``days_late``.

    The daily run for a batch date happens on the next day, so a file is late
    when it lands at or after midnight UTC two days after its batch date.
    Files with no landing time are never late.
    """
    deadline = utc_midnight_seconds(F.col("batch_date")) + LATE_AFTER_DAYS * 86400
    late = F.coalesce(F.unix_seconds("arrived_at") >= deadline, F.lit(False))
    return files.withColumns({
        "is_late": late,
        "days_late": (F.date_diff(utc_date(F.col("arrived_at")), F.col("batch_date")) - 1).cast("int"),
    })


def late_arrivals(files: DataFrame) -> DataFrame:
    """Files that landed after the daily run for their batch date."""
    return late_flags(files).filter("is_late").select(
        "source", "batch_date", "file_name", "arrived_at", "days_late")


def repeated_landings(files: DataFrame) -> DataFrame:
    """Landings present more than once, identical in all five columns."""
    cols = ["source", "batch_date", "file_name", "body", "arrived_at"]
    return (files.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def body_size_quantiles(docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact document count and approximate 50th/90th/99th percentile body
    size in UTF-8 bytes per source (rank error about 1/accuracy)."""
    size = F.octet_length("body")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (docs.groupBy("source")
            .agg(F.count(F.lit(1)).alias("documents"), q.alias("q"))
            .select("source", "documents",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def _objects(docs: DataFrame) -> DataFrame:
    """Documents whose body is one strict JSON object, with ``_doc``."""
    parsed = with_json(docs)
    return parsed.filter(parses() & is_object_text(F.col("body")))


def field_presence(docs: DataFrame) -> DataFrame:
    """Share of a source's JSON-object documents that carry each top-level key."""
    objs = _objects(docs).select("source", object_keys(F.col(DOC)).alias("keys"))
    per_source = objs.groupBy("source").agg(F.count(F.lit(1)).alias("considered"))
    keyed = (objs.select("source", F.explode("keys").alias("field"))
             .groupBy("source", "field").agg(F.count(F.lit(1)).alias("documents")))
    return keyed.join(per_source, "source").select(
        "source", "field", "documents",
        (F.col("documents") / F.col("considered")).alias("share"))


def _unknown(keys: F.Column, place: str) -> F.Column:
    known = F.array(*[F.lit(k) for k in KNOWN_KEYS[place]])
    return F.transform(F.array_except(keys, known), lambda k: F.concat(F.lit(place), k))


def unknown_fields(docs: DataFrame) -> DataFrame:
    """Per source and key path, the number of JSON-object documents holding a
    key the advisory schema does not know (``withdrawn``,
    ``affected[].ranges[].repo``, ...).  Keys inside ``database_specific`` and
    inside events are not checked."""
    doc = F.col(DOC)
    objs = _objects(docs)
    empty = F.array().cast("array<string>")

    def list_keys(path: str, place: str) -> F.Column:
        items = typed_member(doc, path, "array<variant>")
        return F.flatten(F.coalesce(
            F.transform(items, lambda v: F.coalesce(_unknown(object_keys(v), place), empty)),
            F.array().cast("array<array<string>>")))

    affected = typed_member(doc, "affected", "array<variant>")
    entry_keys = F.flatten(F.coalesce(F.transform(affected, lambda e: F.concat(
        F.coalesce(_unknown(object_keys(e), "affected[]."), empty),
        F.coalesce(_unknown(object_keys(F.variant_get(e, "$.package", "variant")), "affected[].package."), empty),
        F.flatten(F.coalesce(F.transform(
            F.try_variant_get(e, "$.ranges", "array<variant>"),
            lambda r: F.coalesce(_unknown(object_keys(r), "affected[].ranges[]."), empty)),
            F.array().cast("array<array<string>>"))),
    )), F.array().cast("array<array<string>>")))
    fields = F.array_distinct(F.concat(
        F.coalesce(_unknown(object_keys(doc), ""), empty),
        entry_keys,
        list_keys("references", "references[]."),
        list_keys("severity", "severity[]."),
    ))
    return (objs.select("source", F.explode(fields).alias("field"))
            .groupBy("source", "field").agg(F.count(F.lit(1)).alias("documents")))


def source_freshness(feed_sources: DataFrame, judged_all: DataFrame, files: DataFrame) -> DataFrame:
    """Per configured feed: latest batch date with a valid document, latest
    landing time and number of late files.

    ``judged_all`` holds verdicts for ``*.json`` files of every listed feed,
    enabled or not.  Aggregates are computed per source first (one row each)
    and then joined to the feed list.
    """
    valid = (judged_all.filter(F.col("status") == "valid")
             .groupBy("source").agg(F.max("batch_date").alias("last_valid_date")))
    flagged = late_flags(files)
    landed = flagged.groupBy("source").agg(
        F.max("arrived_at").alias("last_arrived_at"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_files"))
    feeds = feed_sources.select("source", "enabled")
    return (feeds.join(valid, "source", "left").join(landed, "source", "left")
            .select("source", "enabled", "last_valid_date", "last_arrived_at",
                    F.coalesce("late_files", F.lit(0)).cast("long").alias("late_files")))
