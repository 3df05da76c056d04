"""Change history of advisories across days and feeds.

Distinct counts are computed in two grouped steps (first by the finer key,
then by the id) so both steps combine map-side; an advisory id that recurs
in a large share of the rows therefore never concentrates raw rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advisory_lake.functions.dates import parse_instant, utc_date
from advisory_lake.functions.json import member
from advisory_lake.operators.ordering import with_previous
from advisory_lake.operators.validate import DOC


def advisory_history(advisories: DataFrame) -> DataFrame:
    """Per id: versions landed, distinct days, distinct sources, first and
    last batch date."""
    fine = advisories.groupBy("id", "batch_date", "source").agg(F.count(F.lit(1)).alias("n"))
    return fine.groupBy(F.col("id").alias("vulnerability_id")).agg(
        F.sum("n").alias("versions"),
        F.count_distinct("batch_date").cast("int").alias("days"),
        F.count_distinct("source").cast("int").alias("sources"),
        F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"),
    )


def cross_source_ids(advisories: DataFrame) -> DataFrame:
    """Ids carried by at least two feeds, with the sorted feed names."""
    pairs = advisories.select("id", "source").distinct()
    return (pairs.groupBy(F.col("id").alias("vulnerability_id"))
            .agg(F.array_sort(F.collect_list("source")).alias("sources"))
            .filter(F.size("sources") >= 2))


def feed_overlap(landings: DataFrame) -> DataFrame:
    """Per pair of feeds: the advisories both carry, and how many days apart
    they first landed (least, most and mean; NULL where no advisory has a known
    landing time in both).

    ``landings`` has id, source and arrived_at.  After the first aggregation an
    id has one row per feed, so its list of feeds is no longer than the feed
    configuration.
    """
    first = (landings.filter(F.col("id").isNotNull()).groupBy("id", "source")
             .agg(utc_date(F.min("arrived_at")).alias("day")))
    feeds = F.col("feeds")
    pairs = F.flatten(F.transform(feeds, lambda a: F.transform(
        F.filter(feeds, lambda b: b["source"] > a["source"]),
        lambda b: F.struct(a["source"].alias("source_a"), b["source"].alias("source_b"),
                           F.abs(F.date_diff(a["day"], b["day"])).alias("days")))))
    return (first.groupBy("id").agg(F.collect_list(F.struct("source", "day")).alias("feeds"))
            .select(F.explode(pairs).alias("p")).select("p.*").groupBy("source_a", "source_b")
            .agg(F.count(F.lit(1)).alias("advisories"), F.min("days").alias("min_days"),
                 F.max("days").alias("max_days"), F.avg("days").alias("mean_days")))


def new_advisories_per_day(advisories: DataFrame) -> DataFrame:
    """Valid documents per batch date and ids seen for the first time that day."""
    docs = advisories.groupBy("batch_date").agg(F.count(F.lit(1)).alias("documents"))
    first = (advisories.groupBy("id").agg(F.min("batch_date").alias("batch_date"))
             .groupBy("batch_date").agg(F.count(F.lit(1)).alias("new_ids")))
    return docs.join(first, "batch_date", "left").select(
        "batch_date", "documents", F.coalesce("new_ids", F.lit(0)).cast("long").alias("new_ids"))


def schema_version_counts(advisories: DataFrame) -> DataFrame:
    return advisories.groupBy("source", "schema_version").agg(F.count(F.lit(1)).alias("documents"))


def withdrawn_advisories(advisories: DataFrame) -> DataFrame:
    return advisories.filter(F.col("withdrawn").isNotNull()).select(
        F.col("id").alias("vulnerability_id"), "source", "batch_date", "withdrawn")


def disclosure_lag(advisories: DataFrame) -> DataFrame:
    """Per source, days from publication to latest modification (UTC dates)."""
    lag = F.date_diff(utc_date(parse_instant(F.col("modified"))), utc_date(parse_instant(F.col("published"))))
    considered = advisories.select("source", lag.alias("lag")).filter(F.col("lag").isNotNull())
    return considered.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("lag").cast("int").alias("min_days"),
        F.max("lag").cast("int").alias("max_days"),
        F.avg("lag").cast("double").alias("mean_days"),
    )


def latest_key(advisories: DataFrame) -> DataFrame:
    """Rows ready to be merged into the current-state table: vulnerability_id,
    source, batch_date, modified, summary and ``instant`` (modified read as
    an instant).  Rows whose modified is not an instant are dropped."""
    return (advisories
            .select(F.col("id").alias("vulnerability_id"), "source", "batch_date", "modified", "summary",
                    parse_instant(F.col("modified")).alias("instant"))
            .filter(F.col("instant").isNotNull() & F.col("vulnerability_id").isNotNull()))


def newest_per_id(rows: DataFrame) -> DataFrame:
    """One row per vulnerability_id: latest instant, then later batch date,
    greater source, greater modified text, greater summary (NULL lowest).

    Written as a ``max`` over a struct whose field order is the tie order, so
    the choice is an ordinary aggregate that combines map-side and is the
    same whatever order the rows arrive in.  Merging is associative, which is
    what lets a day (or a micro-batch) be merged into an existing state.
    """
    best = F.max(F.struct("instant", "batch_date", "source", "modified", "summary"))
    return rows.groupBy("vulnerability_id").agg(best.alias("b")).select(
        "vulnerability_id", "b.source", "b.batch_date", "b.modified", "b.summary", "b.instant")


def current_documents(valid: DataFrame) -> DataFrame:
    """The document behind each advisory's current state: vulnerability_id, source,
    batch_date, instant and body.

    ``valid`` has id, modified, summary, source, batch_date and body.  Documents are
    compared as in ``newest_per_id``; if several fit, the greatest body counts.
    """
    newest = F.max(F.struct(parse_instant(F.col("modified")).alias("instant"), "batch_date", "source", "modified", "summary", "body"))
    return (valid.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("vulnerability_id")).agg(newest.alias("b"))
            .filter(F.col("b.instant").isNotNull()).select("vulnerability_id", "b.source", "b.batch_date", "b.instant", "b.body"))


def document_states(valid: DataFrame) -> DataFrame:
    """Every document that was the current one of its advisory: vulnerability_id,
    valid_from, valid_to (the date from which another one held; NULL: still) and body.

    Takes the same columns as ``current_documents`` and compares in the same way.  An
    id has one row per batch date when its dates are compared.
    """
    newest = F.max(F.struct(parse_instant(F.col("modified")).alias("instant"), "source", "modified", "summary", "body"))
    daily = (valid.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("vulnerability_id"), "batch_date").agg(newest.alias("b"))
             .filter(F.col("b.instant").isNotNull()))
    by_date = Window.partitionBy("vulnerability_id").orderBy("batch_date")
    before = F.max("b.instant").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    # Of equal instants the later batch date counts.
    held = daily.withColumn("before", before).filter(F.col("before").isNull() | (F.col("b.instant") >= F.col("before")))
    return held.select("vulnerability_id", F.col("batch_date").alias("valid_from"), F.lead("batch_date").over(by_date).alias("valid_to"), "b.body")


def state_changes(rows: DataFrame) -> DataFrame:
    """Of the rows of each id, those that were its current state from their batch
    date on: newer than everything of earlier dates, and the newest of their own.

    The rows left out never matter again, so the result of earlier calls can stand
    for all rows they saw.  An id has one row per date when its dates are compared.
    """
    row = F.struct("instant", "batch_date", "source", "modified", "summary")
    daily = rows.groupBy("vulnerability_id", "batch_date").agg(F.max(row).alias("b"))
    by_date = Window.partitionBy("vulnerability_id").orderBy("batch_date")
    until = daily.withColumns({"state": F.max("b").over(by_date), "before": F.max("b").over(by_date.rowsBetween(Window.unboundedPreceding, -1))})
    return until.filter(~F.col("state").eqNullSafe(F.col("before"))).select(
        "vulnerability_id", "b.source", "b.batch_date", "b.modified", "b.summary", "b.instant")


CHANGE_FIELDS = ("summary", "details", "aliases", "affected", "severity", "published", "withdrawn")


def _canonical(doc, key: str):
    """SHA-256 of a member's JSON text with object keys in a fixed order
    (VARIANT stores object keys sorted), or NULL when absent or null.  The
    digest stands in for the text so versions are compared without carrying
    whole documents through the ordering pass."""
    v = member(doc, key)
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.unhex(F.sha2(F.to_json(v), 256)))


def version_changes(valid: DataFrame, scratch: str) -> DataFrame:
    """For each version of an advisory after its first: the previous version's
    batch date and which content fields changed.

    Versions are ordered per id by modified instant, then batch date, source,
    file name and body.  ``valid`` must carry ``id``, ``modified``, ``_doc``,
    ``batch_date``, ``source``, ``file_name`` and ``body``.  The previous
    version is found with a range-partitioned scan (``ordering``), so an id
    with very many versions is spread over several tasks.  ``scratch`` is a
    folder owned by the caller.
    """
    doc = F.col(DOC)
    rows = valid.select(
        F.col("id").alias("vulnerability_id"), "batch_date", "source", "file_name", "body",
        parse_instant(F.col("modified")).alias("instant"),
        F.struct(*[_canonical(doc, k).alias(k) for k in CHANGE_FIELDS]).alias("content"),
    ).filter(F.col("instant").isNotNull() & F.col("vulnerability_id").isNotNull())
    ordered = with_previous(rows, "vulnerability_id", ["instant", "batch_date", "source", "file_name", "body"],
                            ["batch_date", "content"], scratch)
    later = ordered.filter(~F.col("is_first"))
    changed = F.filter(F.array(*[
        F.when(~F.col("content")[k].eqNullSafe(F.col("prev_content")[k]), F.lit(k)) for k in CHANGE_FIELDS
    ]), lambda x: x.isNotNull())
    return later.select("vulnerability_id", "batch_date",
                        F.col("prev_batch_date").alias("previous_batch_date"), changed.alias("changed"))
