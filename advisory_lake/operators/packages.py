"""Package and ecosystem summaries over affected entries and fix rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Salt buckets for the per-ecosystem top-k: each ecosystem's packages are
# ranked in this many independent slices first, so one large ecosystem is
# never ranked inside a single task.
TOP_SLICES = 64


def package_advisory_counts(entries: DataFrame) -> DataFrame:
    """Per (ecosystem, package): distinct advisories and affected entries."""
    named = entries.filter(F.col("package_name").isNotNull())
    fine = named.groupBy("ecosystem", "package_name", "vulnerability_id").agg(F.count(F.lit(1)).alias("n"))
    return fine.groupBy("ecosystem", "package_name").agg(
        F.count(F.lit(1)).alias("advisories"), F.sum("n").alias("entries"))


def top_packages(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` packages with most advisories per ecosystem, ties by name.

    Ranking runs twice: inside salted slices of each ecosystem, keeping the
    top ``k`` of each slice, then over those survivors.  Any package in the
    overall top ``k`` is in the top ``k`` of its own slice.
    """
    named = counts.filter(F.col("ecosystem").isNotNull()).withColumn(
        "slice", F.pmod(F.xxhash64("package_name"), F.lit(TOP_SLICES)))
    order = [F.col("advisories").desc(), F.col("package_name").asc()]
    local = (named.withColumn("r", F.row_number().over(Window.partitionBy("ecosystem", "slice").orderBy(*order)))
             .filter(F.col("r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("ecosystem").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "ecosystem", F.col("rank").cast("int"), "package_name", "advisories")


def ecosystem_summary(entries: DataFrame, fixes: DataFrame) -> DataFrame:
    """Per ecosystem: distinct advisories, distinct package names, fix rows."""
    e = entries.filter(F.col("ecosystem").isNotNull())
    advisories = (e.select("ecosystem", "vulnerability_id").distinct()
                  .groupBy("ecosystem").agg(F.count(F.lit(1)).alias("advisories")))
    packages = (e.filter(F.col("package_name").isNotNull()).select("ecosystem", "package_name").distinct()
                .groupBy("ecosystem").agg(F.count(F.lit(1)).alias("packages")))
    fix_rows = (fixes.filter(F.col("ecosystem").isNotNull())
                .groupBy("ecosystem").agg(F.count(F.lit(1)).alias("fix_rows")))
    return (advisories.join(packages, "ecosystem", "left").join(fix_rows, "ecosystem", "left")
            .select("ecosystem", "advisories",
                    F.coalesce("packages", F.lit(0)).cast("long").alias("packages"),
                    F.coalesce("fix_rows", F.lit(0)).cast("long").alias("fix_rows")))


def first_fix_seen(fixes: DataFrame) -> DataFrame:
    """Per (ecosystem, package, fixed version): first batch date reported,
    distinct advisories and fix rows."""
    named = fixes.filter(F.col("package_name").isNotNull()).withColumn(
        "batch_date", F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int")))
    keys = ["ecosystem", "package_name", "fixed_version"]
    fine = named.groupBy(*keys, "vulnerability_id").agg(
        F.min("batch_date").alias("first"), F.count(F.lit(1)).alias("n"))
    return fine.groupBy(*keys).agg(
        F.min("first").alias("first_batch_date"),
        F.count(F.lit(1)).alias("advisories"),
        F.sum("n").alias("rows"))


def approx_distinct_packages(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct package names per ecosystem."""
    named = entries.filter(F.col("package_name").isNotNull() & F.col("ecosystem").isNotNull())
    return named.groupBy("ecosystem").agg(
        F.approx_count_distinct("package_name", rsd).cast("double").alias("packages_estimate"))


def approx_top_packages(entries: DataFrame, min_share: float = 0.01, max_items: int = 200,
                        tracked: int = 100_000) -> DataFrame:
    """Heavily affected packages per ecosystem from a frequent-items sketch.

    Each ecosystem gets one mergeable sketch (``approx_top_k``) built in a
    single aggregation pass, so no exact group-by over all names is needed.
    With ``tracked`` counters the count error is a small fraction of the
    entries, far below the gap between the report threshold and half of it;
    packages are reported when their estimated share is at least
    three-quarters of ``min_share``.
    """
    named = entries.filter(F.col("package_name").isNotNull() & F.col("ecosystem").isNotNull())
    sketch = F.expr(f"approx_top_k(package_name, {max_items}, {tracked})")
    per_eco = named.groupBy("ecosystem").agg(F.count(F.lit(1)).alias("n"), sketch.alias("top"))
    items = per_eco.select("ecosystem", "n", F.explode("top").alias("t"))
    return items.filter(F.col("t.count") >= F.col("n") * (0.75 * min_share)).select(
        "ecosystem", F.col("t.item").alias("package_name"), F.col("t.count").cast("double").alias("entries_estimate"))


def fix_latency(entries: DataFrame, fixes: DataFrame) -> DataFrame:
    """Per advisory and affected package: the first batch date the advisory
    listed the package, the first batch date one of its fix rows for that
    package was built, and the days between (NULL while no fix is known).

    Both dates are per-key minimums (map-side combined); the two small
    results are joined on the key.
    """
    keys = ["vulnerability_id", "ecosystem", "package_name"]
    seen = (entries.filter(F.col("package_name").isNotNull() & F.col("vulnerability_id").isNotNull())
            .groupBy(*keys).agg(F.min("batch_date").alias("first_seen")))
    fixed = (fixes.filter(F.col("package_name").isNotNull() & F.col("vulnerability_id").isNotNull())
             .withColumn("batch_date", F.make_date(F.col("year").cast("int"), F.col("month").cast("int"),
                                                   F.col("day").cast("int")))
             .groupBy(*keys).agg(F.min("batch_date").alias("first_fixed")))
    joined = seen.join(fixed, [seen[k].eqNullSafe(fixed[k]) for k in keys], "left").select(
        *[seen[k] for k in keys], "first_seen", "first_fixed")
    return joined.withColumn("days_to_fix", F.date_diff("first_fixed", "first_seen").cast("int"))


def open_exposure(entries: DataFrame, clusters: DataFrame, dates: DataFrame) -> DataFrame:
    """Per ecosystem and batch date: affected packages that have no fix yet.

    ``entries`` has vulnerability_id, ecosystem, package_name, batch_date and
    ``has_fix``; ``clusters`` maps each advisory (node) to its cluster of linked
    advisories; ``dates`` has the batch dates to report.  Advisories of one
    cluster describe the same flaw, so a package counts once per cluster, from
    the date it is first listed until any of them names a fix for it.

    Openings and closings are summed per date first; the running total then
    goes over one row per ecosystem and date.
    """
    keys = ["ecosystem", "package_name"]
    per_advisory = (entries.dropna(subset=["vulnerability_id", *keys]).groupBy("vulnerability_id", *keys)
                    .agg(F.min("batch_date").alias("opened"), F.min(F.when(F.col("has_fix"), F.col("batch_date"))).alias("closed")))
    exposures = (per_advisory.join(clusters.select(F.col("node").alias("vulnerability_id"), "cluster"), "vulnerability_id")
                 .groupBy("cluster", *keys).agg(F.min("opened").alias("opened"), F.min("closed").alias("closed")))
    # A package fixed on its first date adds 1 and takes 1 on that date.
    changes = (exposures.select("ecosystem", F.explode(F.array(
        F.struct(F.col("opened").alias("batch_date"), F.lit(1).alias("change")),
        F.struct(F.col("closed").alias("batch_date"), F.lit(-1).alias("change")))).alias("c"))
        .select("ecosystem", "c.*").dropna().groupBy("ecosystem", "batch_date").agg(F.sum("change").alias("change")))
    calendar = dates.agg(F.collect_set("batch_date")).scalar()
    grid = entries.dropna(subset=["vulnerability_id", *keys]).select("ecosystem").distinct().select(
        "ecosystem", F.explode(calendar).alias("batch_date"))
    so_far = Window.partitionBy("ecosystem").orderBy("batch_date")
    return grid.join(changes, ["ecosystem", "batch_date"], "left").select(
        "ecosystem", "batch_date", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("open_packages"))
