"""Connected components of the advisory alias graph.

Nodes are advisory ids and aliases; each valid document links its id with
each of its aliases.  Components are found with the alternating
*large-star* / *small-star* edge rewriting of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), which converges in
O(log^2 n) rounds.  Each round is two grouped minimums and joins over the
edge list; a node of very high degree (an alias named by thousands of
advisories) is handled through ordinary aggregation rather than by
collecting its neighbours, and the lineage is cut after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisory_lake.operators.flatten import entry_events, explode_affected, names_fix
from advisory_lake.operators.severity import highest_score
from advisory_lake.plans.storage import Steps, materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame, steps: Steps) -> DataFrame:
    """Link every neighbour larger than u to the smallest node around u."""
    e2 = _both_ways(edges)
    smallest = steps.save(e2.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest")
    out = e2.filter(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return steps.save(_canonical(out), "large")


def _small_star(edges: DataFrame, steps: Steps) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    smallest = steps.save(down.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    out = (down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(smallest.select("u", F.col("m").alias("v"))))
    return steps.save(_canonical(out), "edges")


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (smaller, larger), without loops or repeats."""
    return (edges.filter(F.col("u") != F.col("v"))
            .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .distinct())


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free checksum of a canonical edge set."""
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def connected_components(nodes: DataFrame, edges: DataFrame, scratch: str) -> DataFrame:
    """node, cluster (smallest node of its component; text in binary order)
    and size (nodes in the component).

    ``nodes`` has a ``node`` column; ``edges`` has ``u`` and ``v``.  Nodes
    without edges are components of their own.  ``scratch`` is a folder owned
    by the caller for lineage cuts when no checkpoint folder is configured.

    The grouped minimums are written out before they are joined.  Both sides
    of each join are then plain scans, which lets adaptive execution spread a
    node of very high degree, or a component holding a large share of all
    nodes, over several tasks.
    """
    steps = Steps(nodes.sparkSession, scratch)
    current = steps.save(_canonical(edges), "edges")
    before, now = None, _digest(current)
    while now != before and now[0]:
        current = _small_star(_large_star(current, steps), steps)
        before, now = now, _digest(current)
    # Converged edges form stars around each component's smallest node.
    sizes = steps.save(current.groupBy("u").agg((F.count(F.lit(1)) + 1).alias("size")), "sizes")
    members = current.join(sizes, "u").select(F.col("v").alias("node"), F.col("u").alias("cluster"), "size")
    linked = steps.save(members.unionByName(sizes.select(F.col("u").alias("node"), F.col("u").alias("cluster"), "size")), "linked")
    steps.drop("smallest", "large", "edges", "sizes")
    return (nodes.select("node").distinct().join(linked, "node", "left")
            .select("node", F.coalesce("cluster", "node").alias("cluster"), F.coalesce("size", F.lit(1)).alias("size")))


def alias_graph(advisories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges of the alias graph from typed valid advisories."""
    links = advisories.select(F.col("id").alias("u"), F.explode("aliases").alias("v")).filter(
        F.col("u").isNotNull() & F.col("v").isNotNull())
    nodes = (advisories.filter(F.col("id").isNotNull()).select(F.col("id").alias("node"))
             .unionByName(links.select(F.col("v").alias("node"))).distinct())
    return nodes, links


def cluster_fixes(clusters: DataFrame, fixes: DataFrame) -> DataFrame:
    """Distinct fixes per cluster of linked advisories, with the number of
    distinct advisories of the cluster reporting each."""
    keyed = fixes.join(clusters.select(F.col("node").alias("vulnerability_id"), "cluster"), "vulnerability_id")
    keys = ["cluster", "package_name", "ecosystem", "fixed_version"]
    return (keyed.select(*keys, "vulnerability_id").distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("advisories")))


def repo_packages(entries: DataFrame, clusters: DataFrame, scratch: str) -> DataFrame:
    """Packages that source repositories stand for, through linked advisories.

    ``entries`` comes from ``explode_affected``.  One row per repository and package
    that a cluster names together: repo, ecosystem, package_name, clusters (naming
    both), repo_clusters (naming the repository and any package) and
    unnamed_advisories (advisories that name the repository and never a package).
    """
    repos = F.transform(F.filter("entry.ranges", lambda r: (r["type"] == "GIT") & r["repo"].isNotNull()), lambda r: r["repo"])
    named = materialize(
        entries.filter(F.col("vulnerability_id").isNotNull())
        .select("vulnerability_id", "ecosystem", "package_name", F.array_distinct(repos).alias("repos"))
        .join(clusters.select(F.col("node").alias("vulnerability_id"), "cluster"), "vulnerability_id"), scratch)
    with_repo = materialize(named.select("cluster", "vulnerability_id", F.explode("repos").alias("repo")).distinct(), scratch)
    with_package = named.filter(F.col("package_name").isNotNull())
    packages = materialize(with_package.select("cluster", "ecosystem", "package_name").distinct(), scratch)
    in_cluster = materialize(with_repo.select("cluster", "repo").distinct(), scratch)
    together = in_cluster.join(packages, "cluster").groupBy("repo", "ecosystem", "package_name").agg(F.count(F.lit(1)).alias("clusters"))
    reached = in_cluster.join(packages, "cluster", "left_semi").groupBy("repo").agg(F.count(F.lit(1)).alias("repo_clusters"))
    unnamed = (with_repo.join(with_package.select("vulnerability_id"), "vulnerability_id", "left_anti")
               .groupBy("repo").agg(F.count_distinct("vulnerability_id").alias("unnamed")))
    return together.join(reached, "repo").join(unnamed, "repo", "left").select(
        "repo", "ecosystem", "package_name", "clusters", "repo_clusters", F.coalesce("unnamed", F.lit(0)).cast("long").alias("unnamed_advisories"))


def flaw_catalog(current: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per cluster of linked advisories, merged from their current documents.

    ``current`` has typed documents with vulnerability_id, source and instant.
    Columns: cluster, advisory_ids, sources (both ascending), summary (of the latest
    document that has one; of the smallest id among equals), base_score (the
    highest), packages and fixed_packages (distinct packages affected, and those of
    them with a fix) and withdrawn (whether all documents are).
    """
    documents = current.join(clusters.select(F.col("node").alias("vulnerability_id"), "cluster"), "vulnerability_id")
    latest = F.when(F.col("summary").isNotNull(), F.struct((-F.unix_micros("instant")).alias("age"), "vulnerability_id"))
    merged = documents.withColumn("score", highest_score(F.col("severity"))).groupBy("cluster").agg(
        F.array_sort(F.collect_list("vulnerability_id")).alias("advisory_ids"), F.array_sort(F.collect_set("source")).alias("sources"),
        F.min_by("summary", latest).alias("summary"), F.max("score").alias("base_score"),
        F.bool_and(F.col("withdrawn").isNotNull()).alias("withdrawn"))
    entries = explode_affected(documents, keep=("cluster",)).filter(F.col("package_name").isNotNull())
    packages = (entries.groupBy("cluster", "ecosystem", "package_name").agg(F.max(names_fix(entry_events(F.col("entry")))).alias("fixed"))
                .groupBy("cluster").agg(F.count(F.lit(1)).alias("packages"), F.count_if("fixed").alias("fixed_packages")))
    return merged.join(packages, "cluster", "left").select(
        "cluster", "advisory_ids", "sources", "summary", "base_score",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("packages", "fixed_packages")], "withdrawn")


def alias_conflicts(aliases: DataFrame, fixes: DataFrame) -> DataFrame:
    """Advisories that name the same alias but report different fixed versions
    for the same package.

    ``aliases`` has (alias, vulnerability_id) pairs; ``fixes`` is the fix table.
    Each advisory's fixes for a package become one sorted set (bounded by that
    advisory's own fix rows).  For every (alias, ecosystem, package) whose
    advisories carry more than one distinct set, one row per advisory: alias,
    ecosystem, package_name, vulnerability_id, fixed_versions.
    """
    keys = ["alias", "ecosystem", "package_name"]
    per_advisory = (fixes.filter(F.col("package_name").isNotNull())
                    .select("vulnerability_id", "ecosystem", "package_name", "fixed_version").distinct()
                    .groupBy("vulnerability_id", "ecosystem", "package_name")
                    .agg(F.array_sort(F.collect_list("fixed_version")).alias("fixed_versions")))
    named = aliases.select("alias", "vulnerability_id").distinct().join(per_advisory, "vulnerability_id")
    digest = F.sha2(F.to_json("fixed_versions"), 256)
    variety = (named.groupBy(*keys).agg(F.count_distinct(digest).alias("sets"))
               .filter(F.col("sets") > 1).select(*keys))
    cond = [named[k].eqNullSafe(variety[k]) for k in keys]
    return named.join(variety, cond, "left_semi").select(*keys, "vulnerability_id", "fixed_versions")
