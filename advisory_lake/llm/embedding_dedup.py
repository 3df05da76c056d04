"""Near-duplicate embeddings by sorted projection passes.

In each pass every vector gets a string of random hash bits (on which side of
random hyperplanes it lies), vectors are ordered by it, and each is compared
with the few that precede it.  Close vectors share most bits, so they stand
close together in some pass.  The more vectors have the same label, the more of them
stand between two close ones, so the number of passes grows with the largest
label.  Only vectors with the same label and dimension are compared.

A pass sorts and compares the bits alone.  Neighbours with few differing bits
are candidates, and candidates of all passes are united into groups.  The vectors
themselves then travel once, to their group, where exact cosines decide.

The order is spread over partitions by range.  Rows at the edges of partitions
are compared in a small second step, so no window is cut.

Within a group, vectors within half the allowed angle of the group's centre all
link with each other.  Only the others are compared with the group, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.llm import tables
from advisory_lake.operators.graph import connected_components
from advisory_lake.plans.storage import new_job_folder

MIN_COSINE = 0.93
#: Chance that the passes find a pair at the smallest cosine, at any table size.
FOUND = 0.999
#: Small labels get this many passes, since close groups fill the windows there.
LEAST_PASSES = 16
#: Hash bits of a pass, in two numbers of this many bits: the first gives the
#: order, and both tell candidates.
BITS = 63
WINDOW = 12
#: Vectors per block when members of a group are compared with each other.
BLOCK = 512
_ROWS = "pass int, space string, key long, more long, vec_id long, part int"


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with each of ``b``, in double precision."""
    a, b = a.astype(float), b.astype(float)
    a = a / np.abs(a).max(1, keepdims=True)
    b = b / np.abs(b).max(1, keepdims=True)
    return (a / np.linalg.norm(a, axis=1, keepdims=True)) @ (b / np.linalg.norm(b, axis=1, keepdims=True)).T


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, embedding and space (label and dimension) of the vectors that
    can link: a label, finite components and not all of them zero."""
    clean = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
             & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
             & F.exists("embedding", lambda x: x != 0))
    return embeddings.filter(clean).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"),
        F.concat_ws("/", F.col("label").cast("string"), F.size("embedding").cast("string")).alias("space"))


def passes_for(n: int, min_cosine: float = MIN_COSINE) -> int:
    """Passes that find a pair at ``min_cosine`` among ``n`` vectors with chance FOUND.

    About WINDOW of n vectors share their first log2(n / WINDOW) bits, so a pair
    that agrees in these meets in a window.  Each bit is the same for both with
    chance 1 - angle / pi.
    """
    same = 1 - np.arccos(min_cosine) / np.pi
    meet = same ** max(1.0, np.log2(max(1, n) / WINDOW))
    return max(LEAST_PASSES, int(np.ceil(np.log(1 - FOUND) / np.log1p(-min(meet, FOUND)))))


def most_differing(min_cosine: float = MIN_COSINE) -> int:
    """Differing bits that all but one in a thousand pairs at ``min_cosine`` stay within."""
    differs = np.arccos(min_cosine) / np.pi
    return int(np.ceil(2 * BITS * differs + 3.3 * np.sqrt(2 * BITS * differs * (1 - differs))))


def _with_keys(passes: int) -> callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, group in frame.groupby(frame["embedding"].map(len)):
                vectors = np.stack(group["embedding"].to_numpy()).astype(float)
                for k in range(passes):
                    planes = np.random.default_rng(k).standard_normal((vectors.shape[1], 2 * BITS))
                    bits = (vectors @ planes > 0).astype(np.int64)
                    key, more = (half @ (np.int64(1) << np.arange(BITS)[::-1]) for half in (bits[:, :BITS], bits[:, BITS:]))
                    yield pd.DataFrame({"pass": k, "space": group["space"], "key": key, "more": more, "vec_id": group["vec_id"], "part": 0})
    return run


def _neighbours(rows: pd.DataFrame, limit: int) -> pd.DataFrame:
    """Pairs of rows at most WINDOW places apart that differ in at most ``limit`` bits,
    without those that a third row between the two connects anyway."""
    ids, n = rows["vec_id"].to_numpy(), len(rows)
    run = (rows["pass"].astype(str) + "/" + rows["space"]).to_numpy()
    key, more = rows["key"].to_numpy(np.int64), rows["more"].to_numpy(np.int64)
    near = {}
    found = [np.zeros((0, 2), np.int64)]
    for step in range(1, min(WINDOW + 1, n)):
        differing = np.bitwise_count(key[step:] ^ key[:-step]) + np.bitwise_count(more[step:] ^ more[:-step])
        near[step] = (differing <= limit) & (run[step:] == run[:-step])
        new = near[step].copy()
        for first in range(1, step):
            new &= ~(near[first][:n - step] & near[step - first][first:])
        at = np.flatnonzero(new)
        found.append(np.stack([ids[at], ids[at + step]], 1))
    pairs = np.unique(np.sort(np.concatenate(found), 1), axis=0)
    return pd.DataFrame({"u": pairs[:, 0], "v": pairs[:, 1]})


def _scan(limit: int) -> callable:
    """Candidates within a sorted partition, and the partition's first and last rows
    (as rows without a pair) for the comparison across its edges."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, head = None, None
        for frame in frames:
            rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
            yield _neighbours(rows, limit).assign(**{c: None for c in frame.columns}, edge=None)
            head = rows.head(WINDOW) if head is None or len(head) < WINDOW else head
            held = rows.tail(WINDOW)
        if held is not None:
            yield head.assign(u=None, v=None, edge=head["part"] - 1)
            yield held.assign(u=None, v=None, edge=held["part"])
    return run


def candidates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Pairs (u, v) that connect all vectors which stand near each other in some pass
    and differ in few bits."""
    spark = vectors.sparkSession
    passes, limit = passes_for(vectors.groupBy("space").count().agg(F.max("count")).first()[0] or 0, min_cosine), most_differing(min_cosine)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["pass", "space", "key", "vec_id"]
    ordered = (vectors.mapInPandas(_with_keys(passes), _ROWS).repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .withColumn("part", F.spark_partition_id()))
    scanned = tables.saved(ordered.mapInPandas(_scan(limit), f"u long, v long, {_ROWS}, edge int"))
    across = scanned.filter("edge is not null").groupBy("edge").applyInPandas(
        lambda rows: _neighbours(rows.sort_values(order, ignore_index=True), limit), "u long, v long")
    return scanned.filter("u is not null").select("u", "v").unionByName(across).distinct()


def _mean(vectors: DataFrame, group: str) -> DataFrame:
    """Mean direction of each group, added up before rows are exchanged."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sums = {}
            for key, vector in zip(frame[group], frame["embedding"], strict=True):
                x = vector.astype(float)
                x = x / np.abs(x).max()
                sums[key] = sums.get(key, 0) + x / np.linalg.norm(x)
            yield pd.DataFrame({group: list(sums), "centre": list(sums.values())})

    partial = vectors.mapInPandas(add, f"{group} long, centre array<double>")
    return (partial.select(group, F.posexplode("centre")).groupBy(group, "pos").agg(F.sum("col").alias("x"))
            .groupBy(group).agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda s: s["x"]).alias("centre")))


def _roots(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest row that each row and each column is connected with (``len(near)``
    for a column that is near no row)."""
    none = len(near)
    of_row = np.arange(none)
    while True:
        of_column = np.where(near, of_row[:, None], none).min(0)
        new = np.minimum(of_row, np.where(near, of_column[None], none).min(1))
        if (new == of_row).all():
            return of_row, of_column
        of_row = new


def links_in_groups(members: DataFrame, min_cosine: float = MIN_COSINE) -> tuple[DataFrame, DataFrame]:
    """vec_id and n_links (the other vectors of the same group within reach), and pairs
    (u, v) that connect exactly the vectors which links connect.

    ``members`` has vec_id, embedding and grp.
    """
    half = float(np.cos(np.arccos(min_cosine) / 2)) + 1e-9
    members = tables.saved(members)
    centred = members.join(tables.saved(_mean(members, "grp")), "grp")

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            core = [bool(_cosines(v[None], c[None])[0, 0] >= half) for v, c in zip(frame["embedding"], frame["centre"], strict=True)]
            yield frame[["grp", "vec_id"]].assign(core=core)

    marked = tables.saved(centred.select("grp", "vec_id", "embedding", "centre").mapInPandas(mark, "grp long, vec_id long, core boolean"))
    sizes = tables.saved(marked.groupBy("grp").agg(
        F.count("*").alias("size"), F.count_if("core").alias("cores"), F.min(F.when(F.col("core"), F.col("vec_id"))).alias("first")))
    open_groups = sizes.filter("cores < size").select("grp", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    blocked = members.join(marked.join(open_groups, "grp"), ["grp", "vec_id"]).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    asking = blocked.filter("not core").select("grp", F.col("block").alias("row"), F.explode(every).alias("col"), "vec_id", "embedding", "core", F.lit(True).alias("asks"))
    asked = blocked.select("grp", F.explode(every).alias("row"), F.col("block").alias("col"), "vec_id", "embedding", "core", F.lit(False).alias("asks"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of vectors outside the core with all others; a link with a core
        vector counts for both, one between two others is met from both sides."""
        a, b = rows[rows["asks"]], rows[~rows["asks"]]
        if a.empty or b.empty:
            return pd.DataFrame({"vec_id": [], "n": [], "root": []})
        near = _cosines(np.stack(a["embedding"]), np.stack(b["embedding"])) >= min_cosine
        ids, others, core = a["vec_id"].to_numpy(), b["vec_id"].to_numpy(), b["core"].to_numpy(bool)
        near &= ids[:, None] != others[None]
        of_row, of_column = _roots(near)
        met = of_column < len(ids)
        return pd.DataFrame({"vec_id": [*ids, *others[met]], "n": [*near.sum(1), *np.where(core, near.sum(0), 0)[met]],
                             "root": [*ids[of_row], *ids[of_column[met]]]})

    compared = tables.saved(asking.unionByName(asked).groupBy("grp", "row", "col").applyInPandas(compare, "vec_id long, n long, root long"))
    inside = marked.filter("core").join(sizes, "grp").select("vec_id", (F.col("cores") - 1).alias("n"), F.col("first").alias("root"))
    found = inside.unionByName(compared)
    pairs = found.filter("vec_id != root").select(F.col("vec_id").alias("u"), F.col("root").alias("v")).distinct()
    return found.groupBy("vec_id").agg(F.sum("n").alias("n_links")), pairs


def _grouped(pairs: DataFrame, name: str) -> DataFrame:
    """vec_id and ``name``, the smallest vector that ``pairs`` connect it with."""
    pairs = tables.saved(pairs)
    nodes = pairs.select(F.col("u").alias("node")).unionByName(pairs.select(F.col("v").alias("node")))
    return tables.saved(connected_components(nodes, pairs, new_job_folder(pairs.sparkSession, "near-embeddings"))
                        .select(F.col("node").alias("vec_id"), F.col("cluster").alias(name)))


def near_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector.

    Vectors without a label, and those that are null, zero or hold a null or
    non-finite component, link with nothing.
    """
    vectors = usable_vectors(embeddings)
    members = vectors.join(_grouped(candidates(vectors, min_cosine), "grp"), "vec_id").select("grp", "vec_id", "embedding")
    counts, pairs = links_in_groups(members, min_cosine)
    counts, groups = tables.saved(counts), _grouped(pairs, "component_id")
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
    component = F.coalesce("component_id", "vec_id")
    return ids.join(groups, "vec_id", "left").join(counts, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def find_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every embedding."""
    return near_duplicates(tables.read(spark, tables_dir, "embeddings"))
