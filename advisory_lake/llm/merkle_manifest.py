"""Merkle manifest of a dataset, to prove that a document belongs to it unchanged.

Every document is a leaf.  The leaves of a source, in order of doc_id, form a
tree: runs of FANOUT nodes are hashed to their parent until one node is left.
The sources' roots, in order of their names, form a tree in the same way.

Trees are stored as blocks.  A block is an aligned subtree of up to
BLOCK_LEVELS levels above its leaves, whose digests lie in van Emde Boas order:
the tree is cut at half its height, the upper part comes first, then each lower
part, and all parts are ordered so again.  Wherever memory is cut into pages, a
path from a leaf to the root then crosses few of them.  The roots of a tier of
blocks are the leaves of the next tier, so no task ever holds more than a block,
however many documents a source has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advisory_lake.llm.tables import saved

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_DIGEST = 32
_BLOCKS = "tree string, block long, n long, levels int, nodes binary, root binary"


def tree_size(height: int) -> int:
    """Nodes of a full tree with ``height`` levels of nodes."""
    return (FANOUT ** height - 1) // (FANOUT - 1)


def address(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places, in van Emde Boas order, of nodes ``index`` of the level ``depth``
    (the root has depth 0) of a tree with ``height`` levels of nodes."""
    place = np.zeros_like(index)
    while height > 1:
        upper = height // 2
        if depth < upper:
            height = upper
            continue
        depth, height = depth - upper, height - upper
        width = FANOUT ** depth
        place = place + tree_size(upper) + index // width * tree_size(height)
        index = index % width
    return place


def _siblings(nodes: np.ndarray, levels: int, depth: int, parent: int, width: int) -> bytes:
    """Digests of a node's children; the level holds ``width`` nodes."""
    return nodes[address(levels + 1, depth, np.arange(parent * FANOUT, min(width, (parent + 1) * FANOUT)))].tobytes()


def _widths(leaves: int, levels: int) -> list[int]:
    """Nodes on each level of a block, from the root down."""
    out = [leaves]
    for _ in range(levels):
        out.append(-(-out[-1] // FANOUT))
    return out[::-1]


def _hash(digests: bytes) -> bytes:
    return sha256(digests.hex().encode()).digest()


def _grow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The block over the leaves of a group."""
    n = int(rows["n"].iloc[0])
    levels = BLOCK_LEVELS if n > BLOCK else next(k for k in range(BLOCK_LEVELS + 1) if FANOUT ** k >= n)
    leaves = np.frombuffer(b"".join(rows.sort_values("pos")["digest"]), np.uint8).reshape(-1, _DIGEST)
    nodes = np.zeros((tree_size(levels + 1), _DIGEST), np.uint8)
    nodes[address(levels + 1, levels, np.arange(len(leaves)))] = leaves
    widths = _widths(len(leaves), levels)
    for depth in range(levels, 0, -1):
        parents = [_hash(_siblings(nodes, levels, depth, i, widths[depth])) for i in range(widths[depth - 1])]
        nodes[address(levels + 1, depth - 1, np.arange(len(parents)))] = np.frombuffer(b"".join(parents), np.uint8).reshape(-1, _DIGEST)
    return pd.DataFrame({"tree": [key[0]], "block": [key[1]], "n": [n], "levels": [levels],
                         "nodes": [nodes.tobytes()], "root": [nodes[0].tobytes()]})


@dataclass
class Path:
    """What stands beside the way from a node to the root: per level the node's
    place in its run, and the digests of the run's other nodes."""

    places: bytes
    counts: bytes
    digests: bytes

    def steps(self) -> Iterator[tuple[bytes, bytes]]:
        """Per level, the digests left and right of the node."""
        at = 0
        for place, count in zip(self.places, self.counts, strict=True):
            cut, end = at + place * _DIGEST, at + count * _DIGEST
            yield self.digests[at:cut], self.digests[cut:end]
            at = end

    def fold(self, digest: bytes) -> bytes:
        """The root that follows from ``digest`` in the node's place."""
        for left, right in self.steps():
            digest = _hash(left + digest + right)
        return digest


def _paths(levels: int, nodes: bytes, leaves: int, above: Path) -> Iterator[Path]:
    """The path of every leaf of a block, whose own root has the path ``above``."""
    digests = np.frombuffer(nodes, np.uint8).reshape(-1, _DIGEST)
    widths = _widths(leaves, levels)
    over = [above]
    for depth in range(1, levels + 1):
        under = []
        for parent, path in enumerate(over):
            run = _siblings(digests, levels, depth, parent, widths[depth])
            count = len(run) // _DIGEST
            under += [Path(bytes([k]) + path.places, bytes([count - 1]) + path.counts,
                           run[:k * _DIGEST] + run[(k + 1) * _DIGEST:] + path.digests) for k in range(count)]
        over = under
    yield from over


def _descend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From blocks with the path of their root to their leaves with their paths."""
    for frame in frames:
        for b in frame.itertuples():
            leaves = min(BLOCK, b.n - b.block * BLOCK)
            found = list(_paths(b.levels, b.nodes, leaves, Path(b.places, b.counts, b.digests)))
            yield pd.DataFrame({"tree": b.tree, "pos": np.arange(leaves) + b.block * BLOCK, "places": [p.places for p in found],
                                "counts": [p.counts for p in found], "digests": [p.digests for p in found]})


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its
    text, or ``-`` if null."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _tree_key() -> Column:
    """Names the tree of a source; keys stand in the order of sources, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place in their tree (pos) and its number of rows (n).

    Rows are sorted over range partitions, so a tree that holds most of them is
    spread over many tasks; only one count for each tree and partition is
    gathered.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
                   .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = saved(ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
                   .select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n")))
    return ranged.join(starts, ["tree", "part"]).select(*rows.columns, (F.col("row") + F.col("shift")).alias("pos"), "n")


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """Blocks over the leaves (tree, pos, n, digest), then over their roots, and so on."""
    out = []
    while True:
        blocks = saved(leaves.select("tree", F.floor(F.col("pos") / BLOCK).alias("block"), "pos", "n", "digest")
                       .groupBy("tree", "block").applyInPandas(_grow, _BLOCKS))
        out.append(blocks)
        leaves = blocks.filter(F.col("n") > BLOCK).select(
            "tree", F.col("block").alias("pos"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("root").alias("digest"))
        if leaves.isEmpty():
            return out


def _roots(tiers: list[DataFrame]) -> DataFrame:
    """tree and digest of each tree's last node."""
    found = [t.filter(F.col("n") <= BLOCK).select("tree", F.col("root").alias("digest")) for t in tiers]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _with_paths(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The blocks of the lowest tier with the path of their root; ``tops`` has the
    path of each tree's root."""
    over = None
    for k in range(len(tiers) - 1, -1, -1):
        placed = tiers[k].filter(F.col("n") <= BLOCK).join(tops, "tree")
        if over is not None:
            placed = placed.unionByName(tiers[k].filter(F.col("n") > BLOCK).join(over, ["tree", "block"]))
        if k:
            over = saved(placed.mapInPandas(_descend, "tree string, pos long, places binary, counts binary, digests binary")
                         .withColumnRenamed("pos", "block"))
    return placed


@dataclass
class Manifest:
    """leaves: doc_id, tree, pos, n and digest of every document.  tiers: blocks of
    the sources' trees, lowest first.  sources: tree, pos, n and digest of every
    source's root.  top: tiers of the tree over them."""

    leaves: DataFrame
    tiers: list[DataFrame]
    sources: DataFrame
    top: list[DataFrame]


def build(documents: DataFrame) -> Manifest:
    """The manifest of ``documents`` (FIELDS; other columns are not covered).

    Nulls are values of their own: a null source forms a tree, which comes first.
    Rows with the same source and doc_id stand in the order of their digests.
    An empty table has a manifest without nodes.
    """
    rows = documents.select(_tree_key().alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("digest"))
    leaves = saved(numbered(rows, ["doc_id", "digest"]))
    tiers = _tiers(leaves)
    roots = _roots(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = saved(numbered(roots, ["name"]))
    return Manifest(leaves, tiers, sources, _tiers(sources))


def _verify(key: tuple, leaves: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    """Results for the leaves of one block."""
    b = blocks.iloc[0]
    above = Path(b["places"], b["counts"], b["digests"])
    leaves = leaves.sort_values("pos")
    out = []
    for doc_id, leaf, copy, path in zip(leaves["doc_id"], leaves["digest"], leaves["copy"],
                                        _paths(int(b["levels"]), b["nodes"], len(leaves), above), strict=True):
        folded = None if copy is None else path.fold(copy).hex()
        out.append((doc_id, leaf.hex(), b["subroot"].hex(), b["top"].hex(), _hash(path.digests).hex(), folded, folded == b["top"].hex()))
    return pd.DataFrame(out, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def verify(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Whether each document of the manifest is unchanged in ``copy``.

    One row per document: doc_id, leaf, subroot, root, proof_sha256 (hash of the
    digests beside its way to the root, from left to right and level by level),
    folded_root (the root that follows from the copy's document and those
    digests; null if the copy lacks it) and verified (whether that is the root).
    Documents are matched by source and doc_id, and where these repeat, in the
    order of their digests.
    """
    ids = Window.partitionBy("tree", "doc_id").orderBy("digest")
    copies = copy.select(_tree_key().alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("digest")).select(
        F.col("tree").alias("_tree"), F.col("doc_id").alias("_doc_id"), F.row_number().over(ids).alias("_nth"), F.col("digest").alias("copy"))
    leaves = manifest.leaves.withColumn("nth", F.row_number().over(ids)).join(
        copies, (F.col("tree") == F.col("_tree")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("nth") == F.col("_nth")), "left").select(
        "tree", F.floor(F.col("pos") / BLOCK).alias("block"), "pos", "doc_id", "digest", "copy")
    empty = F.lit(b"")
    tops = _roots(manifest.top).select("tree", F.col("digest").alias("top"))
    start = tops.select("tree", empty.alias("places"), empty.alias("counts"), empty.alias("digests"))
    paths = _with_paths(manifest.top, start).mapInPandas(_descend, "tree string, pos long, places binary, counts binary, digests binary")
    above = saved(manifest.sources.join(paths, ["tree", "pos"]).join(tops, "tree").select(
        F.col("name").alias("tree"), "places", "counts", "digests", F.col("digest").alias("subroot"), "top"))
    blocks = _with_paths(manifest.tiers, above.drop("subroot", "top")).join(above.select("tree", "subroot", "top"), "tree").drop("root", "n")
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(
        _verify, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
