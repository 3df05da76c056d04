"""Near-duplicate documents by ProbMinHash.

A document is the set of its five-word shingles, weighted by how often each
occurs.  Similarity is the probability Jaccard index, which compares the two
weight distributions and equals the plain Jaccard index where no shingle
repeats.  In a ProbMinHash signature every shingle sends out points of a
Poisson process at a rate equal to its weight, each point falls into a random
component, and a component keeps the shingle that came first; a document is
done when no later point can win.  Two documents agree in a component with
exactly the probability Jaccard index (Ertl, "ProbMinHash", 2020).

Signatures are cut into bands, and documents that agree in a band share a
bucket.  The document of a bucket that collides most leads it, and everyone in
the bucket is compared with the leader, exactly.  That settles groups of
thousands of copies at one comparison per member.  The documents that are not
similar to their leader are then compared with all others under the same
leader, block by block, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.llm import tables, words
from advisory_lake.operators.graph import connected_components
from advisory_lake.plans.storage import new_job_folder

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: 16 bands of 5 components find a pair at similarity 0.8 with probability 0.998.
BANDS, BAND_SIZE = 16, 5
#: Bytes of text per block when documents under a leader are compared with each
#: other; a text counts as MIN_BYTES at least.
BLOCK_BYTES, MIN_BYTES = 1 << 21, 1 << 10
#: Shingles per step of the comparison of two blocks.
STEP = 1 << 13


def weighted(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, hash) with their number of occurrences, ordered by row."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(first)
    return rows[at], hashes[at], np.diff(np.append(at, len(rows)))


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """ProbMinHash signature of each row: the winning shingle per component
    (0 throughout for rows without shingles)."""
    first = np.full(n_rows * size, np.inf)
    winner = np.zeros(n_rows * size, np.uint64)
    rate = weights.astype(float)
    at, step = np.zeros(len(rows)), 0
    while len(rows):
        step += 1
        noise = words.mix(hashes + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        at = at - np.log(((noise >> np.uint64(12)).astype(float) + 0.5) / 2.0**52) / rate
        slot = rows * size + (words.mix(noise) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, at)
        won = first[slot] == at
        winner[slot[won]] = hashes[won]
        last = first.reshape(n_rows, size).max(1)
        alive = at < last[rows]
        rows, hashes, rate, at = rows[alive], hashes[alive], rate[alive], at[alive]
    return winner.reshape(n_rows, size)


def band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, bucket) for every band of every text with a word."""
    for batch in words.slices(batches):
        shingles = weighted(*words.shingles_of(words.words_of(batch.column("text")), SHINGLE_WORDS))
        some = np.unique(shingles[0])
        signature = signatures(*shingles, batch.num_rows, BANDS * BAND_SIZE)[some].reshape(-1, BANDS, BAND_SIZE)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signature.shape[:2])
        for k in range(BAND_SIZE):
            keys = words.mix(keys * np.uint64(31) + signature[:, :, k])
        ids = np.repeat(batch.column("doc_id").to_numpy()[some], BANDS)
        yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["bucket", "item"])


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Of two (sorted distinct hashes, weights)."""
    every = np.union1d(a[0], b[0])
    p, q = np.zeros(len(every)), np.zeros(len(every))
    p[np.searchsorted(every, a[0])] = a[1] / a[1].sum()
    q[np.searchsorted(every, b[0])] = b[1] / b[1].sum()
    both = (p > 0) & (q > 0)
    pairs, count = np.unique(np.stack([p[both], q[both]]), axis=1, return_counts=True)
    return float(sum(n / np.maximum(p / x, q / y).sum() for (x, y), n in zip(pairs.T, count, strict=True)))


def distances(texts_a: pa.Array, texts_b: pa.Array) -> np.ndarray:
    """1 - the probability Jaccard index of each pair of texts."""
    n = len(texts_a)
    sides = [weighted(*words.shingles_of(words.words_of(t), SHINGLE_WORDS)) for t in (texts_a, texts_b)]
    sizes = [np.bincount(rows, minlength=n) for rows, _, _ in sides]
    # Where no shingle repeats, the index is the plain one: shared over all.
    keys = [words.mix(hashes + words.mix(rows.astype(np.uint64) + np.uint64(1))) for rows, hashes, _ in sides]
    _, at, _ = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    shared = np.bincount(sides[0][0][at], minlength=n)
    away = 1 - shared / np.maximum(sizes[0] + sizes[1] - shared, 1)
    cuts = [words.spans(rows, n) for rows, _, _ in sides]
    repeats = np.zeros(n, bool)
    for rows, _, weights in sides:
        repeats[rows[weights > 1]] = True
    for i in np.flatnonzero(repeats & (shared > 0)):
        away[i] = 1 - probability_jaccard(*[(hashes[cut[i]:cut[i + 1]], weights[cut[i]:cut[i + 1]])
                                            for (_, hashes, weights), cut in zip(sides, cuts, strict=True)])
    return away


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for big in batches:
        for batch in words.slices([big], "text_a"):
            away = distances(batch.column("text_a"), batch.column("text_b"))
            size = np.diff(words.text_bytes(batch.column("text_b"))[1])
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(away, pa.float64()), pa.array(size)],
                                  ["a", "b", "distance", "size"])


def similar_in_blocks(texts: pa.Array, left: np.ndarray, right: np.ndarray, min_similarity: float) -> np.ndarray:
    """Which of the texts at ``left`` are similar to which at ``right``."""
    found, done = [], 0
    for part in words.slices([pa.record_batch([texts], ["text"])]):
        rows, hashes, weights = weighted(*words.shingles_of(words.words_of(part.column("text")), SHINGLE_WORDS))
        found.append((rows + done, hashes, weights))
        done += part.num_rows
    return similar_sets(*(np.concatenate(x) for x in zip(*found, strict=True)), done, left, right, min_similarity)


def similar_sets(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, done: int,
                 left: np.ndarray, right: np.ndarray, min_similarity: float) -> np.ndarray:
    """Which of the rows at ``left`` are similar to which at ``right``, of ``done`` rows
    with distinct hashes and their weights."""
    count, total = np.bincount(rows, minlength=done), np.bincount(rows, weights, done)
    repeats, cut = count != total, words.spans(rows, done)
    _, number, often = np.unique(hashes, return_inverse=True, return_counts=True)
    use = np.flatnonzero(often[number] > 1)
    use = use[np.argsort(number[use], kind="stable")]
    _, column = np.unique(number[use], return_inverse=True)
    shared, mass_a, mass_b = (np.zeros((len(left), len(right)), np.float32) for _ in range(3))
    for first in range(0, column[-1] + 1 if len(column) else 0, STEP):
        i, j = np.searchsorted(column, [first, first + STEP])
        at = use[i:j]
        has, mass = np.zeros((2, done, STEP), np.float32)
        has[rows[at], column[i:j] - first] = 1
        shared += has[left] @ has[right].T
        if repeats.any():
            mass[rows[at], column[i:j] - first] = weights[at] / total[rows[at]]
            mass_a += mass[left] @ has[right].T
            mass_b += has[left] @ mass[right].T
    similar = shared >= (min_similarity - 1e-12) * np.maximum(count[left][:, None] + count[right] - shared.astype(float), 1)
    # With repeats, the index is at most the share of either text that the other has too.
    either = repeats[left][:, None] | repeats[right]
    similar &= ~either
    for a, b in np.argwhere(either & (np.minimum(mass_a, mass_b) >= min_similarity - 1e-3)):
        x, y = ((hashes[cut[k]:cut[k + 1]], weights[cut[k]:cut[k + 1]]) for k in (left[a], right[b]))
        similar[a, b] = probability_jaccard(x, y) >= min_similarity - 1e-12
    return similar


def forest(similar: np.ndarray) -> list[tuple[int, int]]:
    """Entries of a matrix that connect all rows and columns that its true
    entries connect, without the rest."""
    out, rows, columns = [], np.ones(len(similar), bool), np.ones(similar.shape[1], bool)
    for start in range(len(similar)):
        waiting = [start] if rows[start] else []
        rows[start] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(similar[row] & columns):
                columns[column] = False
                out.append((row, column))
                more = np.flatnonzero(similar[:, column] & rows)
                rows[more] = False
                out.extend((r, column) for r in more)
                waiting.extend(more)
    return out


def links(texts: DataFrame, members: DataFrame, min_similarity: float = MIN_SIMILARITY,
          measure: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = _distances,
          similar_among: Callable[[pa.Array, np.ndarray, np.ndarray, float], np.ndarray] = similar_in_blocks) -> DataFrame:
    """Pairs (u, v) of similar documents that connect every two similar ones
    that share a bucket.  ``texts`` has (doc_id, text), ``members`` (bucket, item).

    ``text`` can be of another type if ``measure`` and ``similar_among`` take it: the
    first adds distance and size in bytes to pairs, the second compares many at once.
    """
    shared = tables.saved(members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"))
    crowded = tables.saved(members.join(shared, "bucket"))
    crowds = tables.saved(crowded.groupBy("item").agg(F.sum("n").alias("crowd")))
    leaders = tables.saved(crowded.join(crowds, "item").groupBy("bucket").agg(
        F.min(F.struct(-F.col("crowd"), "item")).alias("first")).select("bucket", F.col("first.item").alias("a")))
    pairs = crowded.join(leaders, "bucket").filter("item != a").select("a", F.col("item").alias("b")).distinct()
    text_a, text_b = (texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    met = tables.saved(pairs.join(text_b, "b").join(text_a, "a").select("a", "b", "text_a", "text_b").mapInArrow(
        measure, "a long, b long, distance double, size long")
        .withColumn("far", F.col("distance") > 1 - min_similarity + 1e-12))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, far, asks = (table.column(c).to_numpy() for c in ("b", "far", "asks"))
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        similar = similar_among(table.column("text_b").combine_chunks(), left, right, min_similarity)
        similar &= ids[left][:, None] != ids[right]
        # Those near the leader are connected already, so one link to them is enough.
        near = np.flatnonzero(~far[right])
        linked = np.flatnonzero(similar[:, near].any(1))
        edges = [(r, near[similar[r, near].argmax()]) for r in linked]
        similar[:, near] = False
        edges = np.array(edges + forest(similar), np.int64).reshape(-1, 2)
        return pa.table({"u": ids[left[edges[:, 0]]], "v": ids[right[edges[:, 1]]]})

    cells = tables.saved(met.groupBy("a").agg(
        F.ceil(F.sum(F.greatest("size", F.lit(MIN_BYTES))) / BLOCK_BYTES).cast("int").alias("blocks"),
        F.count("*").alias("n"), F.max("far").alias("open")).filter("open AND n > 1").select("a", "blocks"))
    placed = met.join(cells, "a").select("a", "b", "far", "blocks", F.expr("cast(pmod(xxhash64(b), blocks) AS int)").alias("place"))
    asking = placed.filter("far").selectExpr("a", "b", "far", "true AS asks", "place AS i", "explode(sequence(0, blocks - 1)) AS j")
    asked = placed.selectExpr("a", "b", "far", "false AS asks", "explode(sequence(if(far, place, 0), blocks - 1)) AS i", "place AS j")
    rest = asking.unionByName(asked).join(text_b, "b").groupBy("a", "i", "j").applyInArrow(compare, "u long, v long")
    return met.filter("NOT far").select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(rest)


def near_duplicates(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """doc_id, copy_of, component_id and kept for every document.

    ``copy_of`` is the smallest id with exactly the same text; ``component_id``
    the smallest id reachable over links between similar documents, and
    ``kept`` is true for that one document of each group.  Texts that are null
    or hold no word link with nothing.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    has_word = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    digests = tables.saved(texts.select("doc_id", F.when(has_word, F.md5("text")).alias("digest")))
    first = tables.saved(digests.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("copy_of")))
    copies = tables.saved(digests.join(first, "digest", "left").select("doc_id", F.coalesce("copy_of", "doc_id").alias("copy_of")))
    distinct = texts.join(first.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi")
    members = tables.saved(texts.mapInArrow(band_keys, "bucket long, item long")
                           .join(first.select(F.col("copy_of").alias("item")), "item", "left_semi"))

    pairs = tables.saved(links(distinct, members, min_similarity))
    groups = connected_components(first.select(F.col("copy_of").alias("node")), pairs, new_job_folder(spark, "near-duplicates"))
    groups = tables.saved(groups.select(F.col("node").alias("copy_of"), F.col("cluster").alias("component_id")))
    return copies.join(groups, "copy_of", "left").select(
        "doc_id", "copy_of", F.coalesce("component_id", "copy_of").alias("component_id"),
        (F.coalesce("component_id", "copy_of") == F.col("doc_id")).alias("kept"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near copies of documents with a smaller id."""
    return documents.join(near_duplicates(documents).filter("kept").select("doc_id"), "doc_id", "left_semi")
