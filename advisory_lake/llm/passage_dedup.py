"""Repeated passages inside documents, by MinHash banding of paragraphs.

Texts are cut in two ways.  Paragraphs are the lines of a text; lines of up to
REACH words are joined with their like.  They are compared by five-word shingles:
MinHash values in bands find candidates, the exact Jaccard index confirms them, and
connected components form classes of near copies.

A copied passage need not start or end at a line break, nor have its line breaks
where the original has them.  Texts are therefore also cut where the words
themselves say so: before a word whose hash is the smallest within REACH words on
either side.  Copies of a passage are then cut alike, whatever stands around them.
These pieces hold about 11 words, so that one differing word costs little, and
copies of them are found by equality.

The first occurrence of a class stays; the others are to be removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advisory_lake.llm import near_dedup, near_links, tables, words
from advisory_lake.operators.graph import connected_components
from advisory_lake.plans.storage import Steps, new_job_folder

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
REACH = 5
#: Ways to cut a text.
BY_WORDS, BY_LINES = "words", "lines"
#: Repeated runs with fewer words, such as licence lines, are left alone.
MIN_RUN_WORDS = 20
#: Six bands of two values find a pair at similarity 0.8 with probability
#: 0.998, and every exact copy.
BANDS, BAND_SIZE = 6, 2
_PARAGRAPHS = "doc_id long, by_lines boolean, start int, n_words int, paragraph long, shingles array<int>"


def starts(found: words.Words) -> np.ndarray:
    """Whether a paragraph starts at each word: at a row's first word, and at
    the smallest value within REACH words of the row (the first of equal ones)."""
    n = len(found.row)
    value = found.hash
    least = np.ones(n, bool)
    for k in range(1, REACH + 1):
        same = found.row[k:] == found.row[:n - k]
        least[k:] &= same & (value[k:] < value[:n - k])
        least[:n - k] &= same & (value[:n - k] <= value[k:])
    first = np.ones(n, bool)
    first[1:] = found.row[1:] != found.row[:-1]
    return least | first


def _line_groups(found: words.Words, line: np.ndarray) -> np.ndarray:
    """Number of each word's group of lines: a line of more than REACH words, or
    all shorter lines between two such lines of a text."""
    first = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(np.append(first, len(line)))
    alone = size > REACH
    new = alone.copy()
    new[1:] |= alone[:-1] | (found.row[first[1:]] != found.row[first[:-1]])
    return np.repeat(np.cumsum(new), size)


def _ids(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of each run of values, in order."""
    place = (np.arange(len(values)) - np.repeat(begin, size)).astype(np.uint64)
    return words.mix(np.add.reduceat(words.mix(values + place * np.uint64(0x9E3779B97F4A7C15)), begin) + size.astype(np.uint64))


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both cuts of every text; only paragraphs of lines carry their shingles."""
    for batch in words.slices(batches):
        found = words.words_of(batch.column("text"))
        n = len(found.row)
        if n == 0:
            continue
        data, at = words.text_bytes(batch.column("text"))
        line = np.searchsorted(np.union1d(np.flatnonzero(data == 10), at[1:]), found.start, "right")
        first_word = words.spans(found.row, batch.num_rows)
        doc_ids = batch.column("doc_id").to_numpy()
        for by_lines in (False, True):
            new = np.diff(_line_groups(found, line), prepend=-1) != 0 if by_lines else starts(found)
            begin = np.flatnonzero(new)
            size = np.diff(np.append(begin, n))
            row = found.row[begin]
            shingles = pa.nulls(len(begin), pa.list_(pa.int32()))
            if by_lines:
                of, hashes = words.shingles_of(found._replace(row=np.repeat(np.arange(len(begin)), size)), SHINGLE_WORDS)
                small = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(words.spans(of, len(begin)).astype(np.int32)), pa.array(small))
            yield pa.record_batch([
                pa.array(doc_ids[row]), pa.array(np.full(len(begin), by_lines)), pa.array((begin - first_word[row]).astype(np.int32)),
                pa.array(size.astype(np.int32)), pa.array(_ids(found.hash, begin, size).view(np.int64)), shingles,
            ], ["doc_id", "by_lines", "start", "n_words", "paragraph", "shingles"])


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of every element of a list column."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, values = _flat(batch.column("shingles"))
        cut = np.concatenate([[0], np.cumsum(batch.column("shingles").value_lengths().to_numpy())])[:-1]
        values = values.view(np.uint32).astype(np.uint64)
        ids = batch.column("paragraph").to_numpy()
        for band in range(BANDS):
            key = np.full(batch.num_rows, band, np.uint64)
            for k in range(BAND_SIZE):
                salt = np.uint64((band * BAND_SIZE + k + 1) * 0x632BE59BD9B4E019 % 2**64)
                key = words.mix(key * np.uint64(31) + np.minimum.reduceat(words.mix(values + salt), cut))
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(ids)], ["bucket", "item"])


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Jaccard distance of the two shingle lists of each row, and bytes of the second."""
    for batch in batches:
        sides = []
        for name in ("text_a", "text_b"):
            row, value = _flat(batch.column(name))
            sides.append(np.unique((row.astype(np.int64) << 32) | value.view(np.uint32)))
        both = np.bincount(np.intersect1d(*sides, assume_unique=True) >> 32, minlength=batch.num_rows)
        total = sum(np.bincount(s >> 32, minlength=batch.num_rows) for s in sides)
        size = batch.column("text_b").value_lengths().to_numpy().astype(np.int64) * 4
        yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(1 - both / (total - both)), pa.array(size)], ["a", "b", "distance", "size"])


def _similar(shingles: pa.Array, left: np.ndarray, right: np.ndarray, min_similarity: float) -> np.ndarray:
    """Which of the shingle lists at ``left`` are similar to which at ``right``."""
    rows, values, often = near_dedup.weighted(*_flat(shingles))
    return near_dedup.similar_sets(rows, values, np.ones_like(often), len(shingles), left, right, min_similarity)


def repeated_passages(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per paragraph that occurs, exactly or nearly, in two or more
    documents, as part of a repeated run of MIN_RUN_WORDS words or more: doc_id,
    cut (BY_WORDS or BY_LINES), start (place of its first word in the text),
    n_words, class_id, first_doc_id (smallest document of the class) and kept
    (true for the first occurrence).  Texts without words have no paragraphs.

    Paragraphs of the same cut never overlap, and a class holds those of one
    cut.  A word is a later copy if any row that is not kept covers it.  Repeated
    rows of the input count once.
    """
    spark = documents.sparkSession
    steps = Steps(spark, new_job_folder(spark, "passages"))
    found = tables.saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_paragraphs, _PARAGRAPHS))
    lines = found.filter("by_lines")
    members = steps.save(lines.select("paragraph", "shingles").mapInArrow(_buckets, "bucket long, item long"), "members")
    colliding = tables.saved(near_links.sharing(members, "bucket"))
    steps.drop("members")
    # A merge join at every size: the number of colliding paragraphs has no bound.
    wanted = colliding.select(F.col("item").alias("paragraph")).distinct().hint("merge")
    texts = tables.saved(lines.select("paragraph", "shingles").join(wanted, "paragraph", "left_semi"))
    texts = tables.saved(texts.groupBy(F.col("paragraph").alias("doc_id")).agg(F.first("shingles").alias("text")))
    pairs = tables.saved(near_dedup.links(texts, colliding, min_similarity, _distances, _similar))
    nodes = pairs.select(F.col("u").alias("node")).unionByName(pairs.select(F.col("v").alias("node")))
    classes = tables.saved(connected_components(nodes, pairs, new_job_folder(spark, "passages"))
                           .select(F.col("node").alias("paragraph"), F.col("cluster").alias("class_id")))
    place = ["doc_id", "start", "n_words", "by_lines"]
    placed = (lines.join(classes, "paragraph", "left").select(F.coalesce("class_id", "paragraph").alias("class_id"), *place)
              .unionByName(found.filter("not by_lines").select(F.col("paragraph").alias("class_id"), *place))
              .withColumn("class_id", F.xxhash64("class_id", "by_lines")))
    placed = tables.saved(near_links.sharing(placed, "class_id"))
    spread = tables.saved(placed.groupBy("class_id").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last")).filter(F.col("first.doc_id") < F.col("last")))
    repeated = placed.join(spread, "class_id").withColumn("cut", F.when(F.col("by_lines"), BY_LINES).otherwise(BY_WORDS))
    in_text = Window.partitionBy("doc_id", "cut").orderBy("start")
    new_run = F.coalesce(F.lag(F.col("start") + F.col("n_words")).over(in_text) != F.col("start"), F.lit(True))
    runs = repeated.withColumn("new_run", new_run.cast("int")).withColumn("run", F.sum("new_run").over(in_text))
    return (runs.withColumn("run_words", F.sum("n_words").over(Window.partitionBy("doc_id", "cut", "run")))
            .filter(F.col("run_words") >= MIN_RUN_WORDS).select(
                "doc_id", "cut", "start", "n_words", "class_id", F.col("first.doc_id").alias("first_doc_id"),
                (F.struct("doc_id", "start") == F.col("first")).alias("kept")))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents share."""
    return repeated_passages(tables.read(spark, tables_dir, "documents"))
