"""Removal of repeated runs of lines.

Documents are sequences of line ids.  Suffix ranks over all of them
(``suffix_ranks``) show which runs of lines occur more than once.  A run counts
when it holds at least ``MIN_WORDS`` words, on one line or several; its first
copy stays and the lines of later copies are deleted.

A repeated run of any length is covered by its shortest sufficient windows:
from each of its lines forward, and from each backward, to the line where the
words are enough.  The common text decides where such a window ends, so all
copies have the same ones, and comparing windows finds exactly the lines of
all maximal repeated runs.  A window of t lines is identified by the ranks of
its first and its last 2^j lines, for the largest 2^j up to t.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.llm import suffix_ranks, tables, words

MIN_WORDS = 10
_LINES = "seq long, pos int, symbol long, line int, ahead int, back int"


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines with a word of every text: place among them (pos) and among
    all lines, id, and length of the shortest sufficient window that starts
    (ahead) or ends (back) there, 0 where the text is too short for one."""
    for batch in words.slices(batches):
        data, at = words.text_bytes(batch.column("text"))
        found = words.words_of(batch.column("text"))
        breaks = np.flatnonzero(data == 10)
        start = np.unique(np.concatenate([at[:-1][np.diff(at) > 0], breaks + 1]))
        start = start[start < len(data)]
        row = np.searchsorted(at, start, "right") - 1
        end = np.minimum(at[row + 1], np.append(breaks, len(data))[np.searchsorted(breaks, start)])
        number = np.searchsorted(breaks, start) - np.searchsorted(breaks, at[row])
        size = np.searchsorted(found.start, end) - np.searchsorted(found.start, start)
        keep = size > 0
        start, end, row, number, size = (x[keep] for x in (start, end, row, number, size))
        first = words.spans(row, batch.num_rows)
        here = np.arange(len(row))
        total = np.concatenate([[0], np.cumsum(size)])
        stop = np.searchsorted(total, total[:-1] + MIN_WORDS)
        ahead = np.where(stop <= first[row + 1], stop - here, 0)
        begin = np.searchsorted(total, total[1:] - MIN_WORDS, "right") - 1
        back = np.where(begin >= first[row], here + 1 - begin, 0)
        yield pa.record_batch([
            pa.array(batch.column("doc_id").to_numpy()[row]), pa.array((here - first[row]).astype(np.int32)),
            pa.array(words.span_hashes(data, start, end).view(np.int64)), pa.array(number.astype(np.int32)),
            pa.array(ahead.astype(np.int32)), pa.array(back.astype(np.int32)),
        ], ["seq", "pos", "symbol", "line", "ahead", "back"])


def _spared(copies: DataFrame, groups: DataFrame) -> DataFrame:
    """Of the later copies, those whose original is in another document of the same
    group: the first one in each document."""
    own = groups.select(F.col("doc_id").alias("seq"), "component_id")
    of_original = groups.select(F.col("doc_id").alias("_doc_id"), F.col("component_id").alias("_component_id"))
    return (copies.filter(F.col("seq") != F.col("original.seq")).join(own, "seq")
            .join(of_original, F.col("original.seq") == F.col("_doc_id")).filter(F.col("component_id") == F.col("_component_id"))
            .groupBy("seq", "n_lines", "head", "tail").agg(F.min("pos").alias("pos")))


def repeated_windows(first: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Sufficient windows (seq, pos, n_lines) that have an earlier copy, in
    another group of documents where ``groups`` tells their groups."""
    windows = tables.saved(
        first.filter("ahead > 0").select("seq", "pos", F.col("ahead").alias("n_lines"))
        .unionByName(first.filter("back > 0").select("seq", (F.col("pos") - F.col("back") + 1).alias("pos"), F.col("back").alias("n_lines")))
        .distinct())
    longest = windows.agg(F.max("n_lines")).first()[0] or 0
    ranks, length, later = first.select("seq", "pos", "rank"), 1, None
    while length <= longest:
        fit = windows.filter((F.col("n_lines") >= length) & (F.col("n_lines") < 2 * length))
        head = ranks.withColumnRenamed("rank", "head")
        tail = ranks.select(F.col("seq").alias("_seq"), F.col("pos").alias("_pos"), F.col("rank").alias("tail"))
        named = tables.saved(fit.join(head, ["seq", "pos"]).join(
            tail, (F.col("seq") == F.col("_seq")) & (F.col("pos") + F.col("n_lines") - length == F.col("_pos"))).drop("_seq", "_pos"))
        original = tables.saved(named.groupBy("n_lines", "head", "tail").agg(F.min(F.struct("seq", "pos")).alias("original")))
        copies = named.join(original, ["n_lines", "head", "tail"]).filter(F.struct("seq", "pos") > F.col("original"))
        if groups is not None:
            copies = tables.saved(copies)
            copies = copies.join(_spared(copies, groups), ["seq", "pos", "n_lines", "head", "tail"], "left_anti")
        copies = copies.select("seq", "pos", "n_lines")
        later = copies if later is None else later.unionByName(copies)
        length *= 2
        if length <= longest:
            ranks = suffix_ranks.doubled(ranks, length // 2)
    return windows.limit(0) if later is None else later


def dedupe(documents: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """The documents with later copies of repeated runs deleted from ``text``.

    Adds ``n_deleted_lines``.  The first copy is the one in the document with
    the smallest doc_id, and there the first from the top.  Lines without a
    word neither count nor go.  A text that consists of later copies only
    becomes empty; null stays null.

    ``groups`` (doc_id, component_id) names groups of near copies that a later step
    will reduce to one document.  Lines that a group repeats only within itself then
    stay in all its documents, and lines repeated from elsewhere go from all, so
    near copies remain near copies.

    Texts and deletions are always brought together by a shuffle join, so the cost
    grows in proportion to the texts.
    """
    lines = tables.saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_lines, _LINES))
    first = suffix_ranks.first_ranks(lines, ["line", "ahead", "back"])
    covered = (repeated_windows(first, groups)
               .select("seq", F.explode(F.sequence("pos", F.col("pos") + F.col("n_lines") - 1)).alias("pos")).distinct())
    gone = tables.saved(covered.join(first, ["seq", "pos"]).groupBy(F.col("seq").alias("doc_id")).agg(F.collect_list("line").alias("gone")))
    text = F.col("row.text")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("gone", i)), "\n")
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(gone.hint("merge"), "doc_id", "left")
    return rows.select(F.col("row").withField("text", F.when(F.col("gone").isNull(), text).otherwise(rest)).alias("row"),
                       F.coalesce(F.size("gone"), F.lit(0)).alias("n_deleted_lines")).select("row.*", "n_deleted_lines")


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every document without repeated runs of lines."""
    return dedupe(tables.read(spark, tables_dir, "documents").select("doc_id", "text"))
