"""Groups of words that differ by a single edit: one code point inserted,
deleted or replaced.

Each word points to the more frequent word it is most likely a variant of, and
by following these pointers to the root of its group.

One edit leaves all but one of SEGMENTS parts of the longer word as they are, so
two near words share a bucket made of the other parts.  Within buckets, words lie
in matrices of code points, padded to equal width, and blocks of rows are compared
with each other: where the common prefix and the common suffix together reach the
longer length minus one, a single edit explains the difference.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisory_lake.llm.tables import saved
from advisory_lake.llm.words import slices

#: Code points of words: A to Z, a to z and U+00C0 to U+00FF.
LETTERS = frozenset([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)])
_LOWER = bytes((c + 32 if c < 91 else c) if c in LETTERS else 32 for c in range(256))
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form is at least this many times as frequent as its variant.
FORM_RATIO = 2
SEGMENTS = 3
#: Rows of a block, and code points compared at once.
TILE = 16
COMPARED = 1 << 23
#: Larger buckets are dealt out in pairs of parts of this size.
PART = 2048
_PAIRS = "a string, n_a long, b string, n_b long"


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        # Words lie within Latin-1, where a code point is a byte.
        counts = [Counter((text or "").encode("latin-1", "replace").translate(_LOWER).split()) for text in batch.column("text").to_pylist()]
        if any(counts):
            words = b" ".join(w for c in counts for w in c).decode("latin-1").split(" ")
            row = np.repeat(np.arange(len(counts)), list(map(len, counts)))
            n = np.fromiter((n for c in counts for n in c.values()), np.int64, len(words))
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), pa.array(words), pa.array(n)], ["doc_id", "word", "n"])


def words_of(documents: DataFrame) -> DataFrame:
    """doc_id, word and n for every distinct run of LETTERS of a text, with A to Z
    in lower case; n is how often the text has it.  Null texts have none."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_words, "doc_id long, word string, n long")


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The distinct words that are long and frequent enough, with their count n."""
    return words.filter(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _bucketed(vocabulary: DataFrame) -> DataFrame:
    """Every word once for each bucket it may share with a near word: span (length
    of the longer of the two), segment (the part that may differ) and bucket."""
    keys = []
    for longer in (0, 1):
        span = F.length("word") + longer
        for k in range(SEGMENTS):
            begin, end = (F.floor(span * i / SEGMENTS).cast("int") for i in (k, k + 1))
            rest = F.substring("word", F.length("word") - (span - end) + 1, span - end)
            keys.append(F.struct(span.alias("span"), F.lit(k).alias("segment"),
                                 F.xxhash64(span, F.lit(k), F.substring("word", F.lit(1), begin), rest).alias("bucket")))
    return vocabulary.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("word", "n", "key.*")


def _dealt(bucketed: DataFrame) -> DataFrame:
    """Adds group and side.  A bucket is one group, unless it is large: then each
    of its parts and each pair of parts is one.  In a pair of parts only rows of
    different sides are compared; elsewhere the side is null and all are."""
    sizes = bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    large = saved(sizes.filter(F.col("size") > PART).select("bucket", F.ceil(F.col("size") / PART).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.xxhash64("bucket", F.least(part, other), F.greatest(part, other)).alias("group"),
        F.when(other != part, (part > other).cast("int")).alias("side")))
    whole = F.array(F.struct(F.col("bucket").alias("group"), F.lit(None).cast("int").alias("side")))
    return bucketed.join(large, "bucket", "left").select(
        "word", "n", "span", "segment", F.explode(F.when(F.col("parts").isNull(), whole).otherwise(pairs)).alias("g")).select(
        "word", "n", "span", "segment", "g.*")


def _padded(points: np.ndarray, at: np.ndarray, rows: np.ndarray, width: int, back: bool) -> np.ndarray:
    """Code points of words as rows of a matrix, from their first letter on or from
    their last one backwards; 0 after their end."""
    size = at[rows + 1] - at[rows]
    step = np.arange(width)
    inside = step < size[..., None]
    place = at[rows + 1][..., None] - 1 - step if back else at[rows][..., None] + step
    return np.where(inside, points[np.where(inside, place, 0)], 0)


def _common(points: np.ndarray, at: np.ndarray, a: np.ndarray, b: np.ndarray, width: int, back: bool) -> np.ndarray:
    """Length of the common prefix (or suffix) of every word of each block in ``a``
    with every word of the same block in ``b``."""
    left, right = (_padded(points, at, rows, width + 1, back) for rows in (a, b))
    right[right == 0] = 1  # so that two ends do not count as equal
    return (left[:, :, None] != right[:, None]).argmax(-1)


def _near_pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places of near words among rows sorted by span and group."""
    words, n = rows.column("word").to_pylist(), rows.num_rows
    size = np.fromiter(map(len, words), np.int64, n)
    at = np.concatenate([[0], np.cumsum(size)])
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    points = points.astype(np.uint8) if points.max(initial=0) < 256 else points
    span, segment, group = (rows.column(c).to_numpy() for c in ("span", "segment", "group"))
    side = rows.column("side").fill_null(-1).to_numpy()
    start, inside = np.arange(0, n, TILE), np.arange(TILE)
    found = [np.zeros((4, 0), np.int64)]
    for apart in range(len(start)):
        first = start[:len(start) - apart]
        if apart:
            first = first[group[first + TILE - 1] == group[first + apart * TILE]]
        if not len(first):
            break
        # Rows are sorted by span, so the last block of a step has the longest words.
        steps = max(1, COMPARED // (TILE * TILE * (int(span[-1]) + 1)))
        for cut in range(0, len(first), steps):
            a = first[cut:cut + steps, None] + inside
            b = a + apart * TILE
            real = (a[:, :, None] < b[:, None]) & (b[:, None] < n)
            a, b = np.minimum(a, n - 1), np.minimum(b, n - 1)
            longer = np.maximum(size[a][:, :, None], size[b][:, None])
            near = (real & (group[a][:, :, None] == group[b][:, None]) & (longer == span[a][:, :, None])
                    & ((side[a] < 0)[:, :, None] | (side[a][:, :, None] != side[b][:, None])))
            width = int(longer.max())
            prefix, suffix = (_common(points, at, a, b, width, back) for back in (False, True))
            tile, i, j = np.nonzero(near & (prefix + suffix >= longer - 1))
            found.append(np.stack([a[tile, i], b[tile, j], prefix[tile, i, j], suffix[tile, i, j]]))
    a, b, prefix, suffix = np.concatenate(found, 1)
    # A pair may share several buckets; it counts in that of the first segment that may differ.
    first_shared = np.full(len(a), SEGMENTS)
    for k in reversed(range(SEGMENTS)):
        first_shared[(prefix >= span[a] * k // SEGMENTS) & (suffix >= span[a] - span[a] * (k + 1) // SEGMENTS)] = k
    keep = (first_shared == segment[a]) & (segment[a] == segment[b]) & (span[a] == span[b])
    return a[keep], b[keep]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of a partition sorted by span and group, whole groups at a time."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        a, b = _near_pairs(rows)
        sides = [rows.column(c).combine_chunks().take(pa.array(x)) for x in (a, b) for c in ("word", "n")]
        return pa.record_batch(sides, ["a", "n_a", "b", "n_b"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        group = rows.column("group").to_numpy()
        cut = int(np.flatnonzero(group[:-1] != group[1:]).max(initial=-1)) + 1
        if cut:
            yield pairs(rows.slice(0, cut))
        held = rows.slice(cut)
    if held is not None and held.num_rows:
        yield pairs(held)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each pair of near words once: a, n_a, b and n_b.  ``vocabulary`` has distinct
    words with their count n."""
    return (_dealt(_bucketed(vocabulary)).repartition("group").sortWithinPartitions("span", "group")
            .select("word", "n", "span", "segment", "group", "side").mapInArrow(_compare, _PAIRS))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where the pointers from word to form end.  Each step doubles
    the length of way covered, and counts at least double from form to form."""
    ways = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = saved(ways.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        ways = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return ways


def variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO) -> DataFrame:
    """One row per distinct word of at least ``min_letters`` code points that occurs
    ``min_count`` times or more: word, form (the most frequent near word, the first
    in code-point order among equals, if it is ``form_ratio`` times as frequent as the
    word; else null), root (the end of the chain of forms; the word itself without
    one), n, n_near (number of near words) and form_n.

    ``words`` has words with how often they occur (n), in any number of rows; null
    words do not count.
    """
    known = saved(vocabulary(words, min_letters, min_count))
    pairs = saved(near_words(known))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= form_ratio * F.col("n")
    formed = saved(known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    roots = _roots(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
