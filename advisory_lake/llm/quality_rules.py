"""Quality rules for documents: fixed limits and robust outliers.

Every text gets a few counts.  Texts that are too short or mostly repeat
themselves fail outright.  For the others, each language and source has its
own idea of what is usual: a minimum-covariance-determinant estimate (the mean
and covariance of the most concentrated part of its documents) that junk
cannot drag along, and a document whose statistics lie far outside it, by
Mahalanobis distance, is rejected.

Everything is built-in Spark functions: the counts are one pass over the texts,
written once; each refinement of the estimates is one grouped aggregation over
those counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.llm import tables

WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
#: What is left of a text without this: capitals, exclamation and question
#: marks and symbols.
MARKS = r"[^\p{Lu}!?#*$%&|<>]+"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

#: Share of a group's documents taken as its concentrated part.
CORE_SHARE = 0.75
#: Makes the covariance of that part estimate the covariance of all: the share
#: over the chance that a chi-squared value with two more degrees of freedom
#: lies within the part's reach.
CORE_CORRECTION = 1.41
#: Refinements of the estimates; they settle after two or three.
REFINEMENTS = 3
#: Groups with fewer documents share an estimate with the rest of their
#: language, and languages with fewer with all others.
MIN_GROUP = 200
#: Distance beyond which a document is rejected.  Text statistics have far
#: heavier tails than normal ones, so ordinary documents reach 8 or 10.
MAX_DISTANCE = 11.5
#: Smallest standard deviation taken for each transformed statistic, so that
#: groups where a statistic is almost constant do not reject small deviations.
FEATURES = {"f_length": 0.12, "f_symbols": 0.15, "f_lines": 0.35, "f_repeats": 0.35, "f_marks": 0.12}


def text_counts(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each text (all 0 for null).

    n_words; word_chars (characters in words); n_symbols; n_dup_lines (lines
    with a word that equal an earlier line); n_repeat_words (words inside
    five-word windows that occur twice or more in the text); n_marks (capitals,
    exclamation and question marks and symbols).
    """
    text = F.coalesce("text", F.lit(""))
    parts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        _let(F.filter(F.split(text, WHITE), lambda w: w != ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _let(F.transform(words, lambda w: F.xxhash64(w)), _windows).alias("windows"))).alias("_w"),
        _let(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)),
             lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")).alias("n_dup_lines"),
        _let(F.regexp_replace(text, MARKS, ""), lambda marks: F.struct(
            F.length(F.regexp_replace(marks, r"[\p{Lu}!?]+", "")).cast("long").alias("n_symbols"),
            F.length(marks).cast("long").alias("n_marks"))).alias("_m"))
    return parts.select(
        "doc_id", "lang", "source", "_w.n_words", "_w.word_chars", "_m.n_symbols", "n_dup_lines",
        _let(F.col("_w.windows"), _repeated_words).alias("n_repeat_words"), "_m.n_marks")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once and bound to a lambda
    variable, which is cheaper than a column between two projections."""
    return F.transform(F.array(value), body)[0]


def _windows(hashes: Column) -> Column:
    """Hash of every run of WINDOW words, from the words' hashes."""
    each = F.transform(hashes, lambda w, i: F.xxhash64(w, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
    return F.slice(each, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more.  Sorting brings equal
    windows together; most texts have none and skip it."""

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x)

    def repeats(ordered: Column) -> Column:
        return F.sort_array(F.transform(F.filter(ordered, lambda x, k: (
            x["h"].eqNullSafe(F.get(ordered, k - 1)["h"]) | x["h"].eqNullSafe(F.get(ordered, k + 1)["h"]))),
            lambda x: x["i"]))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                  _let(_let(ordered, repeats), covered)).otherwise(0).cast("long")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def statistics(counts: DataFrame) -> DataFrame:
    """Transformed statistics of texts that pass the fixed limits."""

    def per_word(count: str) -> Column:
        return F.col(count) / F.col("n_words")

    return counts.filter(~base_failed()).select(
        "doc_id", "lang", "source",
        F.log(per_word("word_chars")).alias("f_length"),
        F.log1p(10 * per_word("n_symbols")).alias("f_symbols"),
        F.log1p(F.col("n_dup_lines")).alias("f_lines"),
        F.log1p(100 * per_word("n_repeat_words")).alias("f_repeats"),
        F.log1p(10 * per_word("n_marks")).alias("f_marks"))


def with_groups(stats: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Adds ``grp``: language and source, widened to the language or to all
    documents where a group is too small for an estimate of its own."""
    sizes = stats.groupBy("lang", "source").agg(F.count("*").alias("n"))
    by_lang = sizes.groupBy(F.col("lang").alias("_lang")).agg(
        F.sum(F.when(F.col("n") < min_group, F.col("n"))).alias("rest"))
    groups = (sizes.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
              .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                      F.when(F.col("n") >= min_group, F.to_json(F.struct("lang", "source")))
                      .when(F.col("rest") >= min_group, F.to_json(F.struct("lang")))
                      .otherwise("rest").alias("grp")))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return stats.join(groups, same).drop("_lang", "_source")


def _shape(rows: DataFrame) -> DataFrame:
    """Mean m_i and lower Cholesky factor l_i_j of each group's covariance."""
    names = list(FEATURES)
    out = rows.groupBy("grp").agg(
        *[F.avg(a).alias(f"m_{i}") for i, a in enumerate(names)],
        *[F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[:i + 1])])
    for i, name in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") * CORE_CORRECTION + (FEATURES[name] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(FEATURES[name] ** 2))) if i == j else rest / F.col(f"l_{j}_{j}")
            out = out.withColumn(f"l_{i}_{j}", value)
    return out.drop(*[c for c in out.columns if c.startswith("c_")])


def distances(stats: DataFrame, shape: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance d2 of every row from its group's centre."""
    out = stats.join(shape, "grp")
    names = list(FEATURES)
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"y_{k}")
        out = out.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    d2 = sum((F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(len(names))), F.lit(0.0))
    return out.select(*stats.columns, d2.alias("d2"))


def _core(measured: DataFrame) -> DataFrame:
    """The rows of each group nearest to its centre."""
    reach = measured.groupBy("grp").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("reach"))
    return measured.join(reach, "grp").filter(F.col("d2") <= F.col("reach"))


def robust_shapes(stats: DataFrame, refinements: int = REFINEMENTS) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group: start from
    medians and quartiles, then repeatedly re-estimate mean and covariance from
    the rows nearest to the last estimate."""
    quartiles = stats.groupBy("grp").agg(
        *[F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f"q_{f}") for f in FEATURES])
    first = sum((F.pow((F.col(f) - F.col(f"q_{f}")[1])
                       / F.greatest((F.col(f"q_{f}")[2] - F.col(f"q_{f}")[0]) / 1.35, F.lit(floor)), F.lit(2))
                 for f, floor in FEATURES.items()), F.lit(0.0))
    measured = stats.join(quartiles, "grp").select(*stats.columns, first.alias("d2"))
    shape = tables.saved(_shape(_core(measured)))
    for _ in range(refinements - 1):
        shape = tables.saved(_shape(_core(distances(stats, shape))))
    return shape


def judge(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept and distance (null for
    texts that fail the fixed limits)."""
    counts = tables.saved(text_counts(documents))
    stats = tables.saved(with_groups(statistics(counts)))
    measured = distances(stats, robust_shapes(stats)).select(F.col("doc_id").alias("_id"), "d2").distinct()
    return counts.join(measured, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & (F.col("d2") <= MAX_DISTANCE ** 2)).alias("kept"),
        F.sqrt("d2").alias("distance"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(tables.read(spark, tables_dir, "documents"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, unchanged."""
    return documents.join(judge(documents).filter("kept").select("doc_id"), "doc_id", "left_semi")
