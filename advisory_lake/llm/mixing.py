"""Mixing a corpus to target shares of domains.

Nobody labels every document, so membership is soft: a classifier, fitted on a
bounded sample of labelled documents, gives each document a probability per
domain.  Each document then gets a rate, how often it should appear, such that
the expected words of every domain match their targets.  The rates are the
nonnegative least-squares solution nearest to keeping everything once, found by
projected gradient steps.  A step needs only one total per domain, so the
documents' state is never moved: each pass recomputes the rates from the few
gradients so far.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.llm import tables, words

#: Labelled documents that the classifier is fitted on, at most about.
SAMPLE_DOCS = 8000
FEATURES = 1 << 17
#: Words count only if they occur in a domain more often or more rarely than
#: elsewhere by this many standard errors.
MIN_ERRORS = 4.5
STEPS, TOLERANCE = 40, 1e-3
#: Shares of the mixed corpus's words.
TARGETS = {"good": 1.0, "poor": 0.0, "toxic": 0.0}
#: In domains that are to be kept whole or left out, documents whose rate is this
#: close to a whole number appear exactly that often.
WHOLE = 0.3


def domain_of(quality: Column, toxic: Column) -> Column:
    return F.when(toxic == 1, "toxic").when(quality == 0, "poor").when(quality == 1, "good")


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature) of the distinct words of each text, and words per text."""
    found = words.words_of(texts)
    pairs = np.unique(found.row * FEATURES + (found.hash % np.uint64(FEATURES)).astype(np.int64))
    return pairs // FEATURES, pairs % FEATURES, np.bincount(found.row, minlength=len(texts))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_classifier(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """Domains and weights (features and a constant, by domain) of a logistic
    regression on which words occur.

    ``labelled`` has doc_id, text and domain.  About ``sample_docs`` documents,
    chosen by a hash of their id, reach the driver, as distinct hashed words.
    """
    known = labelled.filter("domain is not null")
    rate = sample_docs / max(1, known.count())
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < rate * (1 << 30)).select("doc_id", "text", "domain")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            row, feature, _ = _features(batch.column("text"))
            cut = pa.array(words.spans(row, batch.num_rows).astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), batch.column("domain"),
                                   pa.ListArray.from_arrays(cut, pa.array(feature.astype(np.int32)))], ["doc_id", "domain", "features"])

    sample = sorted(picked.mapInArrow(run, "doc_id long, domain string, features array<int>").collect())
    domains = sorted({r.domain for r in sample})
    weights = np.zeros((FEATURES + 1, len(domains)))
    if len(domains) < 2:
        return domains, weights
    truth = np.eye(len(domains))[[domains.index(r.domain) for r in sample]]
    row = np.repeat(np.arange(len(sample)), [len(r.features) for r in sample])
    feature = np.concatenate([np.array(r.features, np.int64) for r in sample])
    share = truth.mean(0)
    count = np.stack([np.bincount(feature, truth[row, k], FEATURES) for k in range(len(domains))], 1)
    total = count.sum(1, keepdims=True)
    telling = (np.abs(count - total * share) > MIN_ERRORS * np.sqrt(total * share * (1 - share) + 1)).any(1)[feature]
    used, feature = np.unique(feature[telling], return_inverse=True)
    row = row[telling]
    part, seen = np.zeros((len(used) + 1, len(domains))), np.full((len(used) + 1, len(domains)), 1e-8)
    for _ in range(300):  # full-batch steps with a rate per weight (AdaGrad)
        scores = np.stack([np.bincount(row, part[feature, k], len(sample)) for k in range(len(domains))], 1) + part[-1]
        error = (_softmax(scores) - truth) / len(sample)
        slope = np.vstack([np.stack([np.bincount(feature, error[row, k], len(used)) for k in range(len(domains))], 1), error.sum(0)])
        slope[:-1] += 1e-5 * part[:-1]
        seen += slope ** 2
        part -= 0.2 * slope / np.sqrt(seen)
    weights[used], weights[-1] = part[:-1], part[-1]
    return domains, weights


def posteriors(documents: DataFrame, domains: list[str], weights: np.ndarray) -> DataFrame:
    """doc_id, n_words and membership (a probability per domain)."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in words.slices(batches):
            row, feature, size = _features(batch.column("text"))
            scores = np.stack([np.bincount(row, table[feature, k], batch.num_rows) for k in range(len(domains))], 1) + table[-1]
            cut = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(domains))
            yield pa.record_batch([batch.column("doc_id"), pa.array(size.astype(np.int64)),
                                   pa.ListArray.from_arrays(cut, pa.array(_softmax(scores).ravel()))], ["doc_id", "n_words", "membership"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, membership array<double>")


def _rates(membership: np.ndarray, slopes: list[np.ndarray]) -> np.ndarray:
    """Rates after the given gradients, starting from one each."""
    rate = np.ones(len(membership))
    for slope in slopes:
        rate = np.maximum(0.0, rate - membership @ slope)
    return rate


def fit_rates(members: DataFrame, domains: list[str], targets: Mapping[str, float]) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradients of the steps that bring each domain's expected words to its
    target, and the rate that the targets ask of each domain as a whole.  The
    mixed corpus is as large as it can be without repeating the domain that is
    scarcest against its target."""
    n = len(domains)

    def totals(slopes: list[np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(n)
            for batch in batches:
                p = batch.column("membership").flatten().to_numpy().reshape(-1, n)
                total += (batch.column("n_words").to_numpy() * _rates(p, slopes)) @ p
            yield pa.record_batch([pa.array(range(n), pa.int32()), pa.array(total)], ["domain", "words"])

        sums = members.select("n_words", "membership").mapInArrow(run, "domain int, words double").groupBy("domain").agg(F.sum("words"))
        out = np.zeros(n)
        for domain, total in sums.collect():
            out[domain] = total
        return out

    have = totals([])
    wanted = np.array([targets.get(d, 0.0) for d in domains])
    if not have.any() or not wanted.any():
        return [], np.ones(n)
    size = min(h / w for h, w in zip(have, wanted, strict=True) if w > 0 and h > 0)
    scale, slopes, now = np.maximum(have, 1.0), [], have
    while len(slopes) < STEPS and np.abs(now - wanted * size).max() > TOLERANCE * have.sum():
        slopes.append((now - wanted * size) / scale)
        now = totals(slopes)
    return slopes, wanted * size / scale


def mix(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """doc_id, n_words, domain (the likeliest), membership, rate and copies
    (how often the document appears in the mixed corpus) per document.

    A rate between whole numbers is rounded up or down at random by a hash of
    the id, so that the copies follow the targets as the rates do.  Only where
    the targets ask for all or nothing of a domain are its documents' rates
    rounded to the nearest whole number when they are close to it.  Texts
    without a word appear never; without labelled documents every other text
    appears once.
    """
    domains, weights = fit_classifier(labelled)
    if not domains:
        domains, weights = ["all"], np.zeros((FEATURES + 1, 1))
        targets = {"all": 1.0}
    members = tables.saved(posteriors(documents, domains, weights))
    slopes, asked = fit_rates(members, domains, targets)
    all_or_nothing = np.abs(asked - np.round(asked)) < 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = batch.column("membership").flatten().to_numpy().reshape(-1, len(domains))
            best = p.argmax(1)
            yield pa.record_batch([*batch.columns, pa.array([domains[k] for k in best], pa.string()), pa.array(_rates(p, slopes)),
                                   pa.array(all_or_nothing[best])], [*batch.schema.names, "domain", "rate", "whole"])

    rated = members.mapInArrow(run, "doc_id long, n_words long, membership array<double>, domain string, rate double, whole boolean")
    near = F.col("whole") & (F.abs(F.col("rate") - F.round("rate")) <= WHOLE)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / F.lit(1 << 30)
    copies = F.when(F.col("n_words") == 0, 0).when(near, F.round("rate")).otherwise(F.floor(F.col("rate") + chance)).cast("int")
    return rated.select("doc_id", "n_words", "domain", "membership", "rate", copies.alias("copies"))


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text and domain of the documents with a quality label."""
    marks = labels.select(F.col("doc_id").alias("_id"), domain_of(F.col("quality"), F.col("toxic")).alias("domain"))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(marks, F.col("doc_id") == F.col("_id")).drop("_id")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixing rate of every document."""
    documents = tables.read(spark, tables_dir, "documents")
    return mix(documents, labelled_documents(documents, tables.read(spark, tables_dir, "labels")))


def keep_mixed(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents as often as they appear in the mixed corpus."""
    copies = tables.saved(mix(documents, labelled_documents(documents, labels)).filter("copies > 0")
                          .select("doc_id", "copies"))
    return (documents.select("doc_id", F.struct("*").alias("row")).join(copies, "doc_id")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
