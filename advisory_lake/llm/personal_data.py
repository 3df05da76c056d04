"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Patterns with checks (ranges, checksums) find the certain cases.  A character
tagger (``sequence_tagger``) learns from them what such data look like in their
surroundings and adds what the patterns leave out, such as a mistyped card number
or two numbers that stand side by side.  What only fails a check is neither an
example nor a counterexample for it.

The tagger reads windows that overlap by half.  Each character takes its tag from
the window in whose middle it stands, and the tags of the whole text then make up
the spans.  All four kinds hold a digit or an @, so windows without any hold
nothing and are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.llm import sequence_tagger, tables
from advisory_lake.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
#: Most windows to learn from, for each kind and for text without personal data.
EXAMPLES = 600
#: Each window has this many characters in its middle and half as many on either side.
STEP = 48
WIDTH = 2 * STEP
#: Windows read at once.
READ = 1024
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile("[0-9@]")
_DIGIT = re.compile("[0-9]")
_ROWS = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = max(end, at)
        at = text.find("@", max(at + 1, end))


def matches(text: str) -> Iterator[tuple[Span, bool | None]]:
    """Spans (kind, start, end) that fit a pattern, with whether they pass its
    checks; None if their form is right and only the checks on values fail."""
    for start, end in _emails(text):
        yield (0, start, end), True
    for m in _IP.finditer(text):
        in_range = all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))
        yield (1, *m.span()), in_range or None
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if len(digits) < 16:
            yield (2, *m.span()), False
        else:
            yield (2, *m.span()), len(digits) <= 19 and luhn(digits) or None
    for m in _PHONE.finditer(text):
        yield (3, *m.span()), 8 <= len(_DIGIT.findall(m[0])) <= 15 or None


def _windows(text: str, numbers: np.ndarray) -> np.ndarray:
    """Symbols of the windows with the given numbers."""
    around = np.full(STEP // 2, sequence_tagger.AROUND, np.uint8)
    ids = np.concatenate([around, sequence_tagger.symbols(text), np.full(WIDTH, sequence_tagger.AROUND, np.uint8)])
    return ids[numbers[:, None] * STEP + np.arange(WIDTH)]


def _in_sight(text: str) -> np.ndarray:
    """Numbers of the windows that hold a digit or an @."""
    places = np.fromiter((m.start() for m in _ANCHOR.finditer(text)), np.int64)
    numbers = np.unique(np.concatenate([(places - STEP // 2) // STEP, (places + STEP // 2) // STEP]))
    return numbers[(numbers >= 0) & (numbers * STEP < len(text))]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with known tags, each under the kind of data it shows, or under -1.
    Windows that cut through a match, or show an uncertain one, are left out."""
    for batch in slices(batches):
        found = []
        for text in batch.column("text").to_pylist():
            if not text or not _ANCHOR.search(text):
                continue
            tags = np.zeros(len(text) + 2 * WIDTH, np.int8)
            for (kind, start, end), certain in matches(text):
                if certain is not False:
                    tags[start + STEP // 2:end + STEP // 2] = 2 * kind + 2 if certain else -1
                    tags[start + STEP // 2] = 2 * kind + 1 if certain else -1
            numbers = _in_sight(text)
            for ids, shown in zip(_windows(text, numbers), tags[numbers[:, None] * STEP + np.arange(WIDTH)], strict=True):
                cut = shown[0] > 0 and shown[0] % 2 == 0
                if not cut and shown.min() >= 0:
                    found.append((int(shown.max() - 1) // 2 if shown.any() else -1, ids.tobytes(), shown.tobytes()))
        if found:
            kinds, ids, tags = zip(*found, strict=True)
            yield pa.record_batch([pa.array(kinds, pa.int32()), pa.array(ids), pa.array(tags)], ["kind", "ids", "tags"])


def learn(documents: DataFrame, examples: int = EXAMPLES) -> sequence_tagger.Weights | None:
    """A tagger trained on the certain cases in the documents: at most ``examples``
    different windows for each kind and as many without any, the choice made by a
    hash over all of them.  None if there is no certain case."""
    windows = tables.saved(documents.select("text").mapInArrow(_examples, "kind int, ids binary, tags binary"))
    chosen = [windows.filter(F.col("kind") == k).distinct().orderBy(F.xxhash64("ids"), "ids").limit(examples) for k in range(-1, len(KINDS))]
    rows = reduce(DataFrame.unionByName, chosen).toPandas().sort_values(["kind", "ids", "tags"])
    if rows.empty or rows["kind"].max() < 0:
        return None
    # Rare kinds are shown as often as the others.
    repeated = np.concatenate([np.resize(at, examples) for at in rows.reset_index().groupby("kind").indices.values()])
    ids, tags = (np.frombuffer(b"".join(rows[c]), kind).reshape(-1, WIDTH)[repeated] for c, kind in (("ids", np.uint8), ("tags", np.int8)))
    return sequence_tagger.train(ids, tags.astype(np.int64), 2 * len(KINDS) + 1)


def _tagged(texts: list[str], weights: sequence_tagger.Weights) -> list[np.ndarray]:
    """The tags of every character of the texts."""
    numbers = [_in_sight(t) for t in texts]
    tags = [np.zeros(len(t) + STEP, np.int8) for t in texts]
    waiting: list[tuple[int, int]] = []
    ids: list[np.ndarray] = []

    def read() -> None:
        middle = sequence_tagger.best_tags(weights, np.concatenate(ids))[:, STEP // 2:STEP // 2 + STEP]
        for (i, k), found in zip(waiting, middle, strict=True):
            tags[i][k * STEP:(k + 1) * STEP] = found
        waiting.clear()
        ids.clear()

    for i, own in enumerate(numbers):
        for cut in range(0, len(own), READ):
            part = own[cut:cut + READ]
            ids.append(_windows(texts[i], part))
            waiting += [(i, int(k)) for k in part]
            if len(waiting) >= READ:
                read()
    if waiting:
        read()
    return [x[:len(t)] for x, t in zip(tags, texts, strict=True)]


def _added(text: str, tags: np.ndarray, base: list[Span]) -> Iterator[Span]:
    """Spans that the tags show outside the certain ones."""
    taken = np.zeros(len(text) + 1, bool)
    for _, start, end in base:
        taken[start:end] = True
    kind = np.append((tags + 1) // 2, 0)
    starts = (kind > 0) & ((kind != np.insert(kind[:-1], 0, 0)) | (np.append(tags, 0) % 2 == 1))
    for start in np.flatnonzero(starts):
        end = start + 1
        while kind[end] == kind[start] and not starts[end]:
            end += 1
        if not taken[start:end].any() and _ANCHOR.search(text, start, end):
            yield int(kind[start]) - 1, int(start), int(end)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in sorted(spans))


def find(documents: DataFrame, weights: sequence_tagger.Weights | None) -> DataFrame:
    """One row per document: doc_id; n_email, n_ip, n_card and n_phone, the certain
    cases; base_sha256, the hash of their list; spans, all spans found, and n_added,
    those that the tagger added.

    Lists have ``kind:start:end`` in code points (end exclusive), by kind as in KINDS
    and then by start, with commas between them.  Null and empty texts have none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [[span for span, certain in matches(t) if certain] if _ANCHOR.search(t) else [] for t in texts]
            open_texts = [i for i, t in enumerate(texts) if _ANCHOR.search(t)] if shared.value else []
            added: dict[int, list[Span]] = {}
            for i, tags in zip(open_texts, _tagged([texts[i] for i in open_texts], shared.value) if open_texts else [], strict=True):
                added[i] = list(_added(texts[i], tags, base[i]))
            rows = [[sum(s[0] == k for s in own) for own in base] for k in range(len(KINDS))]
            yield pa.record_batch([
                batch.column("doc_id"), *[pa.array(r, pa.int64()) for r in rows],
                pa.array([sha256(_joined(own).encode()).hexdigest() for own in base]),
                pa.array([_joined(own + added.get(i, [])) for i, own in enumerate(base)]),
                pa.array([len(added.get(i, [])) for i in range(len(texts))], pa.int64()),
            ], ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _ROWS)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a tagger trained on the same documents."""
    documents = tables.read(spark, tables_dir, "documents")
    return find(documents, learn(documents))
