"""Language identification by cross-parsing.

Each language is represented by a bounded sample of labelled text, indexed by
its suffix automaton.  A text is parsed greedily into the longest phrases that
occur in a language's sample; text of the same language needs few, long
phrases.  The number of phrases times the bits that point to a place in the
sample estimates the text's code length under that language (Ziv and Merhav's
cross-parsing entropy), and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.llm import tables, words

#: Labelled characters kept per language, taken in excerpts from documents
#: spread over the whole labelled set.
SAMPLE_CHARS = 60_000
EXCERPT_CHARS = 300
UNKNOWN = "und"
_PIECE = 256  # characters parsed in step; a longer text is parsed in pieces
_OTHER = 1  # class of letters that no sample holds; class 0 is a gap between words


def learn_samples(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Sample text per language from rows (doc_id, text, lang).

    Documents are chosen by a hash of their id at a rate set by each
    language's document count, so at most about ``sample_chars`` characters
    per language reach the driver.
    """
    wanted = max(1, sample_chars // EXCERPT_CHARS)
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rates = labelled.filter(F.col("lang").isNotNull()).groupBy("lang").agg((F.lit(wanted) / F.count("*")).alias("rate"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    picked = (usable.join(F.broadcast(rates), "lang").filter(place < F.col("rate"))
              .select("lang", "doc_id", F.substring("text", 1, EXCERPT_CHARS).alias("excerpt")))
    samples: dict[str, list[str]] = {}
    for row in picked.orderBy("lang", "doc_id").collect():
        samples.setdefault(row.lang, []).append(row.excerpt)
    return {lang: " ".join(parts) for lang, parts in sorted(samples.items())}


def suffix_automaton(symbols: np.ndarray, alphabet: int) -> np.ndarray:
    """Transition table (state, symbol) of the automaton that accepts exactly
    the substrings of ``symbols``; -1 where a longer match ends."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols.tolist():
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    table = np.full((len(moves), alphabet), -1, np.int32)
    for state, out in enumerate(moves):
        for c, target in out.items():
            table[state, c] = target
    return table


class CrossParser:
    """Code lengths of texts under each language's sample."""

    def __init__(self, samples: Mapping[str, str]):
        self.languages = sorted(samples)
        letters = sorted({c for s in samples.values() for c in s.lower() if c.isalpha()})
        self.classes = _letter_classes(letters)
        self.tables, self.bits = [], []
        for lang in self.languages:
            symbols = self._symbols(samples[lang])[0]
            self.tables.append(suffix_automaton(symbols, len(letters) + 2))
            self.bits.append(np.log2(max(2, len(symbols))))

    def _symbols(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Letter classes of a text with each run of other characters as one
        gap, and the position each came from."""
        raw = self.classes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        keep = np.ones(len(raw), bool)
        keep[1:] = (raw[1:] != 0) | (raw[:-1] != 0)
        at = np.flatnonzero(keep)
        return raw[at], at

    def code_lengths(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per (text, language), and each text's number of letters."""
        joined = "\n".join(texts)
        symbols, at = self._symbols(joined)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        row = np.searchsorted(starts, at, "right") - 1
        first = words.spans(row, len(texts))
        sizes = np.diff(first)
        letters = np.bincount(row[symbols != 0], minlength=len(texts))
        # Pieces of equal length side by side, longest first, parsed in step.
        pieces = -(-sizes // _PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = first[owner] + number * _PIECE
        length = np.minimum(_PIECE, first[owner + 1] - begin)
        order = np.argsort(-length, kind="stable")
        owner, begin, length = owner[order], begin[order], length[order]
        active = np.searchsorted(-length, -np.arange(_PIECE), "left")
        out = np.zeros((len(texts), len(self.languages)))
        states = np.zeros((len(self.languages), len(owner)), np.int32)
        phrases = np.zeros((len(self.languages), len(owner)), np.int32)
        for step in range(_PIECE):
            n = active[step]
            if n == 0:
                break
            symbol = symbols[begin[:n] + step]
            for k, table in enumerate(self.tables):
                state = table[states[k, :n], symbol]
                ended = np.flatnonzero(state < 0)
                phrases[k, ended] += 1
                state[ended] = np.maximum(table[0, symbol[ended]], 0)
                states[k, :n] = state
        for k, bits in enumerate(self.bits):
            out[:, k] = np.bincount(owner, phrases[k] + 1, len(texts)) * bits
        return out, letters


def _letter_classes(letters: list[str]) -> np.ndarray:
    """Class of every code point: 0 for what is no letter."""
    classes = np.fromiter((_OTHER if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint16, 0x110000)
    for k, letter in enumerate(letters):
        for form in (letter, letter.upper()):
            if len(form) == 1:
                classes[ord(form)] = k + 2
    return classes


def predict(documents: DataFrame, samples: Mapping[str, str]) -> DataFrame:
    """doc_id, lang_pred and score for rows (doc_id, text).

    ``score`` is the winner's share of the total probability when a code of b
    bits counts as 2^-b.  Texts that are null or hold no letter, and all texts
    when no language was learned, get ``und`` with score 0.  Of languages with
    equal code lengths the first by name wins.
    """
    samples = dict(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = CrossParser(samples) if samples else None
        for batch in words.slices(batches):
            langs, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if parser:
                bits, letters = parser.code_lengths(batch.column("text").fill_null("").to_pylist())
                best = bits.argmin(1)
                share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                scores = np.where(letters > 0, share, 0.0)
                langs = [parser.languages[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)],
                                  ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the four fifths of
    labelled documents that are not held out (by a checksum of their id)."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    samples = learn_samples(documents.filter(~held_out))
    return predict(documents, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
