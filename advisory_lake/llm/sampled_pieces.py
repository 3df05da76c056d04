"""Sampled SentencePiece segmentation, and lossless decoding.

A text has many segmentations into the vocabulary's pieces.  Instead of always
the same one, each document gets a random one, drawn in proportion to the
product of its pieces' weights, which makes models robust to how words are cut
(subword regularisation).  The draw is exact: a forward pass over the lattice
of pieces adds up the weight of all segmentations of every prefix, and a
backward pass picks piece after piece from the end by those sums.  Its random
numbers derive from the document's id and the place in the text, so a rerun
gives the same pieces.

No piece holds a space or a line break after its first letter, so words are
separate lattices.  The forward pass runs once per distinct word; the backward
pass runs for all words of a batch together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.llm import tables, words

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Exponent of the piece weights: small values flatten the distribution, large
#: ones approach the single best segmentation.
SHARPNESS = 1.0
#: Lattice edges kept for reuse by a Python worker.
CACHED_EDGES = 4_000_000
#: Leaves the first 16 bits of a hash.
PREFIX_SHIFT = np.uint64(48)
_WORD = re.compile(r"\n| +[^ \n]*|[^ \n]+")


class Vocabulary(NamedTuple):
    """Piece texts by id (spaces as spaces) and the id of byte 0."""

    pieces: list[str]
    first_byte: int


def load_vocabulary(model_file: str) -> Vocabulary:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [model.id_to_piece(i) for i in range(model.vocab_size())]
    usable = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(len(texts))]
    return Vocabulary([t.replace(SPACE, " ") if ok else "" for t, ok in zip(texts, usable, strict=True)],
                      next(i for i in range(len(texts)) if model.is_byte(i)))


class Lattices:
    """Lattices of the words met so far, as one table of edges.

    Node b + e of a word stands for its first e characters.  The edges into a
    node lie side by side from ``first_edge`` on, with cumulative shares up to
    1, longer pieces first, since those are drawn most.  A character that no
    piece covers has an edge of its own, with the negative code point instead
    of a piece.
    """

    def __init__(self, vocabulary: Vocabulary, sharpness: float = SHARPNESS):
        texts = [t for t in vocabulary.pieces if t]
        self.longest = max(map(len, texts))
        # Pieces are listed by frequency, so Zipf's law gives their weights.
        weights = (np.arange(len(texts) + 1) + 10.0) ** -sharpness
        self.weight, self.rare = dict(zip(texts, weights.tolist(), strict=False)), weights[-1]
        by_size: dict[int, list[tuple[int, float, int]]] = {}
        for piece, text in enumerate(vocabulary.pieces):
            if text:
                points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                by_size.setdefault(len(text), []).append((int(list(_run_hashes(points, len(text)))[-1][-1]), self.weight[text], piece))
        self.pieces = {n: [np.array(x, kind) for x, kind in zip(zip(*sorted(rows), strict=True), (np.uint64, float, np.int32), strict=True)]
                       for n, rows in by_size.items()}
        # Most runs of characters are no piece; their hashes' first bits tell.
        self.prefixes = {n: np.bincount((hashes >> PREFIX_SHIFT).astype(np.int64), minlength=1 << 16) > 0
                         for n, (hashes, _, _) in self.pieces.items()}
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.base = self.end = np.zeros(0, np.int64)
        self.edges = [np.zeros(0, np.float32), np.zeros(0, np.int32), np.zeros(0, np.int8)]
        self.first_edge = np.zeros(0, np.int32)

    def add(self, new: list[str]) -> None:
        """The forward pass over the lattices of new words, side by side."""
        points = np.frombuffer("".join(new).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(w) for w in new])
        base = np.cumsum(sizes + 1) - sizes - 1
        offset = np.arange(len(points)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # Characters in order of their place in the word, which is the order of
        # the pass; column longest - n holds the piece of n characters.
        order = np.argsort(offset, kind="stable")
        cut = np.searchsorted(offset[order], np.arange(sizes.max() + 1))
        line = np.empty(len(points), np.int64)
        line[order] = np.arange(len(points))
        share = np.zeros((len(points), self.longest))
        piece = np.zeros((len(points), self.longest), np.int32)
        for size, ending in enumerate(_run_hashes(points, self.longest), 1):
            if size not in self.pieces:
                continue
            hashes, weights, ids = self.pieces[size]
            at = np.flatnonzero(self.prefixes[size][(ending >> PREFIX_SHIFT).astype(np.int64)] & (offset >= size - 1))
            k = np.minimum(np.searchsorted(hashes, ending[at]), len(hashes) - 1)
            hit = hashes[k] == ending[at]
            to, k = line[at[hit]], k[hit]
            share[to, self.longest - size], piece[to, self.longest - size] = weights[k], ids[k]
        rare = share[:, -1] == 0
        share[rare, -1], piece[rare, -1] = self.rare, -points[order[rare]].astype(np.int32)
        used = share > 0
        node = (np.repeat(base, sizes) + offset + 1)[order]
        total = np.zeros(len(points) + len(new))
        total[base] = 1.0
        for end, (a, b) in enumerate(zip(cut, [*cut[1:], len(points)], strict=True), 1):
            reach = min(end, self.longest)
            before = node[a:b, None] - np.arange(reach, 0, -1)
            sums = np.cumsum(share[a:b, -reach:] * total[before], axis=1)
            total[node[a:b]] = sums[:, -1]
            share[a:b, -reach:] = sums / sums[:, -1:]
            if end % self.longest == 0:  # only ratios within a piece's reach matter
                recent = node[a:b, None] - np.arange(self.longest)
                total[recent] /= total[recent].max(1, keepdims=True)
        share[:, -1] = 1.0
        where, column = np.nonzero(used)
        fresh = (share[used].astype(np.float32), piece[used], (self.longest - column).astype(np.int8))
        n_nodes, n_edges = len(self.first_edge), len(self.edges[0])
        first = np.zeros(len(total), np.int32)
        first[node] = n_edges + np.searchsorted(where, np.arange(len(points)))
        self.first_edge = np.concatenate([self.first_edge, first])
        self.edges = [np.concatenate(pair) for pair in zip(self.edges, fresh, strict=True)]
        self.number.update(zip(new, range(len(self.base), len(self.base) + len(new)), strict=True))
        self.base = np.concatenate([self.base, n_nodes + base])
        self.end = np.concatenate([self.end, n_nodes + base + sizes])

    def draw(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """For each node the edge into it whose share holds the chance (0 to
        under 1)."""
        shares, edge = self.edges[0], self.first_edge[node]
        over = np.flatnonzero(shares[edge] <= chance)
        while len(over):
            edge[over] += 1
            over = over[shares[edge[over]] <= chance[over]]
        return edge


def _run_hashes(points: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For 1, 2, ... code points: hash of as many that end at each place (of
    fewer, near the start)."""
    out, mixed = np.zeros(len(points), np.uint64), words.mix(points.astype(np.uint64) + np.uint64(1))
    for k in range(longest):
        if k < len(points):
            out[k:] += mixed[:len(points) - k] * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 2**64))
        yield out


def encode(texts: list[str], keys: np.ndarray, lattices: Lattices, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and where each text's begin."""
    if len(lattices.edges[0]) > CACHED_EDGES:
        lattices.clear()
    found = [_WORD.findall(" " + text) if text else [] for text in texts]
    counts = [len(f) for f in found]
    flat = list(chain.from_iterable(found))
    if not flat:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    if new := list(set(flat) - lattices.number.keys()):
        lattices.add(new)
    word = np.fromiter(map(lattices.number.__getitem__, flat), np.int64, len(flat))
    base, node = lattices.base[word], lattices.end[word]
    _, piece, back = lattices.edges
    row = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    seed = words.mix(words.mix(keys.astype(np.int64).view(np.uint64) + np.uint64(7))[row] + place.astype(np.uint64))
    alive, steps, drawn = np.arange(len(row)), np.zeros(len(row), np.int64), []
    while len(alive):
        noise = words.mix(seed[alive] + np.uint64((len(drawn) + 1) * 0x9E3779B97F4A7C15 % 2**64))
        edge = lattices.draw(node[alive], (noise >> np.uint64(40)).astype(np.float32) / np.float32(2**24))
        drawn.append((alive, piece[edge]))
        steps[alive] += 1
        node[alive] -= back[edge]
        alive = alive[node[alive] > base[alive]]
    stop = np.cumsum(steps)
    ids = np.zeros(stop[-1], np.int32)
    for k, (at, chosen) in enumerate(drawn):
        ids[stop[at] - 1 - k] = chosen
    sizes = np.bincount(row, steps, len(texts)).astype(np.int64)
    if (ids < 0).any():
        ids, sizes = _spell_out(ids, np.repeat(np.arange(len(texts)), sizes), len(texts), first_byte)
    return ids, np.concatenate([[0], np.cumsum(sizes)])


def _spell_out(ids: np.ndarray, row: np.ndarray, n: int, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
    """Negative code points replaced by the pieces of their UTF-8 bytes."""
    spelled = {int(c): [first_byte + b for b in chr(-c).encode("utf-8")] for c in np.unique(ids[ids < 0])}
    length = np.ones(len(ids), np.int64)
    for c, parts in spelled.items():
        length[ids == c] = len(parts)
    out, first = np.repeat(ids, length), np.cumsum(length) - length
    for c, parts in spelled.items():
        at = first[ids == c]
        for k, part in enumerate(parts):
            out[at + k] = part
    return out, np.bincount(row, length, n).astype(np.int64)


def decode(ids: np.ndarray, spellings: list[bytes]) -> str:
    """The text that pieces spell, without the space put before it."""
    return b"".join([spellings[i] for i in ids.tolist()])[1:].decode("utf-8")


def segment(documents: DataFrame, vocabulary: Vocabulary, sharpness: float = SHARPNESS) -> DataFrame:
    """doc_id, pieces (sampled piece ids), n_pieces and lossless (whether
    decoding them gives the text back) per document.  Null and empty texts have
    no pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(vocabulary, sharpness)
        first = vocabulary.first_byte
        spellings = [t.encode("utf-8") for t in vocabulary.pieces]
        spellings[first:first + 256] = [bytes([b]) for b in range(256)]
        for batch in words.slices(batches):
            texts = batch.column("text").fill_null("").to_pylist()
            ids, cut = encode(texts, batch.column("doc_id").to_numpy(), lattices, first)
            same = [decode(ids[a:b], spellings) == t for a, b, t in zip(cut, cut[1:], texts, strict=False)]
            yield pa.record_batch([
                batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(cut.astype(np.int32)), pa.array(ids)),
                pa.array(np.diff(cut)), pa.array(same)], ["doc_id", "pieces", "n_pieces", "lossless"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, pieces array<int>, n_pieces long, lossless boolean")


def segment_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sampled pieces of every document.  ``tokenizer_dir`` holds the
    vocabulary file; by default the folder that TOKENIZER_DIR names."""
    return segment(tables.read(spark, tables_dir, "documents"), default_vocabulary(tokenizer_dir))


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return load_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
