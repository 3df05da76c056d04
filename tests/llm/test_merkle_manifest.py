"""Merkle manifest against a plain version on made-up rows."""

from collections import defaultdict
from hashlib import sha256

import numpy as np

from advisory_lake.llm import merkle_manifest as merkle


def plain_hash(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and, per leaf, the runs on its way with its place in them."""
    ways = [[] for _ in leaves]
    nodes, under = list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    ways[leaf].append(([nodes[j] for j in run], k - run[0]))
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
        nodes = [plain_hash(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], ways


def plain_leaf(row):
    return plain_hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def test_equals_a_plain_tree(spark):
    rows = [(i, "big" if i % 40 else None, None if i % 3 else "en", i % 7, f"Text Ä {i}", "x") for i in range(4500)]
    rows += [(9000, "alone", "en", 1, "One", "x"), (9001, "", "en", None, None, "x"), (9002, "", None, 0, "", "x")]
    rows += [(9100 + i, "seventeen", "en", 1, "B", "x") for i in range(17)]
    schema = "doc_id long, source string, lang string, n_chars int, text string, tree string"
    copy = [(*r[:4], r[4].lower() if r[4] and r[0] % 5 == 0 else r[4], r[5]) for r in rows if r[0] != 9100]
    found = {r.doc_id: r for r in merkle.verify(merkle.build(spark.createDataFrame(rows, schema).repartition(7)),
                                                spark.createDataFrame(copy, schema)).collect()}
    by_source = defaultdict(list)
    for r in sorted(rows):
        by_source[(r[1] is not None, r[1] or "")].append(r)
    trees = {s: plain_tree([plain_leaf(r) for r in found_rows]) for s, found_rows in sorted(by_source.items())}
    root, tops = plain_tree([t[0] for t in trees.values()])
    copies = {r[0]: r for r in copy}
    assert len(found) == len(rows)
    for (source, (subroot, ways)), top in zip(trees.items(), tops, strict=True):
        for r, way in zip(by_source[source], ways, strict=True):
            f = found[r[0]]
            beside = [d for run, at in way + top for k, d in enumerate(run) if k != at]
            assert (f.leaf, f.subroot, f.root, f.proof_sha256) == (plain_leaf(r), subroot, root, plain_hash(*beside))
            digest = plain_leaf(copies[r[0]]) if r[0] in copies else None
            for run, at in way + top if digest else []:
                digest = plain_hash(*run[:at], digest, *run[at + 1:])
            assert (f.folded_root, f.verified) == (digest, digest == root)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, source string, lang string, n_chars int, text string")
    r = merkle.verify(merkle.build(one), one).first()
    assert r.leaf == r.subroot == r.root == r.folded_root and r.proof_sha256 == plain_hash("") and r.verified
    assert merkle.verify(merkle.build(one.limit(0)), one).count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = spark.createDataFrame([(1, "s", "en", 1, "a")] * 3 + [(1, "s", "en", 1, "b")],
                                 "doc_id long, source string, lang string, n_chars int, text string")
    found = merkle.verify(merkle.build(rows), rows).collect()
    assert len(found) == 4 and all(r.verified for r in found)


def test_addresses_are_a_permutation_that_keeps_subtrees_together():
    for height in range(1, 5):
        places = np.concatenate([merkle.address(height, d, np.arange(16 ** d)) for d in range(height)])
        assert sorted(places) == list(range(merkle.tree_size(height)))
    under = np.concatenate([merkle.address(4, 2, np.array([5])), merkle.address(4, 3, np.arange(80, 96))])
    assert sorted(under) == list(range(min(under), min(under) + 17))
