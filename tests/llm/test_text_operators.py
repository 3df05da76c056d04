"""Language, quality, line, passage, mixing and segmentation operators on small
made-up rows, with nulls, empty texts, repeats and extra columns among them."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from advisory_lake.llm import language_id, line_dedup, mixing, near_dedup, passage_dedup, quality_rules, sampled_pieces

SYLLABLES = {"aa": ["ka", "mo", "ti", "ru", "se"], "bb": ["plo", "gre", "stu", "vri", "dwa"]}


def sentence(rng, n, lang="aa"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    texts = [sentence(rng, 80, "aa" if i % 2 else "bb") for i in range(60)]
    texts[10] = texts[3]
    texts[11] = texts[3] + " ka mo"
    shared = sentence(rng, 60)
    texts[20] = texts[20] + " " + shared + " " + texts[21]
    texts[22] = texts[23][:100] + " " + shared + " " + texts[24]
    texts[30:34] = [None, "", " \n\t ", "12 !!"]
    texts[40] = "first line with quite a few words in it for sure\n" + texts[40]
    texts[41] = texts[41] + "\nfirst line with quite a few words in it for sure\nka"
    rows = [(i, t, None if i % 7 == 0 else "aa" if i % 2 else "bb", "s", 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, bucket string").repartition(5)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_language_of_unseen_texts(documents):
    samples = language_id.learn_samples(documents.filter("doc_id < 30"))
    found = by_id(language_id.predict(documents, samples))
    assert len(found) == 60
    assert all(found[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(34, 60) if i not in (40, 41))
    assert [found[i].lang_pred for i in range(30, 34)] == ["und"] * 4
    assert {r.lang_pred for r in language_id.predict(documents, {}).collect()} == {"und"}


def test_quality_counts_equal_brute_force(documents):
    def counts(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        at = defaultdict(list)
        for i in range(len(w) - 4):
            at[tuple(w[i:i + 5])].append(i)
        covered = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)

    found = by_id(quality_rules.judge(documents))
    for r in documents.collect():
        f = found[r.doc_id]
        assert (f.n_words, f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words) == counts(r.text)
        assert f.kept is not None and not (f.kept and f.base_failed)
    assert quality_rules.judge(documents.limit(0)).count() == 0


def test_later_copies_of_lines_go(documents):
    found = by_id(line_dedup.dedupe(documents))
    assert found[40].text.startswith("first line") and "first line" not in found[41].text
    assert found[41].text.endswith("\nka") and found[41].bucket == "x"
    assert found[10].text == "" and found[3].n_deleted_lines == 0
    assert found[30].text is None and found[32].text == " \n\t "
    assert line_dedup.dedupe(documents.limit(0)).count() == 0


def test_near_copies_are_cut_alike(spark):
    """Lines of a group of near copies stay in all its documents, except those that
    another document has first."""
    rng = random.Random(13)
    lines = [sentence(rng, 15) for _ in range(8)]
    texts = ["\n".join([lines[0], sentence(rng, 40)]), "\n".join(lines), "\n".join([*lines[:7], lines[7] + " ka", lines[2]]), "\n".join(lines[3:5])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = spark.createDataFrame([(0, 0), (1, 1), (2, 1), (3, 3)], "doc_id long, component_id long")
    found = by_id(line_dedup.dedupe(rows, groups))
    assert [found[i].text for i in range(4)] == [texts[0], "\n".join(lines[1:]), "\n".join([*lines[1:7], lines[7] + " ka"]), ""]
    assert by_id(line_dedup.dedupe(rows))[2].text == lines[7] + " ka"


def test_extra_columns_may_have_any_name(documents):
    names = ["_id", "copies", "row", "gone", "kept", "component_id", "grp"]
    rows = documents.select("*", *[documents.bucket.alias(n) for n in names])
    marked = documents.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality", "0 AS toxic")
    for result in (line_dedup.dedupe(rows).drop("n_deleted_lines"), quality_rules.keep_good(rows), near_dedup.keep_one_of_each(rows), mixing.keep_mixed(rows, marked)):
        assert result.columns == rows.columns
        assert {tuple(r[n] for n in names) for r in result.collect()} == {("x",) * len(names)}


def test_near_copies_form_groups(documents):
    found = by_id(near_dedup.near_duplicates(documents))
    groups = Counter(r.component_id for r in found.values())
    assert {i for i, r in found.items() if r.component_id == 3} == {3, 10, 11}
    assert groups[3] == 3 and max(n for g, n in groups.items() if g != 3) == 1
    assert found[10].copy_of == 3 and sum(r.kept for r in found.values()) == 58
    assert near_dedup.near_duplicates(documents.limit(0)).count() == 0


def test_groups_around_the_limit_equal_brute_force(spark):
    """Copies with a few words changed, so that many pairs lie near the limit,
    some of texts that repeat themselves."""
    rng = random.Random(8)
    texts = []
    for group in range(4):
        base = sentence(rng, 100).split()
        if group % 2:
            base = base[:60] + base[:40]
        for _ in range(40):
            changed = list(base)
            for at in rng.sample(range(100), rng.randint(0, 4)):
                changed[at] = f"w{rng.random()}"
            texts.append(" ".join(changed))
    weights = [Counter(zip(*[t.split()[k:] for k in range(5)], strict=False)) for t in texts]

    def similarity(a, b):
        p, q = ({k: n / sum(w.values()) for k, n in w.items()} for w in (a, b))
        return sum(1 / sum(max(p.get(j, 0) / p[i], q.get(j, 0) / q[i]) for j in p.keys() | q.keys()) for i in p.keys() & q.keys())

    group = list(range(len(texts)))
    for i, a in enumerate(weights):
        for j in range(i - i % 40, i):
            if group[i] != group[j] and similarity(a, weights[j]) >= 0.8 - 1e-12:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = by_id(near_dedup.near_duplicates(rows))
    assert [found[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) > 4


def test_shared_passages_are_found(documents):
    found = passage_dedup.repeated_passages(documents).collect()
    assert {r.doc_id for r in found} >= {3, 10, 11, 20, 22}
    assert {30, 31, 32, 33, 50, 51}.isdisjoint(r.doc_id for r in found)
    first = defaultdict(int)
    for r in found:
        first[r.class_id] += r.kept
    assert set(first.values()) == {1}


@pytest.mark.parametrize("widths", [(6, 6), (12, 12), (7, 11)])
def test_shared_passages_are_found_in_short_lines(spark, widths):
    """Each pair of texts shares 60 words in other surroundings, in lines of the given widths."""
    rng = random.Random(9)

    def wrapped(text, width):
        w = text.split()
        return "\n".join(" ".join(w[i:i + width]) for i in range(0, len(w), width))

    texts = []
    for _ in range(100):
        shared = sentence(rng, 60)
        texts += [wrapped(f"{sentence(rng, rng.randint(20, 40))} {shared} {sentence(rng, 30)}", width) for width in widths]
    found = passage_dedup.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len({r.doc_id for r in found if not r.kept}) >= 95


def test_paragraphs_at_the_limit_share_a_bucket():
    """Pairs of lists with 8 of 10 different shingles in common."""
    rng = np.random.default_rng(12)
    n = 5000
    shingles = rng.integers(-2**31, 2**31, (n, 10)).astype(np.int32)
    lists = np.stack([shingles[:, :9], shingles[:, 1:]], 1).reshape(-1, 9)
    batch = pa.record_batch([pa.array(np.arange(2 * n)), pa.array(lists.tolist(), pa.list_(pa.int32()))], ["paragraph", "shingles"])
    keys = np.stack([b.column("bucket").to_numpy() for b in passage_dedup._buckets([batch])])
    assert (keys[:, ::2] == keys[:, 1::2]).any(0).mean() > 0.99


def test_a_shared_line_is_found_whole(spark):
    rng = random.Random(10)
    line = sentence(rng, 24)
    texts = [f"{sentence(rng, 30)}\n{sentence(rng, 3)}\n{line}\n{sentence(rng, 2)}\n{sentence(rng, 30)}" for _ in range(2)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {w for r in found if not r.kept for w in range(r.start, r.start + r.n_words)} == set(range(33, 57))


def test_mixing_meets_targets(spark, documents):
    marked = documents.selectExpr("doc_id", "text", "CASE WHEN doc_id % 2 = 1 THEN 'good' ELSE 'poor' END AS domain")
    found = by_id(mixing.mix(documents, marked, {"good": 0.8, "poor": 0.2}))
    good, poor = (sum(r.rate * r.n_words * r.membership[k] for r in found.values()) for k in (0, 1))
    assert good / (good + poor) == pytest.approx(0.8, abs=0.01)
    assert found[30].copies == 0 and len(found) == 60
    assert {r.copies for r in mixing.mix(documents, marked.limit(0)).collect()} == {0, 1}


@pytest.mark.parametrize(("poor_of_ten", "targets"), [(5, {"good": 0.8, "poor": 0.2}), (9, {"good": 0.5, "poor": 0.5})])
def test_copies_meet_targets(spark, poor_of_ten, targets):
    rng = random.Random(11)
    domains = ["poor" if i % 10 < poor_of_ten else "good" for i in range(3000)]
    rows = [(i, sentence(rng, 30, "aa" if d == "good" else "bb"), d) for i, d in enumerate(domains)]
    marked = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    words = Counter()
    for r in mixing.mix(marked.drop("domain"), marked, targets).collect():
        words[domains[r.doc_id]] += r.copies * r.n_words
    assert {d: n / words.total() for d, n in words.items()} == pytest.approx(targets, abs=0.04)


def test_pieces_round_trip_and_repeat(spark):
    vocabulary = sampled_pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], sampled_pieces.MODEL_FILE))
    texts = [None, "", " ", "two  words ", "line\nbreak\r\n", "literal ▁ and \U0001f9ff rare", "x" * 3000, "same text", "same text"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    once, again = (by_id(sampled_pieces.segment(df, vocabulary)) for df in (rows, rows.repartition(3)))
    assert once == again and all(r.lossless for r in once.values())
    assert once[0].n_pieces == once[1].n_pieces == 0


def test_pieces_are_drawn_by_the_product_of_their_weights():
    pieces = [" ", "a", "b", " a", "ab", "ba", " ab", "bab"]
    lattices = sampled_pieces.Lattices(sampled_pieces.Vocabulary(pieces, len(pieces)))

    def ways(text):
        if not text:
            yield (), 1.0
        for i, piece in enumerate(pieces):
            if text.startswith(piece):
                yield from (((i, *rest), weight * lattices.weight[piece]) for rest, weight in ways(text[len(piece):]))

    expected = dict(ways(" abab"))
    n = 20_000
    ids, cut = sampled_pieces.encode(["abab"] * n, np.arange(n), lattices, len(pieces))
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(cut, cut[1:], strict=False))
    assert drawn.keys() == expected.keys()
    for way, weight in expected.items():
        assert drawn[way] / n == pytest.approx(weight / sum(expected.values()), abs=0.015)


def test_paragraphs_of_a_crowded_bucket_are_linked_without_all_pairs(spark, monkeypatch):
    """Made-up shingle lists in one bucket: few are similar, and none to most others."""
    rng, sets = np.random.default_rng(4), []
    for _ in range(60):
        one = rng.choice(200, 20, replace=False).tolist()
        sets += [one, [*one[1:], 1000], [*one[2:], 1000, 1001]]
    shingles = spark.createDataFrame(list(enumerate(sets)), "doc_id long, text array<int>")
    saved, measured = near_dedup.tables.saved, []

    def noted(df):
        if "distance" in df.columns:
            measured.append(df.count())
        return saved(df)

    monkeypatch.setattr(near_dedup.tables, "saved", noted)
    links = near_dedup.links(shingles, shingles.selectExpr("0L AS bucket", "doc_id AS item"), 0.8, passage_dedup._distances, passage_dedup._similar).collect()
    assert measured == [len(sets) - 1]
    assert all(len({*sets[r.u]} & {*sets[r.v]}) >= 0.8 * len({*sets[r.u]} | {*sets[r.v]}) for r in links)
    group = list(range(len(sets)))
    for r in links:
        group = [group[r.u] if g == group[r.v] else g for g in group]
    assert len(set(group)) == 60 and all(group[k] == group[k + 1] == group[k + 2] for k in range(0, len(sets), 3))
