"""Personal data in made-up texts; all addresses and numbers are invented for the tests."""

import random
import re
from hashlib import sha256

import numpy as np

from advisory_lake.llm import personal_data, sequence_tagger

KINDS = ("email", "ip", "card", "phone")


def plain_spans(text):
    """The patterns as stated, without any shortcut."""
    found = []
    for k, pattern in enumerate((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                 r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            fits = (True, all(int(p) <= 255 for p in m[0].split(".")) if k == 1 else True,
                    16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, 8 <= len(digits) <= 15)[k]
            if fits:
                found.append(f"{KINDS[k]}:{m.start()}:{m.end()}")
    return ",".join(found)


def some_texts(rng, n):
    """Words with invented personal data among them, and where cards with a wrong checksum stand."""
    def digits(k):
        return "".join(rng.choices("0123456789", k=k))

    texts, wrong = [], []
    for _ in range(n):
        parts, places = [], []
        for _ in range(rng.randint(5, 25)):
            pick = rng.random()
            part = ("".join(rng.choices("etaoinshr", k=rng.randint(2, 9))) if pick > 0.3 else rng.choice([digits(1), digits(2), f"v{digits(1)}.{digits(1)}"]) if pick > 0.25
                    else f"ab.{digits(2)}@mail{digits(1)}.example.com" if pick > 0.2
                    else ".".join(str(rng.randint(0, 255)) for _ in range(4)) if pick > 0.15
                    else f"+1 ({digits(3)}) 555-{digits(4)}" if pick > 0.1 else digits(16))
            if len(part) == 16 and part.isdigit() and not personal_data.luhn(part):
                places.append(sum(map(len, parts)) + 3 * len(parts))
            parts.append(part)
        texts.append(" , ".join(parts))
        wrong.append(places)
    return texts, wrong


def test_patterns_equal_plain_ones():
    rng = random.Random(3)
    texts = ["".join(rng.choices("a@.1234 -+()\n", k=60)) for _ in range(3000)]
    texts += [".".join(str(rng.randint(0, 300)) for _ in range(9)) + "@b.c@d.e" for _ in range(50)] + some_texts(rng, 300)[0]
    for text in texts:
        base = [span for span, certain in personal_data.matches(text) if certain]
        assert personal_data._joined(base) == plain_spans(text)


def test_gradient_equals_differences():
    rng = np.random.default_rng(1)
    weights = {k: w.astype(float) for k, w in sequence_tagger.new_weights(5, rng).items()}
    ids, tags = rng.integers(0, 130, (3, 7)), rng.integers(0, 5, (3, 7))
    _, gradient = sequence_tagger.loss_and_gradient(weights, ids, tags)
    for name, w in weights.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), w.shape)
        ends = []
        for step in (1e-4, -1e-4):
            w[at] += step
            ends.append(sequence_tagger.loss_and_gradient(weights, ids, tags)[0])
            w[at] -= step
        assert abs((ends[0] - ends[1]) / 2e-4 - gradient[name][at]) < 1e-3 * max(1, abs(gradient[name][at]))


def test_best_tags_equal_trying_all():
    rng = np.random.default_rng(2)
    weights = sequence_tagger.new_weights(3, rng)
    weights["next"] = rng.standard_normal((3, 3)).astype(np.float32)
    ids = rng.integers(0, 130, (4, 5))
    losses = {tags: [sequence_tagger.loss_and_gradient(weights, ids[i:i + 1], np.array([tags]))[0] for i in range(4)]
              for tags in np.ndindex(3, 3, 3, 3, 3)}
    assert [tuple(t) for t in sequence_tagger.best_tags(weights, ids)] == [min(losses, key=lambda t: losses[t][i]) for i in range(4)]


def test_tagger_finds_unseen_cases(spark):
    """Trained on some texts, the tagger finds card numbers with a wrong checksum in
    others and leaves plain text alone."""
    schema = "doc_id long, text string, spans string"
    learnt, _ = some_texts(random.Random(4), 400)
    weights = personal_data.learn(spark.createDataFrame([(i, t, "") for i, t in enumerate(learnt)], schema))
    texts, wrong = some_texts(random.Random(5), 200)
    texts += [None, "", "only words here", "chapter 12 of version 3.4", "x" * 5000 + " 7"]
    found = {r.doc_id: r for r in personal_data.find(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], schema), weights).collect()}
    assert len(found) == len(texts)
    spans = {i: r.spans.split(",") for i, r in found.items()}
    expected = [(i, f"card:{at}:{at + 16}") for i, places in enumerate(wrong) for at in places]
    assert np.mean([s in spans[i] for i, s in expected]) > 0.95
    assert sum(r.n_added for r in found.values()) < 1.1 * len(expected)
    for i, text in enumerate(texts):
        base = plain_spans(text or "")
        assert found[i].base_sha256 == sha256(base.encode()).hexdigest() and set(filter(None, base.split(","))) <= set(spans[i])
    assert [found[i].spans for i in range(200, 205)] == [""] * 5


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, None), (2, "no such data")], "doc_id long, text string")
    assert personal_data.learn(rows) is None and personal_data.learn(rows.limit(0)) is None
    assert [r.spans for r in personal_data.find(rows, None).collect()] == ["", ""]
    assert personal_data.find(rows.limit(0), None).count() == 0
