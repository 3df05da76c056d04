"""URL, web page and embedding operators on small made-up rows."""

import numpy as np
import pandas as pd

from advisory_lake.llm import embedding_dedup, url_rules


def test_rules_and_parts_of_urls(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x#y", "https://example.net", "http://b.net/x", "x://c.example.com/de/2",
            "x://c.example.com/fr/2", "http://q.org/fr/1", "http://notnet/fr/", "http://b.net/x"]
    found = {r.page_id: r for r in url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [found[i].rule for i in range(10)] == [None, None, "example.net/en/", None, "net/", "example.com/de/", None, "org/fr/", None, "net/"]
    assert (found[0].host, found[0].path, found[2].host, found[2].path) == ("", "", "a.example.net", "/en/1")
    assert [found[i].verdict for i in (2, 4, 5, 7)] == ["allow", "block", "block", "allow"]
    assert {r.verdict for r in found.values()} == {"allow", "block"}


def test_template_of_bad_pages_is_rejected(spark):
    rows = [("h", f"/shop/{i}", True) for i in range(40)] + [("h", f"/news/{i}", None) for i in range(40)]
    shares = {r.s0: r.bad_share for r in url_rules.templates(spark.createDataFrame(rows, "host string, path string, bad boolean")).collect()}
    assert shares["shop"] > 0.9 and shares["news"] < 0.1


def test_passes_find_close_pairs_in_a_large_label():
    """5,000 pairs just within reach among 100,000 vectors."""
    rng = np.random.default_rng(4)
    n, pairs, cosine = 100_000, 5000, embedding_dedup.MIN_COSINE + 0.001
    x = rng.normal(size=(n, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=(pairs, 64))
    aside -= (aside * x[:pairs]).sum(1, keepdims=True) * x[:pairs]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    x[pairs:2 * pairs] = cosine * x[:pairs] + np.sqrt(1 - cosine ** 2) * aside
    rows = pd.DataFrame({"vec_id": np.arange(n), "embedding": list(x.astype(np.float32)), "space": "1/64"})
    met = np.zeros(pairs, bool)
    for keyed in embedding_dedup._with_keys(embedding_dedup.passes_for(n))([rows]):
        place = np.empty(n, int)
        place[np.lexsort((keyed["vec_id"], keyed["key"]))] = np.arange(n)
        key, more = keyed["key"].to_numpy(), keyed["more"].to_numpy()
        differing = sum(np.bitwise_count(x[:pairs] ^ x[pairs:2 * pairs]) for x in (key, more))
        met |= (np.abs(place[:pairs] - place[pairs:2 * pairs]) <= embedding_dedup.WINDOW) & (differing <= embedding_dedup.most_differing())
    assert met.mean() > 0.995


def test_links_of_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = [centres[i % 20] + rng.normal(size=16) * rng.choice([0.05, 0.3]) for i in range(400)]
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, rows[0][1], None), (404, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array([r[1] for r in rows[:400]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(400) % 2
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    assert [found[i].n_links for i in range(400)] == (near.sum(1) - 1).tolist()
    smallest = np.arange(400)
    for _ in range(400):
        smallest = np.where(near, smallest[None], 400).min(1)
    assert [found[i].component_id for i in range(400)] == smallest.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(400, 405))
