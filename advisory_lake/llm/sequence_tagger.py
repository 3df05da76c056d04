"""A tagger for short texts, character by character: a bidirectional LSTM whose
scores feed a conditional random field (CRF), in numpy.

The LSTM reads a text once from each end and scores every tag for every
character; the CRF adds scores for pairs of neighbouring tags, so the best
sequence is found as a whole.  Both are trained together by the likelihood of
the known tag sequences.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 32
BATCH = 64
STEPS = 400
RATE = 0.01
#: Symbols: ASCII with all digits as one, other code points, and the space around a text.
OTHER, AROUND = 128, 129
_SYMBOLS = np.arange(130, dtype=np.uint8)
_SYMBOLS[48:58] = 48

Weights = dict[str, np.ndarray]


def symbols(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _SYMBOLS[np.minimum(points, OTHER)]


def new_weights(n_tags: int, rng: np.random.Generator) -> Weights:
    def draw(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    weights = {"symbol": draw(2, len(_SYMBOLS), 4 * HIDDEN, scale=0.3), "state": draw(2, HIDDEN, 4 * HIDDEN, scale=HIDDEN ** -0.5),
               "tag": draw(2 * HIDDEN, n_tags, scale=0.1), "bias": np.zeros(n_tags, np.float32), "next": draw(n_tags, n_tags, scale=0.01)}
    weights["symbol"][..., HIDDEN:2 * HIDDEN] += 1  # remember at first
    return weights


def _read(weights: Weights, ids: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States after each character, (place, direction, text, HIDDEN), each
    direction in its own reading order, and what the gradient needs of them."""
    both = np.stack([ids, ids[:, ::-1]])
    side = np.arange(2)[:, None]
    h = c = np.zeros((2, len(ids), HIDDEN), np.float32)
    states, kept = [], []
    for t in range(ids.shape[1]):
        z = weights["symbol"][side, both[:, :, t]] + h @ weights["state"]
        gates = 0.5 * np.tanh(0.5 * z[..., :3 * HIDDEN]) + 0.5
        new = np.tanh(z[..., 3 * HIDDEN:])
        before = c
        c = gates[..., HIDDEN:2 * HIDDEN] * c + gates[..., :HIDDEN] * new
        shown = np.tanh(c)
        kept.append((gates, new, before, shown, h))
        h = gates[..., 2 * HIDDEN:] * shown
        states.append(h)
    return np.stack(states), kept


def scores(weights: Weights, states: np.ndarray) -> np.ndarray:
    """Score of every tag for every character: (place, text, tag)."""
    return np.concatenate([states[:, 0], states[::-1, 1]], -1) @ weights["tag"] + weights["bias"]


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def loss_and_gradient(weights: Weights, ids: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log-likelihood of the tags (text, place) and its gradient."""
    n, width = ids.shape
    states, kept = _read(weights, ids)
    score, follow, tags = scores(weights, states), weights["next"], tags.T
    ahead, behind = np.empty_like(score), np.zeros_like(score)
    ahead[0] = score[0]
    for t in range(1, width):
        ahead[t] = _total(ahead[t - 1][:, :, None] + follow, 1) + score[t]
    for t in range(width - 2, -1, -1):
        behind[t] = _total(follow + (score[t + 1] + behind[t + 1])[:, None], 2)
    everything = _total(ahead[-1], 1)
    chosen = np.take_along_axis(score, tags[..., None], 2).sum() + follow[tags[:-1], tags[1:]].sum()
    loss = float(everything.sum() - chosen) / n

    d_score = np.exp(ahead + behind - everything[:, None])
    np.put_along_axis(d_score, tags[..., None], np.take_along_axis(d_score, tags[..., None], 2) - 1, 2)
    pairs = np.exp(ahead[:-1, :, :, None] + follow + (score[1:] + behind[1:])[:, :, None] - everything[:, None, None]).sum((0, 1))
    np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
    seen = np.concatenate([states[:, 0], states[::-1, 1]], -1)
    back = d_score @ weights["tag"].T
    d_states = np.stack([back[..., :HIDDEN], back[::-1, :, HIDDEN:]], 1)
    d_z = np.empty((width, 2, n, 4 * HIDDEN), np.float32)
    d_h = d_c = np.zeros((2, n, HIDDEN), np.float32)
    d_state = np.zeros_like(weights["state"])
    for t in range(width - 1, -1, -1):
        gates, new, before, shown, h = kept[t]
        take, keep, show = (gates[..., k * HIDDEN:(k + 1) * HIDDEN] for k in range(3))
        d_h = d_h + d_states[t]
        d_c = d_c + d_h * show * (1 - shown ** 2)
        d_z[t, ..., :3 * HIDDEN] = np.concatenate([d_c * new, d_c * before, d_h * shown], -1) * gates * (1 - gates)
        d_z[t, ..., 3 * HIDDEN:] = d_c * take * (1 - new ** 2)
        d_state += h.transpose(0, 2, 1) @ d_z[t]
        d_h, d_c = d_z[t] @ weights["state"].transpose(0, 2, 1), d_c * keep
    d_symbol = np.zeros_like(weights["symbol"])
    for side, order in enumerate((ids, ids[:, ::-1])):
        flat = order.T.ravel()
        by_symbol = np.argsort(flat, kind="stable")
        present, first = np.unique(flat[by_symbol], return_index=True)
        d_symbol[side, present] = np.add.reduceat(d_z[:, side].reshape(-1, 4 * HIDDEN)[by_symbol], first)
    gradient = {"symbol": d_symbol, "state": d_state, "tag": seen.reshape(-1, 2 * HIDDEN).T @ d_score.reshape(-1, d_score.shape[-1]),
                "bias": d_score.sum((0, 1)), "next": pairs}
    return loss, {k: g / n for k, g in gradient.items()}


def train(ids: np.ndarray, tags: np.ndarray, n_tags: int, steps: int = STEPS, seed: int = 0) -> Weights:
    """Weights fitted to texts of equal length (text, place) with known tags."""
    rng = np.random.default_rng(seed)
    weights = new_weights(n_tags, rng)
    mean, spread = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(ids), BATCH)
        _, gradient = loss_and_gradient(weights, ids[batch], tags[batch])
        size = np.sqrt(sum(float((g ** 2).sum()) for g in gradient.values()))
        rate = RATE * (1 - (step - 1) / steps)
        for k, g in gradient.items():
            g = g / max(1.0, size)
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g ** 2 - spread[k])
            weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return weights


def best_tags(weights: Weights, ids: np.ndarray) -> np.ndarray:
    """The most likely tag sequence of every text: (text, place)."""
    score = scores(weights, _read(weights, ids)[0])
    best, came = score[0], []
    for t in range(1, len(score)):
        ways = best[:, :, None] + weights["next"]
        came.append(ways.argmax(1))
        best = ways.max(1) + score[t]
    tags = [best.argmax(1)]
    for step in reversed(came):
        tags.append(np.take_along_axis(step, tags[-1][:, None], 1)[:, 0])
    return np.stack(tags[::-1], 1)
