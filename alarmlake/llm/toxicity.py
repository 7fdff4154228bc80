"""Toxicity scores from a small bidirectional gated recurrent network, trained and run in numpy.

Each word enters as a hashed word vector beside the mean vector of its hashed character quadruples,
so that unseen forms of a known insult are still recognised. Two recurrent layers read a window of
words in both directions, attention weighs their states, and a logistic output scores the window. A
text is scored over all its overlapping windows; the highest one counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alarmlake.llm.text import attach, by_size, quoted, split_words, text_udf

WINDOW, STRIDE = 32, 24  # words
CHAR_BUCKETS, WORD_BUCKETS = 1 << 16, 1 << 18
VECTOR, STATE = 8, 8  # numbers for each of the two inputs, and in each direction's state
# Words and quadruples in fewer texts of the training sample have no vector: the network would only
# remember those texts by them.
LEAST_TEXTS = 3
GATES = ("update", "reset", "new")

# Texts per label that the network is trained on. More texts barely change its accuracy.
TEXTS_PER_LABEL = 1000

_WINDOWS_AT_ONCE = 2048
_RESULT = pa.schema([("score", pa.float64())])


@dataclass
class ToxicityModel:
    """All weights by name, and the line from the highest window to the text's log odds."""

    weights: dict[str, np.ndarray]
    line: tuple[float, float] = (1.0, 0.0)
    memory: dict[str, np.ndarray] = field(default_factory=dict)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each text is toxic; 0 for a text without words."""
        inputs = _Inputs(texts)
        best = np.full(len(texts), -np.inf)
        projected = _project(self.weights, inputs.vectors(self.weights)) if len(inputs.windows) else {}
        for at in range(0, len(inputs.windows), _WINDOWS_AT_ONCE):
            part = slice(at, at + _WINDOWS_AT_ONCE)
            np.maximum.at(best, inputs.owners[part], _forward(self.weights, projected, inputs.windows[part])[0])
        slope, base = self.line
        return np.where(np.isneginf(best), 0.0, 1 / (1 + np.exp(-np.clip(slope * np.maximum(best, -1e3) + base, -50, 50))))


class _Inputs:
    """Hashed features of the words of several texts, and their windows as word numbers.

    Places behind a text's last word hold the number behind the last word of all.
    """

    def __init__(self, texts: list[str | None]):
        words = split_words(texts)
        n = len(words.hashes)
        self.words = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
        inside = np.zeros(len(words.chars) + 4, np.int8)
        inside[words.starts + 1] = 1
        inside[words.ends + 1] = -1
        chars = np.r_[np.uint32(0), words.chars, np.zeros(3, np.uint32)] * np.cumsum(inside, dtype=np.int8).astype(np.uint32)
        grams = chars[:-3] * np.uint32(0x9E3779B1) + chars[1:-2] * np.uint32(0x85EBCA77)
        grams += chars[2:-1] * np.uint32(0xC2B2AE3D) + chars[3:] * np.uint32(0x27D4EB2F)
        self.grams = ((grams ^ (grams >> np.uint32(15))) % np.uint32(CHAR_BUCKETS)).astype(np.int32)
        self.starts, self.ends = words.starts, words.ends
        counts = np.diff(words.bounds)
        per_text = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
        self.owners = np.repeat(np.arange(len(texts)), per_text)
        number = np.arange(len(self.owners)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        first = words.bounds[:-1][self.owners] + number * STRIDE
        self.windows = first[:, None] + np.arange(WINDOW)
        self.windows = np.where(self.windows < words.bounds[1:][self.owners][:, None], self.windows, n)

    def vectors(self, w: dict[str, np.ndarray]) -> np.ndarray:
        """Both input vectors of each word, and zeros for the place behind the last one."""
        out = np.zeros((len(self.words) + 1, 2 * VECTOR), np.float32)
        out[:-1, :VECTOR] = w["word"].take(self.words, axis=0)
        edges = np.column_stack([self.starts, self.ends]).ravel()
        sizes = (self.ends - self.starts).astype(np.float32)
        for i in range(VECTOR):
            column = np.ascontiguousarray(w["char"][:, i])
            out[:-1, VECTOR + i] = np.add.reduceat(column.take(self.grams), edges)[::2] / sizes
        return out


def _bend(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), which serves as the hyperbolic tangent at a fraction of its cost."""
    return x / (np.abs(x) + np.float32(1))


def _open(x: np.ndarray) -> np.ndarray:
    """How far a gate is open, from 0 to 1."""
    return _bend(x) * np.float32(0.5) + np.float32(0.5)


def _slope(y: np.ndarray) -> np.ndarray:
    """The slope of ``_bend`` where it gives y."""
    return (np.float32(1) - np.abs(y)) ** 2


def _project(w: dict, vectors: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
    """What each word adds to each gate of both directions."""
    return {(side, k): vectors @ w[f"{k}_in_{side}"] + w[f"{k}_base_{side}"] for side in "fb" for k in GATES}


def _forward(w: dict, projected: dict, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    """Log odds of each window; with ``keep`` also what the training step needs."""
    n, steps = windows.shape
    places = np.ascontiguousarray(windows.T)
    kept: dict = {"gates": {}}
    scores, states = np.zeros((steps, n), np.float32), {}
    for i, side in enumerate("fb"):
        update, reset, new = (projected[side, k] for k in GATES)
        h, states[side] = np.zeros((n, STATE), np.float32), np.empty((steps, n, STATE), np.float32)
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            z = _open(update.take(places[t], axis=0) + h @ w["update_on_" + side])
            r = _open(reset.take(places[t], axis=0) + h @ w["reset_on_" + side])
            c = _bend(new.take(places[t], axis=0) + (r * h) @ w["new_on_" + side])
            if keep:
                kept["gates"][side, t] = (h, z, r, c)
            h = h + z * (c - h)
            states[side][t] = h
        scores += states[side] @ w["attend"][i]
    scores[places == len(projected["f", "new"]) - 1] = -np.inf
    share = np.exp(scores - scores.max(axis=0))
    share /= share.sum(axis=0)
    odds = w["base"][0] + sum((share * (states[side] @ w["out"][i])).sum(axis=0) for i, side in enumerate("fb"))
    kept.update(share=share, states=states)
    return odds, kept


def _gradients(w: dict, vectors: np.ndarray, windows: np.ndarray, slope: np.ndarray, kept: dict) -> tuple[dict, np.ndarray]:
    """Gradients of all dense weights and of the word vectors, by back-propagation through time."""
    share, states = kept["share"], kept["states"]
    by_share = slope * sum(states[side] @ w["out"][i] for i, side in enumerate("fb"))
    by_score = share * (by_share - (share * by_share).sum(axis=0))
    g = {"base": np.array([slope.sum()], np.float32), "out": np.zeros_like(w["out"]), "attend": np.zeros_like(w["attend"])}
    by_vector = np.zeros_like(vectors)
    for i, side in enumerate("fb"):
        g["out"][i] = np.tensordot(share * slope, states[side], 2)
        g["attend"][i] = np.tensordot(by_score, states[side], 2)
        by_state = (share * slope)[:, :, None] * w["out"][i] + by_score[:, :, None] * w["attend"][i]
        on = {k: w[k + "_on_" + side] for k in GATES}
        g |= {k + "_on_" + side: np.zeros_like(on[k]) for k in GATES}
        by_input = np.zeros((len(vectors), 3 * STATE), np.float32)
        carried = np.zeros((len(windows), STATE), np.float32)
        steps = range(windows.shape[1])
        for t in reversed(steps) if side == "f" else steps:
            h, z, r, c = kept["gates"][side, t]
            dh = by_state[t] + carried
            dc = dh * z * _slope(c)
            drh = dc @ on["new"].T
            dz = dh * (c - h) * np.float32(0.5) * _slope(2 * z - 1)
            dr = drh * h * np.float32(0.5) * _slope(2 * r - 1)
            carried = dh * (1 - z) + drh * r + dz @ on["update"].T + dr @ on["reset"].T
            g["update_on_" + side] += h.T @ dz
            g["reset_on_" + side] += h.T @ dr
            g["new_on_" + side] += (r * h).T @ dc
            np.add.at(by_input, windows[:, t], np.concatenate([dz, dr, dc], axis=1))
        for k, part in zip(GATES, np.split(by_input, 3, axis=1)):
            g[k + "_in_" + side] = vectors.T @ part
            g[k + "_base_" + side] = part.sum(axis=0)
            by_vector += part @ w[k + "_in_" + side].T
    return g, by_vector[:-1]


def train(texts: list[str], labels: list[int], passes: int = 5, seed: int = 7) -> ToxicityModel:
    """Fits the network to texts marked toxic (1) or not (0).

    Every window first learns its text's label; in the later passes only the highest window of each
    text does, which is the one that decides. Without examples of both labels every score is 0.
    """
    random = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return random.normal(0, 0.3, shape).astype(np.float32)

    w = {"word": np.zeros((WORD_BUCKETS, VECTOR), np.float32), "char": draw(CHAR_BUCKETS, VECTOR) * np.float32(0.3)}
    for side in "fb":
        for gate in GATES:
            w |= {f"{gate}_in_{side}": draw(2 * VECTOR, STATE), f"{gate}_on_{side}": draw(STATE, STATE),
                  f"{gate}_base_{side}": np.zeros(STATE, np.float32)}
    w |= {"attend": draw(2, STATE), "out": draw(2, STATE), "base": np.zeros(1, np.float32)}
    model, y = ToxicityModel(w), np.array(labels)
    if len(set(labels)) < 2:
        return ToxicityModel(w, (0.0, -50.0))
    often = _often(texts)
    w["char"][~often["char"]] = 0
    order = random.permutation(len(texts))
    size = max(16, len(texts) // 60)
    groups = [_Inputs([texts[i] for i in part]) for part in np.array_split(order, -(-len(texts) // size))]
    targets = np.array_split(y[order], len(groups))
    share = y.mean()
    for turn in range(passes):
        for k in random.permutation(len(groups)):
            inputs, target = groups[k], targets[k]
            if not len(inputs.windows):
                continue
            chosen = np.arange(len(inputs.windows))
            if turn >= 2:
                projected = _project(w, inputs.vectors(w))
                odds = np.concatenate([_forward(w, projected, inputs.windows[i : i + _WINDOWS_AT_ONCE])[0]
                                       for i in range(0, len(chosen), _WINDOWS_AT_ONCE)])
                ranked = np.lexsort([-odds, inputs.owners])
                chosen = ranked[np.r_[True, np.diff(inputs.owners[ranked]) > 0]]
            random.shuffle(chosen)
            for part in np.array_split(chosen, -(-len(chosen) // 512)):
                goal = target[inputs.owners[part]]
                vectors = inputs.vectors(w)
                odds, kept = _forward(w, _project(w, vectors), inputs.windows[part], keep=True)
                weight = np.where(goal == 1, 0.5 / share, 0.5 / (1 - share))
                slope = ((goal - 1 / (1 + np.exp(-odds))) * weight / len(part)).astype(np.float32)
                g, by_vector = _gradients(w, vectors, inputs.windows[part], slope, kept)
                _step(model, inputs, g, by_vector, often)
    return _calibrated(model, texts, y)


def _often(texts: list[str]) -> dict[str, np.ndarray]:
    """Which buckets of words and of quadruples occur in enough of the texts."""
    counts = {"word": np.zeros(WORD_BUCKETS, np.int32), "char": np.zeros(CHAR_BUCKETS, np.int32)}
    for text in texts:
        inputs = _Inputs([text])
        counts["word"][np.unique(inputs.words)] += 1
        counts["char"][np.unique(inputs.grams)] += 1
    return {name: count >= LEAST_TEXTS for name, count in counts.items()}


def _step(model: ToxicityModel, inputs: _Inputs, g: dict, by_vector: np.ndarray, often: dict[str, np.ndarray]) -> None:
    """One step uphill, each weight at its own pace; of the tables only the rows in use move."""
    used = np.flatnonzero(np.abs(by_vector).sum(axis=1))
    sizes = (inputs.ends - inputs.starts)[used]
    at = np.repeat(inputs.starts[used] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
    tables = {"word": (inputs.words[used], by_vector[used, :VECTOR]),
              "char": (inputs.grams[at], np.repeat(by_vector[used, VECTOR:] / sizes[:, None], sizes, axis=0))}
    for name, (rows, slopes) in tables.items():
        known = often[name][rows]
        rows, place = np.unique(rows[known], return_inverse=True)
        total = np.zeros((len(rows), VECTOR), np.float32)
        np.add.at(total, place, slopes[known])
        _move(model, name, total, rows)
    for name, slope in g.items():
        _move(model, name, slope, slice(None))


def _move(model: ToxicityModel, name: str, slope: np.ndarray, rows: np.ndarray | slice) -> None:
    weights = model.weights[name]
    first, second = model.memory.setdefault(name, (np.zeros_like(weights), np.zeros_like(weights)))
    first[rows] += 0.1 * (slope - first[rows])
    second[rows] += 0.02 * (slope * slope - second[rows])
    weights[rows] += np.float32(0.02) * first[rows] / (np.sqrt(second[rows]) + np.float32(1e-6))


def _calibrated(model: ToxicityModel, texts: list[str], y: np.ndarray) -> ToxicityModel:
    """Fits the line from a text's highest window to its log odds by Newton steps."""
    found = np.concatenate([model.score(part) for part in by_size(texts)])
    odds = np.log(np.clip(found, 1e-12, 1 - 1e-12) / np.clip(1 - found, 1e-12, 1))
    x, line = np.column_stack([np.clip(odds, -20, 20), np.ones(len(y))]), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * len(y) / 100 * np.eye(2)
        line = line + np.linalg.solve(bend, x.T @ (y - p) - 0.05 * len(y) / 100 * (line - [1.0, 0.0]))
    return ToxicityModel(model.weights, (float(line[0]), float(line[1])))


def score_toxicity(df: DataFrame, text: str, model: ToxicityModel) -> DataFrame:
    """``df`` with ``score``, the chance that its column ``text`` is toxic.

    Texts of any length are read to their end; null texts and texts without words score 0. A column
    named ``score`` is replaced; all rows and other columns stay.
    """
    sent = df.sparkSession.sparkContext.broadcast(ToxicityModel(model.weights, model.line))  # about 10 MB, whatever the data
    return attach(df, text_udf(lambda texts: {"score": sent.value.score(texts)}, _RESULT)(quoted(text)), _RESULT.names)
