"""Quality grades from an ordinal regression with one set of hashed-text weights.

A text's score is the mean weight of its features; ordered thresholds turn the score into the chance
of reaching each grade: P(grade > k) = 1 / (1 + exp(threshold[k] - score)). One weight per feature
serves all grades, so every rating teaches the whole scale.

Features are hashed words, word repetitions, and triples of character shapes (lower case, upper
case, digit, white space, each other sign by itself), which show shouting, tables and stray signs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmlake.llm.text import attach, by_size, quoted, split_words, text_udf

SHAPES, WORDS = 1 << 14, 1 << 15
REPEAT, FIRST_USE = SHAPES + WORDS, SHAPES + WORDS + 1
N_FEATURES = SHAPES + WORDS + 2

# Texts per grade that a model is fitted on. More ratings barely change its accuracy.
TEXTS_PER_GRADE = 1000

_RESULT = pa.schema([("expected_grade", pa.float64()), ("tail_probability", pa.float64())])


@dataclass
class GradeModel:
    """Feature weights and the ordered thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """P(grade > k) of each text, one column per threshold; a text without features scores 0."""
        features, counts = _features(texts)
        sums = np.r_[0.0, np.cumsum(self.weights[features[0]] * features[1])]
        ends = np.r_[0, np.cumsum(counts)]
        scores = sums[ends[1:]] - sums[ends[:-1]]
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def _features(texts: list[str | None]) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """(feature ids, shares), text after text, and the number of them in each text."""
    ids, shares, counts = [], [], []
    raw = "\n\n".join(t or "" for t in texts) + "\n\n"
    chars = np.frombuffer(raw.encode("utf-32-le", "surrogatepass"), np.uint32)
    shapes = _shape_table()[np.minimum(chars, 0x3100)]
    other = shapes == 5
    shapes[other] = 5 + chars[other] % 59
    triples = (shapes[:-2] * 4099 + shapes[1:-1] * 67 + shapes[2:]) % SHAPES
    words = split_words(texts)
    word_ids = (words.hashes % np.uint64(WORDS)).astype(np.int64) + SHAPES
    again = np.r_[False, words.hashes[1:] == words.hashes[:-1]]
    at = 0
    for i, text in enumerate(texts):
        n, (a, b) = len(text or ""), words.bounds[i : i + 2]
        count = 0
        if n:
            found = np.bincount(triples[at : at + n], minlength=SHAPES)
            used = np.flatnonzero(found)
            ids.append(used)
            shares.append(found[used] / n)
            count = len(used)
        if b > a:
            repeats = int(again[a + 1 : b].sum())
            ids += [word_ids[a:b], np.array([REPEAT, FIRST_USE])]
            shares += [np.full(b - a, 1 / (b - a)), np.array([repeats, b - a - repeats]) / (b - a)]
            count += b - a + 2
        counts.append(count)
        at += n + 2
    return (np.concatenate(ids or [np.zeros(0, np.int64)]), np.concatenate(shares or [np.zeros(0)])), np.array(counts)


@cache
def _shape_table() -> np.ndarray:
    """Code points below U+3100 as lower case 1, upper case 2, digit 3, white space 4 or other 5."""
    table = np.full(0x3101, 1, np.int64)
    for c in range(0x3100):
        x = chr(c)
        table[c] = 4 if x.isspace() else 3 if x.isdigit() else 2 if x.isupper() else 1 if x.isalpha() else 5
    return table


def fit_grades(texts: list[str], grades: list[int], steps: int = 150, rate: float = 0.5, decay: float = 1e-6) -> GradeModel:
    """Maximum-likelihood fit by gradient steps of adaptive size; each grade counts alike.

    With fewer than two different grades every text gets an even chance.
    """
    top = max(grades, default=0)
    y = np.array(grades, np.int64)
    gaps = np.zeros(max(top, 1))  # the first threshold, then logarithms of the distances
    weights = np.zeros(N_FEATURES)
    if len(set(grades)) < 2:
        return GradeModel(weights, np.arange(max(top, 1)) * 1.0)
    found = [_features(part) for part in by_size(texts)]
    ids = np.concatenate([f[0][0] for f in found]).astype(np.int32)
    shares = np.concatenate([f[0][1] for f in found]).astype(np.float32)
    counts = np.concatenate([f[1] for f in found])
    del found
    rows = np.repeat(np.arange(len(texts)), counts)
    each = 1 / np.bincount(y)[y] / len(set(grades))
    memory_w, memory_g = np.full(N_FEATURES, 1e-12), np.full(len(gaps), 1e-12)
    for _ in range(steps):
        thresholds = np.cumsum(np.r_[gaps[0], np.exp(gaps[1:])])
        scores = np.bincount(rows, weights[ids] * shares, len(texts))
        edges = 1 / (1 + np.exp(np.clip(np.r_[-np.inf, thresholds, np.inf][None, :] - scores[:, None], -50, 50)))
        over, above = edges[np.arange(len(y)), y], edges[np.arange(len(y)), y + 1]
        chance = np.maximum(over - above, 1e-12)
        slope = np.bincount(ids, ((1 - over - above) * each)[rows] * shares, N_FEATURES) - decay * weights
        by_edge = (np.bincount(y, -over * (1 - over) / chance * each, top + 2)
                   + np.bincount(y + 1, above * (1 - above) / chance * each, top + 2))[1:-1]
        later = np.cumsum(by_edge[::-1])[::-1]  # a gap moves all thresholds after it
        gap_slope = np.r_[later[0], later[1:] * np.exp(gaps[1:])]
        memory_w += slope**2
        memory_g += gap_slope**2
        weights += rate * slope / np.sqrt(memory_w)
        gaps += rate * 0.2 * gap_slope / np.sqrt(memory_g)
    return GradeModel(weights, np.cumsum(np.r_[gaps[0], np.exp(gaps[1:])]))


def grade_texts(df: DataFrame, text: str, model: GradeModel, at_least: int = 1) -> DataFrame:
    """``df`` with ``expected_grade`` and ``tail_probability``, the chance of grade ``at_least`` or more.

    Null and empty texts have no features: they get the chances of a score of zero. Columns of the
    same names are replaced; all rows and other columns stay.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)  # a fixed size, whatever the data

    def score(texts: list[str | None]) -> dict:
        tails = sent.value.tails(texts)
        return {"expected_grade": tails.sum(axis=1), "tail_probability": tails[:, at_least - 1]}

    return attach(df, text_udf(score, _RESULT)(quoted(text)), _RESULT.names)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings 0 to 2 from two marks: poor text, sound text with toxic language, and sound text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))
