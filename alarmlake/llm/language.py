"""Language identification: multinomial logistic regression on TF-IDF weighted character n-grams.

Runs of one to three letters (with word borders) are hashed to a fixed number of features. The
weights are trained with the follow-the-regularised-leader rule, whose elastic-net penalty leaves
most of them at zero, and a temperature makes the resulting chances honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmlake.llm.text import attach, code_points, prepare_workers, quoted, text_udf

FEATURES = 1 << 14
# Texts per language that the weights are trained on. More texts barely change the accuracy.
TEXTS_PER_LANGUAGE = 500
UNKNOWN = "und"

_RESULT = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])


@cache
def _letters() -> np.ndarray:
    """True for letters. From U+40000 on there are none, which the last place stands for."""
    return np.array([chr(c).isalpha() for c in range(0x40000)] + [False])


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram occurs, or None for a text without letters."""
    chars = code_points((text or "").lower())
    letters = _letters()[np.minimum(chars, 0x40000)]
    if not letters.any():
        return None
    chars = np.concatenate([np.zeros(1, np.uint32), chars * letters, np.zeros(2, np.uint32)])
    one, two, three = chars[1:-2], chars[:-3] * np.uint32(0x9E3779B1), chars[2:-1] * np.uint32(0x85EBCA77)
    counts = np.zeros(FEATURES)
    for number, grams in enumerate((one * np.uint32(0xC2B2AE3D), one * np.uint32(0x27D4EB2F) + two, one + two + three)):
        grams = grams + np.uint32(number)
        counts += np.bincount(((grams ^ (grams >> np.uint32(15))) % np.uint32(FEATURES))[letters], minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    inverse_frequency: np.ndarray
    weights: np.ndarray  # feature by language; the last row is for a feature that every text has
    temperature: float = 1.0

    def features(self, text: str | None) -> np.ndarray | None:
        counts = gram_counts(text)
        if counts is None:
            return None
        found = np.log1p(counts) * self.inverse_frequency
        return np.append(found / max(np.sqrt(found @ found), 1e-12), 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its chance; ``und`` and 0 for texts without letters."""
        found = self.features(text)
        if found is None or not self.languages:
            return UNKNOWN, 0.0
        chances = _softmax((found @ self.weights)[None, :] / self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(odds: np.ndarray) -> np.ndarray:
    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def inverse_frequencies(df: DataFrame, text: str) -> np.ndarray:
    """log(texts / texts that have it) + 1 of each feature, counted over all rows of ``df``."""
    prepare_workers(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                counts = gram_counts(value.as_py())
                if counts is not None:
                    having[:-1] += counts > 0
                    having[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(having)], ["feature", "texts"])

    rows = (df.select(quoted(text)).mapInArrow(count, "feature bigint, texts bigint")
            .groupBy("feature").agg(F.sum("texts").alias("texts")).collect())  # one row per feature
    having = np.zeros(FEATURES + 1)
    for row in rows:
        having[row["feature"]] = row["texts"]
    return np.log((1 + having[-1]) / (1 + having[:-1])) + 1


def train(sample: list[tuple[str, str]], inverse_frequency: np.ndarray, passes: int = 3, rate: float = 2.0,
          lasso: float = 0.02, ridge: float = 0.05) -> LanguageModel:
    """Trains on (text, language) pairs; every fifth one only serves to find the temperature."""
    languages = sorted({language for _, language in sample})
    model = LanguageModel(languages, inverse_frequency, np.zeros((FEATURES + 1, len(languages))))
    order = np.random.default_rng(5).permutation(len(sample))
    rows = [(model.features(sample[i][0]), languages.index(sample[i][1])) for i in order]
    rows = [r for r in rows if r[0] is not None]
    pulls, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(passes):
        for number, (found, language) in enumerate(rows):
            if number % 5 == 4:
                continue
            used = np.flatnonzero(found)
            pull, square, x = pulls[used], squares[used], found[used]
            leader = -np.sign(pull) * np.maximum(np.abs(pull) - lasso, 0) / ((1 + np.sqrt(square)) / rate + ridge)
            slope = _softmax((x @ leader)[None, :])[0]
            slope[language] -= 1
            slope = x[:, None] * slope
            pulls[used] = pull + slope - (np.sqrt(square + slope**2) - np.sqrt(square)) / rate * leader
            squares[used] = square + slope**2
    model.weights = -np.sign(pulls) * np.maximum(np.abs(pulls) - lasso, 0) / ((1 + np.sqrt(squares)) / rate + ridge)
    held = rows[4::5]
    if held:
        odds, truth = np.array([r[0] for r in held]) @ model.weights, [r[1] for r in held]
        losses = {t: -np.log(_softmax(odds / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in np.geomspace(0.05, 5, 60)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def identify(df: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the likeliest language of ``text`` and its chance.

    Whole texts are read. Null texts and texts without letters get ``und`` and 0. Columns of the same
    names are replaced; all rows and other columns stay.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)  # a fixed size per language

    def predict(texts: list[str | None]) -> dict:
        names, scores = zip(*map(sent.value.predict, texts))
        return {"lang_pred": names, "score": scores}

    return attach(df, text_udf(predict, _RESULT)(quoted(text)), _RESULT.names)
