"""Toxicity grades by cumulative-link ordinal regression.

A text's score is a weighted sum over its distinct words.  Ordered thresholds
on that one score separate the grades 0, 1, 2, ...; the weights are shared by
all thresholds.  The result is the expected grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enginewatch.llm.labelled import labelled_sample

WORD = re.compile(r"\w+")

#: Runs of characters of scripts that are written without spaces: Thai, Lao, Burmese,
#: Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]+")

#: Lengths of the pieces that count as words there.
PIECES = (2, 3)

#: Letters of a word's beginning that count as a feature of their own.
STEM = 5

#: Occurrences that every feature is credited with before any text is seen.
PRIOR = 10.0


@lru_cache(maxsize=1 << 17)
def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a word and of its beginning."""
    return crc32(word.encode()), crc32(f"{word[:STEM]}-".encode())


def distinct_words(text: str | None) -> set[str]:
    """The words of a text; where no spaces part them, all pieces of two and three characters."""
    lower = (text or "").lower()
    words = set(WORD.findall(lower))
    for run in UNSPACED.findall(lower):
        words.update(run[i:i + n] for n in PIECES for i in range(len(run) - n + 1))
    return words


class SeverityModel(NamedTuple):
    weights: dict[int, float]
    thresholds: list[float]  # ascending, one fewer than grades

    def grade(self, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """Expected grades of batches of texts.  Null and empty texts count as
        texts without any telling word."""
        @lru_cache(maxsize=1 << 17)
        def weight(word: str) -> float:
            return sum(self.weights.get(f, 0.0) for f in word_features(word))

        for texts in batches:
            scores = np.array([sum(map(weight, distinct_words(t))) for t in texts], float)
            above = 1 / (1 + np.exp(np.clip(np.asarray(self.thresholds) - scores[:, None], -500, 500)))
            yield pd.Series(above.sum(axis=1))


class Occurrences:
    """A matrix of texts by features: how often a text has the feature (several
    words can share a beginning), times the feature's ``scale``."""

    def __init__(self, texts: np.ndarray, features: np.ndarray, scale: np.ndarray, shape: tuple[int, int], by_text: bool = True):
        self.texts, self.features, self.scale, self.shape, self.by_text = texts, features, scale, shape, by_text

    @property
    def T(self) -> Occurrences:
        return Occurrences(self.texts, self.features, self.scale, self.shape[::-1], not self.by_text)

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        if self.by_text:
            return np.bincount(self.texts, (self.scale * values)[self.features], self.shape[0])
        return self.scale * np.bincount(self.features, values[self.texts], self.shape[0])


def evidence(texts: np.ndarray, features: np.ndarray, high: np.ndarray, n_features: int) -> np.ndarray:
    """How strongly each feature speaks for the texts marked ``high``: the log
    ratio of its frequencies in these and the other texts.

    Both counts start with ``PRIOR`` occurrences dealt out like the labelled
    texts, so a feature counts for little while few texts have shown it.
    """
    share = high.mean()
    in_high = np.bincount(features, high[texts], n_features)
    in_low = np.bincount(features, ~high[texts], n_features)
    return np.log((in_high + PRIOR * share) / share) - np.log((in_low + PRIOR * (1 - share)) / (1 - share))


def fit_ordinal(x: np.ndarray | Occurrences, grades: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that maximise the likelihood of
    P(grade > j) = sigmoid(score - threshold j), less ``penalty`` times half the
    squared weights, by accelerated gradient ascent."""
    n, levels = len(grades), np.arange(grades.max())
    over = np.array([(grades > j).mean() for j in levels])
    theta, w = np.log((1 - over) / over), np.zeros(x.shape[1])
    last_w, last_theta = w, theta
    direction = np.ones(x.shape[1])
    for _ in range(10):  # the largest curvature, by power iteration
        direction = x.T @ (x @ direction)
        direction /= np.linalg.norm(direction) + 1e-12
    step = 4 / (np.square(x @ direction).sum() / n + 1)
    for t in range(steps):
        ahead = t / (t + 3)
        u, tau = w + ahead * (w - last_w), theta + ahead * (theta - last_theta)
        above = np.column_stack([np.ones(n), 1 / (1 + np.exp(tau - (x @ u)[:, None])), np.zeros(n)])
        upper, lower = above[np.arange(n), grades], above[np.arange(n), grades + 1]
        chance = np.maximum(upper - lower, 1e-12)
        slope_upper, slope_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = np.array([slope_lower[grades == j].sum() - slope_upper[grades == j + 1].sum() for j in levels])
        last_w, last_theta = w, theta
        w = u + step * (x.T @ (slope_upper - slope_lower) / n - penalty * u)
        theta = np.sort(tau + step * by_threshold / n)
    return w, theta


def fit(documents: DataFrame, labels: DataFrame, grade: str, sample: int = 10_000) -> SeverityModel:
    """Learn from at most ``sample`` labelled documents, whose features are
    gathered on the driver.  All features take part, however rare.  ``grade``
    names the labels' column of grades (0, 1, ...).  Without graded rows, or
    with a single grade, every text gets severity 0."""
    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t).tobytes() for t in texts])

    found = labelled_sample(documents, labels, grade, sample).select(features("text"), "label").collect()
    return learn([(np.frombuffer(f, "<u4"), label) for f, label in found])


def text_features(text: str | None) -> np.ndarray:
    return np.array([f for w in distinct_words(text) for f in word_features(w)], "<u4")


def learn(rows: list[tuple[np.ndarray, int]]) -> SeverityModel:
    """The model of texts given by their features and grades."""
    present = sorted({label for _, label in rows})
    if len(present) < 2:
        return SeverityModel({}, [500.0])
    grades = np.searchsorted(present, [label for _, label in rows])
    texts = np.repeat(np.arange(len(rows)), [len(f) for f, _ in rows])
    names, features = np.unique(np.concatenate([f for f, _ in rows]), return_inverse=True)
    scale = evidence(texts, features, grades > 0, len(names))
    x = Occurrences(texts, features, scale, (len(rows), len(names)))
    weights, thresholds = fit_ordinal(x, grades, penalty=1 / len(rows), steps=150)
    return SeverityModel(dict(zip(names.tolist(), (weights * scale).tolist())), thresholds.tolist())


def severity(model: SeverityModel, text: Column) -> Column:
    """The expected grade of a text as a column."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return model.grade(batches)

    return score(text)
