"""Text quality by naive-Bayes support vectors.

Features are n-grams over word shapes (``Aa,`` for "Hello,", ``A!`` for
"BUY!!"), since poor text gives itself away by its form in any language.
Each n-gram indicator is scaled by its log-count ratio between good and poor
texts, and a linear hinge-loss model is fitted on top by dual coordinate
descent.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enginewatch.llm.labelled import labelled_sample

_RUN = re.compile(r"(.)\1+")

#: Characters beyond which a word is read in pieces: text without spaces is one long word.
LONG_WORD = 40

#: Pieces of a long word: letters and digits with the marks that follow them.
_PIECE = re.compile(rf"\w{{1,{LONG_WORD}}}\W{{0,{LONG_WORD}}}|\W{{1,{LONG_WORD}}}")


@lru_cache(maxsize=1 << 17)
def shape(word: str) -> str:
    """``A`` for capitals, ``a`` for other letters, ``0`` for digits, other
    characters as they are, and runs of one kind shortened to one."""
    kinds = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return _RUN.sub(r"\1", kinds)


def shape_ngrams(text: str | None) -> set[str | tuple[str, str]]:
    """Shapes, pairs of neighbouring shapes, and a mark for repeated words."""
    words = (text or "").split()
    shapes = [shape(p) for w in words for p in ((w,) if len(w) <= LONG_WORD else _PIECE.findall(w))]
    found: set[str | tuple[str, str]] = {*shapes, *pairwise(shapes)}
    repeats = sum(a == b for a, b in pairwise(words))
    if repeats:
        found.add(f"repeats:{2 ** int(np.log2(len(words) / repeats))}")
    return found


class QualityModel(NamedTuple):
    weights: dict[str | tuple[str, str], float]
    bias: float
    slope: float  # of the score's logit over the margin
    offset: float

    def scores(self, texts: pd.Series) -> pd.Series:
        """From 0 (poor) to 1 (good); null and empty texts have no features and
        get the score of the bias."""
        weight = self.weights.get
        margins = np.array([self.bias + sum(weight(g, 0.0) for g in shape_ngrams(t)) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -500, 500))))


def hinge_descent(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of a linear model with squared hinge loss; the last one is the
    bias.  Each step solves one row's dual variable exactly."""
    w, alpha, draw = np.zeros(len(scale)), np.zeros(len(rows)), np.random.default_rng(0)
    norms = np.array([np.dot(scale[r], scale[r]) for r in rows]) + 0.5 / cost
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            r = rows[i]
            gradient = signs[i] * np.dot(w[r], scale[r]) - 1 + 0.5 / cost * alpha[i]
            new = max(0.0, alpha[i] - gradient / norms[i])
            if new != alpha[i]:
                w[r] += (new - alpha[i]) * signs[i] * scale[r]
                alpha[i] = new
    return w


def fit_logit(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps on
    targets drawn in from 0 and 1."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-6 * np.eye(2), x.T @ (target - p))
    return float(beta[0]), float(beta[1])


def fit(documents: DataFrame, labels: DataFrame, label: str, sample: int = 10_000,
        cost: float = 0.1, rounds: int = 10) -> QualityModel:
    """Learn from at most ``sample`` labelled documents, whose n-grams are
    gathered on the driver.  All n-grams take part, however rare.  ``label``
    names the labels' column (1: good, 0: poor).  Labels of one kind alone give every text the score of that kind."""
    @F.pandas_udf("string")
    def ngrams(texts: pd.Series) -> pd.Series:
        return pd.Series([" ".join(g if isinstance(g, str) else "\x00".join(g) for g in shape_ngrams(t)) for t in texts])

    found = labelled_sample(documents, labels, label, sample).select(ngrams("text"), "label").collect()
    column: dict[str, int] = {}
    rows, good = [], []
    for grams, value in found:
        rows.append(np.array([column.setdefault(g, len(column)) for g in grams.split()], np.int64))
        good.append(value == 1)
    good = np.array(good, bool)
    if not len(good) or good.all() or not good.any():
        return QualityModel({}, 0.0, 0.0, 500.0 if good.all() else -500.0)

    flat, owner = np.concatenate(rows), np.repeat(good, [len(r) for r in rows])
    in_good = np.bincount(flat, owner, minlength=len(column))
    in_poor = np.bincount(flat, ~owner, minlength=len(column))
    ratio = np.log((in_good + 1) / (in_good + 1).sum()) - np.log((in_poor + 1) / (in_poor + 1).sum())
    scale = np.append(ratio, 1.0)
    rows = [np.append(r[scale[r] != 0], len(column)) for r in rows]
    w = hinge_descent(rows, scale, np.where(good, 1.0, -1.0), cost, rounds) * scale
    slope, offset = fit_logit(np.array([w[r].sum() for r in rows]), good)
    names = ((g if "\x00" not in g else tuple(g.split("\x00")), w[i]) for g, i in column.items())
    return QualityModel({g: float(v) for g, v in names if v}, float(w[-1]), slope, offset)


def quality(model: QualityModel, text: Column) -> Column:
    """The quality score of a text as a column."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return model.scores(texts)

    return score(text)
