"""Document quality by regularised quadratic discriminant analysis.

A text becomes a short vector of statistics, brought to comparable scales. Each
class has a mean and a covariance, shrunk towards a multiple of the identity;
the score compares the two normal densities at the text's vector.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import make_room, with_text_columns

STATISTICS = (
    "words", "word_length", "distinct_words", "repeated_neighbours", "upper_case",
    "exclamations", "symbols", "digits", "sentence_ends", "line_words",
)
_UPPER, _DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
_SYMBOLS, _SPACE = b"|#*$%&<>{}[]=_~^\\/@+", b" \t\n\r\x0b\x0c"


def statistics(text: str | None) -> list[float]:
    """The vector of a text, in the order of ``STATISTICS``; all defined for empty texts."""
    data = (text or "").encode()
    words = data.split()
    n, size = len(words) + 1, len(data) + 1
    share = lambda chars, of: (len(data) - len(data.translate(None, chars))) / of
    again = sum(a == b for a, b in zip(words, words[1:]))
    return [
        math.log1p(len(words)),
        math.log1p((size - share(_SPACE, 1)) / n),
        math.log((len(set(words)) + 1) / n) / max(1.0, math.log1p(n)),
        math.sqrt(again / n),
        math.sqrt(share(_UPPER, size)),
        math.sqrt(share(b"!", n)),
        math.sqrt(share(_SYMBOLS, n)),
        math.sqrt(share(_DIGITS, size)),
        math.sqrt(share(b".?", n)),
        math.log1p(len(words) / (data.count(b"\n") + 1)),
    ]


def with_statistics(docs: DataFrame, text: str = "text", names: tuple[str, ...] = STATISTICS) -> DataFrame:
    """Add one column per statistic. A null text counts as empty. Columns of ``docs`` named like
    a statistic are kept with a number behind their name."""
    return with_text_columns(docs, text, dict.fromkeys(names, "double"), lambda: statistics)


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): log prior, mean and inverse Cholesky factor of the covariance."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray], ...]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = []
        for prior, mean, whiten in self.classes:
            distance = (((x - mean) @ whiten.T) ** 2).sum(axis=1)
            density.append(prior + np.log(np.diag(whiten)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def discriminant(counts: list[int], means: list[np.ndarray], covariances: list[np.ndarray],
                 shrinkage: float = 0.05) -> Discriminant:
    """Discriminant of two classes. A class without rows takes the other's shape."""
    total, classes = sum(counts), []
    scale = np.maximum(sum(n * np.diag(c) for n, c in zip(counts, covariances)) / max(1, total), 1e-6)
    for n, mean, covariance in zip(counts, means, covariances):
        own = n / (n + len(scale)) if n else 0.0  # few rows: closer to the pooled scales
        near = own * (1 - shrinkage)
        shape = near * covariance + (1 - near) * np.diag(scale)
        classes.append((math.log((n + 1) / (total + 2)), mean, np.linalg.inv(np.linalg.cholesky(shape))))
    return Discriminant(tuple(classes))


def train(measured: DataFrame, labels: DataFrame, label: str, keep: Column) -> Discriminant:
    """Fit on all labelled rows of ``measured`` (``doc_id`` and the statistics) whose
    ``doc_id`` meets ``keep``. Only counts, means and covariances reach the driver."""
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & keep).groupBy("doc_id").agg(F.max("label").alias("label")))
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = measured.select("doc_id", *STATISTICS).join(known, "doc_id").groupBy("label").agg(
        F.count("*"), *(F.avg(s) for s in STATISTICS),
        *(F.covar_pop(STATISTICS[i], STATISTICS[j]) for i, j in pairs)).collect()
    counts, means, covariances = [0, 0], [np.zeros(size)] * 2, [np.zeros((size, size))] * 2
    for row in sums:
        c = np.zeros((size, size))
        for (i, j), value in zip(pairs, row[2 + size:]):
            c[i, j] = c[j, i] = value
        counts[row[0]], means[row[0]], covariances[row[0]] = row[1], np.array(row[2:2 + size]), c
    for k in (0, 1):
        if not counts[k]:
            means[k] = means[1 - k]
    return discriminant(counts, means, covariances)


def score(measured: DataFrame, model: Discriminant, name: str = "score") -> DataFrame:
    """Add the probability of label 1 to rows that have the statistics. A column that has
    this name already is kept with a number behind it."""
    @F.pandas_udf("double")
    def scores(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.column_stack(columns)))

    return make_room(measured, [name]).withColumn(name, scores(*STATISTICS))
