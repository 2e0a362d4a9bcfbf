"""Toxicity by multiple-instance learning.

Only documents carry labels, yet it is single sentences that offend. Each
sentence gets a probability from a logistic model over its words, and a
document is toxic if any of its sentences is: the noisy-or of the sentence
probabilities. Fitting that to document labels teaches the sentence model,
which then points at the offending sentences.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from headway.llm.common import labelled_sample, with_text_columns

SENTENCE_END = ".!?\n"

# Bytes of lower-cased UTF-8 text: sentence ends become line feeds, other
# ASCII characters that are neither letters nor digits become spaces.
_BYTES = bytes(
    10 if chr(b) in SENTENCE_END else b if b >= 128 or chr(b).isalnum() else 32
    for b in range(256)
)


def sentence_words(text: str) -> list[list[bytes]]:
    """Words of each sentence; sentences without a word stay, as empty lists."""
    return [s.split() for s in text.lower().encode().translate(_BYTES).split(b"\n")]


def word_features(word: bytes) -> list[bytes]:
    """A word and its beginnings of four to seven bytes, marked by a hyphen, so that
    inflected forms share evidence."""
    return [word, *(word[:n] + b"-" for n in range(4, 8) if n <= len(word))]


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus what each of its distinct words
    weighs, which is the sum over the word's features."""

    bias: float
    weights: dict[bytes, float]

    def word_weight(self, word: bytes) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))

    def scorer(self, remember: int = 300_000) -> Callable[[str | None], list[float]]:
        """Function from a text to the probability of each sentence, zero where it has
        no word. Keeps the weights of up to ``remember`` words at hand."""
        weight_of: dict[bytes, float] = {}

        def scores_of(text):
            if len(weight_of) > remember:
                weight_of.clear()
            scores = []
            for words in sentence_words(text or ""):
                if not words:
                    scores.append(0.0)
                    continue
                z = self.bias
                for word in set(words):
                    weight = weight_of.get(word)
                    if weight is None:
                        weight = weight_of[word] = self.word_weight(word)
                    z += weight
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))
            return scores

        return scores_of


def noisy_or(scores: list[float]) -> float:
    """Probability that at least one of independent causes is present."""
    return 1 - math.prod(1 - s for s in scores)


def telling_features(texts: list[str], y: np.ndarray, min_docs: int, min_z: float) -> list[bytes]:
    """Word features of at least ``min_docs`` documents whose share of toxic documents
    lies ``min_z`` standard errors or more from the share over all."""
    total, toxic, rate = Counter(), Counter(), y.mean()
    for text, is_toxic in zip(texts, y):
        words = {w for s in sentence_words(text) for w in s}
        features = {f for w in words for f in word_features(w)}
        total.update(features)
        if is_toxic:
            toxic.update(features)
    return sorted(f for f, n in total.items() if n >= min_docs
                  and abs(toxic[f] - n * rate) >= min_z * math.sqrt(n * rate * (1 - rate)))


def fit_sentence_model(texts: list[str], labels: list[int], min_docs: int = 5, min_z: float = 5.0,
                       steps: int = 250, rate: float = 0.1, penalty: float = 1e-5) -> SentenceModel:
    """Fit sentence weights to document labels by gradient steps on the noisy-or
    likelihood, over words that tell the two labels apart. With labels of one
    class only, the model has no weights."""
    y = np.asarray(labels, dtype=bool)
    if not y.any() or y.all():
        return SentenceModel(-30.0 if not y.any() else 30.0, {})
    index = {f: i for i, f in enumerate(telling_features(texts, y, min_docs, min_z))}
    doc_of, sentence_of, feature_of = array("q"), array("q"), array("q")
    for d, text in enumerate(texts):
        for words in filter(None, sentence_words(text)):
            found = [index[f] for w in set(words) for f in word_features(w) if f in index]
            feature_of.extend(found)
            sentence_of.extend([len(doc_of)] * len(found))
            doc_of.append(d)
    doc_of, sentence_of, feature_of = (np.frombuffer(x, dtype=np.int64) for x in (doc_of, sentence_of, feature_of))

    w = np.zeros(len(index) + 1)  # the last is the bias
    w[-1] = math.log(y.mean() / max(1, len(doc_of) / len(texts)))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(sentence_of, w[feature_of], len(doc_of))
        none = np.bincount(doc_of, np.logaddexp(0, z), len(texts))  # -log of no toxic sentence
        pull = np.where(y, -1 / np.expm1(np.maximum(none, 1e-9)), 1.0)
        g = pull[doc_of] / (1 + np.exp(-z)) / len(texts)
        grad = np.append(np.bincount(feature_of, g[sentence_of], len(index)), g.sum())
        grad[:-1] += penalty * w[:-1]
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(float(w[-1]), {k: float(w[i]) for k, i in index.items()})


def train(docs: DataFrame, labels: DataFrame, keep: Column, max_rows: int = 4_000,
          max_chars: int = 12_000_000) -> SentenceModel:
    """Fit on ``labels.toxic`` of the documents that ``keep`` admits: about
    ``max_rows`` texts with ``max_chars`` characters together, none longer than a
    fiftieth of that."""
    sample = labelled_sample(docs, labels, "toxic", keep, max_rows, max_chars)
    return fit_sentence_model(list(sample["text"]), list(sample["label"]))


def score(docs: DataFrame, model: SentenceModel, text: str = "text", prefix: str = "",
          locate_from: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1) and the character spans ``offending_starts`` and
    ``offending_ends`` of sentences scoring ``locate_from`` or more, each name
    after ``prefix``. A null or empty text scores 0 and has no spans."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        scores_of = shared.value.scorer()

        def compute(text):
            scores = scores_of(text)
            starts, ends = [], []
            if max(scores) >= locate_from:
                at = 0
                for piece, s in zip(re.split(f"[{SENTENCE_END}]", text), scores):
                    if s >= locate_from:
                        starts.append(at)
                        ends.append(at + len(piece))
                    at += len(piece) + 1
            return noisy_or(scores), starts, ends

        return compute

    return with_text_columns(docs, text, {
        f"{prefix}score": "double", f"{prefix}offending_starts": "array<bigint>",
        f"{prefix}offending_ends": "array<bigint>"}, make)
