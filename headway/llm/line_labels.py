"""Content and boilerplate lines by a linear-chain conditional random field.

Each line is described by a few numbers. The field weighs them together with
how likely a label follows the one before, and Viterbi decoding finds the best
sequence of labels. A document is kept if enough of its words stand in
content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from headway.llm.common import labelled_sample, with_text_columns

BOILERPLATE, CONTENT = 0, 1
SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
_NOT_CHARACTERS = SPACE + bytes(range(0x80, 0xC0))  # UTF-8 continuation bytes
_UPPER = bytes(range(65, 91))


def repeated_window_words(words: list[bytes], window: int = 3) -> np.ndarray:
    """Which words lie in a run of ``window`` words that the text holds twice or more."""
    marked = np.zeros(len(words), dtype=bool)
    if len(words) <= window:
        return marked
    number: dict[bytes, int] = {}
    run = ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    for more in range(1, window):
        _, run = np.unique(run[:-1] * len(number) + ids[more:], return_inverse=True)
    again = np.bincount(run)[run] > 1
    for shift in range(window):
        marked[shift:shift + len(again)] |= again
    return marked


def describe(text: str | None) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Counts over the whole text, a row of features per line, and words per line.

    Words are runs of characters other than ASCII white space. A line that
    equals an earlier one counts as duplicate if it has a word.
    """
    data = (text or "").encode()
    lines = data.split(b"\n")
    words = [line.split() for line in lines]
    sizes = np.array([len(w) for w in words])
    repeated = repeated_window_words([w for line in words for w in line])
    upto = np.concatenate([[0], np.cumsum(repeated)])
    ends = np.cumsum(sizes)
    again = upto[ends] - upto[ends - sizes]
    seen: set[bytes] = set()
    rows, duplicates = [], 0
    for line, own, repeats in zip(lines, words, again):
        duplicate = bool(own) and line in seen
        seen.add(line)
        duplicates += duplicate
        n, size = len(own) or 1, len(line) or 1
        rows.append((
            1.0, duplicate, not own, n < 4, repeats / n, len(set(own)) / n,
            (len(line) - len(line.translate(None, _UPPER))) / size,
            min(1.0, line.count(b"!") / n),
            min(1.0, (len(line) - len(line.translate(None, SYMBOLS))) / n),
            min(1.0, (line.count(b".") + line.count(b",")) / n),
        ))
    counts = {
        "n_words": int(sizes.sum()),
        "word_chars": len(data.translate(None, _NOT_CHARACTERS)),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": duplicates,
        "n_repeat_words": int(repeated.sum()),
    }
    return counts, np.array(rows, dtype=float), sizes


@dataclass(frozen=True)
class LineField:
    """``weights`` of the features for content against boilerplate, and ``moves[a, b]``
    for a line labelled b after one labelled a."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Most likely label of each line."""
        content = (features @ self.weights).tolist()
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        best0, best1, back = 0.0, content[0], []
        for score in content[1:]:
            from0 = (best0 + stay0 >= best1 + to0, best0 + to1 > best1 + stay1)
            best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1) + score
            back.append(from0)
        label = int(best1 > best0)
        labels = [label]
        for from0 in reversed(back):
            label = BOILERPLATE if from0[label] else CONTENT
            labels.append(label)
        return np.array(labels[::-1])


def fit_field(sequences: list[tuple[np.ndarray, int]], steps: int = 150, rate: float = 0.2,
              penalty: float = 1e-5, longest: int = 40) -> LineField:
    """Fit by gradient steps on the likelihood of the labels, from (features, label of
    all its lines) pairs. Longer sequences are cut into several. Without both
    labels every line is content."""
    parts = [(f[i:i + longest], y) for f, y in sequences for i in range(0, len(f), longest)]
    size = sequences[0][0].shape[1] if sequences else describe("")[1].shape[1]
    if len({y for _, y in parts}) < 2:
        return LineField(np.eye(1, size)[0], np.zeros((2, 2)))
    x = np.zeros((len(parts), longest, size))
    there = np.zeros((len(parts), longest))
    y = np.array([p[1] for p in parts])
    for i, (f, _) in enumerate(parts):
        x[i, :len(f)], there[i, :len(f)] = f, 1
    weigh = 1 / there.sum()
    theta = np.zeros(size + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        moves = theta[size:].reshape(2, 2)
        emit = np.stack([np.zeros_like(there), x @ theta[:size]], axis=2)
        ahead = np.zeros_like(emit)  # log weight of all labels up to a line
        after = np.zeros_like(emit)  # and of those that follow it
        ahead[:, 0] = emit[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp(*(ahead[:, t - 1, a, None] + moves[a] for a in (0, 1))) + emit[:, t]
        for t in range(longest - 2, -1, -1):
            follow = (emit + after)[:, t + 1]
            there_next = there[:, t + 1, None]
            after[:, t] = there_next * np.logaddexp(*(follow[:, b, None] + moves[:, b] for b in (0, 1)))
        whole = np.logaddexp(*np.moveaxis(ahead[:, 0] + after[:, 0], 1, 0))
        is_content = np.exp(ahead[:, :, 1] + after[:, :, 1] - whole[:, None]) * there
        grad = np.zeros_like(theta)
        off = (is_content - y[:, None] * there) * weigh
        grad[:size] = np.einsum("nt,ntf->f", off, x)
        for a in (0, 1):
            for b in (0, 1):
                both = np.exp(ahead[:, :-1, a] + moves[a, b] + (emit + after)[:, 1:, b] - whole[:, None])
                seen = (y == a)[:, None] * (a == b)
                grad[size + 2 * a + b] = ((both - seen) * there[:, 1:] * weigh).sum()
        grad += penalty * theta
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:size], theta[size:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, keep: Column, max_rows: int = 3_000,
          max_chars: int = 8_000_000) -> LineField:
    """Fit on ``labels.quality``: lines of good documents stand for content, lines of
    poor ones for boilerplate. Takes about ``max_rows`` texts with ``max_chars``
    characters together, none longer than a fiftieth of that."""
    sample = labelled_sample(docs, labels, "quality", keep, max_rows, max_chars)
    return fit_field([(describe(t)[1], int(y)) for t, y in zip(sample["text"], sample["label"])])


def label_lines(docs: DataFrame, field: LineField, text: str = "text", min_content: float = 0.5) -> DataFrame:
    """Add the counts of :func:`describe`, ``content_words`` (words in content lines),
    ``boilerplate_lines`` (their numbers, from 0) and ``enough_content``: whether
    the share of content words is ``min_content`` or more. A null text has no words
    and not enough content."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    names = list(describe(None)[0])

    def make():
        field = shared.value

        def compute(text):
            counts, features, sizes = describe(text)
            labels = field.decode(features)
            content = int(sizes[labels == CONTENT].sum())
            enough = counts["n_words"] > 0 and content >= min_content * counts["n_words"]
            return *counts.values(), content, np.flatnonzero((labels == BOILERPLATE) & (sizes > 0)).tolist(), enough

        return compute

    return with_text_columns(docs, text, dict.fromkeys([*names, "content_words"], "bigint") | {
        "boilerplate_lines": "array<bigint>", "enough_content": "boolean"}, make)
