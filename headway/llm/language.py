"""Language of a text: known words first, shorter and shorter character runs next.

A word that the model knows counts by its frequency in each language. Of any
other word the longest runs of letters that the model knows are counted
instead, down to single letters.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.common import stored, with_text_columns

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
LONGEST_RUN = 5


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters; none if the text has no letter."""
    words = WORD.findall((text or "").lower())
    return words if any(c.isalpha() for w in words for c in w) else []


def runs(word: str, length: int) -> list[str]:
    """Runs of ``length`` characters of a word between its end marks."""
    marked = f"<{word}>" if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order and, for each known word or run, its log frequency in each."""

    languages: list[str]
    words: dict[str, tuple]
    runs: dict[str, tuple]

    def word_scores(self, word: str) -> tuple | None:
        found = self.words.get(word)
        if found is not None:
            return found
        for length in range(LONGEST_RUN, 0, -1):
            known = [self.runs[r] for r in runs(word, length) if r in self.runs]
            if known:
                return tuple(sum(x) / len(known) for x in zip(*known))
        return None

    def classifier(self, remember: int = 2_000_000):
        """Function from a text to (language, probability). A text without letters is
        undetermined, with probability 0. Keeps up to ``remember`` numbers of
        words met before at hand."""
        table = np.zeros((max(2, remember // max(1, len(self.languages))), len(self.languages)))
        row_of: dict[str, int] = {}

        def scores_of(words: list[str], times: list[int]) -> np.ndarray:
            rows = []
            for word in words:
                row = row_of.get(word)
                if row is None:
                    row = row_of[word] = len(row_of)
                    table[row] = self.word_scores(word) or 0.0
                rows.append(row)
            return np.array(times) @ table[rows]

        def classify(text):
            words = words_of(text)
            if not words or not self.languages:
                return UNDETERMINED, 0.0
            counted = Counter(words)
            words, times = list(counted), list(counted.values())
            total = np.zeros(len(self.languages))
            step = len(table) // 2
            for start in range(0, len(words), step):
                if len(row_of) > step:
                    row_of.clear()
                total += scores_of(words[start:start + step], times[start:start + step])
            best = int(total.argmax())
            return self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())

        return classify


def build_model(counts: list[tuple[str, str, int]], smoothing: float = 0.5) -> LanguageModel:
    """Model from (language, word, count) rows."""
    languages = sorted({c[0] for c in counts})
    at = {language: i for i, language in enumerate(languages)}

    def log_frequencies(rows):
        table, total = defaultdict(lambda: [0] * len(languages)), [0] * len(languages)
        for language, item, n in rows:
            table[item][at[language]] += n
            total[at[language]] += n
        below = [math.log(t + smoothing * len(table)) for t in total]
        return {k: tuple(math.log(n + smoothing) - b for n, b in zip(v, below)) for k, v in table.items()}

    known = log_frequencies(counts)
    parts: dict[str, tuple] = {}
    for length in range(1, LONGEST_RUN + 1):
        parts |= log_frequencies((language, r, n) for language, w, n in counts for r in runs(w, length))
    return LanguageModel(languages, known, parts)


def train(docs: DataFrame, keep: Column, docs_per_language: int = 5_000, max_words: int = 40_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``docs_per_language`` documents of each
    language that meet ``keep``, chosen by a hash of their ids, or of all if there are
    fewer. Each language has an equal share of the ``max_words`` words: its most
    frequent ones. Rows without ``lang`` teach nothing."""
    known = docs.where(F.col("lang").isNotNull() & keep)
    shares = known.groupBy("lang").agg((docs_per_language / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    sample = known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", "text")

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for language, text in zip(*(c.to_pylist() for c in batch.columns)):
                seen.update((language, w) for w in words_of(text))
            if len(seen) > 500_000:
                yield as_batch(seen)
                seen = Counter()
        yield as_batch(seen)

    def as_batch(seen):
        languages, words = zip(*seen) if seen else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(words, pa.string()),
                                           pa.array(list(seen.values()), pa.int64())], ["lang", "word", "n"])

    counts = stored(sample.mapInArrow(count, "lang string, word string, n bigint")
                    .groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    languages = counts.select("lang").distinct().count()
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = (counts.withColumn("rank", F.row_number().over(order))
           .where(F.col("rank") <= max(1, max_words // max(1, languages))).select("lang", "word", "n"))
    return build_model([tuple(r) for r in top.toLocalIterator()])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", prefix: str = "") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), each name after ``prefix``. Null texts and those
    without a letter get ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text, {f"{prefix}lang_pred": "string", f"{prefix}score": "double"},
                             lambda: shared.value.classifier())
