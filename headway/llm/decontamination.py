"""Benchmark passages in documents, found with a suffix automaton.

The normalised benchmark items become one automaton that knows every run of
words within any item. Each document streams through it word by word, while
the automaton keeps the longest run ending at the current word that some item
holds. Wherever that run is at least a window long, its words are hits.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import with_text_columns
from headway.session import new_work_dir, remove_work_dir

# Words are runs of ASCII letters and digits and of any other characters
# outside ASCII; A-Z count as a-z.
_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of several items.

    State 0 stands for the empty run. ``longest[s]`` is the length of a
    state's longest run and ``link[s]`` the state of its longest suffix that
    occurs in more places.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = 10):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._append(last, word)
        self._mark(items)

    def _new(self, longest: int, step: dict, link: int) -> int:
        self.longest.append(longest)
        self.step.append(step)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the runs of ``target`` that end a run of ``state`` and ``word`` a state."""
        part = self._new(self.longest[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = part
            state = self.link[state]
        return part

    def _append(self, last: int, word: bytes) -> int:
        known = self.step[last].get(word)
        if known is not None:
            exact = self.longest[known] == self.longest[last] + 1
            return known if exact else self._split(last, word, known)
        new = self._new(self.longest[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            exact = self.longest[target] == self.longest[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _mark(self, items: list[tuple[str, list[bytes]]]) -> None:
        """Note at which states a whole window, or a whole shorter item, ends."""
        self.items_at: dict[int, set[str]] = {}
        self.short: dict[int, set[str]] = {}
        for name, words in items:
            state = 0
            for word in words:
                state = self.step[state][word]
                top = self.ending(state, self.window)
                if top is not None:
                    self.items_at.setdefault(top, set()).add(name)
            if len(words) < self.window:
                self.short.setdefault(state, set()).add(name)
        # From each state the next shorter whole item that ends the same way.
        self.next_short = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            up = self.link[state]
            self.next_short[state] = up if up in self.short else self.next_short[up]
        self.window_state = [self.ending(s, self.window) for s in range(len(self.link))]

    def ending(self, state: int, length: int) -> int | None:
        """State of the last ``length`` words of a state's longest run."""
        if self.longest[state] < length:
            return None
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans (first word, word after the last) that item windows cover, merged
        and in order, and the names of the items whose windows occur."""
        step, link, longest, window = self.step, self.link, self.longest, self.window
        short, next_short = self.short, self.next_short
        state = length = 0
        spans: list[tuple[int, int]] = []
        states: set[int] = set()
        for at, word in enumerate(words, 1):
            there = step[state].get(word)
            while there is None and state:
                state = link[state]
                length = longest[state]
                there = step[state].get(word)
            if there is None:
                continue
            state, length = there, length + 1
            run = 0
            if length >= window:
                run = length
                states.add(self.window_state[state])
            if short:
                ends = state if state in short and length == longest[state] else next_short[state]
                if ends:
                    run = max(run, longest[ends])
                    while ends:
                        states.add(-ends)
                        ends = next_short[ends]
            if run:
                start = at - run
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, {name for s in states for name in (short[-s] if s < 0 else self.items_at[s])}


def item_blocks(items: DataFrame, item_id: str, text: str, block_chars: int) -> list[DataFrame]:
    """(item id, text) rows in blocks, each of about ``block_chars`` characters.
    Null and empty texts, which no document can hold, are left out."""
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"),
                        F.col(text).alias("text")).where(F.length("text") > 0)
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    block = F.pmod(F.xxhash64("name", "text"), F.lit(blocks))
    return [rows.where(block == b) for b in range(blocks)]


_BUILT: dict[int, ItemAutomaton] = {}


def _automaton(block, window: int) -> ItemAutomaton:
    """The block's automaton, built once per worker process."""
    key = hash((window, *block.value))
    if key not in _BUILT:
        _BUILT.clear()
        _BUILT[key] = ItemAutomaton([(name, words_of(text)) for name, text in block.value], window)
    return _BUILT[key]


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, prefix: str = "",
                  block_chars: int = 1_000_000) -> DataFrame:
    """Add, with names after ``prefix``: ``n_words``, ``n_hit`` (words within any
    occurrence of ``window`` consecutive item words, or of a whole shorter
    item), ``items`` (ids of the items found, as sorted strings) and the hit
    word spans ``starts`` and ``ends`` (end excluded).

    A null text has no words. Rows are not moved. Items beyond
    ``block_chars`` characters go through the documents in further blocks. Only one
    block is held in memory: what it finds is stored before the next is collected,
    and the files of the block before are removed.
    """
    spark = docs.sparkSession
    names = [prefix + n for n in ("n_words", "n_hit", "items", "starts", "ends")]
    types = ["bigint", "bigint", "array<string>", "array<bigint>", "array<bigint>"]
    blocks = item_blocks(items, item_id, item_text, block_chars)
    before = None
    for number, rows in enumerate(blocks):
        block = spark.sparkContext.broadcast([tuple(r) for r in rows.collect()])

        def make(block=block):
            automaton = _automaton(block, window)

            def compute(text):
                words = words_of(text)
                spans, found = automaton.hits(words)
                return (len(words), sum(b - a for a, b in spans), sorted(found),
                        [a for a, _ in spans], [b for _, b in spans])

            return compute

        columns = [n + "__new" if number else n for n in names]
        docs = with_text_columns(docs, text, dict(zip(columns, types)), make)
        if number:
            docs = _merged(docs, names, [n + "__new" for n in names])
        if number < len(blocks) - 1:
            path = new_work_dir(spark, "passages")
            docs.write.parquet(path)
            docs = spark.read.schema(docs.schema).parquet(path)
            block.destroy()
            if before:
                remove_work_dir(spark, before)
            before = path
    return docs


def _merged(docs: DataFrame, old: list[str], new: list[str]) -> DataFrame:
    """Unite the findings of two blocks of items."""
    spans = F.array_sort(F.concat(F.arrays_zip(F.col(old[3]).alias("s"), F.col(old[4]).alias("e")),
                                  F.arrays_zip(F.col(new[3]).alias("s"), F.col(new[4]).alias("e"))))
    empty = F.expr("cast(array() as array<struct<s:bigint,e:bigint>>)")

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["s"].alias("s"), F.greatest(last["e"], span["e"]).alias("e"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(last["e"] >= span["s"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))

    both = F.aggregate(spans, empty, add)
    items = F.array_sort(F.array_union(old[2], new[2]))
    return (docs.withColumn(old[2], items).withColumn(new[3], both)
            .withColumn(old[3], F.col(new[3])["s"]).withColumn(old[4], F.col(new[3])["e"])
            .withColumn(old[1], F.aggregate(new[3], F.lit(0).cast("bigint"), lambda n, x: n + x["e"] - x["s"]))
            .drop(*new))


def cut_passages(text: str | None, starts: list[int], ends: list[int]) -> str | None:
    """``text`` without the words of the given spans and what lies between them."""
    if not starts:
        return text
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in zip(starts, ends):
        kept.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return "".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", n_chars: str | None = "n_chars",
                  window: int = 10, max_share: float = 0.5, **options) -> DataFrame:
    """Remove benchmark passages: cut the hit spans out of each text, and drop
    documents of which more than ``max_share`` of the words are hit. Other
    documents stay as they are, also those with a null text. ``n_chars`` names a column that
    is set to the length of a changed text, if there is one."""
    found = find_passages(docs, items, text, window=window, prefix="__", **options)
    kept = found.where(F.col("__n_hit") <= max_share * F.col("__n_words"))
    cut = F.udf(cut_passages, "string", useArrow=False)
    hit = F.col("__n_hit") > 0
    kept = kept.withColumn(text, F.coalesce(cut(F.when(hit, F.col(text)), "__starts", "__ends"), F.col(text)))
    if n_chars in docs.columns:
        length = F.length(text).cast(docs.schema[n_chars].dataType)
        kept = kept.withColumn(n_chars, F.when(hit, length).otherwise(F.col(n_chars)))
    return kept.select(*docs.columns)


def items_digest(items: str = "items"):
    """Lower-case hex SHA-256 of the found item ids, sorted and joined by commas."""
    return F.sha2(F.array_join(items, ","), 256)
