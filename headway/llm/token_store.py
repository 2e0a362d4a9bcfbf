"""Token ids in compressed shards that still allow reading single documents.

A block of documents is compressed by Re-Pair: the most frequent pairs of
neighbouring ids are replaced by new symbols, again and again, until no pair
is frequent. The block keeps the pair behind each new symbol, how many ids it
stands for, and where each document begins, so one document can be expanded
without its neighbours. Pairs never reach over the end of a document.

Blocks are rows of a table, so Spark can store them wherever it stores
Parquet. Documents are in ascending order of their ids over all shards.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYMBOLS = 1 << 16  # ids and new symbols of a block, the last of which separates documents
END_ID = 0

BLOCKS = ("shard int, block int, first_id bigint, last_id bigint, start_in_shard bigint, n_ids bigint, "
          "vocabulary int, doc_ids array<bigint>, places array<bigint>, rules binary, rule_lengths binary, body binary")
_BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("start_in_shard", pa.int64()), ("n_ids", pa.int64()), ("vocabulary", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())),
    ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("body", pa.binary())])

# A single space between printable characters always starts a new piece in
# byte-level BPE, so the pieces around it can be encoded apart and remembered.
_CUT = re.compile("(?<=[!-~À-ɏ]) (?=[!-~À-ɏ])")

# How byte-level BPE parts a text before merging, and how it writes bytes: those
# printed in Latin-1 as themselves, the others as the characters from U+0100 on.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_AS_PRINTED = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class _PieceIds(dict):
    """Ids of pieces of text, each with what comes ``before`` it (a space or nothing), worked
    out when first asked for; None if a piece's ends are white space, which may
    belong to a neighbour."""

    def __init__(self, merge: Callable, before: str = " "):
        super().__init__()
        self.merge, self.before = merge, before
        self.printed_before = before.translate(_AS_PRINTED)
        self.ends = {end: self.ids_of(end) for end in ",."}
        self.line_feed = self.part_ids("\n")
        self.line_starts = _PieceIds(merge, "") if before else self

    def __missing__(self, piece: str) -> bytes | None:
        if piece.isalpha():
            ids = self.ids_of(self.printed_before + piece) if piece.isascii() else self.part_ids(self.before + piece)
        elif piece[-1:] in self.ends and piece[:-1].isalpha():
            ids = self[piece[:-1]] + self.ends[piece[-1]]
        elif piece and piece == piece.strip():
            first, *lines = piece.split("\n")
            if lines:  # rarely met again, unlike the words on either side of the line feed
                parts = [self[first], *(self.line_starts[line] for line in lines)]
                if None not in parts:
                    return self.line_feed.join(parts)
            ids = b"".join(map(self.part_ids, _PARTS.findall(self.before + piece)))
        else:
            ids = None
        self[piece] = ids
        return ids

    def part_ids(self, part: str) -> bytes:
        return self.ids_of(part.encode().decode("latin-1").translate(_AS_PRINTED))

    def ids_of(self, printed: str) -> bytes:
        return array("I", [token.id for token in self.merge(printed)]).tobytes()


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str, spell_special: bool = False,
            remember: int = 1_200_000) -> tuple[Callable[[str], bytes], int]:
    """Function from a text to its ids as little-endian 32-bit integers, equal to
    encoding it whole without adding special tokens, and the size of the vocabulary. A special
    token that stands in the text has its own id, or is spelled out with ``spell_special``.
    Tasks of one worker process share it, and with it the words met before.

    Vocabularies that leave no room for new symbols of 16 bits raise ValueError."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = spell_special
    size = tokenizer.get_vocab_size()
    if size >= SYMBOLS - 1:
        raise ValueError(f"a vocabulary of {size} does not fit the store's {SYMBOLS - 1} symbols")
    special = [] if spell_special else [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def whole(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    settings = json.loads(tokenizer.to_str())
    before = settings["pre_tokenizer"] or {}
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or settings["normalizer"]:
        return whole, size
    pieces_ids = _PieceIds(tokenizer.model.tokenize)

    def encode(text: str) -> bytes:
        if any(token in text for token in special):
            return whole(text)
        if len(pieces_ids) + len(pieces_ids.line_starts) > remember:
            pieces_ids.clear()
            pieces_ids.line_starts.clear()
        first, *pieces = text.split(" ")
        parts = [pieces_ids[p] for p in pieces]
        if None in parts or first != first.strip():
            first, *pieces = _CUT.split(text)
            parts = [whole(" " + p) if pieces_ids[p] is None else pieces_ids[p] for p in pieces]
        return b"".join([whole(first), *parts])

    return encode, size


def find_rules(symbols: np.ndarray, vocabulary: int, min_uses: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs until none occurs ``min_uses`` times. Returns the
    remaining symbols and the rules, one (left, right) row per new symbol. Each
    round takes all pairs at least a 32nd as frequent as the most frequent one."""
    separator = np.uint32(SYMBOLS - 1)
    symbols, rules = symbols.astype(np.uint32), []
    count = vocabulary
    while len(symbols) > 1 and count < separator:
        pairs = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        inside = (symbols[:-1] != separator) & (symbols[1:] != separator)
        buckets = (pairs * np.uint32(2654435761)) >> np.uint32(12)
        sizes = np.bincount(buckets[inside], minlength=1 << 20)
        least = max(min_uses, int(sizes.max()) // 32)
        at = np.flatnonzero((sizes >= least)[buckets] & inside)
        found, uses = np.unique(pairs[at], return_counts=True)
        if not len(found) or uses.max() < min_uses:
            break
        least = max(min_uses, int(uses.max()) // 32)
        best = np.argsort(-uses, kind="stable")[:int(separator) - count]
        best = np.sort(best[uses[best] >= least])
        chosen = found[best]
        place = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        held = chosen[place] == pairs[at]
        at, place = at[held], place[held]
        # Of overlapping pairs take every other one, from the left.
        run_start = np.concatenate([[True], np.diff(at) != 1])
        offset = np.arange(len(at)) - np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
        at, place = at[offset % 2 == 0], place[offset % 2 == 0]
        symbols[at] = count + place
        stays = np.ones(len(symbols), dtype=bool)
        stays[at + 1] = False
        symbols = symbols[stays]
        rules.append(np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], axis=1))
        count += len(chosen)
    return symbols, np.concatenate(rules) if rules else np.empty((0, 2), dtype=np.uint32)


def pack(texts_ids: list[bytes], vocabulary: int) -> dict:
    """Compress the ids of several documents into the binary columns of a block."""
    parts, separator = [], np.array([SYMBOLS - 1], dtype="<u4").tobytes()
    for ids in texts_ids:
        parts += [ids, separator]
    symbols, rules = find_rules(np.frombuffer(b"".join(parts), dtype="<u4"), vocabulary)
    ends = np.flatnonzero(symbols == SYMBOLS - 1)
    lengths = [1] * vocabulary
    for left, right in rules.tolist():
        lengths.append(lengths[left] + lengths[right])
    return {"places": [0, *(ends - np.arange(len(ends))).tolist()], "rules": rules.astype("<u2").tobytes(),
            "rule_lengths": np.array(lengths[vocabulary:], dtype="<u4").tobytes(),
            "body": symbols[symbols != SYMBOLS - 1].astype("<u2").tobytes()}


def expansions(vocabulary: int, rules: bytes) -> list[bytes]:
    """The ids behind every symbol, as little-endian 32-bit integers."""
    single = np.arange(vocabulary, dtype="<u4").tobytes()
    stands_for = [single[i:i + 4] for i in range(0, len(single), 4)]
    for left, right in np.frombuffer(rules, dtype="<u2").reshape(-1, 2).tolist():
        stands_for.append(stands_for[left] + stands_for[right])
    return stands_for


def unpack(body: bytes, begin: int, end: int, stands_for: list[bytes]) -> bytes:
    """Ids of the document whose symbols are ``begin`` to ``end`` (excluded)."""
    return b"".join(map(stands_for.__getitem__, np.frombuffer(body, dtype="<u2")[begin:end].tolist()))


def encode_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                     block_ids: int = 2_000_000) -> DataFrame:
    """Blocks of compressed ids, in ascending order of the documents' ids; see
    ``BLOCKS``. Each document ends with id 0; a null text has no other id. A
    block closes once it has ``block_ids`` ids. Null ids come first, and
    repeated rows are kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, vocabulary = encoder(tokenizer_file)
        shard, end = TaskContext.get().partitionId(), np.array([END_ID], dtype="<u4").tobytes()
        ids, kept, size, start, number = [], [], 0, 0, 0

        def block():
            row = {"shard": shard, "block": number, "first_id": ids[0], "last_id": ids[-1],
                   "start_in_shard": start, "n_ids": size, "vocabulary": vocabulary, "doc_ids": ids}
            return pa.RecordBatch.from_pylist([row | pack(kept, vocabulary)], schema=_BLOCK_SCHEMA)

        for batch in batches:
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(own)
                kept.append(encode(text.as_py() or "") + end)
                size += len(kept[-1]) // 4
                if size >= block_ids:
                    yield block()
                    ids, kept, start, size, number = [], [], start + size, 0, number + 1
        if ids:
            yield block()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, BLOCKS)


def read_documents(blocks: DataFrame) -> DataFrame:
    """Expand every document of stored blocks: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` of its ids."""
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, of which there are as many as shuffle partitions.
    first = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(first), "shard").select(
        (F.col("before") + F.col("start_in_shard")).alias("start"), "vocabulary", "doc_ids", "places", "rules", "body")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, vocabulary, doc_ids, places, rules, body = (c[i].as_py() for c in batch.columns)
                stands_for, rows = expansions(vocabulary, rules), []
                for own, begin, end in zip(doc_ids, places, places[1:]):
                    data = unpack(body, begin, end, stands_for)
                    rows.append((own, start, len(data) // 4, zlib.crc32(data)))
                    start += len(data) // 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_ids(blocks: DataFrame, doc_id: int, begin: int = 0, end: int | None = None) -> list[int]:
    """Ids ``begin`` to ``end`` (excluded) of one document, from its block alone; of repeated ids the first. The
    stored lengths say which symbols hold them, and only those are expanded."""
    row = blocks.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)
                       & F.array_contains("doc_ids", doc_id)).orderBy("shard", "block").first()
    if row is None:
        raise KeyError(doc_id)
    at, vocabulary = row["doc_ids"].index(doc_id), row["vocabulary"]
    symbols = np.frombuffer(row["body"], dtype="<u2")[row["places"][at]:row["places"][at + 1]]
    lengths = np.concatenate([np.ones(vocabulary, dtype=np.int64), np.frombuffer(row["rule_lengths"], dtype="<u4")])
    ends = np.cumsum(lengths[symbols])
    begin, end, _ = slice(begin, end).indices(int(ends[-1]))
    if begin >= end:
        return []
    first, last = np.searchsorted(ends, begin, side="right"), np.searchsorted(ends, end, side="left")
    rules, ids = np.frombuffer(row["rules"], dtype="<u2").reshape(-1, 2), []
    waiting = symbols[first:last + 1][::-1].tolist()
    while waiting:
        symbol = waiting.pop()
        if symbol < vocabulary:
            ids.append(symbol)
        else:
            waiting += rules[symbol - vocabulary][::-1].tolist()
    skipped = begin - int(ends[first] - lengths[symbols[first]])
    return ids[skipped:skipped + end - begin]
