"""Near-duplicate texts by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most ``2 r`` bits have a value in between
that differs from each in at most ``r``. So every fingerprint stands for the
ball of all its variants within ``r`` bits, and fingerprints whose balls
share a variant are near. All owners of one variant are within ``2 r`` bits of
each other, hence linking each to the smallest owner loses no connection and
writes no pairs within a group.

Variants are shuffled by their first 16 bits. A fingerprint reaches few of
these prefixes, so it is sent once per prefix with the rest of its variants
implied, and the receiving task spells them out, a bounded number at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import stored, with_text_columns
from headway.llm.components import components

BITS, PREFIX_BITS = 64, 16
REST_BITS = BITS - PREFIX_BITS


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Unsigned 64-bit SimHash of the lower-cased (A-Z) text's word shingles, repeats
    included. A shorter text is one shingle; without a word the result is 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint",
                     shingle_words: int = 4) -> DataFrame:
    """Add the fingerprint of the whole text as a long with the same 64 bits."""
    def make():
        return lambda text: (int(np.uint64(fingerprint(text, shingle_words)).astype(np.int64)),)

    return with_text_columns(docs, text, {name: "bigint"}, make)


def flips(bits: int, most: int) -> np.ndarray:
    """Masks that flip up to ``most`` of the low ``bits`` bits, the fewest first."""
    return np.array([sum(1 << i for i in chosen) for n in range(most + 1)
                     for chosen in combinations(range(bits), n)], dtype=np.uint64)


def shared_variants(prefixes: np.ndarray, owners: np.ndarray, radius: int,
                    most: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Links (owner, smallest owner) between fingerprints that share a variant with the
    prefix at which they are listed. Works through the variants in slices of
    about ``most`` at a time, so a crowded prefix takes longer, not more memory."""
    shift = np.uint64(REST_BITS)
    spent = np.bitwise_count((owners >> shift) ^ prefixes)
    low = np.uint64((1 << REST_BITS) - 1)
    groups = [(np.flatnonzero(spent == d), flips(REST_BITS, radius - d)) for d in range(radius + 1)]
    slices = 1 + sum(len(rows) * len(masks) for rows, masks in groups) // most
    found = []
    for part in range(slices):
        variants, owner_of = [], []
        for rows, masks in groups:
            step = max(1, most // len(masks))
            for at in range(0, len(rows), step):
                rows_now = rows[at:at + step]
                base = (prefixes[rows_now] << shift) | (owners[rows_now] & low)
                made = (base[:, None] ^ masks).ravel()
                owner = np.repeat(owners[rows_now], len(masks))
                if slices > 1:
                    here = (made * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(slices) == part
                    made, owner = made[here], owner[here]
                variants.append(made)
                owner_of.append(owner)
        variants, owner_of = np.concatenate(variants), np.concatenate(owner_of)
        ordered = np.sort(variants)
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(repeated):
            continue
        at = np.minimum(np.searchsorted(repeated, variants), len(repeated) - 1)
        held = repeated[at] == variants
        at, owner = at[held], owner_of[held]
        least = np.full(len(repeated), np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(least, at, owner)
        links = np.unique(np.stack([owner, least[at]]), axis=1)
        found.append(links[:, links[0] != links[1]])
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), dtype=np.uint64)
    near = np.bitwise_count(a ^ b) <= 2 * radius
    return a[near], b[near]


def as_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections with one link per node, to the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        new = root.copy()
        least = np.minimum(root[left], root[right])
        for end in (left, right):
            np.minimum.at(new, end, least)
            np.minimum.at(new, root[end], least)
        new = new[new]
        if (new == root).all():
            away = root != np.arange(len(nodes))
            return nodes[away], nodes[root[away]]
        root = new


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 4, chunk_rows: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most
    ``max_bits`` (an even number) apart, directly or through others in between."""
    radius = max_bits // 2
    reach = F.array(*(F.lit(int(m)) for m in flips(PREFIX_BITS, radius)))
    sent = fingerprints.select("fingerprint", F.explode(reach).alias("flip")).select(
        F.shiftrightunsigned("fingerprint", REST_BITS).bitwiseXOR(F.col("flip")).alias("prefix"), "fingerprint")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(prefixes, owners):
            a, b = as_stars(*shared_variants(prefixes, owners, radius))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        kept = np.empty((2, 0), dtype=np.uint64)
        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns])
            kept = np.concatenate([kept, new], axis=1)
            if kept.shape[1] >= chunk_rows:
                whole = np.searchsorted(kept[0], kept[0][-1])  # the last prefix may go on
                if whole:
                    yield found(*kept[:, :whole])
                    kept = kept[:, whole:]
        if kept.shape[1]:
            yield found(*kept)

    return sent.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``row_hash`` (two hashes of id and text),
    ``fingerprint`` (long), ``root`` (a fingerprint, the same for all connected
    documents) and ``component_id``, the smallest doc_id of the component.

    Documents without a word have fingerprint 0 and are linked like any
    other. Null ids never become a component's id unless it has no other.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.select("doc_id", "text", row_hash("doc_id", "text").alias("row_hash"))
    rows = stored(with_fingerprint(rows, shingle_words=shingle_words).drop("text"), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = stored(distinct, "distinct-fingerprints")
    linked = components(near_fingerprints(distinct, max_bits))
    rooted = (distinct.join(linked, distinct["fingerprint"] == linked["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = stored(rooted.join(least, "root").select("fingerprint", "root", "component_id"), "classes")
    return rows.join(classes, "fingerprint").select("doc_id", "row_hash", "fingerprint", "root", "component_id")


def row_hash(doc_id: str, text: str):
    """Two independent hashes of a row's id and text, which stand for the row."""
    return F.struct(F.xxhash64(doc_id, text).alias("wide"), F.hash(text, doc_id).alias("narrow"))


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
               shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the
    smallest id. Of repeated rows one stays; a null id counts as the largest."""
    found = near_duplicates(docs, doc_id, text, shingle_words, max_bits)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")
    chosen = found.groupBy("root").agg(F.min(first).alias("first")).select("first.row_hash")
    return (docs.withColumn("__row_hash", row_hash(doc_id, text))
            .join(chosen, F.col("__row_hash") == chosen["row_hash"], "left_semi")
            .dropDuplicates(["__row_hash"]).drop("__row_hash"))
