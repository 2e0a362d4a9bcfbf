"""Near-duplicate texts by circulant MinHash and exact Jaccard similarity.

Two permutations give all coordinates of a signature: the first scatters a text's word
shingles over a ring of slots, the second ranks the slots, and coordinate k is the
least rank when that ranking is turned by k. Turned rankings of one slot lie side by
side in memory, so a shingle costs one look-up, not one hash per coordinate.

Texts that agree in all coordinates of a band meet in a bucket. Texts with the same set
of shingles count as one there. Buckets are compared in two rounds: first each
member with the most central one, which ties most of a group of copies together; then
only members that are still apart. Every link is confirmed on the full sets. Tasks write
links that join groups, never all pairs of one; a crowded bucket is split into
blocks, and pairs of blocks go to different tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import stored, with_text_columns
from headway.llm.components import components

SLOTS = 1 << 20
BANDS, BAND_ROWS = 32, 8
COORDINATES = BANDS * BAND_ROWS
# Members of a bucket compared at once, and their shingles.
BLOCK, BLOCK_SHINGLES = 2048, 4_000_000
BROADCAST_ROWS = 400_000  # of 24 bytes each

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words of the text, A-Z lower-cased. A
    shorter text is one run; without words there is none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    length = min(size, len(words))
    run = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for place in range(length):
        run = _mixed(run * _ODD + hashes[place:place + len(run)])
    return np.unique(run)


def turned_ranks(seed: int = 7) -> np.ndarray:
    """For each slot its ranks under all turns of the second permutation."""
    ranks = np.random.default_rng(seed).permutation(SLOTS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:COORDINATES - 1]]), COORDINATES)


def signature(runs: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """Least rank per coordinate over the slots of ``runs``, which are not empty."""
    slots = (runs * _ODD >> np.uint64(44)).astype(np.int64)
    least = np.full(COORDINATES, SLOTS, dtype=np.uint32)
    for at in range(0, len(slots), 4096):
        np.minimum(least, turned[slots[at:at + 4096]].min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band, which tells its place and all its coordinates."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_ROWS).T.astype(np.uint64):
        keys = _mixed(keys * _ODD + column)
    return keys.view(np.int64)


def with_signatures(rows: DataFrame, size: int) -> DataFrame:
    """Add ``n_shingles``, ``set_id`` (a digest of the set), ``bands`` and ``sketch``, the lowest byte of every
    coordinate. Without words the set is empty and the last two are null."""
    def make():
        turned = turned_ranks()

        def compute(text):
            runs = shingles(text, size)
            set_id = xxhash.xxh3_128_digest(runs.tobytes())
            if not len(runs):
                return 0, set_id, None, None
            least = signature(runs, turned)
            return len(runs), set_id, band_keys(least), least.astype(np.uint8).tobytes()

        return compute

    return with_text_columns(rows, "text", {"n_shingles": "bigint", "set_id": "binary", "bands": "array<bigint>",
                                            "sketch": "binary"}, make)


def alike(sketches: np.ndarray, others: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray,
          similarity: float) -> np.ndarray:
    """Which pairs may be similar: signatures agree but for 4.5 standard deviations, and sizes allow it."""
    least = COORDINATES * (similarity - 4.5 * sqrt(similarity * (1 - similarity) / COORDINATES))
    found = np.empty((len(sketches), len(others)), dtype=bool)
    for at in range(0, len(sketches), 64):
        rows = slice(at, at + 64)
        found[rows] = (sketches[rows, None] == others[None]).sum(axis=2, dtype=np.uint16) >= least
        found[rows] &= np.minimum(sizes[rows, None], other_sizes) >= similarity * np.maximum(sizes[rows, None], other_sizes)
    return found


def central_links(cell: pa.Table, similarity: float) -> pa.RecordBatch:
    """Pairs of every member and the one that agrees best with the first 64, if they may be similar."""
    sketches, sizes = _sketches(cell), cell.column("n_shingles").to_numpy()
    agreed = sum((sketches == sketches[i]).sum(axis=1) for i in range(min(64, len(sketches))))
    middle = int(agreed.argmax())
    near = alike(sketches[middle:middle + 1], sketches, sizes[middle:middle + 1], sizes, similarity)[0]
    near[middle] = False
    return _pairs(cell, np.flatnonzero(near), np.full(near.sum(), middle))


def _unlinked(cell: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the members of a cell's two blocks (or one), and which of them may be similar though
    their groups differ."""
    blocks, groups, sizes = (cell.column(c).to_numpy() for c in ("block", "group", "n_shingles"))
    first, last = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
    sketches = _sketches(cell)
    near = alike(sketches[first], sketches[last], sizes[first], sizes[last], similarity)
    return first, last, near & (groups[first][:, None] != groups[last])


def loose_members(cell: pa.Table, similarity: float) -> pa.RecordBatch:
    """Members that may be similar to one of another group, not the pairs."""
    first, last, near = _unlinked(cell, similarity)
    rows = np.union1d(first[near.any(axis=1)], last[near.any(axis=0)])
    return cell.select(MEMBER).take(pa.array(rows)).combine_chunks().to_batches()[0] if len(rows) else None


def exact_links(cell: pa.Table, similarity: float, percent: int) -> pa.RecordBatch:
    """Links that join what is similar by the full sets. Members which already hang together
    are not compared, so there are fewer links than members."""
    first, last, near = _unlinked(cell, similarity)
    _, root = np.unique(cell.column("group").to_numpy(), return_inverse=True)
    runs = [np.frombuffer(r, dtype=np.uint64) for r in cell.column("runs").to_pylist()]
    left, right = [], []
    for i, a in enumerate(first):
        others = last[near[i]]
        others = others[root[others] != root[a]]
        if not len(others):
            continue
        sizes = np.array([len(runs[b]) for b in others])
        every = np.concatenate([runs[b] for b in others])
        at = np.minimum(np.searchsorted(runs[a], every), len(runs[a]) - 1)
        shared = np.add.reduceat((runs[a][at] == every).astype(np.int64), np.cumsum(sizes) - sizes)
        for b in others[100 * shared >= percent * (len(runs[a]) + sizes - shared)]:
            if root[a] != root[b]:
                root[root == root[b]] = root[a]
                left.append(a)
                right.append(b)
    return _pairs(cell, left, right)


def _sketches(cell: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(cell.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)


def _pairs(cell: pa.Table, a, b) -> pa.RecordBatch:
    ids = cell.column("set_id").to_pylist()
    return pa.RecordBatch.from_arrays([pa.array([ids[i] for i in side], pa.binary()) for side in (a, b)], ["a", "b"])


CELL, MEMBER = ["bucket", "low", "high"], ["bucket", "low", "high", "block", "group", "set_id"]


def dealt(members: DataFrame, own_block: bool) -> DataFrame:
    """Members (``bucket, set_id, group, blocks``) dealt to cells: every block of a bucket by itself, or with each other."""
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    others = F.array(own) if own_block else F.sequence(F.lit(0), F.col("blocks") - 1)
    cells = members.select("bucket", "set_id", F.xxhash64("group").alias("group"), own.alias("block"), F.explode(others).alias("other"))
    return cells.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                        "block", "group", "set_id")


def compare_cells(members: DataFrame, sets: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch | None], schema) -> DataFrame:
    """Bring each cell's members and what ``sets`` tells of them together and ``compare`` them."""
    rows = members.join(sets, "set_id").repartition(*CELL).sortWithinPartitions(*CELL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(table: pa.Table, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
            ends = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), table.num_rows]
            for start, end in zip(ends, ends[1:]):
                found = compare(table.slice(start, end - start)) if end - start > 1 else None
                if found:
                    yield found

        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            kept = pa.Table.from_batches([batch] if kept is None else [*kept.to_batches(), batch])
            keys = np.stack([kept.column(c).to_numpy() for c in CELL])
            whole = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))  # the last cell may go on
            if len(whole):
                yield from compared(kept.slice(0, whole[-1] + 1), keys[:, :whole[-1] + 1])
                kept = kept.slice(whole[-1] + 1)
        if kept is not None:
            yield from compared(kept, np.stack([kept.column(c).to_numpy() for c in CELL]))

    return rows.mapInArrow(run, schema)


def full_sets(ids: DataFrame, sets: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``set_id`` and ``runs``, the hashes of all its shingles, for the given ``set_id``. Only those texts are looked at again."""
    keys = stored(sets.join(ids.distinct(), "set_id").select("set_id", "row_key"), "texts-to-compare")

    def make():
        return lambda text: (shingles(text, size).tobytes(),)

    # Few keys go to the texts; otherwise both are dealt out by key.
    texts = docs.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, "row_key").select("set_id", "text")
    return stored(with_text_columns(texts, "text", {"runs": "binary"}, make).drop("text").dropDuplicates(["set_id"]), "full-sets")


def confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                left, right = np.frombuffer(left, dtype=np.uint64), np.frombuffer(right, dtype=np.uint64)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                passed.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    both = (pairs.join(full.select(F.col("set_id").alias("a"), F.col("runs").alias("left")), "a")
            .join(full.select(F.col("set_id").alias("b"), F.col("runs").alias("right")), "b"))
    return stored(both.mapInArrow(check, "a binary, b binary"), "confirmed-links")


def near_duplicates(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that is
    reached over links between texts which share at least ``percent`` of their shingles.

    Of links at just 80 % signatures miss about one in 350, at 85 % one in 26,000, and of closer ones
    hardly any; a group that hangs together by more than one link stays whole. Documents without
    words (also null texts) are linked with nothing. Repeated rows stay repeated. A
    null id is the component's only if it has no other.
    """
    similarity = percent / 100
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("row_key"))
    rows = stored(with_signatures(texts, shingle_words).drop("text"), "signatures")
    sets = stored(rows.where("n_shingles > 0").select("set_id", "row_key", "n_shingles", "bands", "sketch")
                  .dropDuplicates(["set_id"]), "distinct-sets")
    sketches, texts = sets.select("set_id", "sketch", "n_shingles"), texts.select("row_key", "text")

    buckets = sets.select("set_id", "n_shingles", F.explode("bands").alias("bucket"))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), blocks.alias("blocks")).where("members > 1")
    members = stored(buckets.join(shared, "bucket").select("bucket", "set_id", "blocks"), "bucket-members")
    full = full_sets(members.select("set_id"), sets, texts, shingle_words)

    pairs = compare_cells(dealt(members.withColumn("group", F.col("set_id")), own_block=True), sketches,
                          lambda cell: central_links(cell, similarity), "a binary, b binary")
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "central-pairs")
    links = confirmed(pairs, full, percent)

    grouped = members.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = stored(grouped.select("bucket", "set_id", "blocks", F.coalesce("root", "set_id").alias("group")), "grouped-members")
    apart = grouped.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most")
    loose = dealt(grouped.join(apart, "bucket", "left_semi"), own_block=False)
    loose = stored(compare_cells(loose, sketches, lambda cell: loose_members(cell, similarity), loose.schema), "loose-members")
    links = links.unionByName(stored(compare_cells(
        loose, full.join(sketches, "set_id"), lambda cell: exact_links(cell, similarity, percent), "a binary, b binary"), "exact-links"))

    ids = rows.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    rooted = ids.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    rooted = stored(rooted, "rooted-sets")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = stored(rooted.join(least, "root").select("set_id", "component_id"), "classes")
    return rows.join(classes, "set_id").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
