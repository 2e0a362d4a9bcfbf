"""Budgets and draws against plain versions on small rows."""

import math
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from headway.llm.mixing import byte_tokens, keep_mixed, mix, split_budget
from headway.llm.sharding import shard_documents, shard_of, write_order

DOCS = "doc_id bigint, text string, lang string, source string, slot string"


def plain_split(room, weight, budget):
    """Share by weight again and again, taking out who has enough."""
    given, open_ = dict.fromkeys(room, 0.0), {k for k in room if weight[k] > 0}
    while open_:
        share = {k: weight[k] * budget / sum(weight[j] for j in open_) for k in open_}
        full = {k for k in open_ if room[k] <= share[k]}
        if not full:
            return given | share
        for k in full:
            given[k] = room[k]
            budget -= room[k]
        open_ -= full
    return given


@pytest.mark.parametrize("budget", [0, 30, 200, 480, 600, 5000])
def test_shortages_go_to_siblings_first(spark, budget):
    tokens = {("a", "x"): 10, ("a", "y"): 100, ("a", "z"): 100, ("b", "x"): 400, ("c", "x"): 5, ("c", "y"): 7}
    weights = {("a",): 2.0, ("b",): 1.0, ("a", "y"): 3.0, ("c", "y"): 0.0}
    leaves = spark.createDataFrame([(*k, v) for k, v in tokens.items()], "top string, leaf string, tokens bigint")
    got = {(r["top"], r["leaf"]): r["budget"] for r in split_budget(leaves, ["top", "leaf"], budget, weights, 1.0).collect()}
    tops = defaultdict(int)
    for (top, _), n in tokens.items():
        tops[top] += n
    first = plain_split(tops, {t: weights.get((t,), 1.0) for t in tops}, budget)
    for top, share in first.items():
        own = {k: n for k, n in tokens.items() if k[0] == top}
        want = plain_split(own, {k: weights.get(k, 1.0) for k in own}, share)
        assert {k: got[k] for k in own} == pytest.approx(want)


def test_epochs_fill_each_leaf(spark):
    rows = [(i, "w" * (40 + i % 50), "en" if i % 3 else "fr", "s" if i % 2 else None, "") for i in range(400)]
    rows += [(None, None, None, None, ""), (5, "", "fr", "t", ""), (5, "", "fr", "t", "")]
    docs = spark.createDataFrame(rows, DOCS)
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    for share, epochs in ((0.5, 1.0), (1.0, 1.0), (2.5, 4.0)):
        mixed = mix(docs, levels, byte_tokens(), {}, share, epochs)
        got = mixed.collect()
        assert len(got) == len(rows) and max(r["copies"] for r in got) <= epochs
        total = sum(r["tokens"] for r in got)
        read = sum(r["tokens"] * r["copies"] for r in got)
        assert total * share - 30 * 6 <= read <= total * share + 1
        by_leaf = defaultdict(set)
        for r in got:
            by_leaf[r["lang"], r["source"]].add(r["copies"])
        assert all(max(c) - min(c) <= 1 for c in by_leaf.values())
    kept = keep_mixed(docs, mix(docs, levels, byte_tokens(), {}, 0.5, 1.0))
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)
    assert mix(docs.limit(0), levels, byte_tokens(), {}).count() == 0


def test_shards_move_only_into_the_new_one(spark):
    rows = [(i, f"text {i % 900}", "en", "s", "x") for i in range(6000)]
    rows += [(None, None, None, None, None), (7, "text 7", "en", "s", "x"), (7, "text 7", "en", "s", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    weights = [1.0, 2.0, 1.0, 0.5]
    got = shard_documents(docs, weights).collect()
    assert len(got) == len(rows)
    assert all(r["grown_shard"] in (r["shard"], 4) for r in got)
    sizes = Counter(r["shard"] for r in got)
    for shard, weight in enumerate(weights):
        assert sizes[shard] == pytest.approx(len(rows) * weight / 4.5, rel=0.1)
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sizes[shard]))
    assert {r["size"] for r in got if r["doc_id"] is None} == {16}
    written = write_order(docs.drop("slot"), weights).collect()
    assert Counter(r["shard"] for r in written) == sizes
    assert len({(r["shard"], r["slot"]) for r in written}) == len(rows)
    assert shard_documents(docs.limit(0), weights).count() == 0
    own = write_order(docs.limit(3), weights)  # the documents' own column stays
    assert own.columns == ["doc_id", "text", "lang", "source", "slot_2", "shard", "slot"]
    assert {r["slot_2"] for r in own.collect()} == {"x"}


def test_the_highest_draw_wins(spark):
    """Against a plain loop over all shards, also for thousands of them."""
    def plain(key, weights):
        mixed = 42 if key is None else xxhash.xxh64(struct.pack("<q", key), seed=42).intdigest()
        seed = xxhash.xxh64(struct.pack("<Q", mixed), seed=42).intdigest

        def draw(shard):
            part = xxhash.xxh64(struct.pack("<i", shard), seed=seed()).intdigest() >> 11
            return -weights[shard] / math.log((part + 0.5) / 2**53), -shard

        return max(range(len(weights)), key=draw)

    keys = spark.createDataFrame([(None,), *((i * 7919,) for i in range(200))], "key bigint")
    for weights in ([1.0], [1.0, 3.0, 0.5], [1.0] * 40, [1.0 + i % 3 for i in range(2000)]):
        for r in keys.select("key", shard_of(F.col("key"), weights).alias("shard")).collect():
            assert r["shard"] == plain(r["key"], weights)
    docs = keys.select(F.col("key").alias("doc_id"), F.lit("").alias("text"))
    for r in shard_documents(docs, [1.0, 2.0], new_weight=3.0).collect():
        assert (r["shard"], r["grown_shard"]) == (plain(r["doc_id"], [1.0, 2.0]), plain(r["doc_id"], [1.0, 2.0, 3.0]))
