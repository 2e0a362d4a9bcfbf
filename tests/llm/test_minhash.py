"""Circulant MinHash groups against comparing all pairs of texts."""

import random

from headway.llm.minhash import near_duplicates

SCHEMA = "doc_id bigint, text string, bands string, n_shingles int"


def plain_set(text, size=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_components(rows, percent):
    """Smallest id reachable by linking every pair of similar sets."""
    sets = [plain_set(text) for _, text in rows]
    root = list(range(len(rows)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
             if i < j and a and b and 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    ids = [[i for (i, _), r in zip(rows, root) if r == mine and i is not None] for mine in root]
    return [(i, len(s), min(group) if group else None) for (i, _), s, group in zip(rows, sets, ids)]


def edited(rng, words, edits):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def key(row):
    return tuple((x is None, x) for x in row)


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(6):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 150, 400]))]
        rows += [(None, edited(rng, base, rng.randrange(0, 9))) for _ in range(40)]
    rows += [(None, t) for t in (None, "", " \n", "One", "one", "one two", "One two three four", "é É ü",
                                 "a b c d e " * 60_000, "a b c d e a b c d e")]
    rng.shuffle(rows)
    rows = [(i, text) for i, (_, text) in enumerate(rows)]
    rows += [rows[3], (900, rows[5][1]), (None, rows[7][1]), (None, "only this one has no id of its own")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = near_duplicates(docs, percent=85)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_components(rows, 85), key=key)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("headway.llm.minhash.BLOCK", 16)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, edited(rng, base, rng.randrange(0, 7))) for i in range(150)]
    found = near_duplicates(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA), percent=85)
    assert sorted(map(tuple, found.collect())) == sorted(plain_components(rows, 85))
