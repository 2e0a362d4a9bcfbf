"""SimHash near-duplicates against a plain all-pairs version on small rows."""

import random

import xxhash
from pyspark.sql import functions as F

from headway.llm.components import components
from headway.llm.simhash import fingerprint, keep_first, near_duplicates, near_fingerprints

SCHEMA = "doc_id bigint, text string, fingerprint string"


def plain_fingerprint(text, k=4):
    words = (text or "").lower().split()
    if not words:
        return 0
    runs = [words[i:i + k] for i in range(len(words) - k + 1)] or [words]
    hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, most=4):
    """Smallest position reachable over links of at most ``most`` bits."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= most and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_fingerprint_matches_plain_version():
    words = "one two three Four five six seven".split()
    for text in (None, "", " \t\n", "one", "one two three four", " ".join(words), "a b c d e " * 30_000):
        assert fingerprint(text) == plain_fingerprint(text)


def test_links_connect_what_is_near_and_nothing_else(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = set(centres)
    for c in centres[:10]:
        for n in (1, 2, 3, 4, 5, 6):
            for _ in range(6):
                near = c
                for bit in rng.sample(range(64), n):
                    near ^= 1 << bit
                prints.add(near)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"))
    found = {r["node"]: r["root"] for r in components(links).collect()}
    expected = plain_components(prints)
    groups, got = {}, {}
    for p, root in zip(signed, expected):
        groups.setdefault(root, set()).add(p)
        got.setdefault(found.get(p, p), set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, got.values()))


def test_long_chain_is_one_component(spark):
    links = spark.range(40).select(F.col("id").alias("x"), (F.col("id") + 1).alias("y"))
    assert {r["root"] for r in components(links).collect()} == {0}
    assert components(links.limit(0)).count() == 0


def test_groups_and_survivors_with_odd_rows(spark):
    rng = random.Random(1)
    base = [" ".join(f"w{rng.randrange(5000)}" for _ in range(400)) for _ in range(3)]
    rows = [(7, base[0], "x"), (3, base[0], "x"), (9, base[0] + " more", "y"), (4, base[1], None),
            (4, base[1], None), (5, None, "n"), (6, "", "n"), (None, base[2], "i"), (2, "Short text", "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    prints = [plain_fingerprint(r[1]) for r in rows]
    roots = plain_components(prints)
    for (doc_id, _, _), root in zip(rows, roots):
        ids = [r[0] for r, x in zip(rows, roots) if x == root and r[0] is not None]
        assert found[doc_id] == (min(ids) if ids else None)
    kept = keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or -1) for r in kept.collect()) == [-1, 2, 3, 4, 5]
    assert keep_first(docs.limit(0)).count() == 0
