"""Conversation repair against trying out all edits. The turns are made up for the test."""

import hashlib
import random
import re
from functools import cache

from headway.llm.conversations import audit_repairs, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, moves string"
SOUND = re.compile(r"(s?(ua)+)?\Z")


def plain_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
        faults.append(fault)
    return faults


def plain_repair(rows, faults):
    """The cheapest, then alphabetically first edits of all: cost, letters and turns."""
    @cache
    def best(at, last, inserts):
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        options = [(0, "", ())] if at == len(rows) and last in ("", "a") else []

        def add(letter, price, turn, rest):
            options.append((price + rest[0], letter + rest[1], (turn, *rest[2]) if turn else rest[2]))

        for new in ("user", "assistant"):
            if new[0] in fits and inserts:
                add("I", 2, (new, ""), best(at, new[0], inserts - 1))
        if at < len(rows):
            _, role, text = rows[at]
            add("D", 3, None, best(at + 1, last, 3))
            for letter, price, new in (("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant")):
                if faults[at] in (None, "truncated") and new and new[0] in fits:
                    add(letter, price + (faults[at] is not None), (new, text), best(at + 1, new[0], 3))
        return min(options, default=(10**9, "", ()))

    return best(0, "", 3)


def made_up(rng, n):
    roles = ["user", "assistant", "system", None, "", "tool", "u2"]
    texts = ["Yes.", "Why?", "No end", " \t\n", "", None, "Line.\r\n", "ü!", "café"]
    return [(rng.choice([None, *range(n + 2)]), rng.choice(roles[:rng.choice([2, 3, 7])]), rng.choice(texts)) for _ in range(n)]


def test_repairs_match_trying_all_edits(spark):
    rng = random.Random(8)
    data = {c: made_up(rng, rng.randrange(1, 7)) for c in range(150)}
    data[None] = [(0, "user", "Hello?"), (1, "assistant", "Hello.")]
    rows = [(c, *r, "x") for c, turns in data.items() for r in turns]
    rng.shuffle(rows)
    conversations = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: r for r in audit_repairs(conversations).collect()}
    turns = {}
    for r in repaired_turns(conversations).collect():
        turns.setdefault(r["conv_id"], []).append((r["place"], r["role"], r["text"]))
    assert set(found) == set(data)
    for conv_id, given in data.items():
        given = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in given),
                       key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        faults = plain_faults(given)
        cost, letters, repaired = plain_repair(given, faults)
        assert SOUND.match("".join(role[0] for role, _ in repaired))
        numbers = [t for t, _, _ in given if t is not None]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(given, given[1:])]
        digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest()
        assert tuple(found[conv_id])[1:] == (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, digest), given
        assert [(r, x) for _, r, x in sorted(turns.get(conv_id, []))] == list(repaired)


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "") for i in range(40_000) if i != 20_001]
    one = audit_repairs(spark.createDataFrame(rows, SCHEMA)).first()
    assert (one["gaps"], one["illegal"], one["cost"], len(one["audit"])) == (1, 1, 2, 40_000)
    assert one["audit"].replace("I", "") == "K" * 39_999
    assert audit_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repaired_turns(spark.createDataFrame([], SCHEMA)).count() == 0
