"""The filter audit against applying every order to every document."""

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from headway.llm.filter_audit import audit_orders, failed_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_audit(rows, labels):
    """Figures by (part, order, step): each order is applied to every document."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    failed = []
    for doc_id, text, source in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, _ in rows)}
        failed.append((doc_id, source or "", {k for k, v in fails.items() if v}))
    out, shapley = {}, Counter()
    for part in {p for _, p, _ in failed}:
        for order in permutations("ABCDE"):
            left = [d for d in failed if d[1] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[2]]
                left = [d for d in left if letter not in d[2]]
                shapley[part, letter] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(letter in d[2] for d in gone),
                    sum(d[1] == part and d[2] == {letter} for d in failed),
                    sum(d[0] in good for d in removed), sum(d[0] in toxic for d in removed)]
                gone += removed
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_matches_a_plain_run(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["alpha", "Beta", "GAMMA", "delta#", "eps"]) + str(rng.randrange(spread))
                      for _ in range(rng.choice([0, 20, 60, 90]))) for spread in (3, 400) for _ in range(14)]
    texts += [None, "", " \t\r\n", "É | ü", "x " * 40_000]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", None])) for i in range(120)]
    rows += [(7, rows[7][1], rows[7][2]), (None, rows[3][1], "a"), (None, "a text of its own", "c")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, source string, n int, mask string")
    counts = failed_filters(docs, spark.createDataFrame(labels, "doc_id bigint, good int, toxic int"))
    found = audit_orders(counts, "ABCDE")
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                             "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == plain_audit(rows, labels)
    assert audit_orders(failed_filters(docs.limit(0), docs.select("doc_id", F.lit(1).alias("good"))), "ABCDE").count() == 0
