"""How document filters interact: what each removes in every order of applying them.

A document is known by its mask, the set of filters it fails. In one order it is
removed at the first filter of its mask. List all orders of five filters
alphabetically: the 120 orders that begin with the same letters stand side
by side, so a removal that those letters decide covers one run of ranks. Each run adds its
count where it starts and takes it away behind its end; running sums
over the ranks then give every order's figures at once. Texts are looked at
once, and what is left per part of the corpus are at most 32 masks.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[ \t\n\x0B\f\r]+"


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Failure conditions of a whole text and its words, by letter: A too few words, B
    repetitive, C shouting, D markup characters."""
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, labels: DataFrame, filters: Callable[[Column, Column], dict[str, Column]] = text_filters,
                   part: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents counted by ``part`` and ``mask``: ``n``, and for every column of ``labels`` besides
    ``doc_id`` the number of documents labelled 1 there. Bit i of the mask is filter i,
    the bit after the last one is set for a repeat: a text that a document with
    a smaller id has too.

    Only the first document of a text is told from the rest, so a text with very many
    copies is counted before it is shuffled. Null texts and parts are empty ones; a null
    id counts as the largest and has no label; rows with one id and text are all
    first or all repeats. An empty table gives no rows.
    """
    flags = [c for c in labels.columns if c != "doc_id"]
    labelled = labels.groupBy("doc_id").agg(*(F.max(F.col(f).cast("int")).alias(f) for f in flags))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0))
            for i, failed in enumerate(filters(F.col("text"), F.col("words")).values())]
    # Only verdicts and digests meet the labels, not the texts.
    judged = texts.select("doc_id", "part", F.sha2("text", 256).alias("text_key"), sum(bits[1:], bits[0]).alias("mask"))
    judged = judged.join(labelled, "doc_id", "left").select(
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id").alias("place"), "text_key", "part", "mask",
        *(F.coalesce(F.col(f) == 1, F.lit(False)).cast("int").alias(f) for f in flags))
    same = ["part", "mask", *flags]
    kinds = (judged.groupBy("text_key", "place", *same).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("text_key", *same).agg(F.min("place").alias("place"), F.min_by("n", "place").alias("first"),
                                             F.sum("n").alias("n")))
    # Per text one row for each part and labels it occurs with, however many copies it has.
    is_first = F.col("place") == F.min("place").over(Window.partitionBy("text_key"))
    told = kinds.withColumn("first", F.when(is_first, F.col("first")).otherwise(F.lit(0)))
    repeat = 1 << len(bits)
    counted = F.explode(F.array(F.struct(F.col("mask"), F.col("first").alias("n")),
                                F.struct((F.col("mask") + repeat).alias("mask"), (F.col("n") - F.col("first")).alias("n"))))
    return (told.select("part", *flags, counted.alias("of")).groupBy("part", "of.mask")
            .agg(F.sum("of.n").alias("n"), *(F.sum(F.col("of.n") * F.col(f)).alias(f) for f in flags)))


def removal_runs(letters: str) -> list[tuple[int, int, int, int, bool]]:
    """``(mask, step, start, stop, removed)``: in the orders ranked ``start`` to ``stop`` - 1 a
    document that fails ``mask`` fails the filter at ``step``, and is either
    removed there or was removed before."""
    bit, runs = {letter: 1 << i for i, letter in enumerate(letters)}, []
    for step in range(1, len(letters) + 1):
        width = factorial(len(letters) - step)
        for place, begin in enumerate(permutations(letters, step)):
            before = sum(bit[letter] for letter in begin[:-1])
            runs += [(mask, step, place * width, (place + 1) * width, not mask & before)
                     for mask in range(1 << len(letters)) if mask & bit[begin[-1]]]
    return runs


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """What each filter removes in every order: one row per ``part``, ``filter_order`` and ``step``.

    ``counts`` holds documents per ``part`` and ``mask``: ``n`` in all, and those with each
    of any further flags. Bit i of the mask is the i-th of ``letters``, which are in alphabetical order. The number of orders is the
    factorial of theirs: meant for up to six. Figures are of the filter at that step:

    ``kept`` documents left after it, ``removed`` by it, ``redundant`` failing it but removed
    before, ``unique_fails`` failing nothing else, ``<flag>_lost`` removed documents with
    that flag, ``shapley`` its removals summed over all orders. Without counts there are no rows.
    """
    spark = counts.sparkSession
    flags = [c for c in counts.columns if c not in ("part", "mask", "n")]
    measures = ["n", *flags]
    runs = spark.createDataFrame(removal_runs(letters), "mask int, step int, start int, stop int, removes boolean")
    orders = spark.createDataFrame(
        [(step, rank, "".join(order), order[step - 1])
         for rank, order in enumerate(permutations(letters)) for step in range(1, len(letters) + 1)],
        "step int, rank int, filter_order string, letter string")
    # Both tables above follow from the number of filters alone.
    removed = [F.when(F.col("removes"), F.col(m)).otherwise(F.lit(0)).alias(m) for m in measures]
    earlier = F.when(F.col("removes"), F.lit(0)).otherwise(F.col("n")).alias("redundant")
    change = [*measures, "redundant"]
    ends = F.explode(F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")),
                             F.struct(F.col("stop").alias("rank"), F.lit(-1).alias("sign"))))
    changes = (counts.join(F.broadcast(runs), "mask").select("part", "step", ends.alias("at"), *removed, earlier)
               .groupBy("part", "step", "at.rank").agg(*(F.sum(F.col("at.sign") * F.col(c)).alias(c) for c in change)))
    totals = counts.groupBy("part").agg(F.sum("n").alias("total"), *(
        F.sum(F.when(F.col("mask") == 1 << i, F.col("n")).otherwise(F.lit(0))).alias(f"only_{letter}")
        for i, letter in enumerate(letters)))
    parts = totals.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"), "total",
                          *(f"only_{letter}" for letter in letters))
    grid = parts.join(F.broadcast(orders), "step")

    so_far = Window.partitionBy("part", "step").orderBy("rank")
    of_order = Window.partitionBy("part", "rank").orderBy("step")
    unique = F.coalesce(*(F.when(F.col("letter") == letter, F.col(f"only_{letter}")) for letter in letters))
    summed = grid.join(changes, ["part", "step", "rank"], "left").withColumns(
        {c: F.sum(F.coalesce(c, F.lit(0))).over(so_far) for c in change})
    return summed.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("n").over(of_order)).alias("kept"),
        F.col("n").alias("removed"), "redundant", unique.alias("unique_fails"),
        *(F.col(f).alias(f"{f}_lost") for f in flags),
        F.sum("n").over(Window.partitionBy("part", "letter")).alias("shapley"))
