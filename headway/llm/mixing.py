"""Mixing sources to target weights over a tree of groups.

A token budget flows down a tree such as domain, language, source: every node
splits what it gets among its children by weight. A child that cannot use its
share, because its documents run out, leaves the rest to its siblings, and
only what all of them together cannot use goes to the parent's siblings. Each
leaf then reads its documents in a seeded order, epoch after epoch, until its
tokens are spent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.common import stored
from headway.llm.simhash import row_hash

ORDER_BUCKETS_LOG2 = 12


def byte_tokens(text: str = "text") -> Column:
    """Estimated tokens of a text: a quarter of its UTF-8 bytes, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("bigint")


def _weight(levels: Sequence[str], weights: Mapping[tuple, float]) -> Column:
    """Weight of the node at the end of a path; 1 where none is given."""
    found = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == len(levels):
            same = F.lit(True)
            for level, value in zip(levels, path):
                same = same & (F.col(level) == F.lit(value))
            found = F.when(same, F.lit(float(weight))).otherwise(found)
    return found


def split_budget(leaves: DataFrame, levels: Sequence[str], budget: float | Column,
                 weights: Mapping[tuple, float], max_epochs: float) -> DataFrame:
    """Budget of every leaf. ``leaves`` has the ``levels`` and ``tokens``.

    Siblings that cannot use their share take what they have, the others share
    the rest by weight. With siblings in order of tokens per weight, that level
    of tokens per weight is the largest of: what is left after the siblings
    before, over the weight of those still to come.
    """
    top = leaves.withColumn("room", F.col("tokens") * max_epochs)
    given = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        nodes = top.groupBy(path).agg(F.sum("room").alias("room")).withColumn("weight", _weight(path, weights))
        nodes = (nodes.join(given, parent) if given is not None
                 else nodes.withColumn("budget", budget if isinstance(budget, Column) else F.lit(float(budget))))
        siblings = Window.partitionBy(*parent, F.col("weight") > 0)
        in_order = siblings.orderBy(F.col("room") / F.greatest("weight", F.lit(1e-300)), levels[depth - 1])
        before = in_order.rowsBetween(Window.unboundedPreceding, -1)
        to_come = in_order.rowsBetween(0, Window.unboundedFollowing)
        left = F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
        nodes = nodes.withColumn("level", F.when(F.col("weight") > 0, left / F.sum("weight").over(to_come)))
        level = F.greatest(F.max("level").over(siblings), F.lit(0.0))
        given = nodes.select(*path, F.least("room", F.col("weight") * level).alias("budget"))
    return leaves.join(given, list(levels))


def mix(docs: DataFrame, levels: Mapping[str, Column], tokens: Column, weights: Mapping[tuple, float],
        budget_share: float = 1.0, max_epochs: float = 4.0, seed: int = 17,
        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How often each document is read: ``doc_id``, ``row_hash``, the level columns,
    ``tokens`` and ``copies`` (0 for documents left out).

    ``levels`` maps names to expressions over ``docs``, from the root down; a
    null group is named ``''``. ``weights`` maps paths of group names to
    weights among siblings. The budget is ``budget_share`` of all tokens, and
    no document is read more than ``max_epochs`` times, rounded up. A leaf's last
    epoch stops before the document that would exceed its budget.
    """
    names = list(levels)
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), row_hash(doc_id, text).alias("row_hash"), tokens.alias("tokens"),
        *(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items())), "mixing-rows")
    leaves = stored(rows.groupBy(names).agg(F.sum("tokens").alias("tokens")), "mixing-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    given = split_budget(leaves, names, total * budget_share, weights, max_epochs)
    plan = stored(given.select(*names, F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("epochs"),
                               (F.col("budget") % F.col("tokens")).alias("rest"),
                               F.col("tokens").alias("leaf_tokens")), "mixing-plan")
    plan = plan.withColumn("rest", F.when(F.col("leaf_tokens") - F.col("rest") < 1e-3, 0.0).otherwise(F.col("rest")))

    # The order of the last epoch is that of a hash. Its leading bits deal a leaf
    # into buckets, whose sums tell in which one the budget ends; only that
    # bucket's documents need to be put in order.
    rows = rows.join(plan.select(*names, "epochs"), names)
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "epochs", "row_hash"))
    rows = rows.withColumn("bucket", F.shiftrightunsigned("order", 64 - ORDER_BUCKETS_LOG2))
    sums = rows.groupBy(*names, "bucket").agg(F.sum("tokens").alias("bucket_tokens"))
    up_to = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    sums = (sums.withColumn("up_to", F.sum("bucket_tokens").over(up_to))
            .join(plan.select(*names, "rest"), names)
            .select(*names, "bucket", "rest", "up_to", (F.col("up_to") - F.col("bucket_tokens")).alias("before")))
    sums = stored(sums, "mixing-buckets")
    placed = rows.join(sums, [*names, "bucket"])
    ends_here = (F.col("before") < F.col("rest")) & (F.col("up_to") > F.col("rest"))
    whole = placed.where(~ends_here).withColumn("more", (F.col("up_to") <= F.col("rest")).cast("int"))
    running = Window.partitionBy(*names).orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = placed.where(ends_here).withColumn(
        "more", (F.col("before") + F.sum("tokens").over(running) <= F.col("rest")).cast("int"))
    return whole.unionByName(last).select(
        "doc_id", "row_hash", *names, "tokens", (F.col("epochs") + F.col("more")).cast("bigint").alias("copies"))


def keep_mixed(docs: DataFrame, mixed: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mixed`` reads at least once."""
    read = mixed.where("copies > 0").select("row_hash")
    return (docs.withColumn("__row_hash", row_hash(doc_id, text))
            .join(read, F.col("__row_hash") == read["row_hash"], "left_semi").drop("__row_hash"))
