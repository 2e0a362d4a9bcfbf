"""Sharding by rendezvous hashing.

Every shard draws a number for a record from a hash of the record's key and
the shard's number, and the highest draw wins. A new shard can only win
records for itself, so adding one moves no record between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.common import make_room

SLOT_BUCKETS = 256


def _draw(mixed: Column, weight: Column, shard: Column) -> Column:
    """The draw of one shard: in proportion to its weight, it is the highest."""
    part = F.shiftrightunsigned(F.xxhash64(mixed, shard), 11)  # 53 bits
    return -weight / F.log((part.cast("double") + 0.5) / float(1 << 53))


def _draws(key: Column, weights: Sequence[float]) -> Column:
    """The draws of all shards. The weights are one array in the plan, which so has the same
    size for any number of shards."""
    mixed = F.xxhash64(key)
    return F.transform(F.lit([float(w) for w in weights]), lambda weight, shard: _draw(mixed, weight, shard))


def _winner(draws: Column) -> Column:
    return (F.array_position(draws, F.array_max(draws)) - 1).cast("int")


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard of a key among shards 0, 1, ... with the given positive weights. Null
    is a key like any other; equal draws go to the lower shard."""
    return _winner(_draws(key, weights))


def with_slots(rows: DataFrame, shard: str, order: Sequence[str], name: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in an order mixed by hash.

    A shard is dealt into buckets by a hash of the ``order`` columns. Bucket
    sizes give each bucket its first slot, so no task sees a whole shard.
    """
    dealt = rows.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)))
    keys = [shard, "__bucket"]
    up_to = Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    firsts = dealt.groupBy(keys).agg(F.count("*").alias("__n")).select(
        *keys, (F.sum("__n").over(up_to) - F.col("__n")).alias("__first"))
    within = Window.partitionBy(*keys).orderBy(*order)
    return (dealt.join(firsts, keys)
            .withColumn(name, F.col("__first") + F.row_number().over(within) - 1)
            .select(*rows.columns, name))


def text_checks(text: str = "text") -> dict[str, Column]:
    """Stored size of a record (UTF-8 bytes of its text plus 16) and its checksum."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return {"size": (F.octet_length(whole) + 16).cast("bigint"), "text_crc32": F.crc32(whole.cast("binary"))}


def shard_documents(docs: DataFrame, weights: Sequence[float], doc_id: str = "doc_id", text: str = "text",
                    new_weight: float = 1.0) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` (from
    0 in each shard) and ``grown_shard``, its shard once a further one of
    ``new_weight`` is added. Repeated rows get slots of their own."""
    key = F.col(doc_id)
    new = _draw(F.xxhash64(key), F.lit(float(new_weight)), F.lit(len(weights)))
    drawn = docs.select(key.alias("doc_id"), *(c.alias(n) for n, c in text_checks(text).items()),
                        _draws(key, weights).alias("draws"), new.alias("new"))
    rows = drawn.select("doc_id", "size", "text_crc32", _winner(F.col("draws")).alias("shard"),
                        (F.col("new") > F.array_max("draws")).alias("moves"))
    rows = rows.withColumn("grown_shard", F.when(F.col("moves"), len(weights)).otherwise(F.col("shard"))).drop("moves")
    return with_slots(rows, "shard", ["doc_id", "text_crc32", "size"])


def write_order(docs: DataFrame, weights: Sequence[float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot`` added, for writing by shard. Null ids are one
    key, null texts empty ones, and repeated rows get slots of their own. Columns of ``docs``
    named like the new ones are kept as ``shard_2`` and ``slot_2``."""
    rows = make_room(docs, ["shard", "slot"]).withColumn("__crc32", text_checks(text)["text_crc32"]).withColumn(
        "shard", shard_of(F.col(doc_id), weights))
    return with_slots(rows, "shard", [doc_id, "__crc32"]).drop("__crc32")
