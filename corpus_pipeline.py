"""From raw documents to training shards, in stages.

Each stage takes the documents that the stage before kept and returns those it
keeps, with the same columns; the last adds each document's shard and slot.
``run`` stores every stage's output as Parquet, so a later stage that fails or
loses executors starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import decontamination, mixing, sharding, simhash, toxicity
from headway.llm.common import stored
from headway.llm.jobs import MIX_WEIGHTS, SHARDS, mixing_levels, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"), F.lit(True))
    return toxicity.score(docs, model, prefix="__").where("__score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_first(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages; drop documents that mostly consist of them."""
    return decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Trim over-represented groups: 95 % of all tokens are spread by weight,
    and no document is read twice, so small groups stay whole."""
    mixed = mixing.mix(docs, mixing_levels(), mixing.byte_tokens(), MIX_WEIGHTS, budget_share=0.95, max_epochs=1.0)
    return mixing.keep_mixed(docs, mixed)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return sharding.write_order(docs, [1.0] * SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; returns the sharded documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
