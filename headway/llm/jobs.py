"""Ready-to-run corpus jobs over a folder of stored tables.

Each job takes a session and the folder that holds ``documents.parquet`` and,
where a job needs them, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import (decontamination, filter_audit, language, licenses, line_labels, minhash, mixing, quality,
                         sharding, simhash, token_store, toxicity)
from headway.llm.common import fold, stored

SHARDS = 40


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode all documents into compressed shards and read them back: per document
    its first position in the corpus, its number of ids and their checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    blocks = token_store.encode_documents(table(spark, folder, "documents"), tokenizer_file)
    return token_store.read_documents(stored(blocks, "token-blocks"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licence its notices name, if any, and the notices."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def content_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of words and repeats, which lines are boilerplate, and
    whether it is kept. Very short and very repetitive texts fail beforehand."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    field = line_labels.train(docs, table(spark, folder, "labels"), F.lit(True))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return line_labels.label_lines(docs, field).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("enough_content")).alias("kept"),
        "content_words", "boilerplate_lines")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those within benchmark passages, and which items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        decontamination.items_digest().alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "starts", "ends")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity and where the offending sentences are. The model
    learns from four fifths of the labelled documents; the rest are held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, folder, "labels"), fold("doc_id", 5) != 0)
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "offending_starts", "offending_ends")


def mixing_levels() -> dict[str, Column]:
    """Tree of the corpus mix: long or short form, language, source."""
    long_form = F.length("text") >= 4000
    return {"form": F.when(long_form, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


# Long texts count twice as much as short ones; languages and sources count alike.
MIX_WEIGHTS = {("long",): 2.0, ("short",): 1.0}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to read each document so that forms, languages and sources get
    their weights, within four epochs and a budget of all tokens once."""
    docs = table(spark, folder, "documents")
    mixed = mixing.mix(docs, mixing_levels(), mixing.byte_tokens(), MIX_WEIGHTS)
    return mixed.select("doc_id", "form", "lang", "source", "tokens", "copies")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shard of 40 and place there, and its shard if there were 41."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("bigint"), F.col("grown_shard").cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language, learned from three quarters of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs, fold("doc_id", 4) != 2)
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality, learned from three quarters of the labelled documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    measured = stored(quality.with_statistics(docs).drop("text"), "text-statistics")
    model = quality.train(measured, table(spark, folder, "labels"), "quality", fold("doc_id", 4) != 2)
    return quality.score(measured, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and order of five document filters: what every filter removes, and how
    many good and toxic documents are lost to it."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"), "toxic")
    counts = filter_audit.failed_filters(table(spark, folder, "documents"), labels)
    return filter_audit.audit_orders(stored(counts, "filter-counts"), "ABCDE")


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the smallest id among the texts that share 85 % of their word runs with
    it, directly or through others, and whether it is that document."""
    found = minhash.near_duplicates(table(spark, folder, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
