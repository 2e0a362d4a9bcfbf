"""Small summaries of dated snapshots, each made once and kept.

Questions over time need a few figures of every snapshot ever landed: what its timetables
were, how often its stops are served, which checks failed. A run opens only archives
without a summary, all of them as one, and adds theirs. So its work does not grow with
the store, and summaries outlive the snapshots they were made from. A corrected archive
takes the place of the one before it for the same feed and date.

Rows are written to a folder of their own before the list of summaries names it, so a
run that fails leaves nothing that readers see, and can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from headway.plans.ingest import MODEL_INPUT_COLUMNS
from headway.session import remove_work_dir
from headway.sources.members import SNAPSHOT_KEYS, piece_rows
from headway.sources.raw_load import unpacked
from headway.sources.raw_tables import RawFeed

SNAPSHOT = ["feed_id", "dt"]
_LISTED = "feed_id string, dt date, archive_id bigint, run string, made_at timestamp"


def _listed(spark: SparkSession, root: str) -> DataFrame:
    """The summarised snapshots, each with its archive and the run that holds its rows."""
    try:
        listed = spark.read.schema(_LISTED).parquet(f"{root}/listed")
    except AnalysisException:
        listed = spark.createDataFrame([], _LISTED)
    newest = F.max_by(F.struct("archive_id", "run"), "made_at").alias("newest")
    return listed.groupBy(*SNAPSHOT).agg(newest).select(*SNAPSHOT, "newest.*")


def summarised_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """``feed_id, dt, archive_id`` of every snapshot with a summary, also of those without rows."""
    return _listed(spark, root).drop("run")


def read_summaries(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all summaries: ``feed_id, dt`` and the columns of ``schema``."""
    try:
        rows = spark.read.schema(f"feed_id string, dt date, {schema}, run string").parquet(f"{root}/rows")
    except AnalysisException:
        rows = spark.createDataFrame([], f"feed_id string, dt date, {schema}, run string")
    return rows.join(_listed(spark, root).drop("archive_id"), [*SNAPSHOT, "run"], "left_semi").drop("run")


def summarise_new(spark: SparkSession, snapshots: DataFrame, root: str, schema: str,
                  summarise: Callable[[RawFeed, DataFrame, str], DataFrame]) -> DataFrame:
    """Summarise those of ``snapshots`` that have no summary under ``root`` and return all summaries.

    ``summarise`` gets the raw tables of the new snapshots, each row with its ``feed_id`` and
    ``dt``, the list of these two, and a folder for what it must store meanwhile. It returns
    both columns and those of ``schema``."""
    known = summarised_snapshots(spark, root)
    new = snapshots.join(known, [*SNAPSHOT, "archive_id"], "left_anti")
    if new.isEmpty():
        return read_summaries(spark, root, schema)
    pieces, folder = unpacked(spark, new, root)
    work, run = f"{folder}-work", f"r{uuid.uuid4().hex}"
    # Every archive has its members, so the pieces name all snapshots of this run.
    opened = pieces.where("table_name = 'routes' AND piece = 0").select(*SNAPSHOT, "archive_id")

    def member(name: str) -> DataFrame:
        columns = MODEL_INPUT_COLUMNS[name]
        rows = piece_rows(pieces.where(F.col("table_name") == name), columns)
        return rows.select(F.col(SNAPSHOT_KEYS[0]).alias("feed_id"), F.col(SNAPSHOT_KEYS[1]).alias("dt"), *columns)

    raw = RawFeed(**{name: member(name) for name in MODEL_INPUT_COLUMNS})
    summarise(raw, opened.select(*SNAPSHOT), work).write.parquet(f"{root}/rows/run={run}")
    opened.select("*", F.lit(run).alias("run"), F.current_timestamp().alias("made_at")).write.mode("append").parquet(f"{root}/listed")
    for path in (folder, work):
        remove_work_dir(spark, path)
    return read_summaries(spark, root, schema)
