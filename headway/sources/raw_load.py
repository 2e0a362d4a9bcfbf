"""The raw text layer: members of the chosen snapshots loaded as tables.

Each accepted member becomes raw table ``table_name`` of its feed, with the
member's header as columns (all text) plus three lineage columns. A load of
any number of feeds is one Spark job per table name (a handful), not one per
feed. It writes to new folders and then points the manifest, which is
partitioned by feed and table, to them. So a load replaces rows and columns of
the tables it writes, also by no rows at all; tables a new snapshot lacks stay
as they were; and readers see a failed load not at all.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from headway.session import remove_work_dir
from headway.sources.members import LINEAGE_COLUMNS, PIECE_SCHEMA, SNAPSHOT_KEYS, member_rows, piece_rows, unpack

_LINEAGE_TYPES = "_source_file string, _extraction_date date, _loaded_at timestamp"
# Folders under the root. No feed can reach the manifest, whatever its members are called.
_MANIFEST, _TABLES, _UNPACKED = "manifest", "tables", "unpacked"
_LOAD = "_load_id"
_MANIFEST_SCHEMA = (
    "columns array<string>, rows bigint, extraction_date date, archive_id bigint, loaded_at timestamp, "
    "load_id string, feed_id string, table_name string"
)


def load_time(at: _dt.datetime) -> Column:
    """A run's load time as a timestamp; a time without zone is UTC."""
    return F.lit(at if at.tzinfo else at.replace(tzinfo=_dt.timezone.utc)).cast("timestamp")


def with_lineage(rows: DataFrame, source_file: str, loaded_at: _dt.datetime) -> DataFrame:
    """Stamp raw rows with their member name, extraction date (the
    snapshot's) and the run's load time, the same for every table of
    one run."""
    return rows.withColumns({
        "_source_file": F.lit(source_file),
        "_extraction_date": F.col(SNAPSHOT_KEYS[1]),
        "_loaded_at": load_time(loaded_at),
    })


def read_members_with_lineage(snapshots: DataFrame, table_name: str, columns: Sequence[str],
                              loaded_at: _dt.datetime) -> DataFrame:
    """A member of every snapshot as raw text rows with lineage."""
    rows = member_rows(snapshots, table_name, columns)
    return with_lineage(rows, f"{table_name}.txt", loaded_at)


def _load_path(root: str, table_name: str, load_id: str) -> str:
    return f"{root}/{_TABLES}/{table_name}/{_LOAD}={load_id}"


def _quoted(columns: Sequence[str]) -> str:
    return "".join(f"`{c.replace('`', '``')}` string, " for c in columns)


def refresh_raw_tables(spark: SparkSession, snapshots: DataFrame, root: str, loaded_at: _dt.datetime) -> DataFrame:
    """Load every accepted member of ``snapshots`` under ``root`` and return
    the manifest rows of this load.

    Archives are opened once: their members are unpacked to shared storage in pieces of
    whole records, dealt out by size, so that many tasks read a large table. The
    pieces are removed when the tables are written."""
    pieces, folder = unpacked(spark, snapshots, root)
    loaded = load_pieces(spark, pieces, root, loaded_at)
    remove_work_dir(spark, folder)
    return loaded


def unpacked(spark: SparkSession, snapshots: DataFrame, root: str) -> tuple[DataFrame, str]:
    """The members of ``snapshots`` as stored pieces, and the new folder that holds them."""
    folder = f"{root}/{_UNPACKED}/{uuid.uuid4().hex}"
    # Few pieces to a row group, the least that a task reads: the decoding of a large table is then shared evenly.
    (unpack(snapshots).hint("rebalance", "table_name").write.option("parquet.block.row.count.limit", 4)
     .partitionBy("table_name").parquet(folder))
    return spark.read.schema(PIECE_SCHEMA).parquet(folder), folder


def load_pieces(spark: SparkSession, pieces: DataFrame, root: str, loaded_at: _dt.datetime) -> DataFrame:
    """Replace the raw tables that ``pieces`` hold, at most one snapshot of each table and feed, and return
    their manifest rows. Only the distinct headers are collected to plan the writes."""
    load_id = uuid.uuid4().hex
    accepted = pieces.where("piece = 0").select("feed_id", "dt", "archive_id", "table_name", F.array_compact("columns").alias("columns"))
    plan: dict[str, dict[str, str]] = {}
    for row in accepted.select("table_name", "columns").distinct().orderBy("table_name", "columns").collect():
        known = plan.setdefault(row["table_name"], {})
        for c in row["columns"]:
            known.setdefault(c.lower(), c)  # column names match in any case
    counts = spark.createDataFrame([], "feed_id string, table_name string, rows bigint")
    for table_name, names in sorted(plan.items()):
        columns, path = list(names.values()), _load_path(root, table_name, load_id)
        rows = with_lineage(piece_rows(pieces.where(F.col("table_name") == table_name), columns), f"{table_name}.txt", loaded_at)
        rows.drop(*SNAPSHOT_KEYS[1:]).write.partitionBy(SNAPSHOT_KEYS[0]).parquet(path)
        stored = spark.read.schema(f"{_quoted(columns)}{_LINEAGE_TYPES}, {SNAPSHOT_KEYS[0]} string").parquet(path)
        counts = counts.unionByName(stored.groupBy(F.col(SNAPSHOT_KEYS[0]).alias("feed_id")).agg(
            F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(table_name)))
    loaded = accepted.join(counts, ["feed_id", "table_name"], "left").select(
        F.concat("columns", F.array(*[F.lit(c) for c in LINEAGE_COLUMNS])).alias("columns"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("dt").alias("extraction_date"), "archive_id",
        load_time(loaded_at).alias("loaded_at"), F.lit(load_id).alias("load_id"), "feed_id", "table_name",
    )
    (
        loaded.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed_id", "table_name")
        .parquet(f"{root}/{_MANIFEST}")
    )
    return read_manifest(spark, root).where(F.col("load_id") == load_id)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every raw table of every feed: its columns, rows, source archive, load
    time and the load that wrote it. No rows when nothing was loaded."""
    try:
        return spark.read.schema(_MANIFEST_SCHEMA).option("basePath", f"{root}/{_MANIFEST}").parquet(f"{root}/{_MANIFEST}")
    except AnalysisException:
        return spark.createDataFrame([], _MANIFEST_SCHEMA)


def read_loaded_table(spark: SparkSession, root: str, feed_id: str, table_name: str,
                      columns: Sequence[str], load_id: str) -> DataFrame:
    """One feed's raw table with exactly its recorded ``columns`` (header
    names then lineage), read from the feed's part of load ``load_id`` only."""
    own = columns[:-len(LINEAGE_COLUMNS)]
    rows = spark.read.schema(f"{_quoted(own)}{_LINEAGE_TYPES}, {SNAPSHOT_KEYS[0]} string").parquet(
        _load_path(root, table_name, load_id))
    return rows.where(F.col(SNAPSHOT_KEYS[0]) == F.lit(feed_id)).drop(SNAPSHOT_KEYS[0])


def read_loaded_feeds(spark: SparkSession, root: str, table_name: str, columns: Sequence[str]) -> DataFrame:
    """``feed_id`` and ``columns`` of one raw table of all feeds, each from the load that its
    manifest names. A column that a feed's own table lacks is NULL in its rows."""
    current = read_manifest(spark, root).where(F.col("table_name") == F.lit(table_name)).select(
        "feed_id", F.col("load_id").alias(_LOAD), F.transform("columns", F.lower).alias("_own"))
    rows = spark.read.schema(f"{_quoted(columns)}{_LOAD} string, {SNAPSHOT_KEYS[0]} string").parquet(f"{root}/{_TABLES}/{table_name}")
    rows = rows.withColumnRenamed(SNAPSHOT_KEYS[0], "feed_id").join(current, ["feed_id", _LOAD])
    return rows.select("feed_id", *(F.when(F.array_contains("_own", c.lower()), F.col(c)).alias(c) for c in columns))


def load_summary(loaded: DataFrame) -> DataFrame:
    """Rows per loaded table, tables per feed and total rows per feed."""
    per_feed = loaded.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("tables_loaded"), F.sum("rows").alias("total_rows")
    )
    return loaded.join(per_feed, "feed_id").select(
        "feed_id", "table_name", F.col("rows").cast("bigint").alias("rows"),
        F.col("tables_loaded").cast("bigint").alias("tables_loaded"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )
