"""The ingest and the daily refresh as Spark jobs.

Ingest: validate incoming archives, land them as dated snapshots, pick each
feed's latest snapshot, list its members and load the accepted ones as raw
text tables with lineage. Refresh: ingest, then build and publish the models
of one agency for all feeds and run all checks on what was published.

Every stage writes before the next reads, so a failed stage stops the later
ones and a rerun resumes safely: landing skips stored dates and raw loads
replace whole partitions.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.plans.checks import check_published
from headway.plans.models import build_models
from headway.plans.publish import PublishTarget, publish_models
from headway.sources.raw_load import (load_summary, read_loaded_feeds, read_loaded_table, read_manifest,
                                      refresh_raw_tables)
from headway.sources.raw_tables import MODEL_INPUTS, RawFeed
from headway.sources.snapshots import land_snapshots, readable_snapshots, select_snapshots, selected_archives

# What tells the rows of different feeds apart.
FEED = ["feed_id"]

# Columns each model input must offer; a feed lacking an optional one gets
# it as NULL.
MODEL_INPUT_COLUMNS = {
    "routes": ("route_id", "agency_id", "route_short_name", "route_long_name", "route_type",
               "route_color", "route_text_color"),
    "trips": ("trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "shape_id"),
    "stop_times": ("trip_id", "stop_id", "arrival_time", "departure_time", "stop_sequence"),
    "stops": ("stop_id", "stop_name", "stop_lat", "stop_lon"),
    "calendar": ("service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
                 "sunday", "start_date", "end_date"),
}


@dataclass(frozen=True)
class IngestPaths:
    """Where the ingest keeps the snapshot store and the raw layer."""

    store: str
    raw: str


def utc_now() -> _dt.datetime:
    """The run's load time, to the microsecond, in UTC."""
    return _dt.datetime.now(_dt.timezone.utc)


def ingest(spark: SparkSession, archives: DataFrame, paths: IngestPaths,
           loaded_at: _dt.datetime | None = None, date: str | None = None, force: bool = False) -> DataFrame:
    """Land ``archives`` (replacing stored dates with ``force``), load each feed's chosen snapshot
    (``date`` or the latest) as raw tables and return the load summary.

    Snapshots with a table that cannot be read are passed over: their feed keeps, or
    gets, the tables of its latest readable snapshot, and no other feed is affected."""
    store = land_snapshots(spark, archives, paths.store, force)
    return load_summary(load_chosen(spark, store, paths, loaded_at, date))


def load_chosen(spark: SparkSession, store: DataFrame, paths: IngestPaths,
                loaded_at: _dt.datetime | None = None, date: str | None = None) -> DataFrame:
    """Load each feed's readable snapshot of ``date``, or its latest, as raw tables; returns their manifest rows."""
    readable = readable_snapshots(store)
    return refresh_raw_tables(spark, selected_archives(readable, select_snapshots(readable, date)), paths.raw,
                              loaded_at or utc_now())


def snapshot_states(store: DataFrame, loaded: DataFrame) -> DataFrame:
    """What became of every landed snapshot after a load with manifest rows ``loaded``: ``quarantined``
    with the members at fault, ``loaded`` with its tables and rows, or ``superseded``."""
    tables = loaded.groupBy("feed_id", F.col("extraction_date").alias("dt"), "archive_id").agg(
        F.count(F.lit(1)).alias("tables_loaded"), F.sum("rows").alias("total_rows"))
    state = (F.when(F.col("unreadable").isNotNull(), "quarantined").when(F.col("tables_loaded").isNotNull(), "loaded")
             .otherwise("superseded"))
    return store.select("feed_id", "dt", "archive_id", "unreadable").join(tables, ["feed_id", "dt", "archive_id"], "left").select(
        "feed_id", "dt", "archive_id", state.alias("status"), F.col("unreadable").alias("unreadable_members"),
        "tables_loaded", "total_rows")


def raw_feed_of(spark: SparkSession, raw_root: str, feed_id: str) -> RawFeed:
    """One feed's loaded raw tables as model inputs."""
    manifest = {
        r["table_name"]: (list(r["columns"]), r["load_id"])
        for r in read_manifest(spark, raw_root).where(F.col("feed_id") == F.lit(feed_id))
        .select("table_name", "columns", "load_id").collect()
    }
    tables = {}
    for name in MODEL_INPUTS:
        if name not in manifest:
            raise LookupError(f"feed {feed_id!r} has no loaded table {name!r}")
        df = read_loaded_table(spark, raw_root, feed_id, name, *manifest[name])
        for c in MODEL_INPUT_COLUMNS[name]:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast("string"))
        tables[name] = df
    return RawFeed(**tables)


def raw_feeds(spark: SparkSession, raw_root: str) -> RawFeed:
    """The loaded raw tables of all feeds as model inputs, each row with its ``feed_id``."""
    return RawFeed(**{name: read_loaded_feeds(spark, raw_root, name, columns)
                      for name, columns in MODEL_INPUT_COLUMNS.items()})


def refresh(spark: SparkSession, archives: DataFrame, paths: IngestPaths, models_root: str,
            agency_id: str, loaded_at: _dt.datetime | None = None, date: str | None = None,
            fail_on_violation: bool = True, force: bool = False) -> DataFrame:
    """The daily refresh: ingest, then build and publish the models of ``agency_id``
    for all feeds at once, then run the fifty checks of each feed on what was
    published. Models and report have the column ``feed_id``. The report is written
    before any failure is raised, and published tables stay published."""
    ingest(spark, archives, paths, loaded_at, date, force)
    models = build_models(raw_feeds(spark, paths.raw), agency_id, FEED, f"{models_root.rstrip('/')}/scope")
    published = publish_models(spark, models, PublishTarget(models_root), FEED)
    feeds = read_manifest(spark, paths.raw).select(*FEED).distinct()
    return check_published(published, agency_id, f"{models_root.rstrip('/')}/reports/dq_report", fail_on_violation, feeds)
