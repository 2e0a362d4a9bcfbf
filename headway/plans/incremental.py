"""The daily refresh that rewrites only what changed.

New snapshots of all feeds are compared with the tables before them in one pass over
record digests. A raw table is loaded again only if its newest content differs, and a
model of a feed is built again only if a table that it reads was. When several
snapshots of a feed have piled up, each is compared, and the newest tables are loaded.
The digests of each feed's current tables are kept, so a refresh opens new archives only.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from headway.plans.ingest import FEED, raw_feeds, utc_now
from headway.plans.models import build_models
from headway.session import remove_work_dir
from headway.sources.members import record_digests
from headway.sources.raw_load import load_pieces, unpacked
from headway.sources.raw_tables import RawFeed
from headway.sources.snapshots import readable_snapshots

TABLE = ["feed_id", "table_name"]
_CHANGES = ("feed_id string, dt date, table_name string, change string, rows bigint, added_rows bigint, "
            "removed_rows bigint, columns array<string>")
_CONTENT = "record binary, n bigint, feed_id string, table_name string"
_BUILDS = "build string, model string, feed_id string"

# The raw tables that each model follows from.
_SCOPE = {"routes", "trips"}
MODEL_READS = {
    "stg_routes": {"routes"}, "stg_trips": _SCOPE, "stg_stop_times": _SCOPE | {"stop_times"},
    "stg_stops": _SCOPE | {"stop_times", "stops"}, "stg_calendar": _SCOPE | {"calendar"},
    "service_day_types": _SCOPE | {"calendar"}, "dim_stops": _SCOPE | {"stop_times", "stops"}, "dim_routes": {"routes"},
    "dim_calendar": _SCOPE | {"calendar"}, "fct_stop_visits": _SCOPE | {"stop_times", "calendar"},
    "stop_frequency": _SCOPE | {"stop_times", "calendar", "stops"},
}


def _stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_changes(spark: SparkSession, raw_root: str) -> DataFrame:
    """How each table of each compared snapshot differs from the one before: ``change`` is ``new``,
    ``changed`` or ``unchanged``; ``added_rows`` and ``removed_rows`` count repeats."""
    return _stored_rows(spark, f"{raw_root}/changes", _CHANGES)


def table_changes(tables: DataFrame, records: DataFrame) -> DataFrame:
    """Compare every table with the same feed's one before it by date.

    ``tables``: ``feed_id, table_name, dt, columns`` and ``compared`` (true if it was before and is here
    only to be compared with); ``records``: ``feed_id, table_name, dt, record, n``, where rows of one record
    add up. One shuffle of digests serves all dates: each counts for its own date and against the next. The
    dates, one row per stored table, are sent to the digests."""
    by_date = Window.partitionBy(*TABLE).orderBy("dt")
    dated = tables.withColumns({"next_dt": F.lead("dt").over(by_date), "is_new": F.lag("dt").over(by_date).isNull(),
                                "same_columns": F.lag("columns").over(by_date) == F.col("columns")})
    sides = F.array(F.struct("dt", F.col("n").alias("now"), F.lit(0).cast("bigint").alias("before")),
                    F.struct(F.col("next_dt").alias("dt"), F.lit(0).cast("bigint").alias("now"), F.col("n").alias("before")))
    counted = records.join(F.broadcast(dated.select(*TABLE, "dt", "next_dt")), [*TABLE, "dt"]).select(*TABLE, "record", F.inline(sides))
    now, before = F.col("now"), F.col("before")
    differences = (
        counted.where("dt IS NOT NULL").groupBy(*TABLE, "dt", "record").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy(*TABLE, "dt").agg(F.sum("now").alias("rows"), F.sum(F.greatest(now - before, F.lit(0))).alias("added_rows"),
                                   F.sum(F.greatest(before - now, F.lit(0))).alias("removed_rows")))
    moved = F.coalesce(F.col("added_rows") + F.col("removed_rows"), F.lit(0)) > 0
    return dated.where("NOT compared").join(differences, [*TABLE, "dt"], "left").select(
        "feed_id", "dt", "table_name",
        F.when(F.col("is_new"), "new").when(moved | ~F.col("same_columns"), "changed").otherwise("unchanged").alias("change"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "added_rows", "removed_rows")), "columns")


def refresh_changed(spark: SparkSession, store: DataFrame, raw_root: str, models_root: str, agency_id: str,
                    loaded_at: _dt.datetime | None = None) -> None:
    """Bring raw tables and the models of ``agency_id`` up to the newest readable snapshots in ``store``. Snapshots
    not later than a feed's newest compared one are left out, so a rerun writes nothing.

    The record of changes is written last: after a failed run, the next one does its work again."""
    known = read_changes(spark, raw_root)
    newest = known.groupBy("feed_id").agg(F.max("dt").alias("newest"))
    fresh = readable_snapshots(store).join(newest, "feed_id", "left").where("newest IS NULL OR dt > newest").drop("newest")
    if fresh.isEmpty():
        return
    pieces, folder = unpacked(spark, fresh, raw_root)
    names = F.array_sort(F.array_compact("columns")).alias("columns")
    current = known.groupBy(*TABLE).agg(F.max("dt").alias("dt"), F.max_by("columns", "dt").alias("columns"))
    tables = pieces.where("piece = 0").select(*TABLE, "dt", names, F.lit(False).alias("compared")).unionByName(
        current.withColumn("compared", F.lit(True)))
    records_path, changes_path = f"{folder}-records", f"{folder}-changes"
    record_digests(pieces).write.parquet(records_path)
    records = spark.read.parquet(records_path)
    content = _stored_rows(spark, f"{raw_root}/content", _CONTENT).join(current.select(*TABLE, "dt"), TABLE)
    table_changes(tables, records.unionByName(content)).write.parquet(changes_path)
    changes = spark.read.schema(_CHANGES).parquet(changes_path)

    # Of each table that changed, its newest snapshot: the one that a full run would have left.
    rewritten = changes.groupBy(*TABLE).agg(F.max("dt").alias("dt"), F.max_by("rows", "dt").alias("rows"),
                                            F.max(F.col("change") != "unchanged").alias("differs"))
    rewritten = rewritten.where("differs").drop("differs")
    load_pieces(spark, pieces.join(rewritten, [*TABLE, "dt"], "left_semi"), raw_root, loaded_at or utc_now())
    rebuild_models(spark, rewritten.select(*TABLE), raw_root, models_root, agency_id)

    # A table without records keeps an entry, so that its partition is replaced too.
    kept = records.join(F.broadcast(rewritten.drop("rows")), [*TABLE, "dt"]).select("record", "n", *TABLE)
    emptied = rewritten.where("rows = 0").select(F.lit(None).cast("binary").alias("record"), F.lit(0).cast("bigint").alias("n"), *TABLE)
    (kept.unionByName(emptied).hint("rebalance", *TABLE).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*TABLE).parquet(f"{raw_root}/content"))
    changes.write.mode("append").parquet(f"{raw_root}/changes")
    for path in (folder, records_path, changes_path):
        remove_work_dir(spark, path)


def rebuild_models(spark: SparkSession, rewritten: DataFrame, raw_root: str, models_root: str, agency_id: str) -> None:
    """Build anew, per feed, the models that read one of its ``rewritten`` tables (``feed_id, table_name``).

    Rows go to a new folder; the list of builds, replaced per model and feed, then points to it. So a
    model that has no rows any more reads as empty, and readers never see half a build."""
    names = {r[0] for r in rewritten.select("table_name").distinct().collect()}
    stale = [model for model, reads in MODEL_READS.items() if reads & names]
    if not stale:
        return
    build = f"b{uuid.uuid4().hex}"
    inputs = sorted(set().union(*MODEL_READS.values()))
    feeds = rewritten.where(F.col("table_name").isin(inputs)).select(*FEED).distinct()
    raw = raw_feeds(spark, raw_root)
    raw = RawFeed(**{name: getattr(raw, name).join(feeds, FEED, "left_semi") for name in inputs})
    scope = f"{models_root}/scope-{build}"
    models = build_models(raw, agency_id, FEED, scope).as_dict()
    builds = []
    for model in stale:
        of_model = rewritten.where(F.col("table_name").isin(*MODEL_READS[model])).select(*FEED).distinct()
        models[model].join(of_model, FEED, "left_semi").write.parquet(f"{models_root}/{model}/build={build}")
        builds.append(of_model.select(F.lit(build).alias("build"), F.lit(model).alias("model"), *FEED))
    (reduce(DataFrame.unionByName, builds).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model", *FEED).parquet(f"{models_root}/builds"))
    remove_work_dir(spark, scope)


def read_current_model(spark: SparkSession, models_root: str, model: str) -> DataFrame:
    """A model of all feeds, each as it was built last."""
    builds = _stored_rows(spark, f"{models_root}/builds", _BUILDS).where(F.col("model") == model).select("build", *FEED)
    return spark.read.parquet(f"{models_root}/{model}").join(builds, ["build", *FEED], "left_semi").drop("build")
