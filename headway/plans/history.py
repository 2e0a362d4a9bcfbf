"""What changed between the landed snapshots of a feed.

Members are decoded once and stored as text tables, each row with the feed and the
date it comes from; every join carries both, so feeds and dates never mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.operators.staging import WEEKDAYS, WEEKEND
from headway.plans.ingest import MODEL_INPUT_COLUMNS
from headway.plans.models import stop_frequency_from_raw
from headway.plans.summaries import SNAPSHOT, summarise_new, summarised_snapshots
from headway.sources.members import SNAPSHOT_KEYS, member_rows
from headway.sources.raw_tables import RawFeed
from headway.sources.snapshots import selected_archives

_TIMETABLES = "route_id string, trips bigint, timetable string"


def _stored_member(spark: SparkSession, archives: DataFrame, table: str, columns: Sequence[str], root: str) -> DataFrame:
    rows = member_rows(archives, table, columns)
    rows.select(F.col(SNAPSHOT_KEYS[0]).alias("feed_id"), F.col(SNAPSHOT_KEYS[1]).alias("dt"), *columns) \
        .write.mode("overwrite").parquet(f"{root}/{table}")
    return spark.read.parquet(f"{root}/{table}")


def last_two_snapshots(store: DataFrame) -> DataFrame:
    """Each feed's latest snapshot and the one before; feeds with one only are left out."""
    by_date = Window.partitionBy("feed_id").orderBy(F.desc("dt"))
    dated = store.select("feed_id", "dt", "archive_id").select(
        "*", F.row_number().over(by_date).alias("place"), F.count(F.lit(1)).over(Window.partitionBy("feed_id")).alias("n"))
    return dated.where("place <= 2 AND n >= 2").drop("n")


def frequency_change(spark: SparkSession, store: DataFrame, agency_id: str, root: str) -> DataFrame:
    """Buses per hour of each stop and day type in a feed's latest snapshot against the one
    before. The marts of all feeds and both dates are built as one."""
    chosen = last_two_snapshots(store)
    archives = selected_archives(store, chosen)
    raw = RawFeed(**{t: _stored_member(spark, archives, t, columns, root) for t, columns in MODEL_INPUT_COLUMNS.items()})
    figures = stop_frequency_from_raw(raw, agency_id, SNAPSHOT).select(*SNAPSHOT, "stop_id", "day_type", "buses_per_hour")
    dates = chosen.groupBy("feed_id").agg(F.max("dt").alias("latest_dt"), F.min("dt").alias("previous_dt"))
    latest, previous = (F.max(F.when(F.col("dt") == F.col(d), F.col("buses_per_hour"))) for d in ("latest_dt", "previous_dt"))
    return (
        figures.join(dates, "feed_id").groupBy("feed_id", "stop_id", "day_type", "latest_dt", "previous_dt")
        .agg(latest.alias("latest_buses_per_hour"), previous.alias("previous_buses_per_hour"))
        .withColumn("change", (F.col("latest_buses_per_hour") - F.col("previous_buses_per_hour")).cast("decimal(12,2)"))
    )


def _digest(*parts) -> F.Column:
    return F.sha2(F.to_json(F.struct(*parts)), 256)


def route_timetables(routes: DataFrame, trips: DataFrame, calendar: DataFrame, calls: DataFrame) -> DataFrame:
    """Trips and a digest of the timetable of each route in each snapshot. A trip is
    known by its directions, days of service and calls, not by its ids; a
    timetable is the bag of its trips. Repeated rows and row order play no part."""
    trip = [*SNAPSHOT, "trip_id"]
    flags = F.struct(*WEEKDAYS, *WEEKEND)
    days = trips.join(calendar, [*SNAPSHOT, "service_id"], "left").groupBy(*SNAPSHOT, "route_id", "trip_id").agg(
        F.sort_array(F.collect_set("direction_id")).alias("directions"),
        F.sort_array(F.collect_set(F.when(F.col("monday").isNotNull(), flags))).alias("days"))
    call = F.struct("stop_id", "arrival_time", "departure_time", "stop_sequence")
    called = calls.join(trips.select(*trip).distinct(), trip, "left_semi").groupBy(*trip).agg(
        _digest(F.sort_array(F.collect_set(call)).alias("calls")).alias("calls"))
    patterns = days.join(called, trip, "left").select(*SNAPSHOT, "route_id", _digest("directions", "days", "calls").alias("pattern"))
    tables = patterns.groupBy(*SNAPSHOT, "route_id").agg(
        F.count(F.lit(1)).alias("trips"), _digest(F.sort_array(F.collect_list("pattern")).alias("trips")).alias("timetable"))
    return routes.join(tables, [*SNAPSHOT, "route_id"], "left").select(
        *SNAPSHOT, "route_id", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("timetable", F.lit("")).alias("timetable"))


def timetable_versions(timetables: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Successive snapshots with the same timetable of a route as one version, valid until the
    feed's next snapshot that has another or none. ``snapshots`` lists every feed
    and date, also those without the route."""
    by_date = Window.partitionBy("feed_id").orderBy("dt")
    dates = snapshots.select(*SNAPSHOT).distinct().select(
        *SNAPSHOT, F.lag("dt").over(by_date).alias("before"), F.lead("dt").over(by_date).alias("after"))
    of_route = Window.partitionBy("feed_id", "route_id").orderBy("dt")
    goes_on = F.lag("dt").over(of_route).eqNullSafe(F.col("before")) & F.lag("timetable").over(of_route).eqNullSafe(F.col("timetable"))
    return (
        timetables.join(dates, SNAPSHOT).withColumn("starts", (~goes_on).cast("int"))
        .withColumn("version", F.sum("starts").over(of_route))
        .groupBy("feed_id", "route_id", "version")
        .agg(F.min("dt").alias("valid_from"), F.max_by(F.struct("after"), "dt")["after"].alias("valid_to"), F.max("trips").alias("trips"))
        .drop("version")
    )


def timetable_history(spark: SparkSession, store: DataFrame, agency_id: str, root: str) -> DataFrame:
    """The versions of every route of ``agency_id``, written to ``root/history`` and read back.

    Only snapshots that are new to ``root`` are opened. Of each it keeps a digest per route,
    from which the versions follow. So a rerun gives the same table, a new latest
    snapshot only closes or adds versions, one that arrives late or corrected changes what
    it must, and versions stay when old snapshots leave the store."""
    def summarise(raw: RawFeed, _: DataFrame, work: str) -> DataFrame:
        routes = raw.routes.where(F.col("agency_id") == F.lit(agency_id)).select(*SNAPSHOT, "route_id").distinct()
        routes.write.parquet(f"{work}/routes")
        routes = spark.read.schema(routes.schema).parquet(f"{work}/routes")
        trips = raw.trips.select(*SNAPSHOT, "trip_id", "route_id", "service_id", "direction_id").join(routes, [*SNAPSHOT, "route_id"])
        return route_timetables(routes, trips, raw.calendar, raw.stop_times).select(*SNAPSHOT, "route_id", "trips", "timetable")

    digests = summarise_new(spark, store, f"{root}/timetables", _TIMETABLES, summarise)
    versions = timetable_versions(digests, summarised_snapshots(spark, f"{root}/timetables"))
    versions.write.mode("overwrite").parquet(f"{root}/history")
    return spark.read.schema(versions.schema).parquet(f"{root}/history")
