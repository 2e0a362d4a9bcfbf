"""Ready-to-run jobs over a folder of stored raw feed tables.

Each job takes a session and the folder holding ``raw_<table>.parquet`` and
returns a DataFrame; nothing is collected. Jobs that must store their output
write under ``work_dir`` (default: a fresh folder under the cluster's shared
folder, ``spark.checkpoint.dir``) and return the stored result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import analytics, marts, quality, service
from headway.operators.readiness import agency_readiness as unfit_values
from headway.plans import agency_feeds, coverage, history, incremental, journeys, trends
from headway.plans.checks import check_published
from headway.plans.models import ALL_MODELS, Models, build_models
from headway.plans.publish import PublishTarget, publish_models, publish_report, read_model_status
from headway.plans import ingest as ingest_plan
from headway.session import new_work_dir
from headway.sources import archives as archives_mod
from headway.sources import members as members_mod
from headway.sources import raw_load, snapshots
from headway.sources.raw_tables import RawFeed, read_raw_feed, read_raw_table
from headway.streaming import landing as landing_stream

# The scope of the feed's coverage jobs: its metropolitan bus operator. Exact
# text; case and spaces matter.
DEFAULT_AGENCY = "MTB"


def _models(spark: SparkSession, folder: str, agency_id: str) -> tuple[RawFeed, Models]:
    raw = read_raw_feed(spark, folder)
    return raw, build_models(raw, agency_id)


def _scoped_models(spark: SparkSession, folder: str, agency_id: str) -> tuple[RawFeed, Models]:
    """Models over rows in scope that are stored first, for jobs that read several of them."""
    raw = read_raw_feed(spark, folder)
    return raw, build_models(raw, agency_id, scope_dir=new_work_dir(spark, "scope"))


def _published(spark: SparkSession, folder: str, agency_id: str,
               work_dir: str | None) -> tuple[PublishTarget, dict[str, DataFrame]]:
    target = PublishTarget(work_dir or new_work_dir(spark, "models"))
    models = build_models(read_raw_feed(spark, folder), agency_id, scope_dir=f"{target.root}/scope")
    return target, publish_models(spark, models, target)


# Staging and intermediate models.

def stg_routes(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return _models(spark, folder, agency_id)[1].stg_routes


def stg_trips(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return _models(spark, folder, agency_id)[1].stg_trips


def stg_stop_times(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return _models(spark, folder, agency_id)[1].stg_stop_times


def stg_stops(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return _models(spark, folder, agency_id)[1].stg_stops


def stg_calendar(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return _models(spark, folder, agency_id)[1].stg_calendar


def service_day_types(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return _models(spark, folder, agency_id)[1].service_day_types


# Stored marts: written as tables, returned as read back.

def _stored(name: str, spark: SparkSession, folder: str, agency_id: str, work_dir: str | None) -> DataFrame:
    _, models = _models(spark, folder, agency_id)
    path = f"{work_dir or new_work_dir(spark, name)}/{name}"
    getattr(models, name).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dim_stops(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
              work_dir: str | None = None) -> DataFrame:
    return _stored("dim_stops", spark, folder, agency_id, work_dir)


def dim_routes(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
               work_dir: str | None = None) -> DataFrame:
    return _stored("dim_routes", spark, folder, agency_id, work_dir)


def dim_calendar(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                 work_dir: str | None = None) -> DataFrame:
    return _stored("dim_calendar", spark, folder, agency_id, work_dir)


def fct_stop_visits(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                    work_dir: str | None = None) -> DataFrame:
    return _stored("fct_stop_visits", spark, folder, agency_id, work_dir)


def stop_frequency(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                   work_dir: str | None = None) -> DataFrame:
    return _stored("stop_frequency", spark, folder, agency_id, work_dir)


def hourly_visit_profile(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    profile = marts.hourly_visit_profile(_models(spark, folder, agency_id)[1].fct_stop_visits)
    return profile.select("stop_id", "day_type", "service_hour", "visits")


def dropped_served_stops(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    raw, models = _scoped_models(spark, folder, agency_id)
    return analytics.dropped_served_stops(models.fct_stop_visits, models.dim_stops, raw.stops)


def scope_row_counts(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    raw, models = _scoped_models(spark, folder, agency_id)
    return coverage.scope_row_counts(raw, models)


def stop_frequency_all_agencies(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.stop_frequency_all_agencies(read_raw_feed(spark, folder))


# Analytics of the mart.

def _mart(spark: SparkSession, folder: str, agency_id: str) -> DataFrame:
    """The frequency mart, stored once in the shared folder. The analytics
    scan it several times (statistics, then rows), as a dashboard reads its
    stored mart, so the raw joins never run more than once."""
    return _stored("stop_frequency", spark, folder, agency_id, None)


def frequency_percentiles(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return analytics.frequency_percentiles(_mart(spark, folder, agency_id))


def frequency_percentiles_approx(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return analytics.frequency_percentiles_approx(_mart(spark, folder, agency_id))


def service_threshold(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return analytics.service_threshold(_mart(spark, folder, agency_id))


def threshold_rank(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                   threshold: float | None = None) -> DataFrame:
    return analytics.threshold_rank(_mart(spark, folder, agency_id), threshold)


def threshold_rank_curve(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return analytics.threshold_rank_curve(_mart(spark, folder, agency_id))


def frequency_histogram(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return analytics.frequency_histogram(_mart(spark, folder, agency_id))


def coverage_kpis(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return analytics.coverage_kpis(_mart(spark, folder, agency_id))


def worst_served_stops(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                       day_type: str = "weekday", n: int = analytics.WORST_SERVED_DEFAULT_N) -> DataFrame:
    """The flagship question, from the five raw tables in one call: which
    stops have the lowest frequency on ``day_type``?"""
    return analytics.worst_served(_mart(spark, folder, agency_id), day_type, n)


def coverage_map_layer(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                       day_type: str = "weekday", threshold: float | None = None) -> DataFrame:
    return analytics.coverage_map_layer(_mart(spark, folder, agency_id), day_type, threshold)


def coverage_zones(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return analytics.coverage_zones(_mart(spark, folder, agency_id))


def day_type_comparison(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return analytics.day_type_comparison(_mart(spark, folder, agency_id))


# How lines, stops and places are served.

def route_frequency(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    m = _models(spark, folder, agency_id)[1]
    return service.route_frequency(m.fct_stop_visits, m.stg_trips, m.service_day_types, m.stg_routes)


def stop_service_span(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return service.stop_service_span(_models(spark, folder, agency_id)[1].fct_stop_visits)


def calendar_day_frequency(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                           day: _dt.date = _dt.date(2026, 10, 12)) -> DataFrame:
    raw, m = _models(spark, folder, agency_id)
    exceptions = read_raw_table(spark, folder, "calendar_dates")
    return service.calendar_day_frequency(m.stg_stop_times, m.stg_trips, m.stg_calendar, raw.stops, exceptions, day)


def walkable_frequency(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                       day_type: str = "weekday", radius_m: float = 400.0) -> DataFrame:
    return service.walkable_frequency(_mart(spark, folder, agency_id), day_type, radius_m)


def centre_journeys(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY, centre: str = "00000001",
                    arrive_by: _dt.timedelta = _dt.timedelta(hours=9),
                    days: tuple[_dt.date, ...] = (_dt.date(2026, 10, 13), _dt.date(2026, 10, 18)),
                    work_dir: str | None = None) -> DataFrame:
    """Latest departure from every stop that still reaches the city centre in time, on a weekday and a
    Sunday, and the rides it takes: shows the places worst connected with the centre."""
    m = _scoped_models(spark, folder, agency_id)[1]
    exceptions = read_raw_table(spark, folder, "calendar_dates")
    return journeys.journeys_to(spark, m.stg_stop_times, m.stg_trips, m.stg_calendar, exceptions, centre, arrive_by,
                                days, work_dir or new_work_dir(spark, "journeys"))


def agency_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """For every agency, the raw values that would stop its model build."""
    return unfit_values(read_raw_feed(spark, folder))


# Data-quality checks.

def _checked(report, spark: SparkSession, folder: str, agency_id: str) -> DataFrame:
    """One kind of check."""
    return report(_scoped_models(spark, folder, agency_id)[1].as_dict(), quality.model_checks(agency_id))


def dq_not_null(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return _checked(quality.not_null_report, spark, folder, agency_id)


def dq_unique(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return _checked(quality.unique_report, spark, folder, agency_id)


def dq_accepted_values(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return _checked(quality.accepted_values_report, spark, folder, agency_id)


def dq_relationships(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return _checked(quality.relationships_report, spark, folder, agency_id)


def dq_unique_grain(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return quality.repeated_grain(_mart(spark, folder, agency_id), ["stop_id", "day_type"])


def dq_stop_time_range(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY) -> DataFrame:
    return quality.invalid_stop_times(_models(spark, folder, agency_id)[1].stg_stop_times)


def stop_time_range_all_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Time-range audit of every operator's calls, with the agency of the
    call's route (NULL when the trip or route is absent)."""
    raw = read_raw_feed(spark, folder)
    bad = quality.invalid_stop_times(raw.stop_times)
    owners = raw.trips.select("trip_id", "route_id").join(
        raw.routes.select("route_id", "agency_id"), "route_id", "left"
    ).select("trip_id", "agency_id")
    return bad.join(owners, "trip_id", "left").select(
        "agency_id", "trip_id", "stop_id", "arrival_time", "departure_time"
    )


def dq_report(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
              work_dir: str | None = None, fail_on_violation: bool = False) -> DataFrame:
    """Publish the models, run all fifty checks on the published models and
    write the report next to them. With ``fail_on_violation`` a failing
    check raises :class:`~headway.operators.quality.DataQualityError` after
    the report is written."""
    target, published = _published(spark, folder, agency_id, work_dir)
    return check_published(published, agency_id, f"{target.root}/reports/dq_report", fail_on_violation)


# Building and publishing.

def model_build(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                work_dir: str | None = None) -> DataFrame:
    """Publish all eleven models; returns the stored frequency mart."""
    return _published(spark, folder, agency_id, work_dir)[1]["stop_frequency"]


def publish_marts(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                  work_dir: str | None = None) -> DataFrame:
    """Publish all eleven models and report layer, kind and rows of each."""
    return publish_report(_published(spark, folder, agency_id, work_dir)[1])


def read_model_status_after_build(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                                  work_dir: str | None = None) -> DataFrame:
    """Publish the models, then read back the eleven names plus one that was
    never published, telling missing models from empty ones."""
    target, _ = _published(spark, folder, agency_id, work_dir)
    return read_model_status(spark, target, ALL_MODELS + ("stop_frequency_old",))


# Ingest: incoming archives, the snapshot store and the raw layer.

def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/feed_archives.parquet")


def _landed(spark: SparkSession, folder: str, work_dir: str | None) -> tuple[str, DataFrame]:
    root = work_dir or new_work_dir(spark, "ingest")
    store = snapshots.land_snapshots(spark, _archives(spark, folder), f"{root}/snapshots")
    return root, store


def archive_validation(spark: SparkSession, folder: str) -> DataFrame:
    """One validity verdict per incoming archive."""
    return archives_mod.validate_archives(_archives(spark, folder)).drop("unreadable")


def snapshot_landing(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Land every valid archive into an empty store; returns the store."""
    return _landed(spark, folder, work_dir)[1].drop("bytes", "unreadable")


def snapshot_forced_landing(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Land, then land the same archives again with force; returns the store."""
    root, _ = _landed(spark, folder, work_dir)
    return snapshots.land_snapshots(spark, _archives(spark, folder), f"{root}/snapshots", force=True).drop("bytes", "unreadable")


def snapshot_selection(spark: SparkSession, folder: str, work_dir: str | None = None,
                       date: str | None = None) -> DataFrame:
    """Each feed's snapshot to load: ``date``, or else its latest."""
    return snapshots.select_snapshots(_landed(spark, folder, work_dir)[1], date)


def snapshot_catalog(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    return snapshots.snapshot_catalog(_landed(spark, folder, work_dir)[1])


def archive_members(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Text members of every landed snapshot with their load headers."""
    return members_mod.archive_members(_landed(spark, folder, work_dir)[1])


def _latest(spark: SparkSession, folder: str, work_dir: str | None) -> tuple[str, DataFrame]:
    root, store = _landed(spark, folder, work_dir)
    return root, snapshots.selected_archives(store, snapshots.select_snapshots(store))


# Fields of the two members read on their own.
STOP_TIME_FIELDS = ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence")
STOP_FIELDS = ("stop_id", "stop_name", "stop_lat", "stop_lon")


def raw_csv_scan(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """stop_times.txt of each feed's latest snapshot as raw text rows."""
    _, chosen = _latest(spark, folder, work_dir)
    return members_mod.member_rows(chosen, "stop_times", STOP_TIME_FIELDS).select(
        F.col(members_mod.SNAPSHOT_KEYS[0]).alias("feed_id"), *STOP_TIME_FIELDS)


def raw_lineage(spark: SparkSession, folder: str, work_dir: str | None = None,
                loaded_at=None) -> DataFrame:
    """stops.txt of each feed's latest snapshot with lineage columns."""
    _, chosen = _latest(spark, folder, work_dir)
    rows = raw_load.read_members_with_lineage(chosen, "stops", STOP_FIELDS, loaded_at or ingest_plan.utc_now())
    return rows.select(F.col(members_mod.SNAPSHOT_KEYS[0]).alias("feed_id"), *STOP_FIELDS, *raw_load.LINEAGE_COLUMNS)


def _loaded(spark: SparkSession, folder: str, work_dir: str | None, loaded_at=None) -> DataFrame:
    root, store = _landed(spark, folder, work_dir)
    return ingest_plan.load_chosen(spark, store, ingest_plan.IngestPaths(f"{root}/snapshots", f"{root}/raw"), loaded_at)


def raw_full_refresh(spark: SparkSession, folder: str, work_dir: str | None = None, loaded_at=None) -> DataFrame:
    """Load each feed's latest snapshot as raw tables; one row per table."""
    return _loaded(spark, folder, work_dir, loaded_at).select("feed_id", "table_name", "columns", "rows")


def load_summary(spark: SparkSession, folder: str, work_dir: str | None = None, loaded_at=None) -> DataFrame:
    return raw_load.load_summary(_loaded(spark, folder, work_dir, loaded_at))


def feed_ingest(spark: SparkSession, folder: str, work_dir: str | None = None, loaded_at=None) -> DataFrame:
    """The whole ingest over the incoming archives; returns its summary."""
    root = work_dir or new_work_dir(spark, "ingest")
    paths = ingest_plan.IngestPaths(store=f"{root}/snapshots", raw=f"{root}/raw")
    return ingest_plan.ingest(spark, _archives(spark, folder), paths, loaded_at)


def _landed_deliveries(spark: SparkSession, folder: str, root: str) -> DataFrame:
    archives = spark.read.parquet(f"{folder.rstrip('/')}/feed_deliveries.parquet")
    return snapshots.land_snapshots(spark, archives, f"{root}/snapshots")


def quarantined_ingest(spark: SparkSession, folder: str, work_dir: str | None = None, loaded_at=None) -> DataFrame:
    """Load every feed that can be read from deliveries of mixed quality; returns what
    became of each snapshot, with the members at fault."""
    root = work_dir or new_work_dir(spark, "deliveries")
    store = _landed_deliveries(spark, folder, root)
    loaded = ingest_plan.load_chosen(spark, store, ingest_plan.IngestPaths(f"{root}/snapshots", f"{root}/raw"), loaded_at)
    return ingest_plan.snapshot_states(store, loaded)


def feed_refresh(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                 work_dir: str | None = None, loaded_at=None, fail_on_violation: bool = False) -> DataFrame:
    """Ingest, build and publish the models of all feeds, then run all checks;
    returns the check report of every feed."""
    root = work_dir or new_work_dir(spark, "refresh")
    paths = ingest_plan.IngestPaths(store=f"{root}/snapshots", raw=f"{root}/raw")
    return ingest_plan.refresh(spark, _archives(spark, folder), paths, f"{root}/models", agency_id,
                               loaded_at, fail_on_violation=fail_on_violation)


def agency_feed_split(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Write one archive per agency of the feed; returns the columns and rows of every member, read back from them."""
    root = work_dir or new_work_dir(spark, "agencies")
    raw = {t: read_raw_table(spark, folder, t) for t in agency_feeds.FEED_TABLES}
    return agency_feeds.archive_contents(agency_feeds.split_feed(spark, raw, f"{root}/archives"), f"{root}/pieces")


def archive_stream_landing(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Land the incoming archives as a stream of arrivals; returns the store."""
    root = work_dir or new_work_dir(spark, "stream")
    return landing_stream.land_stream_until_caught_up(
        spark, folder, "feed_archives.parquet", f"{root}/snapshots", f"{root}/progress"
    ).drop("bytes", "unreadable")


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/feed_history.parquet")


def _load(spark: SparkSession, archives: DataFrame, root: str, date: str | None = None, force: bool = False) -> DataFrame:
    """One ingest of ``archives``; returns the tables it loaded, with their snapshots."""
    at = ingest_plan.utc_now()
    ingest_plan.ingest(spark, archives, ingest_plan.IngestPaths(f"{root}/snapshots", f"{root}/raw"), at, date, force)
    loaded = raw_load.read_manifest(spark, f"{root}/raw").where(F.col("loaded_at") == raw_load.load_time(at))
    return loaded.select("feed_id", F.col("extraction_date").alias("dt"), "archive_id", "table_name", "rows")


def folder_ingest(spark: SparkSession, tree: str, work_dir: str | None = None) -> DataFrame:
    """Load each feed's latest valid archive of a tree ``<feed>/dt=<date>/gtfs.zip``."""
    root = work_dir or new_work_dir(spark, "folder")
    return _load(spark, archives_mod.read_archive_tree(spark, tree), root).drop("archive_id")


def forced_ingest(spark: SparkSession, folder: str, work_dir: str | None = None, date: str | None = None) -> DataFrame:
    """Ingest, then repair: land the corrected archives (of ``date`` only, if given) over
    the stored ones and load the raw tables anew."""
    root = work_dir or new_work_dir(spark, "repair")
    archives = _history(spark, folder)
    _load(spark, archives, root)
    again = archives if date is None else archives.where(archives_mod.extraction_date("dt") == F.to_date(F.lit(date)))
    return _load(spark, again, root, date, force=True)


def _landed_history(spark: SparkSession, folder: str, root: str) -> DataFrame:
    return snapshots.land_snapshots(spark, _history(spark, folder), f"{root}/snapshots")


def incremental_refresh(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                        work_dir: str | None = None) -> DataFrame:
    """Refresh raw tables and models from all landed snapshots, rewriting only what changed; returns how every
    snapshot's tables differ from those before."""
    root = work_dir or new_work_dir(spark, "incremental")
    store = _landed_history(spark, folder, root)
    incremental.refresh_changed(spark, store, f"{root}/raw", f"{root}/models", agency_id)
    return incremental.read_changes(spark, f"{root}/raw").drop("columns")


def frequency_change_between_snapshots(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                                       work_dir: str | None = None) -> DataFrame:
    """Buses per hour in each feed's latest snapshot against the one before."""
    root = work_dir or new_work_dir(spark, "change")
    return history.frequency_change(spark, _landed_history(spark, folder, root), agency_id, f"{root}/members")


def timetable_history(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                      work_dir: str | None = None) -> DataFrame:
    """Every route's timetable versions over all readable snapshots landed."""
    root = work_dir or new_work_dir(spark, "history")
    readable = snapshots.readable_snapshots(_landed_history(spark, folder, root))
    return history.timetable_history(spark, readable, agency_id, root)


def frequency_percentile_history(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                                 work_dir: str | None = None) -> DataFrame:
    """Percentiles of buses per hour for every readable snapshot, each feed, each date and all together."""
    root = work_dir or new_work_dir(spark, "percentiles")
    readable = snapshots.readable_snapshots(_landed_history(spark, folder, root))
    return trends.frequency_percentile_history(spark, readable, agency_id, f"{root}/frequencies")


def check_history(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                  work_dir: str | None = None) -> DataFrame:
    """Model rows and failed checks of every readable snapshot among deliveries of mixed
    quality, marking models that lost over a tenth of their rows."""
    root = work_dir or new_work_dir(spark, "checks")
    readable = snapshots.readable_snapshots(_landed_deliveries(spark, folder, root))
    return trends.check_history(spark, readable, agency_id, f"{root}/checks")


def coverage_dashboard(spark: SparkSession, folder: str, agency_id: str = DEFAULT_AGENCY,
                       work_dir: str | None = None) -> DataFrame:
    """Every figure of the coverage view for both day types, from one stored
    mart; returns the figures as ``(figure, day_type, payload)`` rows where
    ``payload`` is each figure's row as JSON."""
    from headway.plans.dashboard import coverage_figures

    return coverage_figures(_stored("stop_frequency", spark, folder, agency_id, work_dir))
