"""Coverage jobs beyond one agency's models: the frequency mart of every
agency in one pass, and how scoping narrows each raw table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.times import lenient_service_interval
from headway.operators.marts import buses_per_hour
from headway.operators.staging import WEEKDAYS, WEEKEND
from headway.plans.models import Models
from headway.sources.raw_tables import RawFeed
from headway.functions import service_hour, trim_spaces


def stop_frequency_all_agencies(raw: RawFeed) -> DataFrame:
    """Frequency mart of every agency at once, keyed by ``agency_id``.

    Equivalent to building each agency's mart and stacking them, but every
    raw table is scanned once and the agency rides along as a join key. Other
    operators' feeds carry malformed values, so typing here is lenient: calls
    whose arrival text does not read as a service-day time are counted apart, as
    ``untimed_visits``, and take no part in the frequency (NULL where a stop has
    no other calls); and a stop whose coordinates do not read
    as numbers is treated like one with blank coordinates.
    """
    routes = raw.routes.where(F.col("agency_id").isNotNull()).select("route_id", "agency_id")
    trips = raw.trips.select("trip_id", "route_id", "service_id").join(routes, "route_id")
    calls = raw.stop_times.select("trip_id", "stop_id", "arrival_time").join(
        trips.select("trip_id", "agency_id"), "trip_id"
    )
    services = trips.select("agency_id", "service_id").distinct()
    flags = {d: F.col(d).eqNullSafe(F.lit("1")) for d in WEEKDAYS + WEEKEND}
    weekday = F.when(F.greatest(*[flags[d] for d in WEEKDAYS]), F.lit("weekday"))
    weekend = F.when(F.greatest(*[flags[d] for d in WEEKEND]), F.lit("weekend"))
    day_types = raw.calendar.join(services, "service_id").select(
        "agency_id", "service_id", F.explode(F.array_compact(F.array(weekday, weekend))).alias("day_type")
    )
    trip_days = trips.join(day_types, ["agency_id", "service_id"]).select("agency_id", "trip_id", "day_type")
    fact = calls.join(trip_days, ["agency_id", "trip_id"]).withColumn(
        "arrival_interval", lenient_service_interval("arrival_time")
    )
    summary = (
        fact.groupBy("agency_id", "stop_id", "day_type", service_hour("arrival_interval").alias("hour"))
        .agg(F.count(F.lit(1)).alias("visits"), F.min("arrival_interval").alias("first_visit"),
             F.max("arrival_interval").alias("last_visit"))
        .groupBy("agency_id", "stop_id", "day_type")
        .agg(F.coalesce(F.sum(F.when(F.col("hour").isNotNull(), F.col("visits"))), F.lit(0)).alias("total_visits"),
             F.coalesce(F.sum(F.when(F.col("hour").isNull(), F.col("visits"))), F.lit(0)).alias("untimed_visits"),
             F.count("hour").alias("active_hours"),
             F.min("first_visit").alias("first_visit"), F.max("last_visit").alias("last_visit"))
    )
    stops = (
        raw.stops.where((F.col("stop_lat") != F.lit("")) & (F.col("stop_lon") != F.lit("")))
        .select(
            "stop_id", trim_spaces("stop_name").alias("stop_name"),
            F.col("stop_lat").try_cast("decimal(18,12)").alias("stop_lat"),
            F.col("stop_lon").try_cast("decimal(18,12)").alias("stop_lon"),
        )
        .where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
    )
    return summary.join(stops, "stop_id").select(
        "agency_id", "stop_id", "stop_name", "stop_lat", "stop_lon", "day_type", "total_visits",
        "active_hours", buses_per_hour(F.col("total_visits"), F.nullif(F.col("active_hours"), F.lit(0))).alias("buses_per_hour"),
        "first_visit", "last_visit", "untimed_visits",
    )


# Raw table and the staging model that scopes it.
SCOPED_TABLES = (
    ("routes", "stg_routes"),
    ("trips", "stg_trips"),
    ("stop_times", "stg_stop_times"),
    ("stops", "stg_stops"),
    ("calendar", "stg_calendar"),
)


def scope_row_counts(raw: RawFeed, models: Models) -> DataFrame:
    """Raw rows against staged rows for each scoped table (repeats counted)."""
    rows = [
        getattr(raw, table).agg(F.count(F.lit(1)).alias("raw_rows")).select(
            F.lit(table).alias("table_name"),
            F.lit(model).alias("model"),
            "raw_rows",
            getattr(models, model).select(F.count(F.lit(1))).scalar().alias("staged_rows"),
        )
        for table, model in SCOPED_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), rows)
