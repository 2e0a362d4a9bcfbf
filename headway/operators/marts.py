"""Star schema and the frequency mart.

The fact holds one row per bus call and day type of its service. The mart
aggregates it to one row per stop and day type and measures *buses per active
hour*: visits divided by the number of distinct service-day hours with at
least one visit, not by 24, so a stop served only at rush hour is compared on
the hours it is actually served.

Plan notes:

* Trips are joined to their day types *before* meeting the stop times, so the
  big call table is only ever shuffled on ``trip_id`` (a few dozen calls per
  trip) and never on ``service_id``, where one service can own a third of all
  trips. Both joins into the fact are keyed on ``trip_id``, so the second one
  reuses the first one's partitioning. They look trips up by hash, so a task
  holds its trips in memory and never sorts its calls.
* The mart aggregates in two levels, (stop, day type, hour) and then (stop,
  day type). Map-side partial aggregation collapses a hub stop's calls to at
  most one row per hour per task before any shuffle, so the hub's share of
  calls never lands on one reducer. The first level is also the hourly
  profile.
* Stop attributes are added after aggregation, joining a few rows per stop.

As in staging, ``by`` names columns that keep several feeds apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions import service_hour, service_interval
from headway.operators.staging import located_stops, typed_stops

MART_COLUMNS = (
    "stop_id", "stop_name", "stop_lat", "stop_lon", "day_type", "total_visits",
    "active_hours", "buses_per_hour", "first_visit", "last_visit",
)


def dim_stops(stops: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stop dimension: the staged stops as they are (no de-duplication)."""
    return stops.select(*by, "stop_id", "stop_name", "stop_lat", "stop_lon")


def dim_routes(routes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Route dimension: every staged route, with or without trips."""
    return routes.select(*by, "route_id", "route_short_name", "route_long_name", "route_color", "route_text_color")


def dim_calendar(calendar: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Service dimension with the seven day flags and validity dates."""
    return calendar.select(
        *by, "service_id", "monday", "tuesday", "wednesday", "thursday", "friday",
        "saturday", "sunday", "start_date", "end_date",
    )


def fct_stop_visits(stop_times: DataFrame, trips: DataFrame, day_types: DataFrame,
                    by: Sequence[str] = ()) -> DataFrame:
    """One row per staged call, trip row of the same ``trip_id`` and day type
    of that trip's service. Trips whose service has no calendar row or no
    active day drop out; calls at stops without coordinates stay. Times
    become durations since service-day start; unreadable text fails."""
    trip_days = trips.select(*by, "trip_id", "route_id", "service_id").join(day_types, [*by, "service_id"])
    trip_days = trip_days.select(*by, "trip_id", "route_id", "day_type").hint("shuffle_hash")
    return stop_times.join(trip_days, [*by, "trip_id"]).select(
        *by,
        "stop_id",
        "trip_id",
        "route_id",
        "day_type",
        service_interval("arrival_time", "stop_times.arrival_time").alias("arrival_interval"),
        service_interval("departure_time", "stop_times.departure_time").alias("departure_interval"),
        "stop_sequence",
    )


def hourly_visit_profile(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Visits per stop, day type and service-day hour. Hours do not wrap, so
    they may exceed 23 (night trips) and even 47. Also carries the earliest
    and latest arrival of each hour for the mart."""
    return fact.groupBy(
        *by, "stop_id", "day_type", service_hour("arrival_interval").alias("service_hour")
    ).agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("arrival_interval").alias("first_visit"),
        F.max("arrival_interval").alias("last_visit"),
    )


def buses_per_hour(total_visits: F.Column, active_hours: F.Column) -> F.Column:
    """``total_visits / active_hours`` to two places, halves away from zero,
    computed exactly in integer hundredths; NULL for zero hours."""
    hundredths = F.floor((F.lit(200) * total_visits + active_hours) / (F.lit(2) * active_hours))
    exact = (hundredths.cast("decimal(14,0)") / F.lit(100)).cast("decimal(12,2)")
    return F.when(active_hours > 0, exact)


def stop_visit_summary(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (stop, day type): visits, active hours, first and last visit and
    buses per active hour, before stop attributes are attached."""
    return (
        hourly_visit_profile(fact, by)
        .groupBy(*by, "stop_id", "day_type")
        .agg(
            F.sum("visits").alias("total_visits"),
            F.count("service_hour").alias("active_hours"),
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
        )
        .withColumn("buses_per_hour", buses_per_hour(F.col("total_visits"), F.col("active_hours")))
    )


def stop_frequency(fact: DataFrame, stops: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The frequency mart: one row per (stop, day type) group of the fact and
    stop-dimension row of that stop. Stops missing from the dimension (no
    coordinates) drop out; no zero rows are made for day types without
    visits."""
    return stop_visit_summary(fact, by).join(dim_stops(stops, by), [*by, "stop_id"]).select(*by, *MART_COLUMNS)


def stop_frequency_from_raw_stops(fact: DataFrame, raw_stops: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The same mart with stop attributes straight from the raw stops. A stop with
    visits is called by in-scope trips, so the calls need not be read a second
    time to tell which stops are; and only those are typed."""
    visits = stop_visit_summary(fact, by)
    stops = located_stops(raw_stops).select(*by, "stop_id", "stop_name", "stop_lat", "stop_lon")
    met = visits.join(stops, [*by, "stop_id"])
    return typed_stops(met, *[c for c in visits.columns if c != "stop_id"]).select(*by, *MART_COLUMNS)
