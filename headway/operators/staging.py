"""Staging models: scope the raw feed to one agency and type it.

Scope is stated once, on routes, and cascades through joins: trips of scoped
routes, calls of scoped trips, stops those calls visit and services those
trips use. Filters run on the raw text before any cast, so values of other
operators (which may be malformed) are never typed and cannot fail the job.

Joins to routes and trips are plain inner joins on purpose: a route row that
repeats multiplies its trips, and a repeated trip multiplies its calls. The
uniqueness checks report such repeats instead of hiding them. Joins that only
test existence (stops, calendar) are semi-joins against distinct keys.

Raw tables may hold several feeds at once. ``by`` then names the columns that tell
them apart (such as ``feed_id``); every join includes them and every model keeps
them, so rows of different feeds never meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions import strict_date8, strict_decimal, strict_int, trim_spaces

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday")
WEEKEND = ("saturday", "sunday")
DAY_TYPES = ("weekday", "weekend")


# Each model is the rows in scope, still text, and then their types. Jobs that store the
# rows in scope between the two join the raw tables once.

def routes_in_scope(raw_routes: DataFrame, agency_id: str) -> DataFrame:
    """Routes of ``agency_id``: an exact match, case and spaces count."""
    return raw_routes.where(F.col("agency_id") == F.lit(agency_id))


def typed_routes(routes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trimmed names and an integer route type."""
    return routes.select(
        *by, "route_id", "agency_id",
        trim_spaces("route_short_name").alias("route_short_name"),
        trim_spaces("route_long_name").alias("route_long_name"),
        strict_int("route_type", "routes.route_type").alias("route_type"),
        "route_color", "route_text_color",
    )


def stg_routes(raw_routes: DataFrame, agency_id: str, by: Sequence[str] = ()) -> DataFrame:
    """Typed routes of ``agency_id``."""
    return typed_routes(routes_in_scope(raw_routes, agency_id), by)


def trips_in_scope(raw_trips: DataFrame, routes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips of the given routes; a route that repeats multiplies its trips."""
    trips = raw_trips.select(*by, "trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "shape_id")
    return trips.join(routes.select(*by, "route_id"), [*by, "route_id"])


def typed_trips(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``direction_id`` becomes an integer, with blank read as NULL."""
    return trips.select(
        *by, "trip_id", "route_id", "service_id",
        trim_spaces("trip_headsign").alias("trip_headsign"),
        strict_int("direction_id", "trips.direction_id", blank_is_null=True).alias("direction_id"),
        "shape_id",
    )


def stg_trips(raw_trips: DataFrame, routes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Typed trips of the staged routes."""
    return typed_trips(trips_in_scope(raw_trips, routes, by), by)


def stop_times_in_scope(raw_stop_times: DataFrame, trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Calls of the given trips, one per pair of call and trip row. Trips are looked up by
    hash, so the many calls need not be sorted."""
    calls = raw_stop_times.select(*by, "trip_id", "stop_id", "arrival_time", "departure_time", "stop_sequence")
    return calls.join(trips.select(*by, "trip_id").hint("shuffle_hash"), [*by, "trip_id"])


def typed_stop_times(stop_times: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The place in the trip becomes an integer. Times stay text so the time-range
    check can still see malformed values."""
    return stop_times.select(*by, "trip_id", "stop_id", "arrival_time", "departure_time",
                             strict_int("stop_sequence", "stop_times.stop_sequence").alias("stop_sequence"))


def stg_stop_times(raw_stop_times: DataFrame, trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Typed calls of the staged trips."""
    return typed_stop_times(stop_times_in_scope(raw_stop_times, trips, by), by)


def stops_in_scope(raw_stops: DataFrame, stop_times: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stops called by the given calls that have both coordinates. Calling a stop many times
    keeps one row per raw row: the semi-join tests existence against distinct stop ids,
    de-duplicated on the map side first so a hub stop's calls never pile into one task."""
    called = stop_times.select(*by, "stop_id").distinct()
    return located_stops(raw_stops).join(called, [*by, "stop_id"], "left_semi")


def stg_stops(raw_stops: DataFrame, stop_times: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stops of the staged calls, their coordinates as exact decimals."""
    return typed_stops(stops_in_scope(raw_stops, stop_times, by), *by)


def located_stops(raw_stops: DataFrame) -> DataFrame:
    """Raw stop rows that have both coordinates, still as text."""
    return raw_stops.where((F.col("stop_lat") != F.lit("")) & (F.col("stop_lon") != F.lit("")))


def typed_stops(located: DataFrame, *others: str) -> DataFrame:
    """Stop columns with trimmed names and exact coordinates, then ``others``."""
    return located.select(
        "stop_id",
        trim_spaces("stop_name").alias("stop_name"),
        strict_decimal("stop_lat", name="stops.stop_lat").alias("stop_lat"),
        strict_decimal("stop_lon", name="stops.stop_lon").alias("stop_lon"),
        *others,
    )


def calendar_in_scope(raw_calendar: DataFrame, trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Services used by the given trips."""
    return raw_calendar.join(trips.select(*by, "service_id").distinct(), [*by, "service_id"], "left_semi")


def typed_calendar(calendar: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A day flag is true only for the exact text ``'1'``; validity dates are parsed but
    never filter rows."""
    return calendar.select(
        *by, "service_id",
        *[F.col(d).eqNullSafe(F.lit("1")).alias(d) for d in WEEKDAYS + WEEKEND],
        strict_date8("start_date", "calendar.start_date").alias("start_date"),
        strict_date8("end_date", "calendar.end_date").alias("end_date"),
    )


def stg_calendar(raw_calendar: DataFrame, trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Typed services of the staged trips."""
    return typed_calendar(calendar_in_scope(raw_calendar, trips, by), by)


def service_day_types(calendar: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per service and day type it runs on: ``weekday`` if any of
    Monday to Friday, ``weekend`` if Saturday or Sunday. A service gets zero,
    one or two rows in a single pass over the calendar."""
    weekday = F.when(F.greatest(*[F.col(d) for d in WEEKDAYS]), F.lit("weekday"))
    weekend = F.when(F.greatest(*[F.col(d) for d in WEEKEND]), F.lit("weekend"))
    return calendar.select(
        *by,
        "service_id",
        F.explode(F.array_compact(F.array(weekday, weekend))).alias("day_type"),
    )
