"""Which raw values would stop an agency's model build, for every agency at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.times import SERVICE_TIME_PATTERN
from headway.operators.staging import located_stops
from headway.sources.raw_tables import RawFeed


def _integer(c: Column) -> Column:
    return c.rlike(r"^[+-]?[0-9]+\z") & c.try_cast("int").isNotNull()


def _number(c: Column) -> Column:
    return c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z")


def _day(c: Column) -> Column:
    return c.rlike(r"^[0-9]{8}\z") & F.try_to_date(c, "yyyyMMdd").isNotNull()


def _service_time(c: Column) -> Column:
    return c.rlike(SERVICE_TIME_PATTERN)


def _unfit(rows: DataFrame, key: str, **rules) -> DataFrame:
    """``key``, column and value of each value that its column's rule refuses."""
    found = [F.when(~rule(F.col(c)), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
             for c, rule in rules.items()]
    return rows.select(key, F.explode(F.array_compact(F.array(*found))).alias("found")).select(key, "found.*")


def agency_readiness(raw: RawFeed) -> DataFrame:
    """One row per agency, table, column and value that cannot be typed, with the number
    of raw rows that hold it. A row counts once for each agency whose scope it is in.

    Unfit values are sought first and only those rows are traced to their agencies,
    so the call table is never shuffled whole. NULL is always fit."""
    owned = raw.routes.where(F.col("agency_id").isNotNull())
    routes = owned.select("route_id", "agency_id").distinct()
    trips = raw.trips.select("trip_id", "route_id", "service_id").join(routes, "route_id")
    trip_agencies = trips.select("trip_id", "agency_id").distinct()

    unfit_stops = _unfit(located_stops(raw.stops), "stop_id", stop_lat=_number, stop_lon=_number)
    calls = raw.stop_times.select("trip_id", "stop_id").join(unfit_stops.select("stop_id").distinct(), "stop_id", "left_semi")
    stop_agencies = calls.distinct().join(trip_agencies, "trip_id").select("stop_id", "agency_id").distinct()

    def direction(c: Column) -> Column:
        return (c == "") | _integer(c)

    found = {
        "routes": _unfit(owned, "agency_id", route_type=_integer),
        "trips": _unfit(raw.trips, "route_id", direction_id=direction).join(routes, "route_id"),
        "stop_times": _unfit(raw.stop_times, "trip_id", stop_sequence=_integer, arrival_time=_service_time,
                             departure_time=_service_time).join(trip_agencies, "trip_id"),
        "stops": unfit_stops.join(stop_agencies, "stop_id"),
        "calendar": _unfit(raw.calendar, "service_id", start_date=_day, end_date=_day)
        .join(trips.select("service_id", "agency_id").distinct(), "service_id"),
    }
    rows = [df.select("agency_id", F.lit(table).alias("table_name"), "column", "value") for table, df in found.items()]
    return reduce(DataFrame.unionAll, rows).groupBy("agency_id", "table_name", "column", "value").agg(
        F.count(F.lit(1)).alias("occurrences"))
