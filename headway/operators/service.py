"""How a line, a stop or a neighbourhood is served: figures that explain what the
frequency mart averages away. All of them build on the staged models."""

from __future__ import annotations

import datetime as _dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import MAX_SERVICE_HOUR, interval_seconds, service_hour
from headway.operators.marts import buses_per_hour, fct_stop_visits, stop_frequency_from_raw_stops
from headway.operators.staging import WEEKDAYS, WEEKEND

EARTH_RADIUS_M = 6_371_000.0


def route_frequency(fact: DataFrame, trips: DataFrame, day_types: DataFrame, routes: DataFrame) -> DataFrame:
    """Buses per active hour of each route, direction and day type. A bus is a trip and
    counts in the hour of its first arrival; repeated rows count once. Trips without
    a direction form their own group."""
    starts = fact.groupBy("trip_id").agg(F.min("arrival_interval").alias("start"))
    group = ["route_id", "direction_id", "day_type"]
    buses = trips.join(day_types, "service_id").select(*group, "trip_id").distinct()
    names = routes.groupBy("route_id").agg(F.min("route_short_name").alias("route_short_name"))
    return (
        buses.join(starts, "trip_id")
        .groupBy(*group, service_hour("start").alias("hour")).agg(F.count(F.lit(1)).alias("buses"))
        .groupBy(*group).agg(F.sum("buses").alias("trips"), F.count("hour").alias("active_hours"))
        .join(names, "route_id")
        .select(*group, "route_short_name", "trips", "active_hours",
                buses_per_hour(F.col("trips"), F.col("active_hours")).alias("buses_per_hour"))
    )


def stop_service_span(fact: DataFrame) -> DataFrame:
    """First and last arrival and the longest wait between two arrivals per stop and day
    type. Arrivals past the last valid service hour are left out. Equal arrivals merge
    before the sort, so a hub stop never has more rows there than two days have
    seconds. Of equally long gaps the earliest is named."""
    stop = ["stop_id", "day_type"]
    # Late arrivals become NULL rather than being filtered: Spark would test a filter
    # before the scope is applied, where unreadable times of others fail the job.
    in_time = interval_seconds("arrival_interval") < (MAX_SERVICE_HOUR + 1) * 3600
    arrivals = fact.select(*stop, F.when(in_time, F.col("arrival_interval")).alias("arrival")).distinct()
    before = F.lag("arrival").over(Window.partitionBy(*stop).orderBy("arrival"))
    gap = F.col("arrival") - F.col("before")
    span = "interval hour to second"
    return arrivals.withColumn("before", before).groupBy(*stop).agg(
        F.min("arrival").alias("first_visit"),
        F.max("arrival").alias("last_visit"),
        F.max(gap).cast(span).alias("longest_gap"),
        F.max_by("before", F.struct(gap, -F.col("before"))).alias("gap_start"),
    ).where("first_visit IS NOT NULL")


def services_on(calendar: DataFrame, raw_calendar_dates: DataFrame, day: _dt.date) -> DataFrame:
    """Distinct services that run on ``day``: valid then with the weekday's flag set, or
    added for that date, unless removed for it."""
    flag = (WEEKDAYS + WEEKEND)[day.weekday()]
    # Aggregated first, so that no date is read before the calendar is in scope.
    valid = F.col(flag) & F.lit(day).between(F.col("start_date"), F.col("end_date"))
    regular = calendar.groupBy("service_id").agg(F.bool_or(valid).alias("runs")).where("runs")
    exceptions = raw_calendar_dates.where(F.col("date") == F.lit(f"{day:%Y%m%d}"))
    added = exceptions.where("exception_type = '1'").select("service_id")
    removed = exceptions.where("exception_type = '2'").select("service_id")
    return regular.select("service_id").union(added).distinct().join(removed, "service_id", "left_anti")


def calendar_day_frequency(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, raw_stops: DataFrame,
                           raw_calendar_dates: DataFrame, day: _dt.date) -> DataFrame:
    """The frequency mart for one calendar date instead of a day type. Calls past
    midnight belong to the service day on which their trip started."""
    running = services_on(calendar, raw_calendar_dates, day).withColumn("day_type", F.lit(day.isoformat()))
    return stop_frequency_from_raw_stops(fct_stop_visits(stop_times, trips, running), raw_stops).drop("day_type")


def _on_sphere() -> list[Column]:
    """The position in metres from the centre of the earth, along three axes."""
    lat, lon = (F.radians(F.col(c).cast("double")) for c in ("stop_lat", "stop_lon"))
    return [a * F.lit(EARTH_RADIUS_M) for a in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def walkable_frequency(mart: DataFrame, day_type: str = "weekday", radius_m: float = 400.0) -> DataFrame:
    """Best frequency within ``radius_m`` of each stop, and how many other stops lie there.

    Positions fall into cubes as wide as the radius, so a stop meets only those of its
    own and the adjoining cubes; work grows with the stops within walking distance.
    Straight lines through the sphere stand for distances along it, which keeps the
    rule the same at the poles and at the date line. Give it a stored mart: the join
    tests positions early, and in an unstored one also those out of scope."""
    reach = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    stop = ["stop_id", "stop_lat", "stop_lon"]
    axes = ["x", "y", "z"]
    stops = (
        mart.where(F.col("day_type") == F.lit(day_type)).select(*stop, "buses_per_hour").distinct()
        .select("*", *(a.alias(n) for a, n in zip(_on_sphere(), axes)))
    )
    cube = [F.floor(F.col(a) / F.lit(reach)) for a in axes]
    here = stops.select("*", *(c.alias(f"cube_{a}") for a, c in zip(axes, cube)))
    # Only a stop with several positions can be near twice; the others are counted without keeping their ids.
    moves = (F.count(F.lit(1)).over(Window.partitionBy("stop_id")) > 1).alias("other_moves")
    near = stops.select(F.col("stop_id").alias("other_id"), moves, F.col("buses_per_hour").alias("other_buses"),
                        *(F.col(a).alias(f"other_{a}") for a in axes), *(c.alias(f"cube_{a}") for a, c in zip(axes, cube)))
    for a in axes:
        steps = F.explode(F.array(*(F.col(f"cube_{a}") + F.lit(i) for i in (-1, 0, 1))))
        near = near.withColumn(f"cube_{a}", steps)
    apart = reduce(lambda s, t: s + t, ((F.col(a) - F.col(f"other_{a}")) ** 2 for a in axes))
    other = F.when(F.col("other_id") != F.col("stop_id"), F.col("other_id"))
    return (
        here.hint("shuffle_hash").join(near, [f"cube_{a}" for a in axes]).where(apart <= F.lit(reach**2))
        .groupBy(*stop, "buses_per_hour")
        .agg(F.max("other_buses").alias("best_buses_per_hour"),
             (F.count(F.when(~F.col("other_moves"), other)) + F.count_distinct(F.when(F.col("other_moves"), other)))
             .alias("nearby_stops"))
    )
