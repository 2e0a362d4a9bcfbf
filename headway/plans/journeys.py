"""From where, and how late, can one still reach a place in time? Latest departures over
whole journeys, transfers included.

The search runs backwards from the destination, one ride a round: whoever can leave a trip
at a stop in time for the rest of the journey can board it at any stop before. Only
stops whose latest departure got later in one round matter in the next, so the rounds
end after the longest journey worth making. Every round is stored; the next starts from
those files, whichever executors are lost.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.functions import interval_seconds, service_interval
from headway.operators.service import services_on

_PLACE = ["service_date", "stop_id"]
_REACHED = "service_date date, stop_id string, latest bigint"


def calls_on(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, raw_calendar_dates: DataFrame,
             days: Sequence[_dt.date]) -> DataFrame:
    """Distinct calls of the trips that run on each of ``days``, with times in seconds since
    the service day's start. A trip runs if the service of any of its rows does."""
    running = reduce(DataFrame.union, (
        services_on(calendar, raw_calendar_dates, day).select(F.lit(day).alias("service_date"), "service_id")
        for day in dict.fromkeys(days)))
    trips_running = trips.join(running, "service_id").select("service_date", "trip_id").distinct()
    calls = stop_times.select(
        "trip_id", "stop_id", F.col("stop_sequence").cast("bigint").alias("place"),
        *(interval_seconds(service_interval(f"{event}_time", f"stop_times.{event}_time")).alias(event)
          for event in ("arrival", "departure"))).distinct()
    return calls.join(trips_running, "trip_id")


def _boardings(calls: DataFrame, reached: DataFrame) -> DataFrame:
    """Latest departure of each stop from which one ride leads to a stop of ``reached``, there by ``latest``."""
    trip_ahead = (Window.partitionBy("service_date", "trip_id").orderBy(F.desc("place"))
                  .rangeBetween(Window.unboundedPreceding, -1))
    in_time = F.when(F.col("arrival") <= F.col("latest"), F.col("arrival"))
    return (
        calls.join(reached, _PLACE, "left")
        # The last arrival in time also serves every earlier departure, so no pairs of calls are needed.
        .withColumn("last_arrival", F.max(in_time).over(trip_ahead))
        .where("departure <= last_arrival")
        .groupBy(*_PLACE).agg(F.max("departure").alias("latest"))
    )


def latest_departures(spark: SparkSession, calls: DataFrame, destination: str, arrive_by: _dt.timedelta,
                      days: Sequence[_dt.date], work_dir: str) -> DataFrame:
    """``service_date, stop_id, latest_departure, rides`` of every stop from which ``destination`` can be
    reached by ``arrive_by`` with ``calls`` (see :func:`calls_on`). ``rides`` is the fewest of any journey
    that starts then. Changing takes no time, and only at one and the same stop.
    ``work_dir`` is a new folder that executors share."""
    limit = int(arrive_by.total_seconds())
    calls.where(F.least("arrival", "departure") <= limit).write.parquet(f"{work_dir}/calls")
    calls = spark.read.parquet(f"{work_dir}/calls")
    reached = spark.createDataFrame([(day, destination, limit) for day in dict.fromkeys(days)], _REACHED)
    rides = 0
    while True:
        reached.write.parquet(f"{work_dir}/reached/rides={rides}")
        reached = spark.read.schema(_REACHED).parquet(f"{work_dir}/reached/rides={rides}")
        so_far = spark.read.schema(f"{_REACHED}, rides int").parquet(f"{work_dir}/reached")
        if reached.isEmpty():
            break
        known = so_far.groupBy(*_PLACE).agg(F.max("latest").alias("known"))
        reached = (_boardings(calls, reached).join(known, _PLACE, "left")
                   .where("known IS NULL OR latest > known").select(*_PLACE, "latest"))
        rides += 1
    # A stop is stored again only with a later departure, so its latest row has the fewest rides.
    return (
        so_far.where(F.col("stop_id") != F.lit(destination))
        .groupBy(*_PLACE).agg(F.max("latest").alias("latest"), F.max_by("rides", "latest").alias("rides"))
        .select(*_PLACE, F.make_dt_interval(secs=F.col("latest").cast("decimal(18,6)"))
                .cast("interval hour to second").alias("latest_departure"), "rides")
    )


def journeys_to(spark: SparkSession, stop_times: DataFrame, trips: DataFrame, calendar: DataFrame,
                raw_calendar_dates: DataFrame, destination: str, arrive_by: _dt.timedelta,
                days: Sequence[_dt.date], work_dir: str) -> DataFrame:
    """:func:`latest_departures` of every stop that any trip calls at, for each of ``days``; stops without a
    journey have NULLs. Give it staged models over stored rows, as they are read twice."""
    calls = calls_on(stop_times, trips, calendar, raw_calendar_dates, days)
    found = latest_departures(spark, calls, destination, arrive_by, days, work_dir)
    stops = stop_times.where(~F.col("stop_id").eqNullSafe(F.lit(destination))).select("stop_id").distinct()
    every_day = F.explode(F.array(*(F.lit(day) for day in dict.fromkeys(days))))
    return stops.select(every_day.alias("service_date"), "stop_id").join(found, _PLACE, "left")
