"""Figures of lines, stops, dates and neighbourhoods, worked out by hand."""

import datetime as dt
from decimal import Decimal

from headway.operators import service
from headway.operators.readiness import agency_readiness
from headway.plans.history import timetable_versions
from headway.plans.models import build_models
from tests.edge_feed import AGENCY, edge_feed


def clock(hours, minutes=0):
    return dt.timedelta(hours=hours, minutes=minutes)


def test_route_frequency(spark):
    m = build_models(edge_feed(spark), AGENCY)
    # Repeated trips and calls change nothing.
    found = service.route_frequency(m.fct_stop_visits, m.stg_trips.union(m.stg_trips), m.service_day_types, m.stg_routes)
    assert {tuple(r) for r in found.collect()} == {
        ("R1", 0, "weekday", "007", 2, 1, Decimal("2.00")),
        ("R1", 0, "weekend", "007", 2, 1, Decimal("2.00")),
        ("R2", 1, "weekday", "0110-V", 1, 1, Decimal("1.00")),
        ("R2", 1, "weekend", "0110-V", 1, 1, Decimal("1.00")),
    }


def test_longest_gap(spark):
    found = {(r.stop_id, r.day_type): tuple(r)[2:]
             for r in service.stop_service_span(build_models(edge_feed(spark), AGENCY).fct_stop_visits).collect()}
    assert found["stop1", "weekday"] == (clock(8), clock(25, 30), clock(17), clock(8, 30))
    assert found["stop1", "weekend"] == (clock(1, 30), clock(25, 30), clock(23, 45), clock(1, 45))
    assert found["stop3", "weekday"] == (clock(8, 40), clock(8, 40), None, None)
    assert ("stop4", "weekday") in found


def test_one_date_with_exceptions(spark):
    raw = edge_feed(spark)
    m = build_models(raw, AGENCY)
    exceptions = spark.createDataFrame(
        [("WK", "20261012", "2"), ("EXTRA", "20261012", "1"), ("EXTRA", "20261012", "1"), ("ALL", "20261013", "2"),
         ("SA", "20261012", "3"), (None, None, None)], "service_id string, date string, exception_type string")
    found = service.calendar_day_frequency(m.stg_stop_times, m.stg_trips, m.stg_calendar, raw.stops, exceptions,
                                           dt.date(2026, 10, 12))
    assert {(r.stop_id, r.total_visits) for r in found.collect()} == {("stop1", 1), ("stop2", 1), ("stop6", 1)}


def test_stops_within_walking_distance(spark, scratch):
    build_models(edge_feed(spark), AGENCY).stop_frequency.write.parquet(f"{scratch}/mart")
    mart = spark.read.parquet(f"{scratch}/mart")
    found = {r.stop_id: (r.best_buses_per_hour, r.nearby_stops)
             for r in service.walkable_frequency(mart.union(mart), "weekday", 7000.0).collect()}
    # stop2 lies 6.7 km from stop1 and 1.4 km from stop3, which are 8 km apart.
    assert found == {"stop1": (Decimal("1.50"), 1), "stop2": (Decimal("1.50"), 2), "stop3": (Decimal("1.00"), 1)}


def test_nearby_stops_are_counted_without_sorting_pairs(spark):
    # Made-up stops within 100 m; "moved" has two positions and counts once.
    mart = spark.createDataFrame([("a", "0.0001", 1), ("b", "0.0002", 2), ("moved", "0.0003", 3), ("moved", "0.0004", 3)],
                                 "stop_id string, stop_lat string, buses int").selectExpr(
        "stop_id", "CAST(stop_lat AS decimal(18,12)) AS stop_lat", "CAST(0 AS decimal(18,12)) AS stop_lon",
        "'weekday' AS day_type", "CAST(buses AS decimal(12,2)) AS buses_per_hour")
    near = service.walkable_frequency(mart)
    assert sorted((r.stop_id, r.nearby_stops) for r in near.collect()) == [("a", 2), ("b", 2), ("moved", 2), ("moved", 2)]
    assert "SortMergeJoin [cube" not in near._jdf.queryExecution().executedPlan().toString()


def test_readiness_names_the_agency_that_would_fail(spark):
    assert [tuple(r) for r in agency_readiness(edge_feed(spark)).collect()] == [("OTHER", "stops", "stop_lat", "unknown", 1)]


def test_versions_end_where_a_route_is_absent(spark):
    days = [dt.date(2026, 7, d) for d in (1, 2, 5, 9)]
    snapshots = spark.createDataFrame([("f", d) for d in days], "feed_id string, dt date")
    timetables = spark.createDataFrame(
        [("f", days[i], route, trips, digest) for route, i, trips, digest in
         [("kept", 0, 3, "a"), ("kept", 1, 3, "a"), ("kept", 2, 4, "b"), ("kept", 3, 4, "b"),
          ("back", 0, 1, "c"), ("back", 1, 1, "c"), ("back", 3, 1, "c")]],
        "feed_id string, dt date, route_id string, trips bigint, timetable string")
    assert {tuple(r) for r in timetable_versions(timetables, snapshots).select("route_id", "valid_from", "valid_to", "trips").collect()} == {
        ("kept", days[0], days[2], 3), ("kept", days[2], None, 4), ("back", days[0], days[2], 1), ("back", days[3], None, 1)}
