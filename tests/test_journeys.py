"""Latest departures towards a place, by hand and against a search over all pairs of calls."""

import datetime as dt
import random

from headway.plans import journeys

DAY, SUNDAY = dt.date(2026, 10, 13), dt.date(2026, 10, 18)
CALLS = "service_date date, trip_id string, stop_id string, place bigint, arrival bigint, departure bigint"


def plain_search(calls, centre, limit):
    """{stop: (latest departure, fewest rides)} by trying every pair of calls of a trip until nothing changes."""
    best, rides = {centre: limit}, {}
    for ride in range(1, len(calls) + 2):
        later = dict(best)
        for trip, stop, place, _, departure in calls:
            for other_trip, other, other_place, arrival, _ in calls:
                if (trip == other_trip and other_place > place and departure <= arrival <= best.get(other, -1)
                        and departure > later.get(stop, -1)):
                    later[stop] = departure
                    rides[stop] = ride
        if later == best:
            return {stop: (best[stop], rides[stop]) for stop in best if stop != centre}
        best = later


def seconds(rows):
    return {(r.service_date, r.stop_id): (r.latest_departure and int(r.latest_departure.total_seconds()), r.rides)
            for r in rows}


def test_matches_a_plain_search(spark, scratch):
    # Made-up calls with few stops and times: ties, repeated places, arrivals before the last departure.
    rng = random.Random(5)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    rows, expected = [], {}
    for day in days:
        calls = []
        for trip in range(rng.randint(6, 14)):
            now = rng.randint(0, 30)
            for place in range(rng.randint(1, 4)):
                arrival = now + rng.randint(-1, 6)
                now = arrival + rng.randint(0, 2)
                calls.append((f"t{trip}", f"s{rng.randint(0, 11)}", place // rng.choice((1, 1, 2)), arrival, now))
        rows += [(day, *c) for c in calls + calls[:2]]
        expected |= {(day, stop): found for stop, found in plain_search(calls, "s0", 35).items()}
    found = journeys.latest_departures(spark, spark.createDataFrame(rows, CALLS), "s0", dt.timedelta(seconds=35), days,
                                       f"{scratch}/search")
    assert seconds(found.collect()) == expected
    assert max(rides for _, rides in expected.values()) >= 3


def test_changes_dates_and_stops_without_a_journey(spark, scratch):
    def table(schema, rows):
        return spark.createDataFrame(rows, schema)

    stop_times = table("trip_id string, stop_id string, arrival_time string, departure_time string, stop_sequence int", [
        ("bus", "farm", "7:00:00", "7:00:00", 1), ("bus", "bridge", "07:30:00", "07:31:00", 2),
        ("tram", "bridge", "07:30:00", "07:30:00", 1), ("tram", "centre", "07:50:00", "07:50:00", 2),
        ("slow", "farm", "06:00:00", "06:00:00", 1), ("slow", "centre", "08:00:00", "08:00:00", 9),
        ("late", "farm", "08:30:00", "08:30:00", 1), ("late", "centre", "09:00:01", "09:00:01", 2),
        ("out", "centre", "08:00:00", "08:00:00", 1), ("out", "port", "08:20:00", "08:20:00", 2)])
    trips = table("trip_id string, service_id string",
                  [("bus", "W"), ("bus", "W"), ("tram", "W"), ("slow", "W"), ("slow", "EXTRA"), ("late", "W"), ("out", "W")])
    flags = {d: d not in ("saturday", "sunday") for d in
             ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")}
    calendar = table("service_id string, start_date date, end_date date, " + ", ".join(f"{d} boolean" for d in flags),
                     [("W", dt.date(2026, 1, 1), dt.date(2026, 12, 31), *flags.values())])
    exceptions = table("service_id string, date string, exception_type string", [("EXTRA", "20261018", "1")])

    def search(hours, name):
        return seconds(journeys.journeys_to(spark, stop_times, trips, calendar, exceptions, "centre",
                                            dt.timedelta(hours=hours), (DAY, SUNDAY), f"{scratch}/{name}").collect())

    assert search(9, "nine") == {
        (DAY, "farm"): (7 * 3600, 2), (DAY, "bridge"): (7 * 3600 + 1800, 1), (DAY, "port"): (None, None),
        (SUNDAY, "farm"): (6 * 3600, 1), (SUNDAY, "bridge"): (None, None), (SUNDAY, "port"): (None, None)}
    assert search(10, "ten")[DAY, "farm"] == (8 * 3600 + 1800, 1)
