"""Figures kept of every snapshot: timetable versions, percentiles and model checks. All feeds are made up."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from headway.plans import history, trends
from headway.plans.models import ALL_MODELS
from headway.sources.snapshots import land_snapshots
from tests.archives import ARCHIVE_SCHEMA, BASE, make_zip

AGENCY = "METRO"
LATER = BASE["stop_times.txt"].replace("08:20", "08:25")
RENAMED = {"trips.txt": BASE["trips.txt"].replace("trip1", "t9"), "stop_times.txt": BASE["stop_times.txt"].replace("trip1", "t9")}
NO_ROUTES = BASE["routes.txt"].split("\n")[0] + "\n"
SHORT = "\n".join(BASE["stop_times.txt"].split("\n")[:2]) + "\n"

# Same timetable under other ids, a changed one, a route withdrawn and brought back.
SNAPSHOTS = [
    ("a", "2026-08-01", BASE), ("b", "2026-08-01", BASE), ("a", "2026-08-02", BASE | RENAMED),
    ("a", "2026-08-04", BASE | {"stop_times.txt": LATER}), ("a", "2026-08-05", BASE | {"routes.txt": NO_ROUTES}),
    ("a", "2026-08-06", BASE | {"stop_times.txt": LATER}),
]
VERSIONS = {("a", "01", "04"), ("a", "04", "05"), ("a", "06", None), ("b", "01", None)}


def received(spark, snapshots, first_id=0):
    return spark.createDataFrame([
        (first_id + int(day[-2:]) * 10 + (feed == "b"), feed, day, "u", dt.datetime(2026, 8, 9), make_zip(members))
        for feed, day, members in snapshots], ARCHIVE_SCHEMA)


def versions(df):
    assert all(r.trips == 1 for r in df.collect())
    return {(r.feed_id, f"{r.valid_from:%d}", r.valid_to and f"{r.valid_to:%d}") for r in df.collect()}


def test_timetable_versions_grow_with_the_store(spark, scratch):
    def run(snapshots, store, root="kept", **landing):
        landed = land_snapshots(spark, received(spark, snapshots, **({"first_id": 500} if landing else {})), f"{scratch}/{store}", **landing)
        return versions(history.timetable_history(spark, landed, AGENCY, f"{scratch}/{root}"))

    assert run(SNAPSHOTS, "all", "whole") == VERSIONS
    assert run(SNAPSHOTS[:2], "first") == {("a", "01", None), ("b", "01", None)}
    # The first snapshots are not in this store any more; the 4th arrives after the 5th.
    assert run([SNAPSHOTS[2], SNAPSHOTS[4]], "second") == {("a", "01", "05"), ("b", "01", None)}
    assert run([SNAPSHOTS[3], SNAPSHOTS[5]], "third") == VERSIONS
    assert run([SNAPSHOTS[3], SNAPSHOTS[5]], "third") == VERSIONS
    # A corrected archive takes the place of the one before.
    corrected = [("a", "2026-08-05", BASE | {"stop_times.txt": LATER})]
    assert run(corrected, "third", force=True) == {("a", "01", "04"), ("a", "04", None), ("b", "01", None)}


def test_percentiles_of_points_stay_within_their_rank_error(spark):
    dice = random.Random(5)
    pools = {  # many values, one that a third of the rows share, very few rows
        ("a", dt.date(2026, 8, 1)): [dice.randrange(100, 5000) for _ in range(4000)],
        ("a", dt.date(2026, 8, 2)): [700] * 1000 + [dice.randrange(600, 800) for _ in range(2000)],
        ("b", dt.date(2026, 8, 1)): [100, 300],
    }
    rows = [(*key, Decimal(v) / 100) for key, pool in pools.items() for v in pool]
    mart = spark.createDataFrame([*rows, ("b", dt.date(2026, 8, 1), None)], "feed_id string, dt date, buses_per_hour decimal(12,2)")
    points = trends.frequency_points(mart, ["feed_id", "dt"], points=200)
    assert max(r["count"] for r in points.groupBy("feed_id", "dt").count().collect()) <= 400
    found = trends.pooled_percentiles(points).collect()
    assert {(r.feed_id, r.dt) for r in found} == {*pools, ("a", None), ("b", None), (None, dt.date(2026, 8, 1)),
                                                  (None, dt.date(2026, 8, 2)), (None, None)}
    for r in found:
        pool = [v for feed, day, v in rows if r.feed_id in (None, feed) and r.dt in (None, day)]
        assert (r.mart_rows, r.max_buses_per_hour) == (len(pool), max(pool))
        for p in trends.PERCENTILES:
            value = r[f"p{p}"]
            assert value in pool
            assert 100 * sum(v <= value for v in pool) >= (p - 1) * len(pool)
            assert 100 * sum(v >= value for v in pool) >= (99 - p) * len(pool)


def test_percentile_history_builds_each_mart_once(spark, scratch):
    def run(snapshots):
        store = land_snapshots(spark, received(spark, snapshots), f"{scratch}/store")
        return {(r.feed_id, r.dt and r.dt.day): (r.mart_rows, str(r.p50)) for r in
                trends.frequency_percentile_history(spark, store, AGENCY, f"{scratch}/kept").collect()}

    run(SNAPSHOTS[:2])
    found = run(SNAPSHOTS)
    assert found["a", 1] == found["b", None] == (2, "1.00")
    assert ("a", 5) not in found  # no routes, so no stop is served
    assert (found["a", None][0], found[None, None][0]) == (8, 10)
    runs = spark.read.parquet(f"{scratch}/kept/listed").groupBy("run").count().collect()
    assert sorted(r["count"] for r in runs) == [2, 4]


def test_check_history_reports_lost_rows(spark, scratch):
    def run(snapshots):
        store = land_snapshots(spark, received(spark, snapshots), f"{scratch}/store")
        return trends.check_history(spark, store, AGENCY, f"{scratch}/kept").collect()

    before = run(SNAPSHOTS[:3])
    rows = run([*SNAPSHOTS[:3], ("a", "2026-08-03", BASE | {"stop_times.txt": SHORT}), ("a", "2026-08-04", BASE | {"routes.txt": NO_ROUTES})])
    assert Counter(before) == Counter(r for r in rows if r.dt.day < 3)
    assert Counter((r.feed_id, r.dt.day) for r in rows) == {k: len(ALL_MODELS) for k in [("a", 1), ("b", 1), ("a", 2), ("a", 3), ("a", 4)]}
    assert not any(r.failed_checks for r in rows)
    calls = {r.dt.day: (r.rows, r.previous_rows, r.dropped) for r in rows if r.model == "stg_stop_times" and r.feed_id == "a"}
    assert calls == {1: (2, None, False), 2: (2, 2, False), 3: (1, 2, True), 4: (0, 1, True)}
    assert {r.model for r in rows if r.dt.day == 3 and r.dropped} == {
        "stg_stop_times", "stg_stops", "dim_stops", "fct_stop_visits", "stop_frequency"}


def test_losses_are_compared_exactly(spark):
    days = [dt.date(2026, 8, d) for d in (1, 2, 3)]
    states = spark.createDataFrame([("a", day, "m", n, 0) for day, n in zip(days, (10, 9, 8))],
                                   "feed_id string, dt date, model string, rows bigint, failed_checks bigint")
    assert [r.dropped for r in trends.row_losses(states).orderBy("dt").collect()] == [False, False, True]
