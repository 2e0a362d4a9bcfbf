"""Analytics on small marts worked out by hand, and checks that must fail."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from headway.operators import analytics, quality
from headway.plans.coverage import stop_frequency_all_agencies
from headway.plans.models import build_models
from headway.plans.publish import PublishTarget, publish_models, read_model, read_model_status
from tests.edge_feed import AGENCY, ROUTES, STOP_TIMES, edge_feed


def mart_of(spark, values):
    return spark.createDataFrame(
        [(str(i), "s", None, None, "weekday", 1, 1, Decimal(v), None, None) for i, v in enumerate(values)],
        "stop_id string, stop_name string, stop_lat double, stop_lon double, day_type string, total_visits bigint, "
        "active_hours bigint, buses_per_hour decimal(12,2), first_visit string, last_visit string")


def test_threshold_curve(spark):
    mart = mart_of(spark, ["1.00", "1.01", "1.50", "20.25"])
    for block_steps in (10_000, 7):
        curve = {r.threshold: (r.rows_at_or_below, r.percent)
                 for r in analytics.threshold_rank_curve(mart, block_steps).collect()}
        assert len(curve) == 40 and max(curve) == 20.0
        assert [curve[t] for t in (0.5, 1.0, 1.5, 20.0)] == [(0, 0.0), (1, 25.0), (3, 75.0), (3, 75.0)]
    assert analytics.threshold_rank(mart, 0.0).first().rows_at_or_below == 0


def test_empty_mart(spark):
    mart = mart_of(spark, ["1.00"]).limit(0)
    row = analytics.threshold_rank(mart).first()
    assert (row.threshold, row.rows, row.percent) == (1.0, 0, None)
    assert {r.percent for r in analytics.threshold_rank_curve(mart).collect()} == {None}


def test_histogram_bins(spark):
    # 100 values 1.00 to 10.90; the 99th percentile lies between the last two.
    mart = mart_of(spark, [f"{1 + i / 10:.2f}" for i in range(100)])
    bins = [tuple(r) for r in analytics.frequency_histogram(mart).collect()]
    assert [b[0] for b in bins] == [1 + i / 2 for i in range(20)]
    assert [b[2] for b in bins] == [5] * 20


def test_zones_of_every_level(spark):
    places = [("a", 37.39, -5.99, "weekday", 10, "2.00"), ("b", 37.3901, -5.9901, "weekday", 5, "1.01"),
              ("b", 37.3901, -5.9901, "weekday", 5, "1.01"), ("c", 37.6, -5.0, "weekday", 1, "1.00"),
              ("d", 89.9, 180.0, "weekend", 3, "1.00"), ("e", -90.0, -180.0, "weekend", 4, "9.99")]
    mart = spark.createDataFrame([(i, lat, lon, day, n, Decimal(f)) for i, lat, lon, day, n, f in places],
                                 "stop_id string, stop_lat double, stop_lon double, day_type string, total_visits bigint, "
                                 "buses_per_hour decimal(12,2)")
    want = {}
    for zoom in range(8, 15):
        for stop, lat, lon, day, visits, frequency in places:
            lat, side = math.radians(max(-85.0511, min(85.0511, lat))), 2 ** zoom
            x = math.floor(side * (lon + 180) / 360)
            y = math.floor(side * (1 - math.asinh(math.tan(lat)) / math.pi) / 2)
            key = (day, zoom, *(max(0, min(side - 1, c)) for c in (x, y)))
            want.setdefault(key, []).append((stop, visits, Decimal(frequency)))
    found = {tuple(r)[:4]: tuple(r)[4:8] for r in analytics.coverage_zones(mart, threshold=2.0).collect()}
    assert found == {key: (len({s for s, _, _ in rows}), sum(v for _, v, _ in rows),
                           (sum(f for _, _, f in rows) / len(rows)).quantize(Decimal("0.01"), ROUND_HALF_UP),
                           min(f for _, _, f in rows)) for key, rows in want.items()}
    colors = {r.color for r in analytics.coverage_zones(mart, threshold=2.0).where("mean_buses_per_hour > 2").collect()}
    assert colors == {"#34c759"}
    assert analytics.coverage_zones(mart.limit(0)).count() == 0


def test_untimed_calls_do_not_raise_a_frequency(spark):
    # Made-up blank and malformed times at a stop with one timed call.
    calls = STOP_TIMES + "trip1,stop3,,,8\ntrip1,stop3,NA,NA,9\n"
    found = {(r.stop_id, r.day_type): r for r in stop_frequency_all_agencies(edge_feed(spark, stop_times=calls))
             .where(f"agency_id = '{AGENCY}'").collect()}
    row = found["stop3", "weekday"]
    assert (row.total_visits, row.untimed_visits, row.buses_per_hour) == (1, 2, Decimal("1.00"))


def test_targets_do_not_share_names(spark, scratch):
    one, two = PublishTarget(f"{scratch}/one"), PublishTarget(f"{scratch}/two")
    publish_models(spark, build_models(edge_feed(spark), AGENCY), one)
    publish_models(spark, build_models(edge_feed(spark), "NOBODY"), two)
    assert {r.status for r in read_model_status(spark, one).collect()} == {"ok"}
    assert {r.status for r in read_model_status(spark, two).collect()} == {"empty"}
    assert spark.table(f"`{one.namespace('marts')}`.stop_frequency").count() == 5
    assert read_model(spark, PublishTarget(f"{scratch}/three"), "stg_routes") is None


def test_checks_report_bad_rows(spark):
    # A made-up tram route and a route without its key, each in scope.
    feed = edge_feed(spark, routes=ROUTES + f"R8,{AGENCY},8,Tram,4,,\n")
    models = build_models(feed, AGENCY).as_dict()
    models["stg_trips"] = models["stg_trips"].selectExpr(
        "nullif(trip_id, 'trip1') trip_id", "if(trip_id = 'trip2', 'gone', route_id) route_id", "service_id",
        "trip_headsign", "direction_id", "shape_id")
    models["dim_stops"] = models["dim_stops"].unionByName(models["dim_stops"].where("stop_id = 'stop1'"))
    report = {(r.model, r.check, r.column): r.failures for r in quality.run_checks(models, AGENCY).collect()}
    assert report["stg_trips", "not_null", "trip_id"] == 1
    assert report["stg_routes", "accepted_values", "route_type"] == 1
    assert report["stg_trips", "relationships", "route_id"] == 1
    assert report["dim_stops", "unique", "stop_id"] == 1


def test_failed_checks_raise_after_the_report_is_written(spark, data_dir, scratch):
    from headway.plans import jobs

    with pytest.raises(quality.DataQualityError):
        jobs.dq_report(spark, f"{data_dir}/sf0.001", work_dir=scratch, fail_on_violation=True)
    assert spark.read.parquet(f"{scratch}/reports/dq_report").count() == 50
