"""Golden results on the hand-made edge feed."""

from decimal import Decimal

from pyspark.sql import functions as F

from headway.operators import analytics
from headway.operators.quality import run_checks
from headway.plans.models import build_models
from tests.edge_feed import AGENCY, STOP_TIMES, TRIPS, edge_feed


def test_row_counts(spark):
    m = build_models(edge_feed(spark), AGENCY)
    counts = {k: v.count() for k, v in m.as_dict().items()}
    assert counts == {
        "stg_routes": 2, "stg_trips": 7, "stg_stop_times": 12, "stg_stops": 4, "stg_calendar": 5,
        "service_day_types": 5, "dim_stops": 4, "dim_routes": 2, "dim_calendar": 5,
        "fct_stop_visits": 12, "stop_frequency": 5,
    }


def test_mart_and_map_layer(spark):
    mart = build_models(edge_feed(spark), AGENCY).stop_frequency
    got = {
        (r.stop_id, r.day_type): (r.total_visits, r.active_hours, r.buses_per_hour,
                                  r.first_visit.total_seconds(), r.last_visit.total_seconds())
        for r in mart.collect()
    }
    assert got == {
        ("stop1", "weekday"): (3, 2, Decimal("1.50"), 28800, 91800),
        ("stop1", "weekend"): (3, 2, Decimal("1.50"), 5400, 91800),
        ("stop2", "weekday"): (3, 3, Decimal("1.00"), 30000, 92700),
        ("stop2", "weekend"): (1, 1, Decimal("1.00"), 92700, 92700),
        ("stop3", "weekday"): (1, 1, Decimal("1.00"), 31200, 31200),
    }
    layer = {(r.stop_id, "weekday"): (r.color, r.radius) for r in analytics.coverage_map_layer(mart).collect()}
    layer.update({(r.stop_id, "weekend"): (r.color, r.radius)
                  for r in analytics.coverage_map_layer(mart, "weekend").collect()})
    assert layer == {
        ("stop1", "weekday"): ("#34c759", 250.0), ("stop1", "weekend"): ("#34c759", 250.0),
        ("stop2", "weekday"): ("#bba51d", 250.0), ("stop2", "weekend"): ("#bba51d", 60.0),
        ("stop3", "weekday"): ("#bba51d", 60.0),
    }


def test_distribution_and_kpis(spark):
    mart = build_models(edge_feed(spark), AGENCY).stop_frequency
    p = analytics.frequency_percentiles(mart).first()
    assert (p.p50, p.p75, p.p90, p.p95, p.p99, p.max_buses_per_hour) == (1.0, 1.5, 1.5, 1.5, 1.5, 1.5)
    assert analytics.service_threshold(mart).first().threshold == 1.5
    assert analytics.threshold_rank(mart).first().percent == 100.0
    kpis = {r.day_type: r for r in analytics.coverage_kpis(mart).collect()}
    assert kpis["weekday"].stops == 3 and round(kpis["weekday"].mean_buses_per_hour, 2) == 1.17
    assert kpis["weekday"].worst_stop_name == "North" and kpis["weekend"].worst_stop_name == "North"
    assert kpis["weekend"].stops == 2 and kpis["weekend"].mean_buses_per_hour == 1.25
    ranking = [r.stop_id for r in analytics.worst_served(mart, "weekday", 5).collect()]
    assert ranking == ["stop2", "stop3", "stop1"]


def test_checks_on_clean_feed(spark):
    report = run_checks(build_models(edge_feed(spark), AGENCY).as_dict(), AGENCY)
    rows = report.collect()
    assert len(rows) == 50
    failing = sorted((r.model, r.check, r.column, r.failures) for r in rows if not r.passed)
    assert failing == [
        ("fct_stop_visits", "relationships", "stop_id", 1),
        ("stg_stop_times", "relationships", "stop_id", 1),
    ]


def test_duplicate_trip_multiplies_and_is_reported(spark):
    feed = edge_feed(spark, trips=TRIPS + "trip2,R1,WK,North,0,H1\n")
    m = build_models(feed, AGENCY)
    assert m.fct_stop_visits.count() == 18
    report = {(r.model, r.check, r.column): r.failures for r in run_checks(m.as_dict(), AGENCY).collect()}
    assert report[("stg_trips", "unique", "trip_id")] == 1


def test_invalid_times_are_reported(spark):
    # Made-up malformed times for the check, on trip7, whose service has no
    # calendar row, so the fact never types them.
    extra = "".join(f"trip7,stop6,{t},12:00:30,9\n" for t in ["48:00:00", "100:00:00", "08:61:00", "08:30", "", "47:59:59", "8:00:00"])
    m = build_models(edge_feed(spark, stop_times=STOP_TIMES + extra), AGENCY)
    bad = sorted(r.arrival_time for r in analytics_invalid(m))
    assert bad == sorted(["48:00:00", "100:00:00", "08:61:00", "08:30", ""])


def analytics_invalid(models):
    from headway.operators.quality import invalid_stop_times

    return invalid_stop_times(models.stg_stop_times).collect()


def test_other_agency_changes_nothing(spark):
    base = build_models(edge_feed(spark), AGENCY).stop_frequency
    noisy = edge_feed(spark).map(lambda df: df)
    extra_routes = noisy.routes.unionByName(
        spark.createDataFrame([("RX", "metro", "X", "x", "3.0", "", "")], noisy.routes.schema)
    )
    again = build_models(noisy.__class__(extra_routes, noisy.trips, noisy.stop_times, noisy.stops, noisy.calendar),
                         AGENCY).stop_frequency
    assert sorted(base.collect()) == sorted(again.collect())


def test_hourly_profile_laws(spark):
    from headway.operators.marts import hourly_visit_profile

    m = build_models(edge_feed(spark), AGENCY)
    profile = hourly_visit_profile(m.fct_stop_visits).groupBy("stop_id", "day_type").agg(
        F.sum("visits").alias("v"), F.count(F.lit(1)).alias("h"))
    joined = m.stop_frequency.join(profile, ["stop_id", "day_type"])
    assert joined.where("v != total_visits OR h != active_hours").count() == 0


def test_scoped_malformed_time_fails_the_fact(spark):
    import pytest

    # Made-up malformed time on an in-scope call with an active service.
    bad = STOP_TIMES.replace("trip1,stop3,08:40:00", "trip1,stop3,08:61:00")
    fact = build_models(edge_feed(spark, stop_times=bad), AGENCY).fct_stop_visits
    with pytest.raises(Exception, match="not a service-day time"):
        fact.collect()


def test_scoped_non_integer_route_type_fails(spark):
    import pytest

    from tests.edge_feed import ROUTES

    # Made-up bad route type on an in-scope route.
    bad = ROUTES.replace("Centre - North ,3,", "Centre - North ,3.0,")
    with pytest.raises(Exception, match="not an integer"):
        build_models(edge_feed(spark, routes=bad), AGENCY).stg_routes.collect()
