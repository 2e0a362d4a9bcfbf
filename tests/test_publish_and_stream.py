"""Publishing and model status, the one-pass all-agency mart, and the
streaming landing across a restart."""

import os

from pyspark.sql import functions as F

from headway.plans.coverage import stop_frequency_all_agencies
from headway.plans.models import ALL_MODELS, build_models
from headway.operators.quality import model_checks, relationships_report, unique_report
from headway.plans.publish import PublishTarget, publish_models, publish_report, read_model, read_model_status
from headway.sources.raw_tables import RawFeed
from tests.edge_feed import AGENCY, edge_feed


def test_publish_and_status(spark, scratch):
    target = PublishTarget(f"{scratch}/models", "edge_")
    published = publish_models(spark, build_models(edge_feed(spark), AGENCY), target)
    report = {r.model: (r.layer, r.kind, r.rows) for r in publish_report(published).collect()}
    assert report["stg_routes"] == ("staging", "view", 2)
    assert report["service_day_types"] == ("intermediate", "view", 5)
    assert report["stop_frequency"] == ("marts", "table", 5)
    assert len(report) == 11
    assert os.path.isdir(f"{scratch}/models/marts/fct_stop_visits")
    status = {r.model: (r.status, r.rows) for r in
              read_model_status(spark, target, ALL_MODELS + ("stop_frequency_old",)).collect()}
    assert status["stop_frequency_old"] == ("missing", None)
    assert status["dim_stops"] == ("ok", 4)
    empty = publish_models(spark, build_models(edge_feed(spark), "NOBODY"), PublishTarget(f"{scratch}/m2", "none_"))
    assert empty["stop_frequency"].count() == 0
    status = {r.model: r.status for r in read_model_status(spark, PublishTarget(f"{scratch}/m2", "none_")).collect()}
    assert status["stop_frequency"] == "empty"


def test_all_agencies_equals_per_agency(spark, data_dir):
    from headway.sources.raw_tables import read_raw_feed

    raw = read_raw_feed(spark, f"{data_dir}/sf0.001")
    every = stop_frequency_all_agencies(raw)
    mtb = every.where(F.col("agency_id") == "MTB").drop("agency_id", "untimed_visits")
    assert sorted(mtb.collect()) == sorted(build_models(raw, "MTB").stop_frequency.collect())


def test_another_session_reads_every_model(spark, scratch):
    target = PublishTarget(f"{scratch}/models", "shared_")
    publish_models(spark, build_models(edge_feed(spark), AGENCY, scope_dir=f"{scratch}/models/scope"), target)
    other = spark.newSession()
    for model in ALL_MODELS:
        by_name = other.table(target.catalog_name(model))
        assert by_name.collect() == read_model(other, target, model).collect() != []
    kinds = {(t.namespace[0], t.tableType) for n in ("staging", "intermediate", "marts")
             for t in other.catalog.listTables(f"shared_{n}")}
    assert kinds == {("shared_staging", "VIEW"), ("shared_intermediate", "VIEW"), ("shared_marts", "EXTERNAL")}


def test_scope_is_joined_once_and_typed_on_reading(spark, scratch):
    raw = edge_feed(spark)
    bad = RawFeed(**{t: getattr(raw, t) for t in ("routes", "trips", "stop_times", "calendar")},
                  stops=raw.stops.withColumn("stop_lat", F.lit("north")))
    models = build_models(bad, AGENCY, scope_dir=f"{scratch}/scope").as_dict()
    spec = model_checks(AGENCY)
    expected = build_models(raw, AGENCY).as_dict()
    assert unique_report(models, spec).collect() == unique_report(expected, spec).collect()
    plan = relationships_report(models, spec)._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan and "LocalRelation" not in plan  # only the stored scope is read
