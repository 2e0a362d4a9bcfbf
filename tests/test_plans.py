"""Plan properties that matter at scale."""

from headway.operators import analytics
from headway.plans.models import build_models
from headway.sources import snapshots
from headway.sources.raw_tables import read_raw_feed
from tests.archives import archives_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_after_ingest_and_pruned_scans(spark, data_dir):
    models = build_models(read_raw_feed(spark, f"{data_dir}/sf0.001"), "MTB")
    plan = _plan(models.stop_frequency)
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    # The scope filter reaches the routes scan and the call table is read
    # for its three used columns only.
    assert "PushedFilters: [IsNotNull(agency_id), EqualTo(agency_id,MTB)" in plan
    assert "ReadSchema: struct<trip_id:string,arrival_time:string,stop_id:string>" in plan


def test_mart_reads_the_calls_once(spark, data_dir):
    mart = build_models(read_raw_feed(spark, f"{data_dir}/sf0.001"), "MTB").stop_frequency
    assert _plan(mart).count("raw_stop_times.parquet") == 1


def test_only_chosen_snapshots_are_read(spark, scratch):
    store = snapshots.land_snapshots(spark, archives_df(spark), f"{scratch}/store")
    chosen = snapshots.selected_archives(store, snapshots.select_snapshots(store))
    assert "dynamicpruning" in _plan(chosen)


def test_ranking_is_a_top_n_not_a_global_sort(spark, data_dir):
    mart = build_models(read_raw_feed(spark, f"{data_dir}/sf0.001"), "MTB").stop_frequency
    plan = _plan(analytics.worst_served(mart, "weekday", 15))
    assert "TakeOrderedAndProject" in plan


def test_statistics_are_scalar_subqueries_not_cross_joins(spark, data_dir):
    mart = build_models(read_raw_feed(spark, f"{data_dir}/sf0.001"), "MTB").stop_frequency
    for df in (analytics.coverage_map_layer(mart), analytics.threshold_rank(mart),
               analytics.frequency_histogram(mart)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_calls_are_not_sorted_to_find_the_stops_in_scope(spark, data_dir):
    plan = _plan(build_models(read_raw_feed(spark, f"{data_dir}/sf0.001"), "MTB").stg_stops)
    assert "ShuffledHashJoin [trip_id" in plan and "SortMergeJoin [trip_id" not in plan
