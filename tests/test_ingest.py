"""Ingest on made-up archives: verdicts, landing with and without force,
snapshot selection, member listing and a CSV round trip against Python's
own CSV reader."""

import csv
import datetime as dt
import io

import pytest

from headway.operators.quality import DataQualityError
from headway.plans import ingest as ingest_plan
from headway.plans.publish import PublishTarget, read_model
from headway.sources import archives, members, snapshots
from tests.archives import ARCHIVE_SCHEMA, BASE, QUIRKY_STOP_TIMES, archive_rows, archives_df, make_zip


def test_verdicts(spark):
    got = {r.archive_id: (r.valid, r.reason, r.missing) for r in archives.validate_archives(archives_df(spark)).collect()}
    assert got[1] == (True, None, None)
    assert got[2] == (True, None, None)
    assert got[6] == (False, "not_zip", None)
    assert got[7] == (False, "bad_crc", None)
    assert got[8] == (False, "missing_members", sorted(archives.REQUIRED_MEMBERS))
    assert got[9] == (False, "missing_members", ["calendar.txt"])
    assert len(got) == 11


def test_landing_skip_force_and_rerun(spark, scratch):
    store_root = f"{scratch}/store"
    first = {(r.feed_id, str(r.dt)): r.archive_id for r in snapshots.land_snapshots(spark, archives_df(spark), store_root).collect()}
    # Earliest valid archive per date; 2026-8-1 normalised; junk and
    # impossible dates, and invalid archives, never land.
    assert first == {("north", "2026-07-30"): 1, ("north", "2026-08-01"): 3, ("south", "2026-08-03"): 10}
    again = {(r.feed_id, str(r.dt)): r.archive_id for r in snapshots.land_snapshots(spark, archives_df(spark), store_root).collect()}
    assert again == first
    forced = {(r.feed_id, str(r.dt)): r.archive_id
              for r in snapshots.land_snapshots(spark, archives_df(spark), store_root, force=True).collect()}
    # Latest received wins; ties on time go to the larger id.
    assert forced == {("north", "2026-07-30"): 2, ("north", "2026-08-01"): 3, ("south", "2026-08-03"): 11}
    stored = {r.archive_id: bytes(r.content) for r in snapshots.read_store(spark, store_root).collect()}
    originals = {r[0]: r[5] for r in archive_rows()}
    assert all(stored[a] == originals[a] for a in stored)


def test_selection_and_catalog(spark, scratch):
    store = snapshots.land_snapshots(spark, archives_df(spark), f"{scratch}/store")
    latest = {r.feed_id: (str(r.dt), r.archive_id) for r in snapshots.select_snapshots(store).collect()}
    assert latest == {"north": ("2026-08-01", 3), "south": ("2026-08-03", 10)}
    on_date = snapshots.select_snapshots(store, "2026-07-30").collect()
    assert [(r.feed_id, r.archive_id) for r in on_date] == [("north", 1)]
    with pytest.raises(snapshots.SnapshotNotFound, match="2026-01-01"):
        snapshots.select_snapshots(store, "2026-01-01")
    catalog = snapshots.snapshot_catalog(store).collect()
    assert sum(r.is_latest for r in catalog) == 2


def test_empty_store_fails(spark, scratch):
    with pytest.raises(snapshots.SnapshotNotFound):
        snapshots.select_snapshots(snapshots.read_store(spark, f"{scratch}/nothing"))


def test_members_listing(spark, scratch):
    store = snapshots.land_snapshots(spark, archives_df(spark), f"{scratch}/store")
    listing = members.archive_members(store.where("archive_id = 3")).collect()
    by_member = {r.member: r for r in listing}
    assert not by_member["../x.txt"].accepted and by_member["../x.txt"].columns is None
    assert by_member["stop_times.txt"].columns == [
        "trip_id", "stop_sequence", "arrival_time", "departure_time", "stop_id"]
    assert len(listing) == 7


def _python_rows(text: str, fields):
    rows = list(csv.reader(io.StringIO(text.lstrip("﻿"), newline=""), skipinitialspace=True))
    header = [h.strip() for h in rows[0]]
    out = []
    for r in rows[1:]:
        record = dict(zip(header, r))
        out.append(tuple(record.get(f, "") for f in fields))
    return sorted(out)


def test_csv_round_trip_against_python_reader(spark, scratch):
    store = snapshots.land_snapshots(spark, archives_df(spark), f"{scratch}/store")
    fields = ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"]
    got = sorted(tuple(r) for r in members.member_rows(store.where("archive_id = 3"), "stop_times", fields)
                 .select(*fields).collect())
    assert got == _python_rows(QUIRKY_STOP_TIMES, fields)
    assert ("trip1", "NA", "", "\tstop2", "2") in got
    assert ("trip1", "09:00:00", "09:00:30", "line\nbreak", "5") in got


def test_ingest_loads_raw_tables_and_reruns_safely(spark, scratch):
    paths = ingest_plan.IngestPaths(store=f"{scratch}/store", raw=f"{scratch}/raw")
    t = dt.datetime(2026, 8, 6, 6, 0, 0)
    first = sorted(tuple(r) for r in ingest_plan.ingest(spark, archives_df(spark), paths, t).collect())
    second = sorted(tuple(r) for r in ingest_plan.ingest(spark, archives_df(spark), paths, t).collect())
    assert first == second
    summary = {(r[0], r[1]): r for r in first}
    assert summary[("north", "stop_times")][2] == 5
    assert summary[("south", "stops")][2] == 2
    assert {r[3] for r in first if r[0] == "north"} == {6}
    feed = ingest_plan.raw_feed_of(spark, paths.raw, "north")
    assert feed.stop_times.columns[:5] == ["trip_id", "stop_sequence", "arrival_time", "departure_time", "stop_id"]
    lineage = feed.stops.select("_source_file", "_extraction_date", "_loaded_at").distinct().collect()
    assert [(r[0], str(r[1]), r[2]) for r in lineage] == [("stops.txt", "2026-08-01", t)]


def test_refresh_keeps_feeds_apart(spark, scratch):
    """Two feeds with the same ids: each gets the models and checks it would get alone."""
    days = "monday,tuesday,wednesday,thursday,friday,saturday,sunday"

    def feed(agency, calls, route_type="3"):
        return BASE | {
            "routes.txt": f"route_id,agency_id,route_short_name,route_long_name,route_type\nR,{agency},1,One,{route_type}\n",
            "trips.txt": "trip_id,route_id,service_id\nT,R,S\n",
            "calendar.txt": f"service_id,{days},start_date,end_date\nS,1,1,1,1,1,0,0,20260101,20261231\n",
            "stops.txt": "stop_id,stop_name,stop_lat,stop_lon\nA,Hub,37.1,-5.9\nB,End,37.2,-5.9\n",
            "stop_times.txt": "trip_id,stop_id,arrival_time,departure_time,stop_sequence\n" + "".join(
                f"T,{stop},{at},{at},{i}\n" for i, (stop, at) in enumerate(calls)),
        }

    contents = {
        "one": feed("X", [("A", "08:00:00"), ("B", "08:10:00"), ("A", "08:20:00")]),
        "two": feed("X", [("A", "09:00:00"), ("C", "09:10:00")], route_type="4"),
        "none": feed("Y", [("A", "NA")]),
    }
    archives = spark.createDataFrame(
        [(i, name, "2026-08-01", "u", dt.datetime(2026, 8, 1, i), make_zip(members))
         for i, (name, members) in enumerate(contents.items())], ARCHIVE_SCHEMA)
    paths = ingest_plan.IngestPaths(f"{scratch}/store", f"{scratch}/raw")

    def run(**options):
        rows = ingest_plan.refresh(spark, archives, paths, f"{scratch}/models", "X", **options).collect()
        assert len(rows) == 150
        return {(r.feed_id, r.model, r.check, r.column): r.failures for r in rows if not r.passed}

    failed = {
        ("two", "stg_routes", "accepted_values", "route_type"): 1,
        ("two", "stg_stop_times", "relationships", "stop_id"): 1,
        ("two", "fct_stop_visits", "relationships", "stop_id"): 1,
    }
    assert run(fail_on_violation=False) == failed
    assert run(fail_on_violation=False, force=True) == failed
    mart = read_model(spark, PublishTarget(f"{scratch}/models"), "stop_frequency")
    assert {(r.feed_id, r.stop_id, r.day_type): r.total_visits for r in mart.collect()} == {
        ("one", "A", "weekday"): 2, ("one", "B", "weekday"): 1, ("two", "A", "weekday"): 1}
    with pytest.raises(DataQualityError):
        run()
