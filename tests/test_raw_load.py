"""Raw loads of made-up archives with the oddities of real feeds."""

import datetime as dt
import io
import os
import time

from pyspark.sql import functions as F

from headway.plans import ingest as ingest_plan
from headway.sources.archives import read_archive_tree
from headway.sources.members import piece_rows, read_records, record_pieces, unpack
from headway.sources.raw_load import read_manifest
from headway.sources.snapshots import land_snapshots
from tests.archives import ARCHIVE_SCHEMA, BASE, make_zip

HEADER_ONLY = {"calendar_dates.txt": "service_id,date,exception_type\n"}


def archives(spark, *rows):
    """(archive_id, date, members) rows of one feed."""
    return spark.createDataFrame(
        [(i, "a-b", day, "u", dt.datetime(2026, 8, 1, i), make_zip(m)) for i, day, m in rows], ARCHIVE_SCHEMA)


def test_records_bind_to_the_header():
    text = ("a, b ,c\n"
            "1,2,3,\n"             # a comma at the end
            "1,2,3,4,5\n"          # surplus fields
            "  1, 2,\t3\n"         # spaces before the first field stay
            "\n"
            "1\n"
            ' "x",  "y ""z""\n w",3\n')
    assert list(read_records(io.StringIO(text, newline=""), ["C", "a"])) == [
        ["3", "1"], ["3", "1"], ["\t3", "  1"], ["", "1"], ["3", ' "x"']]
    assert list(read_records(io.StringIO(""), ["a"])) == []
    assert list(read_records(io.StringIO("a,b\n"), ["a"])) == []


def test_reload_replaces_rows_even_by_none(spark, scratch):
    paths = ingest_plan.IngestPaths(f"{scratch}/store", f"{scratch}/raw")
    at = dt.datetime(2026, 8, 6, 6, tzinfo=dt.timezone.utc)
    info = {"feed_info.txt": "feed_id,dt,archive_id\nown,names,here\n"}
    first = ingest_plan.ingest(spark, archives(spark, (1, "2026-08-01", BASE | HEADER_ONLY | info)), paths, at)
    rows = {r.table_name: r.rows for r in first.collect()}
    assert rows["calendar"] == 1 and rows["calendar_dates"] == 0 and rows["feed_info"] == 1
    feed = ingest_plan.raw_feed_of(spark, paths.raw, "a-b")
    assert feed.calendar.count() == 1

    # The corrected archive has no services, other stop columns and no feed_info.
    changed = BASE | {"calendar.txt": BASE["calendar.txt"].split("\n")[0] + "\n",
                      "stops.txt": "stop_lat,stop_id,extra\n1,s,x,\n"}
    second = ingest_plan.ingest(spark, archives(spark, (2, "2026-08-01", changed)), paths, at, force=True)
    assert {r.table_name: r.rows for r in second.collect()}["calendar"] == 0
    feed = ingest_plan.raw_feed_of(spark, paths.raw, "a-b")
    assert feed.calendar.count() == 0
    stop = feed.stops.first()
    assert (stop.stop_lat, stop.stop_id, stop.extra, stop.stop_name) == ("1", "s", "x", None)
    kept = {r.table_name: r.archive_id for r in read_manifest(spark, paths.raw).collect()}
    assert kept["feed_info"] == 1 and kept["stops"] == 2


def test_load_time_does_not_depend_on_the_local_zone(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Madrid")
    time.tzset()
    try:
        paths = ingest_plan.IngestPaths(f"{scratch}/store", f"{scratch}/raw")
        at = dt.datetime(2026, 8, 6, 6, tzinfo=dt.timezone.utc)
        ingest_plan.ingest(spark, archives(spark, (1, "2026-08-01", BASE)), paths, at)
        stops = ingest_plan.raw_feed_of(spark, paths.raw, "a-b").stops
        assert {r[0] for r in stops.selectExpr("unix_seconds(_loaded_at)").collect()} == {int(at.timestamp())}
    finally:
        monkeypatch.undo()
        time.tzset()


def test_archive_files_ingest_like_rows(spark, scratch):
    for feed, label, members in (("north", "2026-08-01", BASE), ("north", "2026-08-02", BASE | HEADER_ONLY),
                                 ("south", "latest", BASE), ("south", "2026-08-03", {"a.txt": "x\n"})):
        os.makedirs(f"{scratch}/tree/{feed}/dt={label}")
        with open(f"{scratch}/tree/{feed}/dt={label}/gtfs.zip", "wb") as f:
            f.write(make_zip(members))
    paths = ingest_plan.IngestPaths(f"{scratch}/store", f"{scratch}/raw")
    got = ingest_plan.ingest(spark, read_archive_tree(spark, f"{scratch}/tree"), paths).collect()
    assert {(r.feed_id, r.table_name): r.rows for r in got} == {
        ("north", t): n for t, n in
        {"agency": 1, "routes": 1, "trips": 1, "stop_times": 2, "stops": 2, "calendar": 1, "calendar_dates": 0}.items()}
    assert {str(r.extraction_date) for r in read_manifest(spark, paths.raw).collect()} == {"2026-08-02"}


def test_pieces_end_behind_whole_records():
    text = ('a,"x\n\ny",1\n'
            ' "no quote, "\n'
            'b 12" pipe,2\n'
            '"c ""d""\r\n",3\r\n'
            "last,4")
    lines = list(io.StringIO(text, newline=""))
    for size in (1, 10, 15, 1000):
        pieces = list(record_pieces(iter(lines), size))
        assert "".join(pieces) == text
        rows = [r for p in pieces for r in read_records(io.StringIO(p, newline=""), ["k", "v"], ["k", "v"])]
        assert rows == list(read_records(io.StringIO("k,v\n" + text, newline=""), ["k", "v"]))
    assert list(record_pieces(iter([]), 10)) == [""]


def test_large_member_is_shared_by_tasks(spark):
    calls = BASE["stop_times.txt"] + "".join(f'trip1,09:00:00,09:00:00,"stop\n{i}",{i}\n' for i in range(3000))
    pieces = unpack(archives(spark, (1, "2026-08-01", BASE | {"stop_times.txt": calls})).withColumn(
        "dt", F.to_date("dt")), "stop_times", piece_chars=5_000)
    assert pieces.count() > 10
    rows = piece_rows(pieces.repartition(4), ["stop_id", "stop_sequence"]).withColumn("task", F.spark_partition_id())
    found = rows.collect()
    assert len({r.task for r in found}) > 1
    assert sorted(r.stop_id for r in found) == sorted(["stop1", "stop2", *(f"stop\n{i}" for i in range(3000))])


ODD_NAMES = BASE | {
    "_tables.txt": "a\n1\n", "manifest.txt": "a\n1\n",
    "stops.txt": "stop_id,stop_name,stop_lat,stop_lon,_source_file,_loaded_at\ns,N,1,2,mine,too\n",
    "routes.txt": "route_id,agency_id,route_color,,Route_Color\nR1,METRO,first,blank,second\n"}


def test_no_feed_harms_another(spark, scratch):
    """Odd but possible member, column and feed names load; unreadable snapshots are set aside."""
    def received(*rows):
        return spark.createDataFrame([(i, feed, day, "u", dt.datetime(2026, 8, 1, 1), make_zip(m)) for i, feed, day, m in rows],
                                     ARCHIVE_SCHEMA)

    latin = BASE | {"stops.txt": "stop_id,stop_name\ns,Estación\n".encode("latin-1")}
    wide = BASE | {"routes.txt": BASE["routes.txt"].encode("utf-16"), "shapes.txt": " \n"}
    paths = ingest_plan.IngestPaths(f"{scratch}/store", f"{scratch}/raw")
    first = received((1, "a+b", "2026-08-01", BASE), (2, "a b", "2026-08-01", ODD_NAMES), (3, "a%2Bb", "2026-08-01", BASE),
                     (4, "50%", "2026-08-01", BASE), (5, "50%", "2026-08-02", latin), (6, "bad", "2026-08-01", wide))
    store = land_snapshots(spark, first, paths.store)
    states = {r.archive_id: tuple(r)[3:] for r in ingest_plan.snapshot_states(
        store, ingest_plan.load_chosen(spark, store, paths)).collect()}
    assert states == {1: ("loaded", None, 6, 8), 2: ("loaded", None, 8, 9), 3: ("loaded", None, 6, 8), 4: ("loaded", None, 6, 8),
                      5: ("quarantined", ["stops.txt"], None, None),
                      6: ("quarantined", ["routes.txt", "shapes.txt"], None, None)}
    stop = ingest_plan.raw_feed_of(spark, paths.raw, "a b").stops.first()
    assert (stop["_source_file"], stop["_source_file_2"], stop["_loaded_at_2"]) == ("stops.txt", "mine", "too")
    route = ingest_plan.raw_feed_of(spark, paths.raw, "a b").routes.first()
    assert (route["route_color"], route["Route_Color_2"]) == ("first", "second")
    assert ingest_plan.raw_feed_of(spark, paths.raw, "a+b").stops.count() == 2
    assert ingest_plan.raw_feeds(spark, paths.raw).stops.count() == 7
    assert not os.listdir(f"{scratch}/raw/unpacked")

    # A corrected archive heals its feed.
    ingest_plan.ingest(spark, received((7, "bad", "2026-08-02", BASE)), paths)
    assert ingest_plan.raw_feed_of(spark, paths.raw, "bad").stops.count() == 2


def test_archive_files_of_feeds_with_special_characters(spark, scratch):
    for feed in ("a+b", "a b", "a%2Bb", "50%"):
        os.makedirs(f"{scratch}/{feed}/dt=2026-08-01")
        with open(f"{scratch}/{feed}/dt=2026-08-01/gtfs.zip", "wb") as f:
            f.write(make_zip(BASE))
    assert {r.feed_id for r in read_archive_tree(spark, scratch).collect()} == {"a+b", "a b", "a%2Bb", "50%"}
