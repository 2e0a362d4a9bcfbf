"""Incremental refreshes of made-up feeds against full runs."""

import datetime as dt
import io
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from headway.plans import incremental, ingest as ingest_plan
from headway.plans.models import ALL_MODELS, build_models
from headway.sources.members import load_names, read_records, record_texts
from headway.sources.raw_load import read_manifest, unpacked
from headway.sources.snapshots import land_snapshots
from tests.archives import ARCHIVE_SCHEMA, BASE, make_zip

AGENCY = "METRO"
TURNED = "stop_lat,stop_id,stop_lon,stop_name\n37.45,stop2,-5.98,North\n37.39,stop1,-5.99,Hub\n"
REPEATED = BASE["stop_times.txt"] + "trip1,08:20:00,08:20:30,stop2,2\n" * 2
NO_SERVICE = BASE["calendar.txt"].split("\n")[0] + "\n"

# Members by feed and date: other order, repeats, an emptied table, one that comes and goes, a new column.
SNAPSHOTS = [
    ("a", "2026-08-01", BASE | {"extra.txt": "x\n1\n"}), ("b", "2026-08-01", BASE),
    ("a", "2026-08-02", BASE | {"stops.txt": TURNED}),
    ("a", "2026-08-03", BASE | {"stop_times.txt": REPEATED, "extra.txt": "x\n1\n2\n"}),
    ("b", "2026-08-03", BASE | {"calendar.txt": NO_SERVICE}),
    ("a", "2026-08-04", BASE | {"agency.txt": "agency_id,agency_name,url\nMETRO,Metro area,u\n"}),
]


def received(spark, snapshots):
    return spark.createDataFrame([(int(day[-2:]) * 10 + (feed == "b"), feed, day, "u", dt.datetime(2026, 8, 5), make_zip(members))
                                  for feed, day, members in snapshots], ARCHIVE_SCHEMA)


def plain_changes(snapshots):
    before, out = {}, {}
    for feed, day, members in snapshots:
        for member, text in members.items():
            header, *lines = text.strip().split("\n")
            names = header.split(",")
            records = Counter(frozenset(zip(names, line.split(","))) for line in lines)
            last = before.get((feed, member))
            added, removed = (records - last[1], last[1] - records) if last else (records, Counter())
            same = last and last[0] == set(names) and not added and not removed
            out[feed, day, member[:-4]] = ("new" if not last else "unchanged" if same else "changed",
                                           len(lines), added.total(), removed.total())
            before[feed, member] = set(names), records
    return out


def test_incremental_equals_full_runs(spark, scratch):
    raw, models = f"{scratch}/raw", f"{scratch}/models"

    def refresh(snapshots):
        store = land_snapshots(spark, received(spark, snapshots), f"{scratch}/store")
        incremental.refresh_changed(spark, store, raw, models, AGENCY)
        return {(r.feed_id, str(r.dt), r.table_name): tuple(r)[3:7] for r in incremental.read_changes(spark, raw).collect()}

    def loads():
        return {(r.feed_id, r.table_name): r.load_id for r in read_manifest(spark, raw).collect()}

    assert refresh(SNAPSHOTS[:2]) == plain_changes(SNAPSHOTS[:2])
    first = loads()
    assert refresh(SNAPSHOTS[:3]) == plain_changes(SNAPSHOTS[:3])
    assert loads() == first  # the same rows in another order: nothing is written
    assert refresh(SNAPSHOTS) == plain_changes(SNAPSHOTS)  # two dates at once
    rewritten = {k for k, load in loads().items() if load != first[k]}
    assert rewritten == {("a", "stop_times"), ("a", "extra"), ("a", "agency"), ("b", "calendar")}

    files = sum(len(f) for _, _, f in os.walk(scratch))
    refresh(SNAPSHOTS)
    assert sum(len(f) for _, _, f in os.walk(scratch)) == files

    # Raw tables and models are those of a full run on the newest snapshots.
    full = ingest_plan.IngestPaths(f"{scratch}/store", f"{scratch}/full")
    ingest_plan.ingest(spark, received(spark, SNAPSHOTS), full)
    expected = build_models(ingest_plan.raw_feeds(spark, full.raw), AGENCY, ["feed_id"]).as_dict()
    for model in ALL_MODELS:
        rows = incremental.read_current_model(spark, models, model).select(*expected[model].columns)
        assert Counter(rows.collect()) == Counter(expected[model].collect()), model
    kept = ingest_plan.raw_feed_of(spark, raw, "a").stop_times.agg(F.count("*")).first()[0]
    assert kept == 2


def test_record_texts_equal_those_of_the_csv_reader():
    # Made-up text: plain records, then ones with quotes, escapes, spaces, short and long rows.
    names = load_names(["b", "a%", "", "c"])
    for text in ("1,2,3,4\n5,6,7,8\n", "1,  2,3,4\r\n\r\n 5,6\n  \n", "1,2,3,4,5\n%s,\u00e9,,", "", '"1,\r\n1",2,3,"4"\n5,6,7,8\n',
                 "it's,2,3,4\n", "a\\b,2,3,4\n", "a\tb,2,3,4\r\n", "1,2\r3,4\n"):
        columns = ["a%", "b", "c"]
        expected = [repr(list(zip(columns, record))) for record in read_records(io.StringIO(text, newline=""), columns, names)]
        assert list(record_texts(text, names)) == expected


def test_one_large_table_is_decoded_by_many_tasks(spark, scratch):
    # A made-up table of 30 MB, most of it noughts, so that its stored pieces are small.
    text = "x\n" + ("0" * 999 + "\n") * 30_000
    store = land_snapshots(spark, received(spark, [("a", "2026-08-01", BASE | {"extra.txt": text})]), f"{scratch}/store")
    pieces, folder = unpacked(spark, store, f"{scratch}/raw")
    groups = []
    for part in os.scandir(f"{folder}/table_name=extra"):
        if part.name.endswith(".parquet"):
            stored = pq.ParquetFile(part.path).metadata
            groups += [stored.row_group(i).num_rows for i in range(stored.num_row_groups)]
    assert sum(groups) == pieces.where("table_name = 'extra'").count() == 8
    assert max(groups) <= 4
