"""Made-up feed archives for the ingest tests: a clean one, one with CSV
quirks, and broken ones (not a ZIP, bad CRC, members in a folder, a
missing member, an unsafe member name)."""

import datetime as dt
import io
import zipfile

BASE = {
    "agency.txt": "agency_id,agency_name\nMETRO,Metro area\n",
    "routes.txt": "route_id,agency_id,route_short_name,route_long_name,route_type,route_color,route_text_color\n"
                  "R1,METRO,007,Centre - North ,3,00A650,FFFFFF\n",
    "trips.txt": "trip_id,route_id,service_id,trip_headsign,direction_id,shape_id\ntrip1,R1,WK,North,0,H1\n",
    "stop_times.txt": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\n"
                      "trip1,08:00:00,08:00:30,stop1,1\ntrip1,08:20:00,08:20:30,stop2,2\n",
    "stops.txt": "stop_id,stop_name,stop_lat,stop_lon\nstop1,Hub,37.39,-5.99\nstop2,North,37.45,-5.98\n",
    "calendar.txt": "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\n"
                    "WK,1,1,1,1,1,0,0,20260101,20261231\n",
}

# Quirks: BOM, CRLF, padded header names, columns out of order, doubled
# quotes, NA, a short row, a space after a comma before a quoted field, a
# tab that must be kept, and a quoted field spanning two lines.
QUIRKY_STOP_TIMES = (
    "﻿ trip_id,stop_sequence , arrival_time,departure_time,stop_id\r\n"
    "trip1,1,08:00:00,08:00:30, stop1\r\n"
    "trip1,2,NA,,\tstop2\r\n"
    "trip1,3, \"08:40:00\",\"08:40:30\",\"st\"\"op3\"\r\n"
    "trip1,4,08:50:00\r\n"
    "trip1,5,09:00:00,09:00:30,\"line\nbreak\"\r\n"
)


def make_zip(members: dict, stored: bool = False) -> bytes:
    buf = io.BytesIO()
    method = zipfile.ZIP_STORED if stored else zipfile.ZIP_DEFLATED
    with zipfile.ZipFile(buf, "w", method) as zf:
        for name, text in members.items():
            info = zipfile.ZipInfo(name, date_time=(2026, 7, 1, 0, 0, 0))
            info.compress_type = method
            zf.writestr(info, text.encode("utf-8") if isinstance(text, str) else text)
    return buf.getvalue()


def bad_crc_zip() -> bytes:
    data = bytearray(make_zip(BASE, stored=True))
    marker = b"Centre - North"
    at = data.index(marker)
    data[at] ^= 0x01
    return bytes(data)


def archive_rows():
    """(archive_id, feed_id, dt, source_url, received_at, content)"""
    t = dt.datetime
    quirky = dict(BASE, **{"stop_times.txt": QUIRKY_STOP_TIMES, "../x.txt": "a,b\n1,2\n"})
    nested = {f"gtfs/{k}": v for k, v in BASE.items()}
    no_calendar = {k: v for k, v in BASE.items() if k != "calendar.txt"}
    url = "https://feeds.example/x.zip"
    return [
        (1, "north", "2026-07-30", url, t(2026, 7, 30, 6), make_zip(BASE)),
        (2, "north", "2026-07-30", url, t(2026, 7, 30, 9), make_zip(quirky)),
        (3, "north", "2026-8-1", url, t(2026, 8, 1, 6), make_zip(quirky)),
        (4, "north", "junk", url, t(2026, 8, 2, 6), make_zip(BASE)),
        (5, "north", "2026-02-30", url, t(2026, 8, 3, 6), make_zip(BASE)),
        (6, "south", "2026-07-30", url, t(2026, 7, 30, 6), b"<html>503</html>"),
        (7, "south", "2026-07-31", url, t(2026, 7, 31, 6), bad_crc_zip()),
        (8, "south", "2026-08-01", url, t(2026, 8, 1, 6), make_zip(nested)),
        (9, "south", "2026-08-02", url, t(2026, 8, 2, 6), make_zip(no_calendar)),
        (10, "south", "2026-08-03", url, t(2026, 8, 3, 6), make_zip(BASE)),
        (11, "south", "2026-08-03", url, t(2026, 8, 3, 6), make_zip(quirky)),
    ]


ARCHIVE_SCHEMA = "archive_id bigint, feed_id string, dt string, source_url string, received_at timestamp, content binary"


def archives_df(spark):
    return spark.createDataFrame(archive_rows(), ARCHIVE_SCHEMA)
