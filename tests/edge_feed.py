"""A tiny hand-made feed (scope METRO) whose expected results were worked
out by hand. It covers another agency's route, a time past 24 h on a
service of both day types, hours 1 and 25 at one stop, a one-digit hour, an
expired service that still counts, a service with no days, a missing
calendar row, an unserved stop, blank coordinates, a weekday-only stop and
an out-of-scope value that must never be typed."""

import csv
import io

from headway.sources.raw_tables import RawFeed

AGENCY = "METRO"

ROUTES = """route_id,agency_id,route_short_name,route_long_name,route_type,route_color,route_text_color
R1,METRO,007,Centre - North ,3,00A650,FFFFFF
R2,METRO,0110-V, "Night, circular",3,,
R9,OTHER,F1,Ferry,4,0000FF,FFFFFF
"""

CALENDAR = """service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date
WK,1,1,1,1,1,0,0,20260101,20261231
SA,0,0,0,0,0,1,0,20260101,20261231
SU,0,0,0,0,0,0,1,20200101,20201231
ALL,1,1,1,1,1,1,1,20260101,20261231
NONE,0,0,0,0,0,0,0,20260101,20261231
OUT,1,1,1,1,1,0,0,20260101,20261231
"""

TRIPS = """trip_id,route_id,service_id,trip_headsign,direction_id,shape_id
trip1,R1,WK,North,0,H1
trip2,R1,WK,North,0,H1
trip3,R2,ALL,Night,1,H2
trip4,R1,SA,North,0,H1
trip5,R1,SU,North,0,H1
trip6,R1,NONE,Depot,1,
trip7,R1,EXTRA,Depot,1,
trip9,R9,OUT,Port,0,H9
"""

STOPS = """stop_id,stop_name,stop_lat,stop_lon
stop1,Hub ,37.390000,-5.990000
stop2,North,37.450000,-5.980000
stop3,School,37.460000,-5.970000
stop4,No coordinates,,
stop5,Unserved,37.300000,-5.900000
stop6,Depot,37.310000,-5.910000
stop9,Port,unknown,-6.290000
"""

STOP_TIMES = """trip_id,stop_id,arrival_time,departure_time,stop_sequence
trip1,stop1,08:00:00,08:00:30,1
trip1,stop2,08:20:00,08:20:30,2
trip1,stop3,08:40:00,08:40:30,3
trip1,stop4,08:50:00,08:50:30,4
trip2,stop1,8:30:00,8:30:30,1
trip2,stop2,09:05:00,09:05:30,2
trip3,stop1,25:30:00,25:30:30,1
trip3,stop2,25:45:00,25:45:30,2
trip4,stop1,01:30:00,01:30:30,1
trip5,stop1,01:45:00,01:45:30,1
trip6,stop6,12:00:00,12:00:30,1
trip7,stop6,13:00:00,13:00:30,1
trip9,stop9,10:00:00,10:00:30,1
trip9,stop1,10:30:00,10:30:30,2
"""


def _frame(spark, text):
    rows = list(csv.reader(io.StringIO(text), skipinitialspace=True))
    header, body = rows[0], rows[1:]
    schema = ", ".join(f"`{c}` string" for c in header)
    return spark.createDataFrame([tuple(r) for r in body], schema)


def edge_feed(spark, **replace) -> RawFeed:
    texts = {"routes": ROUTES, "trips": TRIPS, "stop_times": STOP_TIMES, "stops": STOPS, "calendar": CALENDAR}
    texts.update(replace)
    return RawFeed(**{k: _frame(spark, v) for k, v in texts.items()})
