"""The eleven models of one agency, composed into one lazy plan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from headway.operators import marts, staging
from headway.sources.raw_tables import RawFeed

# Models by publishing layer, in build order.
STAGING_MODELS = ("stg_routes", "stg_trips", "stg_stop_times", "stg_stops", "stg_calendar")
INTERMEDIATE_MODELS = ("service_day_types",)
MART_MODELS = ("dim_stops", "dim_routes", "dim_calendar", "fct_stop_visits", "stop_frequency")
ALL_MODELS = STAGING_MODELS + INTERMEDIATE_MODELS + MART_MODELS
LAYER_OF = {
    **{m: "staging" for m in STAGING_MODELS},
    **{m: "intermediate" for m in INTERMEDIATE_MODELS},
    **{m: "marts" for m in MART_MODELS},
}


@dataclass(frozen=True)
class Models:
    """All models of one agency's feed. Nothing is computed until an action
    runs; dimensions and the mart read the staged DataFrames directly, so
    Catalyst sees one plan."""

    stg_routes: DataFrame
    stg_trips: DataFrame
    stg_stop_times: DataFrame
    stg_stops: DataFrame
    stg_calendar: DataFrame
    service_day_types: DataFrame
    dim_stops: DataFrame
    dim_routes: DataFrame
    dim_calendar: DataFrame
    fct_stop_visits: DataFrame
    stop_frequency: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in ALL_MODELS}


def build_models(raw: RawFeed, agency_id: str, by: Sequence[str] = (), scope_dir: str | None = None) -> Models:
    """Staging, day types, the three dimensions, the fact and the mart for
    ``agency_id`` from the raw text tables. ``by`` names columns of the raw tables
    that keep several feeds apart.

    With ``scope_dir`` the rows in scope are written there as text, and all models read and
    type them from there: the way to go when more than one model is needed. The
    raw joins then run once, and a malformed value stops only what looks at its column."""
    def scoped(name: str, df: DataFrame) -> DataFrame:
        if scope_dir is None:
            return df
        path = f"{scope_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    routes = scoped("routes", staging.routes_in_scope(raw.routes, agency_id))
    trips = scoped("trips", staging.trips_in_scope(raw.trips, routes, by))
    stop_times = scoped("stop_times", staging.stop_times_in_scope(raw.stop_times, trips, by))
    stops = staging.typed_stops(scoped("stops", staging.stops_in_scope(raw.stops, stop_times, by)), *by)
    calendar = staging.typed_calendar(scoped("calendar", staging.calendar_in_scope(raw.calendar, trips, by)), by)
    routes, trips, stop_times = (staging.typed_routes(routes, by), staging.typed_trips(trips, by),
                                 staging.typed_stop_times(stop_times, by))
    day_types = staging.service_day_types(calendar, by)
    dim_stops = marts.dim_stops(stops, by)
    fact = marts.fct_stop_visits(stop_times, trips, day_types, by)
    return Models(
        stg_routes=routes,
        stg_trips=trips,
        stg_stop_times=stop_times,
        stg_stops=stops,
        stg_calendar=calendar,
        service_day_types=day_types,
        dim_stops=dim_stops,
        dim_routes=marts.dim_routes(routes, by),
        dim_calendar=marts.dim_calendar(calendar, by),
        fct_stop_visits=fact,
        stop_frequency=marts.stop_frequency_from_raw_stops(fact, raw.stops, by),
    )


def stop_frequency_from_raw(raw: RawFeed, agency_id: str, by: Sequence[str] = ()) -> DataFrame:
    """The frequency mart straight from the raw tables."""
    return build_models(raw, agency_id, by).stop_frequency
