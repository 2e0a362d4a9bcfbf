"""Data-quality checks. Each returns the offending rows or groups; an empty
result means the check passes.

Each kind of check reads a model once, whatever the number of columns it covers.
Rows are counted per value (map-side first) before anything is joined, which
keeps a hub key's rows off a single reducer. Values are tested only after
that, so no check makes Spark evaluate a typed column out of scope.

``by`` names columns that tell several feeds apart; results then have them too.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions import is_invalid_service_time


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``column`` and ``failures``: the NULLs in each required column (``''`` is not
    NULL), zero included."""
    counts = df.groupBy(*by).agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
    return counts.select(*by, F.inline(F.array(*(
        F.struct(F.lit(c).alias("column"), F.col(c).alias("failures")) for c in columns))))


def value_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``column``, ``value`` (as text) and ``occurrences``: the rows that hold each non-NULL
    value of each of ``columns``."""
    held = F.inline(F.array(*(
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns)))
    counts = df.select(*by, held).groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("value").isNotNull())


def unaccepted_values(df: DataFrame, accepted: Mapping[str, Sequence], by: Sequence[str] = ()) -> DataFrame:
    """Values outside the list that ``accepted`` gives for their column (exact comparison)."""
    known = [(F.col("column") == c) & F.col("value").isin([str(v) for v in values]) for c, values in accepted.items()]
    return value_counts(df, list(accepted), by).where(~reduce(Column.__or__, known))


def orphan_keys(df: DataFrame, parents: Mapping[str, tuple[str, str]], models: Mapping[str, DataFrame],
                by: Sequence[str] = ()) -> DataFrame:
    """Keys with no equal key in the parent model and column that ``parents`` names for
    their column, with that ``parent``."""
    known = _union([models[m].select(*by, F.lit(c).alias("column"), F.col(key).cast("string").alias("value")).distinct()
                    for c, (m, key) in parents.items()])
    parent = F.create_map(*(F.lit(x) for c, (m, key) in parents.items() for x in (c, f"{m}.{key}")))
    return value_counts(df, list(parents), by).join(known, [*by, "column", "value"], "left_anti").select(
        *by, "column", parent[F.col("column")].alias("parent"), "value", "occurrences")


def repeated_grain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key combinations held by more than one row; NULL keys form a group."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def invalid_stop_times(stop_times: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Calls whose arrival or departure text is not a service-day time up to
    hour 47. A NULL time alone does not fail; arrival and departure are not
    compared."""
    bad = is_invalid_service_time("arrival_time") | is_invalid_service_time("departure_time")
    return stop_times.where(bad).select(*by, "trip_id", "stop_id", "arrival_time", "departure_time")


@dataclass(frozen=True)
class CheckSpec:
    """What the model checks cover: by model, its columns and what they must meet."""

    not_null: Mapping[str, Sequence[str]]
    unique: Mapping[str, Sequence[str]]
    accepted: Mapping[str, Mapping[str, Sequence]]
    relationships: Mapping[str, Mapping[str, tuple[str, str]]]


def model_checks(agency_id: str) -> CheckSpec:
    """The checks of the published models for one agency: 30 NOT NULL, 7 unique keys,
    5 accepted-value lists and 6 relationships."""
    day_types = {"day_type": ("weekday", "weekend")}
    return CheckSpec(
        not_null={
            "stg_routes": ("route_id", "agency_id", "route_type"),
            "stg_trips": ("trip_id", "route_id", "service_id"),
            "stg_stop_times": ("trip_id", "stop_id", "stop_sequence"),
            "stg_stops": ("stop_id", "stop_name", "stop_lat", "stop_lon"),
            "stg_calendar": ("service_id", "start_date", "end_date"),
            "service_day_types": ("service_id", "day_type"),
            "dim_stops": ("stop_id", "stop_lat", "stop_lon"),
            "dim_routes": ("route_id",),
            "dim_calendar": ("service_id",),
            "fct_stop_visits": ("stop_id", "route_id", "day_type"),
            "stop_frequency": ("stop_id", "day_type", "buses_per_hour", "total_visits"),
        },
        unique={
            "stg_routes": ("route_id",),
            "stg_trips": ("trip_id",),
            "stg_stops": ("stop_id",),
            "stg_calendar": ("service_id",),
            "dim_stops": ("stop_id",),
            "dim_routes": ("route_id",),
            "dim_calendar": ("service_id",),
        },
        accepted={
            "stg_routes": {"agency_id": (agency_id,), "route_type": (3,)},
            "service_day_types": day_types,
            "fct_stop_visits": day_types,
            "stop_frequency": day_types,
        },
        relationships={
            "stg_trips": {"route_id": ("stg_routes", "route_id")},
            "stg_stop_times": {"trip_id": ("stg_trips", "trip_id"), "stop_id": ("stg_stops", "stop_id")},
            "service_day_types": {"service_id": ("stg_calendar", "service_id")},
            "fct_stop_visits": {"stop_id": ("dim_stops", "stop_id"), "route_id": ("dim_routes", "route_id")},
        },
    )


def _of_model(model: str, found: DataFrame) -> DataFrame:
    return found.select(F.lit(model).alias("model"), "*")


def not_null_report(models: Mapping[str, DataFrame], spec: CheckSpec, by: Sequence[str] = ()) -> DataFrame:
    return _union([_of_model(m, null_counts(models[m], columns, by)) for m, columns in spec.not_null.items()])


def unique_report(models: Mapping[str, DataFrame], spec: CheckSpec, by: Sequence[str] = ()) -> DataFrame:
    return _union([_of_model(m, value_counts(models[m], columns, by).where("occurrences > 1"))
                   for m, columns in spec.unique.items()])


def accepted_values_report(models: Mapping[str, DataFrame], spec: CheckSpec, by: Sequence[str] = ()) -> DataFrame:
    return _union([_of_model(m, unaccepted_values(models[m], accepted, by)) for m, accepted in spec.accepted.items()])


def relationships_report(models: Mapping[str, DataFrame], spec: CheckSpec, by: Sequence[str] = ()) -> DataFrame:
    return _union([_of_model(m, orphan_keys(models[m], parents, models, by)) for m, parents in spec.relationships.items()])


def run_checks(models: Mapping[str, DataFrame], agency_id: str, feeds: DataFrame | None = None) -> DataFrame:
    """All fifty checks (those of :func:`model_checks`, the mart grain and the stop-time
    range) as ``(model, check, column, failures, passed)``. ``failures`` counts
    NULL rows, repeated values, distinct unaccepted values, orphan child rows,
    repeated mart groups or failing calls, by check.

    For models of several feeds, ``feeds`` lists each feed once, in the columns that tell
    them apart; each then gets its fifty rows, also where a model has none of it."""
    spec = model_checks(agency_id)
    by = feeds.columns if feeds is not None else []
    one = models["stop_frequency"].sparkSession.range(1).select()
    rows = F.count(F.lit(1))

    def failures(check: str, found: DataFrame, measure: Column) -> DataFrame:
        counts = found.groupBy(*by, "model", "column").agg(measure.cast("bigint").alias("failures"))
        return counts.withColumn("check", F.lit(check))

    grain, times = ["stop_id", "day_type"], ["arrival_time", "departure_time"]
    wanted = [
        *((m, "not_null", c) for m, columns in spec.not_null.items() for c in columns),
        *((m, "unique", c) for m, columns in spec.unique.items() for c in columns),
        *((m, "accepted_values", c) for m, columns in spec.accepted.items() for c in columns),
        *((m, "relationships", c) for m, columns in spec.relationships.items() for c in columns),
        ("stop_frequency", "unique_grain", ",".join(grain)),
        ("stg_stop_times", "stop_time_range", ",".join(times)),
    ]
    names = ("model", "check", "column")
    checks = (one if feeds is None else feeds).select(*by, F.inline(F.array(*(
        F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in wanted))))
    repeated = repeated_grain(models["stop_frequency"], [*by, *grain]).withColumn("column", F.lit(",".join(grain)))
    untimely = invalid_stop_times(models["stg_stop_times"], by).withColumn("column", F.lit(",".join(times)))
    found = _union([
        failures("not_null", not_null_report(models, spec, by), F.sum("failures")),
        failures("unique", unique_report(models, spec, by), rows),
        failures("accepted_values", accepted_values_report(models, spec, by), rows),
        failures("relationships", relationships_report(models, spec, by), F.sum("occurrences")),
        failures("unique_grain", _of_model("stop_frequency", repeated), rows),
        failures("stop_time_range", _of_model("stg_stop_times", untimely), rows),
    ])
    failed = F.coalesce("failures", F.lit(0)).cast("bigint")
    return checks.join(found, [*by, *names], "left").select(
        *by, *names, failed.alias("failures"), (failed == 0).alias("passed"))


class DataQualityError(RuntimeError):
    """Raised after the check report is written when any check failed."""
