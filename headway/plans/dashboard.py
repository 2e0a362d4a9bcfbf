"""All figures of the coverage view at once.

The view shows KPIs, the pooled distribution (percentiles, threshold,
histogram) and, per day type, the map layer and the worst-served ranking.
Computed from one stored mart, they come back as one long table of
``(figure, day_type, payload)`` rows, ``payload`` being the figure's row as
JSON, so a front end can refresh everything from a single result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators import analytics
from headway.operators.staging import DAY_TYPES


def _figure(name: str, df: DataFrame, day_type: str | None = None) -> DataFrame:
    return df.select(
        F.lit(name).alias("figure"),
        F.lit(day_type).cast("string").alias("day_type"),
        F.to_json(F.struct(*[F.col(c).cast("string") if df.schema[c].dataType.typeName() == "decimal"
                             else F.col(c) for c in df.columns])).alias("payload"),
    )


def coverage_figures(mart: DataFrame, n: int = analytics.WORST_SERVED_DEFAULT_N) -> DataFrame:
    """KPIs, percentiles, threshold, threshold curve, histogram, and per day
    type the map layer and the ``n`` worst-served stops."""
    parts = [
        _figure("kpis", analytics.coverage_kpis(mart)),
        _figure("percentiles", analytics.frequency_percentiles(mart)),
        _figure("threshold", analytics.service_threshold(mart)),
        _figure("threshold_rank", analytics.threshold_rank(mart)),
        _figure("histogram", analytics.frequency_histogram(mart)),
    ]
    for day_type in DAY_TYPES:
        parts.append(_figure("map_layer", analytics.coverage_map_layer(mart, day_type), day_type))
        parts.append(_figure("worst_served", analytics.worst_served(mart, day_type, n), day_type))
    return reduce(lambda a, b: a.unionByName(b), parts)
