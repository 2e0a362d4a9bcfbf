"""Column expressions shared by the jobs: strict typing, service-day times
and the map styling scales. All of them are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from headway.functions.text import strict_date8, strict_decimal, strict_int, trim_spaces
from headway.functions.times import (
    MAX_SERVICE_HOUR,
    interval_seconds,
    is_invalid_service_time,
    service_hour,
    service_interval,
)
from headway.functions.scales import MARKER_METRES, along, color_along, place_in_range

__all__ = [
    "MAX_SERVICE_HOUR",
    "MARKER_METRES", "along", "color_along",
    "interval_seconds",
    "is_invalid_service_time",
    "place_in_range",
    "service_hour",
    "service_interval",
    "strict_date8",
    "strict_decimal",
    "strict_int",
    "trim_spaces",
]
