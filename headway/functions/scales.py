"""Linear scales as column expressions: where a value lies in a range, and
colours and sizes for that place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# From poor to good service: red, orange, green, as (red, green, blue).
SERVICE_COLORS = ((255, 59, 48), (255, 149, 0), (52, 199, 89))

# Least and greatest radius of a map marker, in metres.
MARKER_METRES = (60.0, 250.0)


def _within(x: Column, low: float = 0.0, high: float = 1.0) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), x))


def place_in_range(value: Column, low: Column, high: Column, if_empty: float) -> Column:
    """0 at ``low`` or below, 1 at ``high`` or above, in proportion in between;
    ``if_empty`` where the range has no length."""
    value, low, high = (c.cast("double") for c in (value, low, high))
    return F.when(high > low, _within((value - low) / (high - low))).otherwise(F.lit(if_empty))


def along(place: Column, points: Sequence[float]) -> Column:
    """Height at ``place`` (0 to 1) of the line through evenly spaced ``points``: the
    first point plus the part of every rise that lies before the place."""
    at = place * F.lit(float(len(points) - 1))
    height = F.lit(float(points[0]))
    for i, (a, b) in enumerate(zip(points, points[1:])):
        height = height + F.lit(float(b - a)) * _within(at - F.lit(float(i)))
    return height


def color_along(place: Column, colors: Sequence[tuple[int, int, int]] = SERVICE_COLORS) -> Column:
    """``#rrggbb`` at ``place`` on an even scale of ``colors``, channels rounded down."""
    return F.format_string("#%02x%02x%02x", *(along(place, channel).cast("int") for channel in zip(*colors)))
