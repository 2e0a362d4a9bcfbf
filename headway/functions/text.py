"""Typing of raw feed text.

Raw feed columns are all text. Staging types a few of them; a scoped value
that does not spell its type must stop the job rather than turn into NULL.
The expressions below fail loudly whatever the session's ANSI setting is,
because they test ``try_cast`` and raise explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break
    spaces stay (Spark's ``trim`` removes exactly the space character)."""
    return F.trim(_col(c))


def _strict(raw: Column, typed: Column, what: str, name: str) -> Column:
    # The typed value is computed once; the error branch runs only when it
    # is NULL for a non-NULL input.
    message = F.concat(F.lit(f"{name}: not {what}: '"), raw, F.lit("'"))
    return F.coalesce(typed, F.when(raw.isNotNull(), F.raise_error(message)))


def strict_int(c: str | Column, name: str | None = None, blank_is_null: bool = False) -> Column:
    """Integer the text spells; anything else fails the job. NULL stays NULL,
    and so does ``''`` when ``blank_is_null``."""
    raw = _col(c)
    if blank_is_null:
        raw = F.when(raw == "", F.lit(None).cast("string")).otherwise(raw)
    typed = raw.try_cast("int")
    return _strict(raw, typed, "an integer", name or str(c))


def strict_decimal(c: str | Column, precision: int = 18, scale: int = 12, name: str | None = None) -> Column:
    """Exact decimal of the text, rounded half away from zero to ``scale``
    places; a non-number fails the job."""
    raw = _col(c)
    typed = raw.try_cast(f"decimal({precision},{scale})")
    return _strict(raw, typed, "a number", name or str(c))


def strict_date8(c: str | Column, name: str | None = None) -> Column:
    """Date written as eight digits ``YYYYMMDD``; anything else fails the job."""
    raw = _col(c)
    typed = F.when(raw.rlike(r"^[0-9]{8}\z"), F.try_to_date(raw, "yyyyMMdd"))
    return _strict(raw, typed, "a YYYYMMDD date", name or str(c))
