"""Raw feed tables as DataFrames.

A raw table is one CSV member of a feed with every column kept as text. The
five the models read are bundled in :class:`RawFeed`.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

# Raw tables read by the models, by their member name without ``.txt``.
MODEL_INPUTS = ("routes", "trips", "stop_times", "stops", "calendar")


@dataclass(frozen=True)
class RawFeed:
    """The raw text tables of one feed that the models read."""

    routes: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    stops: DataFrame
    calendar: DataFrame

    def map(self, fn) -> "RawFeed":
        """Apply ``fn`` to every table (e.g. a filter or a repartition)."""
        return replace(self, **{f.name: fn(getattr(self, f.name)) for f in fields(self)})


def read_raw_table(spark: SparkSession, folder: str, table: str,
                   pattern: str = "raw_{table}.parquet") -> DataFrame:
    """Scan one stored raw table. Column pruning and filters reach the
    Parquet reader, so a job pays only for the columns it uses."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{pattern.format(table=table)}")


def read_raw_feed(spark: SparkSession, folder: str,
                  pattern: str = "raw_{table}.parquet") -> RawFeed:
    """The five model inputs stored as ``pattern`` files under ``folder``."""
    return RawFeed(**{t: read_raw_table(spark, folder, t, pattern) for t in MODEL_INPUTS})
