"""Frequencies and model checks of every snapshot, from stored summaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.operators import marts, quality
from headway.plans.models import build_models, stop_frequency_from_raw
from headway.plans.summaries import SNAPSHOT, summarise_new
from headway.sources.raw_tables import RawFeed

PERCENTILES = (50, 75, 90, 95, 99)
_POINTS = "buses_per_hour decimal(12,2), n bigint"
_STATES = "model string, rows bigint, failed_checks bigint"


def frequency_points(mart: DataFrame, by: Sequence[str], points: int = 400) -> DataFrame:
    """The distribution of ``buses_per_hour`` per group of ``by`` in at most ``2 * points`` rows: values that
    occur, and the ``n`` mart rows that each stands for.

    A value stands for those just below it that no other row names, never more than
    ``2 / points`` of the group's rows. As these errors add up like the rows do, a union
    of groups keeps that bound. The largest value is always named."""
    value = "buses_per_hour"
    counts = mart.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*by)
    ranked = counts.withColumns({"upto": F.sum("n").over(group.orderBy(value)), "total": F.sum("n").over(group)})
    frequent = F.col("n") * points > F.col("total")  # stands for itself only
    return (
        ranked.withColumns({"step": F.expr(f"upto * {points} div total"), "alone": F.when(frequent, F.col(value))})
        .groupBy(*by, "step", "alone").agg(F.max(value).alias(value), F.sum("n").alias("n")).drop("step", "alone")
    )


def pooled_percentiles(points: DataFrame) -> DataFrame:
    """Percentiles of every selection of snapshots: each one, each feed over all dates (``dt`` NULL), each
    date over all feeds (``feed_id`` NULL), and all (both NULL). Each percentile is a value that occurs.

    Equal values are added up before any are put in order, so a selection is never more
    rows than there are hundredths of buses per hour."""
    value = F.col("buses_per_hour")
    feed, date = F.col("feed_id"), F.col("dt")
    counts = points.groupingSets([[feed, date, value], [feed, value], [date, value], [value]], feed, date, value).agg(F.sum("n").alias("n"))
    selection = Window.partitionBy(*SNAPSHOT)
    ranked = counts.withColumns({"upto": F.sum("n").over(selection.orderBy("buses_per_hour")), "total": F.sum("n").over(selection)})
    return ranked.groupBy(*SNAPSHOT).agg(
        F.sum("n").alias("mart_rows"),
        *(F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, value)).alias(f"p{p}") for p in PERCENTILES),
        F.max(value).alias("max_buses_per_hour"))


def frequency_percentile_history(spark: SparkSession, snapshots: DataFrame, agency_id: str, root: str) -> DataFrame:
    """Percentiles of buses per hour for any feed, date or all together, their ranks off by half a per cent
    at most. Marts are built for new snapshots only and not kept; ``root`` keeps their distributions."""
    def summarise(raw: RawFeed, _: DataFrame, work: str) -> DataFrame:
        return frequency_points(stop_frequency_from_raw(raw, agency_id, SNAPSHOT), SNAPSHOT)

    return pooled_percentiles(summarise_new(spark, snapshots, root, _POINTS, summarise))


def model_states(raw: RawFeed, snapshots: DataFrame, agency_id: str, work: str) -> DataFrame:
    """Rows and failed checks of all eleven models of every one of ``snapshots``, zeros included."""
    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{work}/{name}")

    models = build_models(raw, agency_id, SNAPSHOT, f"{work}/scope")
    fact = stored("fct_stop_visits", models.fct_stop_visits)
    mart = stored("stop_frequency", marts.stop_frequency(fact, models.dim_stops, SNAPSHOT))
    built = replace(models, fct_stop_visits=fact, stop_frequency=mart).as_dict()
    rows = reduce(DataFrame.unionByName, [
        df.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("rows")).withColumn("model", F.lit(name)) for name, df in built.items()])
    failed = quality.run_checks(built, agency_id, snapshots).groupBy(*SNAPSHOT, "model").agg(
        F.count_if(~F.col("passed")).alias("failed_checks"))
    return failed.join(rows, [*SNAPSHOT, "model"], "left").select(
        *SNAPSHOT, "model", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "failed_checks")


def row_losses(states: DataFrame, limit_percent: int = 10) -> DataFrame:
    """Compare each model's rows with those in the feed's snapshot before: ``dropped`` if more than
    ``limit_percent`` of them are gone, which no check of a single snapshot sees."""
    series = Window.partitionBy("feed_id", "model").orderBy("dt")
    lost = F.col("rows") * 100 < F.col("previous_rows") * (100 - limit_percent)
    return states.withColumn("previous_rows", F.lag("rows").over(series)).withColumn("dropped", F.coalesce(lost, F.lit(False)))


def check_history(spark: SparkSession, snapshots: DataFrame, agency_id: str, root: str, limit_percent: int = 10) -> DataFrame:
    """Model rows and failed checks of every snapshot, with sudden losses of rows. Models are built and
    checked for new snapshots only, all at once; ``root`` keeps the figures."""
    def summarise(raw: RawFeed, new: DataFrame, work: str) -> DataFrame:
        return model_states(raw, new, agency_id, work)

    return row_losses(summarise_new(spark, snapshots, root, _STATES, summarise), limit_percent)
