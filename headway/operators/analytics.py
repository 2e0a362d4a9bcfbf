"""Coverage analytics over the frequency mart.

Whole-mart statistics (percentiles, threshold, histogram edges, radius
bounds) are one-row aggregates. They reach the per-row expressions that need
them as scalar subqueries: Spark evaluates each once and inlines the value,
so there is no cross join and no unpartitioned window, and nothing but the
final figures ever reaches the driver.

The distribution statistics pool both day types. Frequencies are handled in
integer hundredths, which keeps exact percentiles cheap (their buffer holds
one entry per distinct hundredth, not per row) and makes rounding exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import MARKER_METRES, along, color_along, place_in_range

PERCENTILES = (0.50, 0.75, 0.90, 0.95, 0.99)
PERCENTILE_NAMES = ("p50", "p75", "p90", "p95", "p99")

# Threshold control: lowest offered value, step, and the least upper end.
THRESHOLD_MIN = 0.5
THRESHOLD_STEP = 0.5
THRESHOLD_MAX_FLOOR = 15.0
# Threshold used when the 90th percentile is not positive.
THRESHOLD_FALLBACK = 1.0

# Bin widths are 1, 2 or 5 times a power of ten, at least 0.01.
HISTOGRAM_MANTISSAS = (1, 2, 5)
HISTOGRAM_MAX_BINS = 30

WORST_SERVED_DEFAULT_N = 15
WORST_SERVED_RANGE = (5, 50)


# The web map is a square and ends at this latitude, north and south.
MAP_EDGE_DEGREES = 85.0511


def _hundredths(mart: DataFrame) -> DataFrame:
    return mart.select((F.col("buses_per_hour") * F.lit(100)).cast("bigint").alias("h"))


def _round_hundredths(h: Column) -> Column:
    """Value in hundredths (a double) to two places, half to even; cleared of
    floating-point noise first so both sides of a tie agree."""
    return F.bround(F.round(h, 6), 0) / F.lit(100.0)


def frequency_percentiles(mart: DataFrame) -> DataFrame:
    """P50, P75, P90, P95, P99 of pooled buses per hour (linear
    interpolation, rounded to two places, half to even) and the maximum."""
    stats = _hundredths(mart).agg(
        F.percentile("h", list(PERCENTILES)).alias("p"),
        F.max("h").alias("hmax"),
    )
    return stats.select(
        *[_round_hundredths(F.col("p")[i]).alias(n) for i, n in enumerate(PERCENTILE_NAMES)],
        (F.col("hmax") / F.lit(100.0)).alias("max_buses_per_hour"),
    )


def frequency_percentiles_approx(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles from a mergeable sketch for marts too large for exact
    ones: each is a pooled value whose rank is within ``1 / accuracy`` of the
    target (0.01% by default). The maximum is exact."""
    stats = _hundredths(mart).agg(
        F.percentile_approx("h", list(PERCENTILES), accuracy).alias("p"),
        F.max("h").alias("hmax"),
    )
    return stats.select(
        *[(F.col("p")[i] / F.lit(100.0)).alias(n) for i, n in enumerate(PERCENTILE_NAMES)],
        (F.col("hmax") / F.lit(100.0)).alias("max_buses_per_hour"),
    )


def service_threshold(mart: DataFrame) -> DataFrame:
    """Default good-service level (rounded P90 if positive, else 1.0, not
    snapped to a step) and the range offered to choose it."""
    pct = frequency_percentiles(mart)
    return pct.select(
        F.when(F.col("p90") > 0, F.col("p90")).otherwise(F.lit(THRESHOLD_FALLBACK)).alias("threshold"),
        F.lit(THRESHOLD_MIN).alias("range_min"),
        F.greatest(F.lit(THRESHOLD_MAX_FLOOR), F.col("max_buses_per_hour")).alias("range_max"),
        F.lit(THRESHOLD_STEP).alias("step"),
    )


def default_threshold(mart: DataFrame) -> Column:
    """The default threshold as a scalar column usable in any expression."""
    return service_threshold(mart).select("threshold").scalar()


def threshold_rank(mart: DataFrame, threshold: float | None = None) -> DataFrame:
    """Share of pooled mart rows at or below the threshold (default: the
    service threshold), unrounded percent; NULL percent of an empty mart."""
    t = default_threshold(mart) if threshold is None else F.lit(float(threshold))
    v = F.col("buses_per_hour").cast("double")
    return mart.agg(
        F.count_if(v <= t).alias("rows_at_or_below"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        t.cast("double").alias("threshold"),
        "rows_at_or_below",
        "rows",
        (F.lit(100.0) * F.col("rows_at_or_below") / F.nullif(F.col("rows"), F.lit(0))).alias("percent"),
    )


def threshold_rank_curve(mart: DataFrame, block_steps: int = 10_000) -> DataFrame:
    """Threshold rank at every selectable step ``0.5 k`` up to the range maximum.

    The number of steps follows the largest frequency, which grows with the
    feed. So the steps are dealt into blocks: the rows of the blocks before a
    step's own are added first, then those within its block, and no task
    handles more than a block. Only the range maximum reaches the driver."""
    spark = mart.sparkSession
    step = F.lit(THRESHOLD_STEP)
    last = int(service_threshold(mart).first()["range_max"] / THRESHOLD_STEP)
    block = F.floor(F.col("k") / F.lit(block_steps)).alias("block")
    counts = (
        mart.groupBy(F.ceil(F.col("buses_per_hour").cast("double") / step).cast("bigint").alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = spark.range(0, last // block_steps + 1).select(F.col("id").alias("block")).join(
        counts.groupBy(block).agg(F.sum("n").alias("n")), "block", "left"
    ).select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("block").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = mart.select(F.count(F.lit(1))).scalar()
    return (
        spark.range(1, last + 1).select(F.col("id").alias("k")).join(counts, "k", "left")
        .select("k", "n", block).join(blocks, "block")
        .withColumn("rows_at_or_below", F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0)))
        .select(
            (F.col("k") * step).alias("threshold"),
            "rows_at_or_below",
            total.alias("rows"),
            (F.lit(100.0) * F.col("rows_at_or_below") / F.nullif(total, F.lit(0))).alias("percent"),
        )
    )


def frequency_histogram(mart: DataFrame, max_bins: int = HISTOGRAM_MAX_BINS) -> DataFrame:
    """Histogram of pooled buses per hour, values clipped at the unrounded
    P99. The width is the smallest 1, 2 or 5 x 10^k (>= 0.01) whose aligned
    bins from the one holding the least to the one holding the greatest
    clipped value number at most ``max_bins``; the last bin is closed. Empty
    bins in the run are reported with zero rows."""
    pool = _hundredths(mart)
    stats = pool.agg(
        F.min("h").alias("hmin"),
        F.max("h").alias("hmax"),
        F.round(F.percentile("h", 0.99), 6).alias("clip"),
    ).select(
        "clip",
        F.least(F.col("hmin").cast("double"), F.col("clip")).alias("lo"),
        F.least(F.col("hmax").cast("double"), F.col("clip")).alias("hi"),
    )
    widths = F.array(*[F.lit(m * 10 ** k) for k in range(0, 18) for m in HISTOGRAM_MANTISSAS])
    first_bin = F.floor(F.col("lo") / F.col("w"))
    last_bin = F.greatest(first_bin, F.ceil(F.col("hi") / F.col("w")) - F.lit(1))
    binning = (
        stats.select("clip", "lo", "hi", F.explode(widths).alias("w"))
        .select("clip", "w", first_bin.alias("i_lo"), last_bin.alias("i_hi"))
        .where(F.col("i_hi") - F.col("i_lo") + F.lit(1) <= F.lit(max_bins))
        .orderBy("w")
        .limit(1)
    )
    chosen = binning.select(F.struct("w", "i_hi", "clip")).scalar()
    w, i_hi, clip = chosen["w"], chosen["i_hi"], chosen["clip"]
    counts = pool.groupBy(
        F.least(F.floor(F.least(F.col("h").cast("double"), clip) / w), i_hi).alias("i")
    ).agg(F.count(F.lit(1)).alias("rows"))
    bins = binning.select(F.explode(F.sequence("i_lo", "i_hi")).alias("i"), "w")
    return (
        bins.join(counts, "i", "left")
        .select(
            (F.col("i") * F.col("w") / F.lit(100.0)).alias("bin_start"),
            ((F.col("i") + F.lit(1)) * F.col("w") / F.lit(100.0)).alias("bin_end"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
        .orderBy("bin_start")
    )


def for_day_type(mart: DataFrame, day_type: str = "weekday") -> DataFrame:
    """Mart rows of one day type."""
    return mart.where(F.col("day_type") == F.lit(day_type))


def coverage_kpis(mart: DataFrame) -> DataFrame:
    """Per day type: mart rows, unweighted mean of the rounded frequencies,
    the least frequency and the stop holding it (ties: smallest stop_id in
    binary order, then smallest name)."""
    bph = F.col("buses_per_hour")
    order = F.struct(bph, F.col("stop_id"), F.col("stop_name"))
    return mart.groupBy("day_type").agg(
        F.count(F.lit(1)).alias("stops"),
        F.avg(bph.cast("double")).alias("mean_buses_per_hour"),
        F.min(bph).alias("min_buses_per_hour"),
        F.min_by(F.struct("stop_id", "stop_name"), order).alias("worst"),
    ).select(
        "day_type", "stops", "mean_buses_per_hour", "min_buses_per_hour",
        F.col("worst.stop_id").alias("worst_stop_id"),
        F.col("worst.stop_name").alias("worst_stop_name"),
    )


def worst_served(mart: DataFrame, day_type: str = "weekday", n: int = WORST_SERVED_DEFAULT_N) -> DataFrame:
    """The ``n`` lowest frequencies of one day type, ascending, ties broken
    by stop_id then name. A per-task top-n followed by one merge of at most
    ``n`` rows per task: no global sort."""
    lo, hi = WORST_SERVED_RANGE
    if not lo <= n <= hi:
        raise ValueError(f"n must be between {lo} and {hi}, got {n}")
    order = [F.col("buses_per_hour").asc(), F.col("stop_id").asc(), F.col("stop_name").asc()]
    top = for_day_type(mart, day_type).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "stop_id", "stop_name", "buses_per_hour", "total_visits", "active_hours",
    )


def coverage_map_layer(mart: DataFrame, day_type: str = "weekday", threshold: float | None = None) -> DataFrame:
    """Mart rows of one day type with a marker colour from the frequency
    (scale top: the threshold, shared by both day types) and a radius from
    the visit count (bounds: this day type's least and greatest visits)."""
    rows = for_day_type(mart, day_type)
    t = default_threshold(mart) if threshold is None else F.lit(float(threshold))
    bounds = rows.select(F.struct(F.min("total_visits").alias("least"),
                                  F.max("total_visits").alias("greatest"))).scalar()
    vmin, vmax = bounds["least"], bounds["greatest"]
    return rows.select(
        "stop_id", "stop_name", "stop_lat", "stop_lon", "buses_per_hour", "total_visits",
        color_along(place_in_range(F.col("buses_per_hour"), F.lit(0.0), t, if_empty=0.0)).alias("color"),
        # By the square root, so that a hub does not dwarf every other marker.
        along(place_in_range(F.sqrt("total_visits"), F.sqrt(vmin), F.sqrt(vmax), if_empty=0.5),
              MARKER_METRES).alias("radius"),
    )


def coverage_zones(mart: DataFrame, least_zoom: int = 8, most_zoom: int = 14, threshold: float | None = None) -> DataFrame:
    """The mart by zone of the web map's grid, for every zoom level and day type: distinct stops,
    visits, the mean and the least of their frequencies, and the mean's colour as on the map.

    A zone is a quarter of one a level up, so places are computed once, at the deepest level,
    and each level's visits add up to the mart's. A repeated mart row counts each time."""
    t = default_threshold(mart) if threshold is None else F.lit(float(threshold))
    lat, lon = F.col("stop_lat").cast("double"), F.col("stop_lon").cast("double")
    lat = F.greatest(F.lit(-MAP_EDGE_DEGREES), F.least(F.lit(MAP_EDGE_DEGREES), lat))
    side = 1 << most_zoom

    def cell(part: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(side - 1), F.floor(part * side))).cast("int")

    measures = {"total_visits": F.sum, "hundredths": F.sum, "least": F.min, "n": F.sum}
    placed = mart.select(
        "day_type", "stop_id", cell((lon + 180) / 360).alias("x"),
        cell((1 - F.asinh(F.tan(F.radians(lat))) / F.pi()) / 2).alias("y"), "total_visits",
        (F.col("buses_per_hour") * 100).cast("bigint").alias("hundredths"), F.col("buses_per_hour").alias("least"),
        F.lit(1).cast("bigint").alias("n"))
    levels = F.explode(F.array(*(
        F.struct(F.lit(z).alias("zoom"), F.shiftright("x", most_zoom - z).alias("x"), F.shiftright("y", most_zoom - z).alias("y"))
        for z in range(least_zoom, most_zoom + 1))))
    zone = ["day_type", "zoom", "x", "y"]
    stops = placed.select("day_type", "stop_id", levels.alias("at"), *measures).select("day_type", "stop_id", "at.*", *measures)
    stops = stops.groupBy(*zone, "stop_id").agg(*(how(c).alias(c) for c, how in measures.items()))
    zones = stops.groupBy(*zone).agg(F.count(F.lit(1)).alias("stops"), *(how(c).alias(c) for c, how in measures.items()))
    mean = (F.expr("(2 * hundredths + n) div (2 * n)").cast("decimal(14,0)") / 100).cast("decimal(12,2)")
    return zones.withColumn("mean_buses_per_hour", mean).select(
        *zone, "stops", "total_visits", "mean_buses_per_hour", F.col("least").alias("least_buses_per_hour"),
        color_along(place_in_range(F.col("mean_buses_per_hour"), F.lit(0.0), t, if_empty=0.0)).alias("color"))


def day_type_comparison(mart: DataFrame) -> DataFrame:
    """Weekday and weekend frequency and visits side by side, one row per
    distinct stop (id, name and coordinates); NULL where the stop has no row
    of that day type. One shuffle, keyed by stop."""
    def side(day: str, c: str) -> Column:
        return F.max(F.when(F.col("day_type") == F.lit(day), F.col(c)))

    return mart.groupBy("stop_id", "stop_name", "stop_lat", "stop_lon").agg(
        side("weekday", "buses_per_hour").alias("weekday_buses_per_hour"),
        side("weekend", "buses_per_hour").alias("weekend_buses_per_hour"),
        side("weekday", "total_visits").alias("weekday_visits"),
        side("weekend", "total_visits").alias("weekend_visits"),
    )


def dropped_served_stops(fact: DataFrame, stops: DataFrame, raw_stops: DataFrame) -> DataFrame:
    """Stops the fact calls at but the stop dimension lacks, with the calls
    lost and why: no raw stop row at all, or blank coordinates. The fact is
    reduced to one row per stop before any join."""
    visits = fact.groupBy("stop_id").agg(F.count(F.lit(1)).alias("visits"))
    missing = visits.join(stops.select("stop_id").distinct(), "stop_id", "left_anti")
    known = raw_stops.select("stop_id").distinct().withColumn("has_row", F.lit(True))
    return missing.join(known, "stop_id", "left").select(
        "stop_id",
        F.when(F.col("has_row"), F.lit("blank_coordinates")).otherwise(F.lit("no_stop_row")).alias("reason"),
        "visits",
    )
