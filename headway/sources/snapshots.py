"""The dated snapshot store.

Valid archives land unchanged, one per feed and extraction date, in a
Parquet table partitioned by ``feed_id`` and ``dt``. Landing without force
never touches a date that already holds a snapshot, so it is safe to rerun
after any failure: a job either commits its new partitions or leaves none.
Landing with force rewrites exactly the partitions it lands (dynamic
partition overwrite) and leaves every other date as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from headway.sources.archives import extraction_date, validate_archives

_STORE_FILE_SCHEMA = (
    "archive_id bigint, source_url string, received_at timestamp, content binary, bytes bigint, "
    "unreadable array<string>, feed_id string, dt string"
)


class SnapshotNotFound(LookupError):
    """No snapshot matches the request."""


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Every stored snapshot as ``feed_id, dt, archive_id, source_url,
    received_at, content, bytes, unreadable`` (the members that cannot be loaded, if any). Partition labels that are not dates are ignored;
    an empty or absent store reads as no rows."""
    try:
        raw = spark.read.schema(_STORE_FILE_SCHEMA).option("basePath", root).parquet(root)
    except AnalysisException:
        raw = spark.createDataFrame([], _STORE_FILE_SCHEMA)
    return raw.select(
        "feed_id", extraction_date("dt").alias("dt"), "archive_id", "source_url", "received_at", "content", "bytes",
        "unreadable"
    ).where(F.col("dt").isNotNull())


def choose_archives(archives: DataFrame, newest: bool) -> DataFrame:
    """The archive to land per (feed, date), as ``feed_id, dt, archive_id, unreadable``: of those
    that are valid and whose label reads as a date, the earliest received
    (ties: smaller id) or, with ``newest``, the latest received (ties: larger
    id). Each archive is opened once; only ids and dates are shuffled."""
    dated = archives.withColumn("dt", extraction_date("dt")).where(F.col("dt").isNotNull())
    valid = validate_archives(dated).where("valid").select("archive_id", "unreadable")
    pick = F.max_by if newest else F.min_by
    return (
        dated.select("archive_id", "feed_id", "dt", "received_at").join(valid, "archive_id")
        .groupBy("feed_id", "dt")
        .agg(pick(F.struct("archive_id", "unreadable"), F.struct("received_at", "archive_id")).alias("chosen"))
        .select("feed_id", "dt", "chosen.*")
    )


def _write(snapshots: DataFrame, root: str, mode: str) -> None:
    (
        snapshots.select(
            "archive_id", "source_url", "received_at", "content", F.octet_length("content").cast("bigint").alias("bytes"),
            "unreadable", "feed_id", F.date_format("dt", "yyyy-MM-dd").alias("dt"),
        )
        .repartition("feed_id", "dt")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed_id", "dt")
        .parquet(root)
    )


def land_snapshots(spark: SparkSession, archives: DataFrame, root: str, force: bool = False) -> DataFrame:
    """Validate ``archives`` and land them under ``root``. Without force the
    earliest landable archive of each new (feed, date) lands and stored dates
    are skipped; with force the latest landable archive replaces what each
    of its dates held. Returns the store as it now is."""
    chosen = choose_archives(archives, newest=force)
    if not force:
        chosen = chosen.join(read_store(spark, root).select("feed_id", "dt").distinct(), ["feed_id", "dt"], "left_anti")
    landing = archives.select("archive_id", "source_url", "received_at", "content").join(chosen, "archive_id")
    _write(landing, root, "overwrite" if force else "append")
    return read_store(spark, root)


def readable_snapshots(store: DataFrame) -> DataFrame:
    """Snapshots of which every table can be loaded."""
    return store.where(F.col("unreadable").isNull())


def latest_snapshots(store: DataFrame) -> DataFrame:
    """Per feed, its latest stored date and that snapshot's archive id."""
    return store.groupBy("feed_id").agg(
        F.max("dt").alias("dt"), F.max_by("archive_id", "dt").alias("archive_id")
    )


def select_snapshots(store: DataFrame, date: str | None = None) -> DataFrame:
    """The snapshot to load per feed: the requested date, or else each
    feed's latest. Fails when nothing matches (naming the date) or the store
    is empty."""
    if date is None:
        chosen = latest_snapshots(store)
        if chosen.isEmpty():
            raise SnapshotNotFound("the snapshot store holds no snapshot")
        return chosen
    chosen = store.where(F.col("dt") == F.to_date(F.lit(date))).select("feed_id", "dt", "archive_id")
    if chosen.isEmpty():
        raise SnapshotNotFound(f"no snapshot for extraction date {date}")
    return chosen


def selected_archives(store: DataFrame, selection: DataFrame) -> DataFrame:
    """Stored snapshots (with their bytes) of a selection. While the selection is small
    enough to broadcast, Spark lists its feeds and dates first and reads only
    their partitions; it does so only beside a comparison, hence the lower bound."""
    wanted = selection.select("feed_id", "dt", "archive_id").where(F.col("dt") >= F.lit("0001-01-01").cast("date"))
    return store.join(wanted, ["feed_id", "dt", "archive_id"], "left_semi")


def snapshot_catalog(store: DataFrame) -> DataFrame:
    """Every stored snapshot with its size in bytes as recorded at landing,
    marking each feed's latest."""
    sizes = store.select("feed_id", "dt", "archive_id", "received_at", "bytes")
    latest = sizes.groupBy("feed_id").agg(F.max("dt").alias("latest"))
    return sizes.join(latest, "feed_id").select(
        "feed_id", "dt", "archive_id", "received_at", "bytes", (F.col("dt") == F.col("latest")).alias("is_latest")
    )
