"""Incoming feed archives and their validity verdicts.

An archive is the ZIP a feed publishes. Validation opens each archive in an
executor's Python worker (ZIP is not something Spark reads natively), one
Arrow batch of archives at a time, and checks structure only: that it is a
ZIP, that every member's data matches its stored CRC, and that the six
required members sit at its root. Rows are never parsed here. While the bytes
pass by, members that could not be loaded are noted: an archive may be valid
and still hold a table that is empty or not UTF-8.
"""

from __future__ import annotations

import codecs
import io
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.members import is_accepted_member

# Members every feed must carry at its root, by exact name.
REQUIRED_MEMBERS = ("agency.txt", "stops.txt", "routes.txt", "trips.txt", "stop_times.txt", "calendar.txt")

VERDICT_SCHEMA = "archive_id bigint, valid boolean, reason string, missing array<string>, unreadable array<string>"

_CHUNK = 1 << 20


def _is_readable(member: IO[bytes], is_table: bool) -> bool:
    """Read a member to its end, which checks its CRC. A table must be UTF-8 and not just white space."""
    decoder, blank, valid = codecs.getincrementaldecoder("utf-8-sig")(), True, True
    while chunk := member.read(_CHUNK):
        if is_table and valid:
            try:
                blank = not decoder.decode(chunk).strip() and blank
            except UnicodeDecodeError:
                valid = False
    if is_table and valid:
        try:
            decoder.decode(b"", final=True)
        except UnicodeDecodeError:
            valid = False
    return not is_table or (valid and not blank)


def archive_verdict(content: bytes | IO[bytes] | None) -> tuple[bool, str | None, list[str] | None, list[str] | None]:
    """``(valid, reason, missing, unreadable)`` for one archive, given as bytes or as an open file. Reasons, first
    failure wins: ``not_zip``, ``bad_crc``, ``missing_members``."""
    try:
        archive = zipfile.ZipFile(content if hasattr(content, "read") else io.BytesIO(content or b""))
    except (zipfile.BadZipFile, ValueError, OSError, EOFError):
        return False, "not_zip", None, None
    unreadable = set()
    with archive:
        try:
            for info in archive.infolist():
                if info.is_dir():
                    continue
                with archive.open(info) as member:
                    if not _is_readable(member, is_accepted_member(info.filename)):
                        unreadable.add(info.filename)
        except (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, NotImplementedError, RuntimeError):
            return False, "bad_crc", None, None
        names = set(archive.namelist())
    missing = sorted(m for m in REQUIRED_MEMBERS if m not in names)
    if missing:
        return False, "missing_members", missing, None
    return True, None, None, sorted(unreadable) or None


def _verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = pa.list_(pa.string())
    for batch in batches:
        for archive_id, content in zip(*batch.columns):  # one archive is copied at a time
            verdict = zip(archive_verdict(content.as_py()), (pa.bool_(), pa.string(), texts, texts))
            yield pa.RecordBatch.from_arrays([pa.array([archive_id.as_py()], pa.int64()), *(pa.array([v], t) for v, t in verdict)],
                                             names=["archive_id", "valid", "reason", "missing", "unreadable"])


def validate_archives(archives: DataFrame) -> DataFrame:
    """One verdict per archive: ``archive_id, valid, reason, missing, unreadable``.
    ``missing`` lists absent required members (ascending) when that is the reason;
    ``unreadable`` the tables of a valid archive that cannot be loaded, NULL if
    all can. Only the id and the bytes travel to Python."""
    return archives.select("archive_id", "content").mapInArrow(_verdicts, VERDICT_SCHEMA)


def extraction_date(dt: str | Column) -> Column:
    """The partition label as a date: four-digit year, month and day of one
    or two digits, a real calendar day; NULL otherwise (``junk``,
    ``latest``, ``2026-02-30``)."""
    c = F.col(dt) if isinstance(dt, str) else dt
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(c, "yyyy-M-d"))


def read_archive_tree(spark: SparkSession, root: str, file_name: str = "gtfs.zip") -> DataFrame:
    """Archives lying as files ``<feed_id>/dt=<date>/<file_name>`` under ``root``, as rows
    that can be landed: the id is a hash of feed and date, the source is the
    file's path, and its time of change counts as time of receipt. Only folders
    labelled with a date written YYYY-MM-DD are read as archives."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", file_name).load(root))
    place = r"([^/]+)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$"
    feed_id, dt = (F.regexp_extract("path", place, i) for i in (1, 2))
    return files.where(F.col("path").rlike(place)).select(
        F.xxhash64(feed_id, dt).alias("archive_id"), feed_id.alias("feed_id"), dt.alias("dt"),
        F.col("path").alias("source_url"), F.col("modificationTime").alias("received_at"), "content",
    )
