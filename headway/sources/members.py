"""Archive members: listing them, unpacking them once and decoding their CSV rows.

A ZIP cannot be split, so one task unpacks an archive. It cuts the members into
pieces of whole records, a few megabytes each, and from there on a large member is
the work of many tasks. Only headers ever reach the driver.

CSV rules: header names are unquoted, stripped of a byte-order mark and of
surrounding white space; fields bind to columns by header name whatever
their order; values are text exactly as written after unquoting, except that
spaces directly after a comma are dropped (other white space is kept); empty
and missing fields are ``''``, ``NA`` stays ``NA``; LF or CRLF line ends; a
quoted field may span lines.
"""

from __future__ import annotations

import csv
import io
import itertools
import operator
import re
import zipfile
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from typing import IO, TextIO

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DateType, LongType, StringType, StructField, StructType

# A member name usable as a table name: ASCII letters, digits, underscore,
# not starting with a digit.
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*\Z")
_ROWS_PER_CHUNK = 10_000
_KEPT_SPACE = "\ue000"  # a private character, which no feed uses

_PIECE_CHARS = 4_000_000

# Feed, extraction date and archive of a decoded row.
SNAPSHOT_KEYS = ("_feed_id", "_snapshot_date", "_archive_id")
LINEAGE_COLUMNS = ("_source_file", "_extraction_date", "_loaded_at")

PIECE_SCHEMA = StructType([
    StructField("feed_id", StringType()),
    StructField("dt", DateType()),
    StructField("archive_id", LongType()),
    StructField("table_name", StringType()),
    StructField("columns", ArrayType(StringType())),
    StructField("piece", LongType()),
    StructField("text", StringType()),
])

MEMBER_SCHEMA = StructType([
    StructField("feed_id", StringType()),
    StructField("dt", DateType()),
    StructField("archive_id", LongType()),
    StructField("member", StringType()),
    StructField("table_name", StringType()),
    StructField("accepted", BooleanType()),
    StructField("columns", ArrayType(StringType())),
])


def table_name_of(member: str) -> str:
    return member[: -len(".txt")]


def is_accepted_member(member: str) -> bool:
    """True for a ``.txt`` member at the archive root whose name, without
    the suffix, is a plain identifier (which also rules out path tricks such
    as ``../x.txt``)."""
    return member.endswith(".txt") and "/" not in member and "\\" not in member \
        and bool(_IDENTIFIER.match(table_name_of(member)))


def _open_text(archive: zipfile.ZipFile, member: str, errors: str = "strict") -> io.TextIOWrapper:
    return io.TextIOWrapper(archive.open(member), encoding="utf-8-sig", errors=errors, newline="")


def load_names(header: Sequence[str]) -> list[str | None]:
    """Column names for the fields of a header, None for fields without a name. A name that
    occurs before (in any case) or that a raw table needs itself gets a number: ``_2`` and up."""
    taken = {c.lower() for c in (*LINEAGE_COLUMNS, *SNAPSHOT_KEYS)}
    names: list[str | None] = []
    for name in (field.strip(" \t" + _KEPT_SPACE) for field in header):
        unique = next(n for n in itertools.chain([name], (f"{name}_{i}" for i in itertools.count(2))) if n.lower() not in taken)
        taken.add(unique.lower() if name else "_")
        names.append(unique if name else None)
    return names


def member_header(archive: zipfile.ZipFile, member: str) -> list[str]:
    """Field names of a member's header, in file order; unnamed fields are left out."""
    with _open_text(archive, member, errors="replace") as text:
        first = next(csv.reader(text, skipinitialspace=True), [])
    return [name.strip() for name in first if name.strip()]


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for feed_id, dt, archive_id, content in batch[["feed_id", "dt", "archive_id", "content"]].itertuples(index=False):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member in archive.namelist():
                    if not member.endswith(".txt"):
                        continue
                    accepted = is_accepted_member(member)
                    columns = member_header(archive, member) if accepted else None
                    out.append((feed_id, dt, int(archive_id), member, table_name_of(member), accepted, columns))
        yield pd.DataFrame(out, columns=[f.name for f in MEMBER_SCHEMA.fields])


def archive_members(snapshots: DataFrame) -> DataFrame:
    """One row per ``.txt`` member of every snapshot: its table name, whether
    it is accepted as a table, and (if so) the header it would load under."""
    return snapshots.select("feed_id", "dt", "archive_id", "content").mapInPandas(_members, MEMBER_SCHEMA)


class _RecordLines:
    """Lines for the CSV reader. Spaces that open a record belong to its first field,
    but the reader would drop them like those after a comma; they are passed
    as ``_KEPT_SPACE`` and put back afterwards."""

    def __init__(self, lines: Iterator[str]):
        self.lines = lines
        self.new_record = True

    def __iter__(self) -> _RecordLines:
        return self

    def __next__(self) -> str:
        line = next(self.lines)
        if self.new_record and line.startswith(" "):
            rest = line.lstrip(" ")
            line = _KEPT_SPACE * (len(line) - len(rest)) + rest
        self.new_record = False
        return line


def read_records(text: Iterator[str], columns: Sequence[str], names: Sequence[str | None] | None = None) -> Iterator[list[str]]:
    """The fields named ``columns`` of each record. Without ``names`` the first record is the
    header. Names match in any case; fields beyond the header are ignored,
    missing ones are ``''``, and blank lines are no records."""
    lines = _RecordLines(text)
    records = csv.reader(lines, skipinitialspace=True)
    names = load_names(next(records, [])) if names is None else names
    places = {name.lower(): place for place, name in enumerate(names) if name}
    wanted = [places.get(c.lower(), -1) for c in columns]
    while True:
        lines.new_record = True
        record = next(records, None)
        if record is None:
            return
        if record:
            if record[0].startswith(_KEPT_SPACE):
                record[0] = record[0].replace(_KEPT_SPACE, " ")
            yield [record[i] if 0 <= i < len(record) else "" for i in wanted]


def whole_records(lines: Iterator[str]) -> Iterator[str]:
    """The text of each record, also of one whose quoted fields hold line breaks."""
    for line in lines:
        if '"' in line:
            taken = []
            ahead = (taken.append(part) or part for part in itertools.chain([line], lines))
            next(csv.reader(_RecordLines(ahead), skipinitialspace=True))
            line = "".join(taken)
        yield line


def record_pieces(text: Iterator[str], size: int) -> Iterator[str]:
    """``text`` cut behind records into pieces of about ``size`` characters, at least one."""
    records, first = whole_records(text), True
    while True:
        piece, length = [], 0
        for record in records:
            piece.append(record)
            length += len(record)
            if length >= size:
                break
        if not piece and not first:
            return
        first = False
        yield "".join(piece)


def file_pieces(text: TextIO, size: int) -> Iterator[str]:
    """The same for an open file, which is read by lines only where quotes may hide line breaks."""
    first = True
    while (piece := text.read(size) + text.readline()) or first:
        if '"' in piece:
            piece = next(record_pieces(itertools.chain(io.StringIO(piece, newline=""), text), len(piece)))
        first = False
        yield piece


def member_pieces(file: IO[bytes], table_name: str | None = None,
                  piece_chars: int = _PIECE_CHARS) -> Iterator[tuple[str, list[str | None], int, str]]:
    """The accepted members of an archive, or only ``<table_name>.txt``, as ``table_name, columns, piece, text``."""
    with zipfile.ZipFile(file) as archive:
        for member in dict.fromkeys(archive.namelist()):
            if not is_accepted_member(member) or table_name not in (None, table_name_of(member)):
                continue
            with _open_text(archive, member) as text:
                header = next(whole_records(text), "")
                columns = load_names(next(csv.reader(_RecordLines(iter([header])), skipinitialspace=True), []))
                for place, piece in enumerate(file_pieces(text, piece_chars)):
                    yield table_name_of(member), columns, place, piece


def unpack(snapshots: DataFrame, table_name: str | None = None, piece_chars: int = _PIECE_CHARS) -> DataFrame:
    """The accepted members of every snapshot, or only ``<table_name>.txt``, as pieces of whole records without
    the header: ``PIECE_SCHEMA``, where ``columns`` are the load names of the member's fields.
    A member without records has one empty piece. Every archive is opened once."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        schema = to_arrow_schema(PIECE_SCHEMA)
        for batch in batches:
            for row in range(batch.num_rows):  # one archive in Python's memory at a time
                feed_id, dt, archive_id, content = (column[row].as_py() for column in batch.columns)
                for piece in member_pieces(io.BytesIO(content), table_name, piece_chars):
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (feed_id, dt, archive_id, *piece)))], schema)

    return snapshots.select("feed_id", "dt", "archive_id", "content").mapInArrow(pieces, PIECE_SCHEMA)


def piece_rows(pieces: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The records of unpacked pieces: ``columns`` (all text) after ``SNAPSHOT_KEYS``, which say
    where a row comes from and whose names no member column takes."""
    schema = StructType([StructField(SNAPSHOT_KEYS[0], StringType()), StructField(SNAPSHOT_KEYS[1], DateType()),
                         StructField(SNAPSHOT_KEYS[2], LongType()), *(StructField(c, StringType()) for c in columns)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        types = to_arrow_schema(schema)
        for batch in batches:
            for row in range(batch.num_rows):  # one piece in Python's memory at a time
                *keys, names, text = (column[row].as_py() for column in batch.columns)
                records = read_records(io.StringIO(text, newline=""), columns, names)
                while rows := list(itertools.islice(records, _ROWS_PER_CHUNK)):
                    values = [pa.repeat(pa.scalar(key, field.type), len(rows)) for key, field in zip(keys, types)]
                    values += [pa.array(column, pa.string()) for column in zip(*rows)]
                    yield pa.RecordBatch.from_arrays(values, schema=types)

    return pieces.select("feed_id", "dt", "archive_id", "columns", "text").mapInArrow(decode, schema)


def record_texts(text: str, names: Sequence[str | None]) -> Iterator[str]:
    """Every record of a piece as the Python text of its sorted (column, value) pairs."""
    places = sorted((name, place) for place, name in enumerate(names) if name)
    columns = [name for name, _ in places]
    lines = text.replace("\r\n", "\n")
    if not columns or any(c in lines for c in "\"'\\") or not lines.replace("\n", "").isprintable():
        for record in read_records(io.StringIO(text, newline=""), columns, names):
            yield repr(list(zip(columns, record)))
        return
    # Nothing is quoted and nothing needs escaping: lines are records, and values stand in the text as they are.
    pattern = "[" + ", ".join(f"({name!r}, ".replace("%", "%%") + "'%s')" for name in columns) + "]"
    in_order, width = operator.itemgetter(*(place for _, place in places)), len(names)
    for line in re.sub(", +", ",", lines).split("\n"):
        if line:
            fields = line.split(",")
            yield pattern % in_order(fields if len(fields) >= width else fields + [""] * (width - len(fields)))


def record_digests(pieces: DataFrame) -> DataFrame:
    """``feed_id, dt, table_name, record, n``: how often each record occurs in a piece of a table; one that lies in
    several pieces has several rows. A record is known by a digest of its column names and values, whatever their order."""
    schema = StructType([PIECE_SCHEMA["feed_id"], PIECE_SCHEMA["dt"], PIECE_SCHEMA["table_name"],
                         StructField("record", BinaryType()), StructField("n", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        types = to_arrow_schema(schema)
        for batch in batches:
            for row in range(batch.num_rows):  # one piece in Python's memory at a time
                *keys, names, text = (column[row].as_py() for column in batch.columns)
                counts = Counter(blake2b(record.encode(), digest_size=16).digest() for record in record_texts(text, names))
                values = [pa.repeat(pa.scalar(key, field.type), len(counts)) for key, field in zip(keys, types)]
                values += [pa.array(counts.keys(), types.field("record").type), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(values, schema=types)

    return pieces.select("feed_id", "dt", "table_name", "columns", "text").mapInArrow(count, schema)


def member_rows(snapshots: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows of member ``<table_name>.txt`` of every snapshot that has it at its root, as ``piece_rows`` gives them."""
    if not is_accepted_member(f"{table_name}.txt"):
        raise ValueError(f"not a loadable member name: {table_name!r}")
    return piece_rows(unpack(snapshots, table_name), columns)
