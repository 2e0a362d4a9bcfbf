"""Helpers shared by the corpus operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from headway.session import new_work_dir

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared folder and read it back:
    later steps start from those files, whichever executors are lost."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def make_room(docs: DataFrame, names: Iterable[str]) -> DataFrame:
    """``docs`` with its columns named like one of ``names``, in any case, renamed: a number from 2 on
    is put behind them."""
    wanted = {n.lower() for n in names}
    taken = wanted | {c.lower() for c in docs.columns}
    renamed = {}
    for column in docs.columns:
        if column.lower() in wanted:
            renamed[column] = next(n for i in itertools.count(2) if (n := f"{column}_{i}").lower() not in taken)
            taken.add(renamed[column].lower())
    return docs.withColumnsRenamed(renamed) if renamed else docs


def with_text_columns(docs: DataFrame, text: str, columns: dict[str, str],
                      make: Callable[[], Callable[[list], tuple]]) -> DataFrame:
    """``docs`` plus ``columns`` (name to type) computed from the whole text.

    ``make`` runs once per task and returns a function from one text (or
    None) to a tuple with one value per new column. Rows stay where they are. Columns
    of ``docs`` named like a new one are kept with a number behind their name.
    """
    position = docs.columns.index(text)
    docs = make_room(docs, columns)
    names = [*docs.columns, *columns]
    types = [ARROW_TYPES[t] for t in columns.values()]

    def run(batches):
        compute = make()
        for batch in batches:
            rows = [compute(x.as_py()) for x in batch.column(position)]
            values = zip(*rows) if rows else [[] for _ in types]
            added = [pa.array(list(v), type=t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=names)

    added = StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in columns.items()))
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added.fields]))


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document by the checksum of its id, for holding rows out."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, keep: Column,
                    max_rows: int, max_chars: int, least_rows: int = 100):
    """About ``max_rows`` labelled texts with ``max_chars`` characters in all at most, as a
    pandas frame (text, label). ``keep`` is a condition on ``doc_id``. Null labels are
    left out, and so are texts longer than a fiftieth of ``max_chars``. If all texts of a
    label are longer, as many characters from the start of each stand for them.

    Each label has its share of the rows, but ``least_rows`` if there are so many: those
    whose ids hash lowest, so that the choice does not depend on the order of the
    input. Ids and lengths decide; only chosen texts are gathered.
    """
    longest = max_chars // 50
    wanted = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & keep)
        .groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("chars", F.length("text"))
    measured = stored(texts.select("doc_id", "chars").join(wanted, "doc_id").distinct(), "labelled-lengths")
    fits = F.col("chars") <= longest
    found = measured.groupBy("label").agg(F.count_if(fits).alias("fitting"), F.count("*").alias("n")).collect()
    counts = {r["label"]: r["fitting"] or r["n"] for r in found}
    too_long = [r["label"] for r in found if not r["fitting"]]
    usable = fits | F.col("label").isin(too_long) if too_long else fits

    rows = []
    for value, n in sorted(counts.items()):
        take = min(n, max(least_rows, round(max_rows * n / sum(counts.values()))))
        order = F.xxhash64("doc_id")
        # Twice the share is sure to hold enough, and spares sorting the rest.
        low = F.pmod(order, F.lit(1 << 52)) < min(1.0, 2 * take / n) * (1 << 52)
        found = (measured.where(usable & low & (F.col("label") == value))
                 .orderBy(F.pmod(order, F.lit(1 << 52)), "doc_id", "chars").limit(take).collect())
        rows += [(i / take, *r) for i, r in enumerate(found)]
    chosen, total = [], 0
    for place, row in enumerate(sorted(rows, key=lambda r: (r[0], r[3]))):  # labels take turns
        total += min(row[2], longest)
        if total > max_chars:
            break
        chosen.append((place, *row[1:]))
    schema = StructType([StructField("place", LongType()), *measured.schema.fields])
    picked = F.broadcast(docs.sparkSession.createDataFrame(chosen, schema))
    return (texts.join(picked, ["doc_id", "chars"]).groupBy("place", "label").agg(F.min(F.substring("text", 1, longest)).alias("text"))
            .select("place", "text", "label").toPandas().sort_values("place")[["text", "label"]])
