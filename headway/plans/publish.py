"""Publishing models by layer and reading them back.

Every layer is a namespace of the catalog. Marts are stored as Parquet under
``<target>/marts/<model>`` and registered as tables, so readers never recompute
them. Staging and intermediate models are views in their own namespaces over the
rows in scope, stored under ``<target>/<layer>/<model>``. Any session can read all of them,
by catalog name where the catalog outlives the session, by :func:`read_model` in any
case. Republishing replaces each model whole; after a failed run, publish again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from headway.operators import marts
from headway.plans.models import ALL_MODELS, LAYER_OF, MART_MODELS, Models


@dataclass(frozen=True)
class PublishTarget:
    """Where models are published: a storage root for stored tables and a prefix
    for catalog names. Without a prefix the names derive from the root, so two
    targets in one session never share a view or table."""

    root: str
    namespace_prefix: str = ""

    def namespace(self, layer: str) -> str:
        own = self.namespace_prefix or f"m_{hashlib.sha256(self.root.rstrip('/').encode()).hexdigest()[:12]}_"
        return f"{own}{layer}"

    def catalog_name(self, model: str) -> str:
        return f"`{self.namespace(LAYER_OF[model])}`.`{model}`"

    def table_path(self, model: str) -> str:
        return f"{self.root.rstrip('/')}/{LAYER_OF[model]}/{model}"


def _ensure_namespace(spark: SparkSession, target: PublishTarget, layer: str) -> None:
    location = f"{target.root.rstrip('/')}/{layer}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target.namespace(layer)}` LOCATION '{location}'")


def publish_models(spark: SparkSession, models: Models, target: PublishTarget,
                   by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Store every model and register the marts as tables, staging and intermediate
    models as views over their stored rows. The frequency mart is built from the *stored* fact and stop dimension.
    Returns every published model as it now reads (marts from storage).

    Build ``models`` with a ``scope_dir``, so that the raw joins run once. Models
    of several feeds, told apart by the columns ``by``, share one table each, whose
    files are in order of ``by``: a reader of one feed skips the others' row groups."""
    published: dict[str, DataFrame] = {}
    for layer in dict.fromkeys(LAYER_OF.values()):
        _ensure_namespace(spark, target, layer)
    for name, df in models.as_dict().items():
        if name == "stop_frequency":
            df = marts.stop_frequency(published["fct_stop_visits"], published["dim_stops"], by)
        path, known_as = target.table_path(name), target.catalog_name(name)
        (df.sortWithinPartitions(*by) if by else df).write.mode("overwrite").parquet(path)
        if name in MART_MODELS:
            spark.sql(f"DROP TABLE IF EXISTS {known_as}")
            spark.sql(f"CREATE TABLE {known_as} USING parquet LOCATION '{path}'")
        else:
            spark.sql(f"CREATE OR REPLACE VIEW {known_as} AS SELECT * FROM parquet.`{path}`")
        published[name] = spark.table(known_as)
    return published


def publish_report(published: dict[str, DataFrame]) -> DataFrame:
    """One row per published model: layer, kind (view or table) and rows."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(LAYER_OF[name]).alias("layer"),
            F.lit(name).alias("model"),
            F.lit("table" if name in MART_MODELS else "view").alias("kind"),
            "rows",
        )
        for name, df in published.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_model(spark: SparkSession, target: PublishTarget, name: str) -> DataFrame | None:
    """A published model by name, in any session, or ``None`` when no such model exists."""
    if name not in LAYER_OF:
        return None
    try:
        return spark.read.parquet(target.table_path(name))
    except AnalysisException:
        return None


def read_model_status(spark: SparkSession, target: PublishTarget, names=ALL_MODELS) -> DataFrame:
    """For each requested name: ``missing`` if no model of that name was
    published, ``empty`` if it has no rows, else ``ok``, with its rows."""
    frames = []
    for name in names:
        df = read_model(spark, target, name)
        if df is None:
            frames.append(spark.createDataFrame([(name, "missing", None)], "model string, status string, rows bigint"))
        else:
            frames.append(
                df.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("model"),
                    F.when(F.col("rows") == 0, F.lit("empty")).otherwise(F.lit("ok")).alias("status"),
                    "rows",
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
