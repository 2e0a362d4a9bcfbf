"""Running the model checks on published models and storing the report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from headway.operators import quality


def check_published(published: Mapping[str, DataFrame], agency_id: str, path: str, fail_on_violation: bool,
                    feeds: DataFrame | None = None) -> DataFrame:
    """Run the fifty checks (of each of ``feeds``, if given), write the report to ``path`` and
    return it as stored. With ``fail_on_violation`` any failed check raises
    :class:`~headway.operators.quality.DataQualityError` after that."""
    quality.run_checks(published, agency_id, feeds).write.mode("overwrite").parquet(path)
    report = published["stop_frequency"].sparkSession.read.parquet(path)
    if fail_on_violation and not report.where("NOT passed").isEmpty():
        raise quality.DataQualityError(f"data-quality checks failed; report at {path}")
    return report
