"""Add lineage columns that record when and by which job each row was processed."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import as_utc, timestamp_literal


@dataclass(frozen=True)
class Lineage:
    """Processing time and job name, fixed per run so that retried tasks write identical rows."""

    processed_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    processed_by: str = "pulselake"

    @property
    def run_date(self) -> date:
        return as_utc(self.processed_at).date()


def with_lineage(df: DataFrame, lineage: Lineage) -> DataFrame:
    """Populate `processed_at` and `processed_by`, preserving existing non-null values."""
    defaults = {
        "processed_at": timestamp_literal(lineage.processed_at),
        "processed_by": F.lit(lineage.processed_by),
    }
    return df.withColumns(
        {
            name: F.coalesce(name, default) if name in df.columns else default
            for name, default in defaults.items()
        }
    )
