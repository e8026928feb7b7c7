"""Audit metadata that an ETL run adds to every row it writes."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A run id and load timestamp shared by all stages. The id is free-form, not a date filter."""

    id: str
    loaded_at: datetime = field(default_factory=_utc_now)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Set the audit columns."""
        return df.withColumns(
            {"etl_run_id": F.lit(self.id), "etl_loaded_at": self._load_time()}
        )

    def stamped(self) -> Column:
        """Return a predicate for this attempt's rows, excluding other runs and earlier attempts."""
        return (F.col("etl_run_id") == self.id) & (
            F.col("etl_loaded_at") == self._load_time()
        )

    def _load_time(self) -> Column:
        return F.lit(self.loaded_at.isoformat()).cast("timestamp_ntz")
