"""Per-run row counts, published atomically with the data they describe."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from farelake.plans.run import Run
from farelake.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)


class RunRefused(RuntimeError):
    """Raised when a stage fails validation and leaves its table unchanged.

    ``findings`` holds the result that the stage would have returned.
    """

    def __init__(self, message: str, findings: object):
        super().__init__(message)
        self.findings = findings


def publish_stage(
    warehouse: Warehouse,
    run: Run,
    staged: Iterable[StagedWrite],
    counts: Mapping[str, int],
) -> None:
    """Publish a stage's tables and row counts together, overwriting a previous attempt's counts."""
    warehouse.publish(*staged, notes={_row_counts_key(run.id): counts})
    for stage, count in counts.items():
        log.info("run %s: %s has %d rows", run.id, stage, count)


def read_row_counts(warehouse: Warehouse, run_id: str) -> dict[str, int]:
    """Return the row counts recorded by a run's completed stages."""
    return warehouse.notes(_row_counts_key(run_id))


def _row_counts_key(run_id: str) -> str:
    return f"row_counts/{run_id}"
