"""Shared job infrastructure: run context, stage results, checks and the run summary."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from worklens.operators.frames import SharedResultCache, run_concurrently
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Tables
from worklens.storage.guards import LoadRejectedError
from worklens.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Run:
    """Context for one job execution, reading from `landing` and writing to `warehouse`.

    `allow_shrink` accepts a load that shrinks a table by more than half. `allow_unpulled` lets a pull
    overwrite a window it does not fully cover, which deletes the rows for the uncovered dates.
    `before_commit` is called with the table name once its new rows are staged and validated, and is
    the last chance to abort without modifying the table.
    """

    warehouse: Warehouse
    landing: Tables
    settings: Settings = DEFAULTS
    allow_shrink: bool = False
    allow_unpulled: bool = False
    before_commit: Callable[[str], None] = lambda table_name: None
    started_at: datetime = field(default_factory=partial(datetime.now, UTC))
    token: str = field(default_factory=lambda: uuid.uuid4().hex[:8])
    shared: SharedResultCache = field(default_factory=SharedResultCache, init=False)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def run_id(self) -> str:
        return f"{self.started_at:%Y%m%dT%H%M%S%f}-{self.token}"

    def finish(self, job: str, succeeded: bool, **details: object) -> dict:
        """Write the run's single JSON summary to the warehouse and return it."""
        summary = {
            "job": job,
            "run_id": self.run_id,
            "succeeded": succeeded,
            "now": self.settings.now.isoformat(),
            "started_at": self.started_at.isoformat(),
            "duration_seconds": round(
                (datetime.now(UTC) - self.started_at).total_seconds(), 3
            ),
            **details,
        }
        self.warehouse.write_summary(self.run_id, summary)
        return summary


@dataclass
class StageResult:
    """Status and metrics for loading a table, or one month of it. Unknown metrics are None.

    A failed stage was either rejected by a load guard (`refused`), indicating bad input, or hit an error.
    """

    status: str = FAILED
    reason: str | None = None
    refused: bool = False
    rows_before: int | None = None
    rows_pulled: int | None = None
    rows_written: int | None = None
    rows_after: int | None = None
    fates: dict[str, int] | None = None
    fill_rates: dict[str, float] | None = None
    underfilled_columns: list[str] | None = None
    checks: dict[str, object] = field(default_factory=dict)


@contextmanager
def isolated(name: str, stage: StageResult | None = None) -> Iterator[StageResult]:
    """Record any exception raised in the block as a stage failure instead of propagating it."""
    stage = stage or StageResult()
    try:
        yield stage
    except Exception as error:
        stage.status, stage.reason, stage.refused = (
            FAILED,
            str(error),
            isinstance(error, LoadRejectedError),
        )
        log.error("stage %s failed: %s", name, error, exc_info=not stage.refused)


def raise_on_error(stages: Mapping[str, Mapping]) -> None:
    """Raise if any stage in a dry run's summary hit an error. Rejected loads are valid outcomes and don't raise."""
    for name, stage in stages.items():
        if stage["status"] == FAILED and not stage["refused"]:
            raise RuntimeError(f"stage {name} failed: {stage['reason']}")


def run_checks(
    spark: SparkSession, checks: Mapping[str, Callable[[], object]]
) -> dict[str, object]:
    """Run checks concurrently. A check that raises reports None, which counts as neither a pass nor a failure."""

    def run_check(name: str) -> object:
        try:
            return checks[name]()
        except Exception as error:
            log.warning("check %s could not run: %s", name, error)
            return None

    return run_concurrently(spark, {name: partial(run_check, name) for name in checks})


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect a small, bounded audit result to the driver as dicts for the run summary."""
    return [row.asDict() for row in df.collect()]
