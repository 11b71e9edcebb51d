"""Materialize parsed records and collect counts in one pass, since JSON parsing is the most expensive step of a load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from worklens.sources.pages import (
    EMPTY_PAGE,
    RECORD_OUTCOMES,
    NON_ERROR_OUTCOMES,
    LIVE,
    UNREADABLE_PAGE,
    has_outcome,
)
from worklens.storage.scratch import materialize_counting


@dataclass(frozen=True)
class ParsedRecords:
    """An endpoint's materialized records and their `counts`, including one count per outcome."""

    records: DataFrame
    counts: Mapping[str, int]

    @property
    def fates(self) -> dict[str, int]:
        return {
            outcome: self.counts[outcome]
            for outcome in RECORD_OUTCOMES
            if self.counts[outcome]
        }

    @property
    def unusable(self) -> dict[str, int]:
        return {
            outcome: count
            for outcome, count in self.fates.items()
            if outcome not in NON_ERROR_OUTCOMES
        }

    @property
    def rows_pulled(self) -> int:
        return sum(
            count
            for outcome, count in self.fates.items()
            if outcome not in (EMPTY_PAGE, UNREADABLE_PAGE)
        )


def materialize_records(records_df: DataFrame, **conditions: Column) -> ParsedRecords:
    """Write records to scratch storage, counting rows per outcome and live rows matching each condition."""
    outcome_conditions = {outcome: has_outcome(outcome) for outcome in RECORD_OUTCOMES}
    live_conditions = {
        name: has_outcome(LIVE) & condition for name, condition in conditions.items()
    }
    return ParsedRecords(
        *materialize_counting(records_df, **outcome_conditions, **live_conditions)
    )
