"""Firm-specific IDs, names and thresholds, and the reference timestamp for a run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from worklens import periods
from worklens.periods import DateWindow


@dataclass(frozen=True)
class Settings:
    """Run configuration. Queries never read the system clock, so the same settings and input give the same results.

    The defaults describe the sample firm at a fixed timestamp. The CLI overrides `now`
    with the time of the run.
    """

    now: datetime = datetime(2026, 10, 15, 2, 30, tzinfo=UTC)
    timezone: str = "America/New_York"

    # The firm's account in the work-tracking tool
    base_url: str = "https://work.example"
    leave_task_id: int = 7001
    own_company_id: int = 501
    out_of_scope_tag_id: int = 9037
    activity_field_name: str = "Activity"

    # Ingestion
    months_back: int = 1
    active_statuses: tuple[str, ...] = ("active",)
    archive_cutoff: date = date(2026, 1, 1)
    min_replace_ratio: float = 0.5
    removed_warn_fraction: float = 0.02
    min_fill_rate: float = 1.0
    # Pages don't include their pull's request count, so a stream treats a pull as complete after this idle timeout.
    pull_quiet_minutes: int = 15

    # Exception rules
    monitored_categories: tuple[str, ...] = (
        "Books Maintenance",
        "Monthly Close",
        "Non-Monthly",
        "Payroll",
    )
    internal_categories: tuple[str, ...] = (
        "Internal Projects",
        "Functional",
        "Individual",
    )
    recurring_category: str = "Books Maintenance"
    estimate_exempt_category: str = "Non-Monthly"
    estimate_exempt_tasklists: tuple[str, ...] = (
        "Client Management",
        "Client Management v2",
        "HR Advisory",
    )
    long_entry_hours: float = 2.0
    long_entry_exempt_task_ids: tuple[int, ...] = ()
    min_idle_tasks: int = 3
    min_gap_days: int = 3

    # Client reports
    budget_category: str = "Monthly Close"
    budget_type: str = "FINANCIAL"
    history_start: date = date(2026, 1, 1)
    client_window_months: int = 3
    min_client_revenue: float = 6000.0
    # The activity analysis has one column per activity group and fails if it would exceed this limit.
    max_group_columns: int = 1000

    stale_hours: int = 18

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("now needs a time zone")
        if self.months_back < 0 or self.client_window_months < 1:
            raise ValueError(
                "months_back must be 0 or more, and client_window_months 1 or more"
            )

    @classmethod
    def from_mapping(cls, values: Mapping[str, object]) -> Settings:
        """Build settings from parsed JSON, with dates and timestamps as ISO 8601 strings."""
        defaults = {field.name: field.default for field in fields(cls)}
        if unknown_keys := sorted(set(values) - set(defaults)):
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        parsers = {
            datetime: datetime.fromisoformat,
            date: date.fromisoformat,
            tuple: tuple,
        }
        return cls(
            **{
                name: parsers.get(type(defaults[name]), lambda v: v)(value)
                for name, value in values.items()
            }
        )

    def to_mapping(self) -> dict[str, object]:
        """Serialize the settings to the format accepted by `from_mapping`."""
        return {
            name: value.isoformat() if isinstance(value, date) else value
            for name, value in vars(self).items()
        }

    @property
    def today(self) -> date:
        """The date in the reporting time zone, which lags UTC in the evening."""
        return self.now.astimezone(ZoneInfo(self.timezone)).date()

    @property
    def rolling_window(self) -> DateWindow:
        """The months of time entries that every sync reloads."""
        return DateWindow(
            periods.month_start(self.today, -self.months_back),
            periods.month_start(self.today, 1),
        )

    @property
    def client_window(self) -> DateWindow:
        """The trailing complete months used to compute client averages."""
        return DateWindow(
            periods.month_start(self.today, -self.client_window_months),
            periods.month_start(self.today),
        )

    @property
    def budget_window(self) -> DateWindow:
        """The months in which budgets apply, from `history_start` through the current month."""
        return DateWindow(
            periods.month_start(self.history_start), periods.month_start(self.today, 1)
        )

    @property
    def prior_quarter_start(self) -> date:
        return periods.quarter_start(self.today, -1)


DEFAULTS = Settings()
