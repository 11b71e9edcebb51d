from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.support import instant
from worklens import Settings, periods
from worklens.periods import DateWindow

DATE_STRATEGY = st.dates(date(2025, 12, 20), date(2026, 2, 10))
WINDOW_STRATEGY = st.builds(DateWindow, DATE_STRATEGY, DATE_STRATEGY)
deterministic_settings = hypothesis_settings(
    database=None, deadline=None, derandomize=True
)


def expand_to_dates(*windows: DateWindow) -> list[date]:
    return [
        window.start + timedelta(n)
        for window in windows
        for n in range((window.end - window.start).days)
    ]


@pytest.mark.parametrize(
    "now, months_back, start, end",
    [
        ("2026-10-15T02:30", 1, date(2026, 9, 1), date(2026, 11, 1)),
        ("2026-10-15T02:30", 0, date(2026, 10, 1), date(2026, 11, 1)),
        ("2027-01-01T04:59", 1, date(2026, 11, 1), date(2027, 1, 1)),
        ("2027-01-01T05:00", 1, date(2026, 12, 1), date(2027, 2, 1)),
        ("2027-01-31T12:00", 13, date(2025, 12, 1), date(2027, 2, 1)),
    ],
)
def test_rolling_window_uses_reporting_time_zone(now, months_back, start, end):
    assert Settings(
        now=instant(now), months_back=months_back
    ).rolling_window == DateWindow(start, end)


def test_report_periods_span_year_boundary():
    settings = Settings(now=instant("2027-02-03T12:00"))
    assert settings.prior_quarter_start == date(2026, 10, 1)
    assert settings.client_window.months() == [
        date(2026, 11, 1),
        date(2026, 12, 1),
        date(2027, 1, 1),
    ]


def test_weeks_start_on_sunday():
    assert {periods.week_start(date(2026, 10, day)) for day in range(11, 18)} == {
        date(2026, 10, 11)
    }


def test_parse_months_sorts_deduplicates_and_skips_blanks():
    assert periods.parse_months("2026-05, 2025-12,,2026-05 ") == [
        date(2025, 12, 1),
        date(2026, 5, 1),
    ]


@pytest.mark.parametrize(
    "text", ["", " , ", "2026-13", "2026-00", "2026-1", "2026-01-01", "2026-01,May"]
)
def test_parse_months_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        periods.parse_months(text)


@deterministic_settings
@given(WINDOW_STRATEGY, WINDOW_STRATEGY)
def test_window_operations_match_date_set_operations(left, right):
    assert expand_to_dates(left & right) == sorted(
        set(expand_to_dates(left)) & set(expand_to_dates(right))
    )
    assert expand_to_dates(*left.minus(right)) == sorted(
        set(expand_to_dates(left)) - set(expand_to_dates(right))
    )
    assert expand_to_dates(*periods.merge_windows([left, right])) == sorted(
        set(expand_to_dates(left, right))
    )


def test_settings_are_parsed_from_json_values():
    values = {
        "now": "2026-03-01T00:00:00Z",
        "archive_cutoff": "2025-07-01",
        "active_statuses": ["open"],
    }
    assert Settings.from_mapping(values) == Settings(
        now=instant("2026-03-01"),
        archive_cutoff=date(2025, 7, 1),
        active_statuses=("open",),
    )


def test_settings_reject_unknown_key_and_naive_datetime():
    with pytest.raises(ValueError, match="month_back"):
        Settings.from_mapping({"month_back": 2})
    with pytest.raises(ValueError, match="time zone"):
        Settings(now=datetime(2026, 1, 1))
