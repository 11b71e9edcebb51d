from __future__ import annotations

from datetime import date, datetime

from pyspark.sql.functions import col, lit, parse_json

from tests.support import instant, collect_sorted_rows
from worklens.functions import dates, numbers, payload, text
from worklens.operators.frames import create_local_df


def assert_maps(spark, column_fn, input_type: str, expected: dict) -> None:
    input_df = create_local_df(
        spark, enumerate(expected), f"place int, value {input_type}"
    )
    results = [
        result
        for _, result in collect_sorted_rows(
            input_df.select("place", column_fn(col("value")))
        )
    ]
    assert dict(zip(expected, results)) == expected


def test_iso_date_parses_first_ten_characters_or_returns_null(spark):
    invalid_cases = dict.fromkeys(
        [
            "0001-01-01T00:00:00Z",
            "1899-12-31",
            "2026-02-30",
            "2026-1-5",
            "2026",
            "soon",
            "",
            None,
        ]
    )
    valid_cases = {
        "2026-03-31T23:59:59Z": date(2026, 3, 31),
        "1900-01-01": date(1900, 1, 1),
    }
    assert_maps(spark, payload.iso_date, "string", valid_cases | invalid_cases)


def test_timestamps_default_to_utc_without_explicit_offset(spark):
    expected = {
        "2026-03-08T06:30:00Z": instant("2026-03-08T06:30"),
        "2026-03-08T06:30:00.25": instant("2026-03-08T06:30:00.25"),
        "2026-03-08T06:30:00+02:00": instant("2026-03-08T04:30"),
        "2026-03-08": instant("2026-03-08"),
        **dict.fromkeys(["0001-01-01T00:00:00Z", "2026-03-08T25:00:00Z", "", None]),
    }
    assert_maps(spark, payload.iso_instant, "string", expected)


def test_cents_to_dollars_converts_numeric_values_or_returns_null(spark):
    valid_cases = {"12345": 123.45, "0": 0.0, '"4500"': 45.0, '"-12.50"': -0.125}
    invalid_cases = dict.fromkeys(['"n/a"', '"NaN"', '""', "true", "{}", "null", None])
    assert_maps(
        spark,
        lambda json_col: payload.cents_to_dollars(parse_json(json_col)),
        "string",
        valid_cases | invalid_cases,
    )


def test_coalesce_ids_treats_zero_as_null(spark):
    assert_maps(
        spark,
        lambda id_col: payload.coalesce_ids(id_col, lit(9)),
        "bigint",
        {5: 5, -1: -1, 0: 9, None: 9},
    )


def test_color_name_lookup_is_case_insensitive(spark):
    assert_maps(
        spark,
        payload.color_name,
        "string",
        {"#4461D7": "blue", "#123ABC": "#123ABC", "": None, None: None},
    )


def test_trimmed_strips_unicode_whitespace(spark):
    assert_maps(
        spark,
        text.trimmed,
        "string",
        {"\t a b\u00a0\u2003\n": "a b", "\u3000": "", None: None},
    )


def test_matching_labels_skips_null_conditions(spark):
    def build_labels(value):
        return text.matching_labels(positive=value > 0, small=value < 5)

    assert_maps(
        spark,
        build_labels,
        "int",
        {1: ["positive", "small"], 7: ["positive"], None: []},
    )


def test_weekend_days_map_to_nearest_weekday_in_same_week(spark):
    week = [date(2026, 10, day) for day in range(11, 18)]
    assert_maps(
        spark, dates.working_day, "date", dict(zip(week, [1, 1, 2, 3, 4, 5, 5]))
    )
    assert_maps(spark, dates.week_start, "date", dict.fromkeys(week, week[0]))


def test_to_local_timestamp_handles_daylight_saving_time(spark):
    expected = {
        instant("2026-03-08T06:59"): datetime(2026, 3, 8, 1, 59),
        instant("2026-03-08T07:00"): datetime(2026, 3, 8, 3, 0),
        instant("2026-11-01T06:30"): datetime(2026, 11, 1, 1, 30),
        None: None,
    }
    assert_maps(
        spark,
        lambda value: dates.to_local_timestamp(value, "America/New_York"),
        "timestamp",
        expected,
    )


def test_month_sequence_returns_null_for_reversed_range(spark):
    expected = {
        date(2025, 12, 31): [date(2025, 12, 1), date(2026, 1, 1)],
        date(2026, 1, 20): [date(2026, 1, 1)],
        date(2026, 2, 1): None,
    }
    assert_maps(
        spark,
        lambda start_date: dates.month_sequence(start_date, lit(date(2026, 1, 5))),
        "date",
        expected,
    )


def test_percent_rounds_half_up(spark):
    expected = {20.0: 1.2, 0.23: 100.0, 0.0: None, -1.0: None, None: None}
    assert_maps(
        spark,
        lambda denominator: numbers.percent(lit(0.23), denominator),
        "double",
        expected,
    )


def test_clamping_at_zero_preserves_null(spark):
    assert_maps(
        spark, numbers.at_least_zero, "double", {-1.0: 0.0, 2.0: 2.0, None: None}
    )
