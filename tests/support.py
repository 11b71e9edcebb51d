"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from worklens import schemas
from worklens.session import build_session

LOADED_AT = datetime(2026, 10, 14, 12, tzinfo=UTC)
COLUMN_DEFAULTS = {
    "synced_at": LOADED_AT,
    "fetched_at": LOADED_AT,
    "tag_ids": [],
    "assignee_user_ids": [],
    "log_date": date(2026, 10, 1),
}


def create_local_session() -> SparkSession:
    """Create a local session with a time zone deliberately far from UTC, as results must not depend on it."""
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
        # Test queries finish too quickly to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_session("local[8]", options)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_session_with_options(
    spark: SparkSession, options: Mapping[str, str]
) -> SparkSession:
    """Create a new session with the given SQL options, leaving the original session unchanged."""
    new_session = spark.newSession()
    for key, value in options.items():
        new_session.conf.set(key, value)
    return new_session


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet with the table's schema, using defaults for missing required columns."""
    schema = to_arrow_schema(schemas.ALL_SCHEMAS[table_name])
    rows = list(rows)
    assert all(
        set(row) <= set(schema.names) for row in rows
    ), f"unknown column for {table_name}"
    pq.write_table(
        pa.Table.from_pylist([COLUMN_DEFAULTS | dict(row) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to `folder` and return its path. Tables not provided are written empty."""
    assert set(tables) <= set(schemas.ALL_SCHEMAS)
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in schemas.ALL_SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_page(
    page_seq: int,
    endpoint: str,
    records: list | str | None,
    included: dict | None = None,
    **columns,
) -> dict:
    """Build a raw API page row. A list of records becomes a JSON body; a string or None is used as is."""
    body = records
    if isinstance(records, list):
        meta = {
            "page": {
                "count": columns.pop("count", len(records)),
                "hasMore": columns.pop("has_more", False),
            }
        }
        body = json.dumps(
            {
                columns.pop("key", endpoint): records,
                "included": included or {},
                "meta": meta,
            }
        )
    return {
        "page_seq": page_seq,
        "endpoint": endpoint,
        "request_id": page_seq,
        "page_no": 1,
        "body": body,
        **columns,
    }


def make_timelog_page(
    page_seq: int,
    records: list | str | None,
    pull_id: int = 1,
    window=("2026-09-01", "2026-11-01"),
    **overrides,
) -> dict:
    start, end = map(date.fromisoformat, window)
    pull_metadata = {
        "pull_id": pull_id,
        "pull_mode": "rolling",
        "window_start": start,
        "window_end": end,
    }
    return make_page(page_seq, "timelogs", records, **(pull_metadata | overrides))


def time_record(timelog_id: int | None, day: str = "2026-10-01", **fields) -> dict:
    return {"id": timelog_id, "timeLogged": f"{day}T10:00:00Z", "minutes": 60, **fields}


def instant(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def capture_job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run `action` and return the IDs of the Spark jobs it triggers, including those from its child threads."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, converting timezone-aware timestamps to UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in schemas.ALL_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
            )
        return conn.sql(query).to_arrow_table()


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert _normalize_type(actual_field.type) == _normalize_type(
            expected_field.type
        ), f"{actual_field.name}: {actual_field.type} against {expected_field.type}"
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(actual.column_names, actual_row, expected_row)
            if not _is_close(a, b)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _normalize_type(arrow_type: pa.DataType):
    if pa.types.is_list(arrow_type):
        return [_normalize_type(arrow_type.value_type)]
    if pa.types.is_timestamp(arrow_type):
        return "instant" if arrow_type.tz else "wall clock"
    return str(arrow_type)


def _is_close(a, b) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type) and column.type.tz
            else column
        )
        for column in table.columns
    ]
    # Round doubles and put them last in the sort key so floating-point error cannot reorder rows.
    column_order = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )

    def sort_key(row: tuple) -> list:
        values = (
            round(row[i], 5) if isinstance(row[i], float) else row[i]
            for i in column_order
        )
        return [(value is not None, value) for value in values]

    return sorted(zip(*[column.to_pylist() for column in columns]), key=sort_key)
