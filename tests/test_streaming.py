from __future__ import annotations

from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    LOADED_AT,
    instant,
    collect_sorted_rows,
    make_timelog_page,
    time_record,
    write_rows,
)
from worklens import Settings, Warehouse
from worklens.sources.tables import open_tables
from worklens.storage.table import Table
from worklens.streaming import pages
from worklens.streaming.entries import BudgetBurn, DailyBillableHours, EntryExceptions
from worklens.streaming.job import FileStreamSource
from worklens.streaming.pages import (
    NOTHING_TO_DO,
    REFUSED,
    WAITING,
    TimelogUpsert,
    WindowReplace,
)

BILLED_HOUR = {
    "timelog_id": 1,
    "task_id": 1,
    "project_id": 1,
    "minutes": 60,
    "is_billable": True,
    "billable_rate": 100,
}


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a helper that writes any given rows to a new file and runs a fresh job on the available input."""
    input_dir = tmp_path / "feed"
    file_counter = count()
    input_dir.mkdir()

    def write_and_process(job_class, *rows):
        if rows:
            write_rows(
                input_dir / f"{next(file_counter)}.parquet",
                job_class.streamed_table,
                rows,
            )
        job = job_class(warehouse)
        job.catch_up(FileStreamSource(str(input_dir), 1))
        return job

    return write_and_process


@pytest.fixture
def deliver_with_crash(deliver, monkeypatch):
    """Like `deliver`, but crash the job between the write and the checkpoint commit, then restart it."""
    original_append = Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("made-up crash")

    def crash_and_resume(job_class, *rows):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Table, "append", append_then_fail)
            deliver(job_class, *rows)
        return deliver(job_class)

    return crash_and_resume


def test_totals_count_late_rows_and_replayed_batch_exactly_once(
    deliver, deliver_with_crash
):
    january_entry = BILLED_HOUR | {"log_date": date(2026, 1, 5)}
    deliver(DailyBillableHours, january_entry, BILLED_HOUR)
    job = deliver_with_crash(
        DailyBillableHours, january_entry | {"log_date": date(2026, 1, 4)}
    )
    assert collect_sorted_rows(
        job.read(), "week_start", "day_order", "billable_revenue"
    ) == [(date(2026, 1, 4), 1, 200), (date(2026, 9, 27), 4, 100)]


def test_alerts_are_deduplicated_across_batches_and_crashes(
    warehouse, deliver, deliver_with_crash
):
    warehouse.prepare(["projects"])
    long_entry = {"timelog_id": 1, "task_id": 1, "hours": 3.0, "minutes": 180}
    deliver(EntryExceptions, long_entry, long_entry)
    deliver_with_crash(EntryExceptions, long_entry, long_entry | {"minutes": 181})
    job = deliver(EntryExceptions, long_entry | {"task_id": None})
    assert collect_sorted_rows(job.read(), "rule", "minutes") == [
        ("long_entry", 180),
        ("long_entry", 181),
        ("no_task", 180),
    ]


def test_late_entry_updates_budget_exceeded_date(warehouse, folder_with, deliver):
    budget = {
        "category_name": "Monthly Close",
        "budget_type": "FINANCIAL",
        "budget_capacity": 100,
    }
    warehouse.adopt(
        folder_with(projects=[{"project_id": 1, "client_name": "Acme", **budget}]),
        ["projects"],
    )
    for day, revenue, exceeded_on in [
        (10, 100, None),
        (31, 200, date(2026, 3, 31)),
        (1, 300, date(2026, 3, 10)),
    ]:
        job = deliver(BudgetBurn, BILLED_HOUR | {"log_date": date(2026, 3, day)})
        assert collect_sorted_rows(job.read(), "billable_revenue", "passed_on") == [
            (revenue, exceeded_on)
        ]


def test_budget_burn_excludes_month_until_it_starts(warehouse, folder_with, deliver):
    budget = {
        "category_name": "Monthly Close",
        "budget_type": "FINANCIAL",
        "budget_capacity": 50,
    }
    warehouse.adopt(
        folder_with(projects=[{"project_id": 1, "client_name": "Acme", **budget}]),
        ["projects"],
    )
    assert (
        deliver(BudgetBurn, BILLED_HOUR | {"log_date": date(2026, 11, 3)})
        .read()
        .isEmpty()
    )
    november_df = BudgetBurn(warehouse, Settings(now=instant("2026-11-20"))).read()
    assert collect_sorted_rows(november_df) == [
        ("Acme", date(2026, 11, 1), 50, 100, date(2026, 11, 3))
    ]


def test_alert_join_is_salted_when_source_starts_empty(
    shuffling_spark, folder_with, tmp_path, capsys
):
    warehouse = Warehouse(shuffling_spark, str(tmp_path / "warehouse"))
    input_dir = tmp_path / "entries"
    warehouse.adopt(
        folder_with(projects=[{"project_id": 1, "category_name": "Functional"}]),
        ["projects"],
    )
    input_dir.mkdir()
    job = EntryExceptions(warehouse)
    query = job.start(FileStreamSource(str(input_dir)), every="100 milliseconds")
    try:
        write_rows(
            input_dir / "_landing",
            "timelogs",
            [BILLED_HOUR | {"timelog_id": n} for n in range(50)],
        )
        (input_dir / "_landing").rename(input_dir / "0.parquet")
        query.processAllAvailable()
        query.explain()
    finally:
        query.stop()
    assert "_salt" in capsys.readouterr().out and job.read().count() == 50


def test_late_page_does_not_overwrite_newer_rows_or_restore_deleted_rows(
    deliver, deliver_with_crash
):
    deliver(
        TimelogUpsert,
        make_timelog_page(9, [time_record(1, minutes=90), {"id": 2, "deleted": True}]),
    )
    late_page = make_timelog_page(
        5, [time_record(1), time_record(2), time_record(3), time_record(None)]
    )
    job = deliver_with_crash(TimelogUpsert, late_page, make_timelog_page(6, None))
    assert collect_sorted_rows(job.read(), "timelog_id", "minutes", "page_seq") == [
        (1, 90, 9),
        (3, 60, 5),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "reason") == [
        ("no_id",),
        ("unreadable_page",),
    ]


def test_upsert_batch_is_idempotent(spark, warehouse, folder_with):
    folder = folder_with(
        timelog_pages=[
            make_timelog_page(
                1, [time_record(1), time_record(1, minutes=5), time_record(None)]
            )
        ]
    )
    job = TimelogUpsert(warehouse)
    for _ in range(2):
        job.apply_batch(open_tables(spark, folder)["timelog_pages"], 0)
    assert collect_sorted_rows(job.read(), "timelog_id", "minutes") == [(1, 5)]
    assert (job.entries.table.count(), job.quarantine.count()) == (2, 1)


def test_pull_is_applied_after_all_pages_arrive(
    warehouse, folder_with, deliver, deliver_with_crash
):
    warehouse.adopt(folder_with(timelogs=[{"timelog_id": 99}]), ["timelogs"])
    job = deliver(
        WindowReplace, make_timelog_page(2, [time_record(2)], request_id=1, page_no=2)
    )
    assert (
        job.pulls_with_status(WAITING),
        collect_sorted_rows(job.read(), "timelog_id"),
    ) == ([1], [(99,)])

    first_page = make_timelog_page(
        1, [time_record(1), time_record(3, "2026-08-31")], has_more=True
    )
    job = deliver_with_crash(WindowReplace, first_page)
    assert collect_sorted_rows(job.read(), "timelog_id", "pull_id", "synced_at") == [
        (1, 1, LOADED_AT),
        (2, 1, LOADED_AT),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "reason") == [("outside_window",)]


def test_older_pull_replaces_only_dates_not_covered_by_newer_pulls(deliver):
    empty_pulls = make_timelog_page(3, [], pull_id=3), make_timelog_page(
        4, [], pull_id=4, window=("2026-01-01", "2026-02-01")
    )
    deliver(
        WindowReplace, make_timelog_page(2, [time_record(20)], pull_id=2), *empty_pulls
    )
    older_records = [time_record(10, "2026-08-05"), time_record(11, "2026-09-05")]
    job = deliver(
        WindowReplace,
        make_timelog_page(1, older_records, window=("2026-08-01", "2026-10-01")),
    )
    assert collect_sorted_rows(job.read(), "timelog_id", "pull_id") == [
        (10, 1),
        (20, 2),
    ]
    assert (job.pulls_with_status(REFUSED), job.pulls_with_status(NOTHING_TO_DO)) == (
        [3],
        [4],
    )


def test_multi_request_pull_is_applied_atomically(
    warehouse, folder_with, deliver, tmp_path
):
    warehouse.adopt(folder_with(timelogs=[{"timelog_id": 99}]), ["timelogs"])
    table = warehouse.table("timelogs")
    now = Settings().now
    version = table.current().number
    for request in (1, 2):
        job = deliver(
            WindowReplace,
            make_timelog_page(
                request, [time_record(request)], fetched_at=now - timedelta(minutes=1)
            ),
        )
        assert table.current().number == version
    job.catch_up(FileStreamSource(str(tmp_path / "feed")), now + timedelta(minutes=14))
    assert (table.current().number, collect_sorted_rows(job.read(), "timelog_id")) == (
        version + 1,
        [(1,), (2,)],
    )


def test_request_backlog_is_committed_after_draining(warehouse, tmp_path, monkeypatch):
    def interrupt_sleep(seconds: float) -> None:
        raise InterruptedError(seconds)

    (tmp_path / "backlog").mkdir()
    for request in (1, 2):
        request_pages = [make_timelog_page(request, [time_record(request)])]
        write_rows(
            tmp_path / "backlog" / f"{request}.parquet", "timelog_pages", request_pages
        )
    job = WindowReplace(warehouse)
    version = job.table.current().number
    monkeypatch.setattr(pages, "sleep", interrupt_sleep)
    with pytest.raises(InterruptedError, match="60"):
        job.follow(
            FileStreamSource(str(tmp_path / "backlog"), files_per_batch=1), "1 minute"
        )
    assert (job.table.current().number, job.table.count()) == (version + 1, 2)


def test_superseded_pulls_are_evicted_from_state(deliver):
    job = deliver(
        WindowReplace,
        *[make_timelog_page(n, [time_record(n)], pull_id=n) for n in range(100)],
    )
    assert (
        list(job.pulls),
        job.pages_seen.count(),
        len(job.folder.names("retired")),
    ) == ([99], 1, 99)
    job = deliver(WindowReplace, make_timelog_page(100, [time_record(100)], pull_id=7))
    assert (list(job.pulls), collect_sorted_rows(job.read(), "timelog_id")) == (
        [99],
        [(99,)],
    )
