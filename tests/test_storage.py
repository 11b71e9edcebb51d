from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import count, isnull, struct, when

from tests.support import collect_sorted_rows, create_session_with_options
from worklens import Warehouse
from worklens.operators.frames import create_local_df
from worklens.periods import DateWindow
from worklens.schemas import DATE, IDS, LONG, TEXT, build_schema
from worklens.storage import changes
from worklens.storage.files import Folder
from worklens.storage.guards import EmptyLoadError, RowCountDropError, guarded_replace
from worklens.storage.scratch import RollingScratch, materialize, create_scratch_folder
from worklens.storage.table import ConcurrentModificationError, SchemaError, Table

SCHEMA = build_schema("id", "day", id=LONG, day=DATE)
JANUARY, FEBRUARY, MARCH = (date(2026, month, 15) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, "id bigint, day date")


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    table = Table(spark, str(tmp_path / "entries"), "day")
    table.replace(
        table.stage(rows((1, JANUARY), (2, FEBRUARY), (3, MARCH), (4, MARCH)), SCHEMA)
    )
    return table


def collect_ids(df) -> list[int]:
    return [value for (value,) in collect_sorted_rows(df, "id")]


def test_empty_load_is_always_rejected(spark, tmp_path, table, rows):
    new_table = Table(spark, str(tmp_path / "new"))
    for target in (new_table, table):
        with pytest.raises(EmptyLoadError):
            guarded_replace(target, rows(), SCHEMA, allow_shrink=True)
    assert (new_table.count(), table.count()) == (None, 4)


def test_row_count_drop_below_half_requires_allow_shrink(table, rows):
    with pytest.raises(RowCountDropError, match="entries.*1 rows offered, 4 stored"):
        guarded_replace(table, rows((9, MARCH)), SCHEMA)
    assert collect_ids(table.read()) == [1, 2, 3, 4]
    assert table.unused_folders() == []
    assert guarded_replace(table, rows((9, MARCH)), SCHEMA, allow_shrink=True) == 1


def test_row_count_drop_to_exactly_half_is_accepted(table, rows):
    guarded_replace(table, rows((8, MARCH), (9, MARCH)), SCHEMA)
    assert collect_ids(table.read()) == [8, 9]


def test_required_columns_must_be_present_and_non_null(table, rows):
    with pytest.raises(SchemaError, match="hold nulls: id, day"):
        table.stage(rows((None, MARCH), (5, None)), SCHEMA)
    with pytest.raises(SchemaError, match="lack the columns day"):
        table.stage(rows((5, MARCH)).drop("day"), SCHEMA)
    assert table.unused_folders() == []


def test_staged_rows_are_invisible_and_readers_keep_their_snapshot(table, rows):
    staged_load = table.stage(rows((9, MARCH)), SCHEMA)
    snapshot_df = table.read()
    table.replace(staged_load)
    assert (collect_ids(snapshot_df), collect_ids(table.read())) == ([1, 2, 3, 4], [9])
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize("faulty", [[], [(7, None), (8, None)]])
def test_quarantined_rows_are_counted_and_retained_but_excluded_from_table(
    table, rows, faulty
):
    quarantine_expr = when(isnull("day"), struct("id"))
    staged_load = table.stage(
        rows((9, MARCH), *faulty),
        SCHEMA,
        figures={"offered": count("*")},
        aside=quarantine_expr,
    )
    table.replace(staged_load)
    assert (staged_load.rows, staged_load.figures["offered"]) == (1, 1 + len(faulty))
    assert (collect_ids(table.read()), collect_ids(staged_load.set_aside())) == (
        [9],
        [row_id for row_id, _ in faulty],
    )


def test_replace_windows_overwrites_only_target_partitions(table, rows):
    january_files = table.read(DateWindow.month(JANUARY)).inputFiles()
    staged_load = table.stage(rows((8, JANUARY), (9, MARCH)), SCHEMA)
    table.replace_windows(
        [DateWindow(date(2026, 2, 1), date(2026, 4, 1))], staged_load.parts
    )
    assert collect_ids(table.read()) == [1, 9]
    assert table.read(DateWindow.month(JANUARY)).inputFiles() == january_files


def test_replace_windows_supports_partial_month(table, rows):
    day = date(2026, 3, 14)
    table.replace_windows(
        [DateWindow.inclusive(day, day)], table.stage(rows((9, day)), SCHEMA).parts
    )
    assert collect_ids(table.read()) == [1, 2, 3, 4, 9]


def test_read_between_is_inclusive_and_prunes_partitions(table):
    df = table.read_between(JANUARY, FEBRUARY)
    assert collect_ids(df) == [1, 2]
    assert {Path(path).parent.name for path in df.inputFiles()} == {
        "part_month=2026-01",
        "part_month=2026-02",
    }


def test_concurrent_writes_to_disjoint_windows_preserve_all_rows(spark, table, rows):
    days = [date(2027, month, 1) for month in range(1, 13)]
    parts = table.stage(rows(*[(10 + day.month, day) for day in days]), SCHEMA).parts

    def commit(day: date) -> None:
        Table(spark, table.folder.path, "day").replace_windows(
            [DateWindow.month(day)], parts
        )

    with ThreadPoolExecutor(len(days)) as pool:
        list(pool.map(commit, days))
    assert collect_ids(table.read()) == [1, 2, 3, 4, *range(11, 23)]


def test_rewrite_fails_on_concurrent_modification(table, rows):
    base_version = table.current()
    staged_rewrite = table.stage(table.read(), SCHEMA)
    table.replace_windows(
        [DateWindow.month(MARCH)], table.stage(rows((9, MARCH)), SCHEMA).parts
    )
    with pytest.raises(ConcurrentModificationError):
        table.replace(staged_rewrite, based_on=base_version)
    assert collect_ids(table.read()) == [1, 2, 9]


def test_schema_evolution_only_appends_columns(table):
    new_schema = build_schema("tags", note=TEXT, id=TEXT, tags=IDS)
    assert [table.add_columns(new_schema), table.add_columns(new_schema)] == [
        ["note", "tags"],
        [],
    ]
    assert collect_sorted_rows(table.read())[0] == (1, JANUARY, None, [])
    with pytest.raises(SchemaError, match="required owner"):
        table.add_columns(build_schema("owner", remark=TEXT, owner=LONG))
    assert table.read().columns == ["id", "day", "note", "tags"]


def test_append_batch_is_idempotent_per_batch_id(table, rows):
    for batch_id, values in [
        (0, [(5, MARCH)]),
        (0, [(5, MARCH)]),
        (1, []),
        (1, [(6, MARCH)]),
    ]:
        table.append_batch(rows(*values), batch_id, SCHEMA)
    assert collect_ids(table.read()) == [1, 2, 3, 4, 5]
    assert table.unused_folders() == []


def test_change_table_keeps_latest_rows_after_compaction(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(changes, "MAX_PARTS", 2)
    change_table = changes.ChangeTable(
        Table(spark, str(tmp_path / "keyed")), SCHEMA, ["id"], ["day"]
    )
    for batch_id, change in enumerate(
        [(1, FEBRUARY), (2, JANUARY), (1, JANUARY), (2, MARCH), (3, MARCH)]
    ):
        change_table.upsert(rows(change), batch_id)
        assert len(change_table.table.current().parts) <= 2
    assert collect_sorted_rows(change_table.read()) == [
        (1, FEBRUARY),
        (2, MARCH),
        (3, MARCH),
    ]


def test_external_source_files_are_never_modified(spark, folder_with):
    data_dir = folder_with(
        timelogs=[
            {"timelog_id": 1, "log_date": JANUARY},
            {"timelog_id": 2, "log_date": MARCH},
        ]
    )
    original_contents = {path: path.read_bytes() for path in Path(data_dir).iterdir()}
    table = Warehouse.trial(spark, data_dir, "timelogs").table("timelogs")
    table.replace_windows([DateWindow.month(MARCH)], [])
    assert collect_sorted_rows(table.read(), "timelog_id") == [(1,)]
    assert {
        path: path.read_bytes() for path in Path(data_dir).iterdir()
    } == original_contents


def test_scratch_space_uses_configured_checkpoint_dir(spark, tmp_path):
    options = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    materialized_df = materialize(create_session_with_options(spark, options).range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_scratch_step_deletes_only_previous_step_folders(spark):
    outer = RollingScratch()
    inner = RollingScratch()
    folders = [create_scratch_folder(spark, "outside")]
    with outer.step():
        folders.append(create_scratch_folder(spark, "first"))
        with inner.step():
            folders.append(create_scratch_folder(spark, "nested"))
    folders.append(create_scratch_folder(spark, "between"))
    with outer.step():
        folders.append(create_scratch_folder(spark, "second"))
        assert all(Folder(spark, path).has("") for path in folders)
    assert [Folder(spark, path).has("") for path in folders] == [
        True,
        False,
        False,
        True,
        True,
    ]


def test_failed_scratch_step_preserves_input_for_retry(rows):
    scratch = RollingScratch()
    with scratch.step():
        materialized_df = materialize(rows((1, JANUARY)))
    with pytest.raises(OSError), scratch.step():
        raise OSError("made-up failure")
    with scratch.step():
        materialized_df = materialize(materialized_df)
    assert collect_ids(materialized_df) == [1]
