from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql.functions import lit

from tests.support import collect_by_key, instant, collect_sorted_rows, get_sample_dir
from worklens.models.activity import suggest_missing_activity
from worklens.models.effort import predict_task_effort
from worklens.models.unusual import unusual_time_entries
from worklens.sources.tables import open_tables

OLD = instant("2026-01-05")
NEW = instant("2026-09-05")


def test_activity_suggestions_meet_holdout_accuracy_threshold(spark, tmp_path):
    suggestions_df = suggest_missing_activity(
        spark, get_sample_dir("sf0.01"), model_folder=str(tmp_path)
    )
    labeled_rows = collect_sorted_rows(
        suggestions_df.where("known_activity IS NOT NULL"),
        "known_activity",
        "suggested_activity",
    )
    accuracy = sum(actual == predicted for actual, predicted in labeled_rows) / len(
        labeled_rows
    )
    assert len(labeled_rows) >= 200 and accuracy >= 0.7
    assert json.loads((tmp_path / "quality.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_holdout_labels_do_not_leak_into_activity_suggestions(spark, folder_with):
    task_names = {"Pay": "run payroll", "Tax": "file return"}
    groups = [
        {
            "activity": a,
            "activity_group": a,
            "ag_sort": 1,
            "activity_sort": 1,
            "color": "blue",
        }
        for a in task_names
    ]
    training_tasks = [
        {"name": name, "activity": activity, "created_at": OLD}
        for activity, name in task_names.items()
    ] * 5
    non_training_tasks = [
        {"name": "Payroll run", "activity": "Tax", "created_at": NEW}
    ] * 30 + [{"is_deleted": True}, {}]
    tasks = [
        {"task_id": task_id, **task}
        for task_id, task in enumerate(training_tasks + non_training_tasks)
    ]
    suggestions = collect_by_key(
        suggest_missing_activity(
            spark, folder_with(tasks=tasks, activity_groups=groups)
        ),
        "task_id",
    )
    assert set(suggestions) == {*range(10, 40), 41}
    assert (
        suggestions[10]["known_activity"],
        suggestions[10]["suggested_activity"],
    ) == ("Tax", "Pay")
    assert (suggestions[41]["known_activity"], suggestions[41]["confidence"]) == (
        None,
        0.5,
    )


def test_effort_predictions_beat_median_baseline_and_ignore_partitioning_and_estimates(
    spark, tmp_path
):
    tables = open_tables(spark, get_sample_dir("sf0.01"))
    predictions = collect_sorted_rows(
        predict_task_effort(spark, tables, model_folder=str(tmp_path))
    )
    metrics = json.loads((tmp_path / "quality.json").read_text())
    abs_log_errors = [
        abs(math.log(predicted / actual))
        for _, actual, predicted in predictions
        if actual
    ]
    assert sum(abs_log_errors) / len(abs_log_errors) == pytest.approx(
        metrics["model_error"]
    )
    assert (
        metrics["model_error"] <= 0.9 * metrics["median_error"]
        and metrics["iterations"] > 1
    )

    modified_tasks_df = (
        tables["tasks"].repartition(5).withColumn("estimate_minutes", lit(1))
    )
    assert (
        collect_sorted_rows(
            predict_task_effort(spark, tables.replacing(tasks=modified_tasks_df))
        )
        == predictions
    )


def test_predicts_effort_from_single_completed_task(spark, folder_with):
    folder = folder_with(
        tasks=[
            {"task_id": 1, "status": "completed", "created_at": OLD},
            {"task_id": 2},
            {"task_id": 7001},
        ],
        timelogs=[
            {"timelog_id": 1, "task_id": 1, "minutes": minutes}
            for minutes in (20, 20, -5, None)
        ],
    )
    assert collect_sorted_rows(predict_task_effort(spark, folder)) == [(2, None, 40.0)]


@pytest.mark.parametrize(
    "model", [suggest_missing_activity, predict_task_effort, unusual_time_entries]
)
def test_models_return_no_rows_without_training_data(spark, folder_with, model):
    assert model(spark, folder_with(tasks=[{"task_id": 1}])).isEmpty()


def test_flags_only_injected_anomalies(shuffling_spark, folder_with):
    rng = random.Random(3)
    user_baselines = {1: (15, 100.0), 2: (110, 250.0), None: (30, 150.0)}
    normal_entries = [
        {
            "user_id": user_id,
            "minutes": round(minutes * rng.uniform(0.7, 1.4)),
            "billable_rate": rate,
        }
        for user_id, (minutes, rate) in user_baselines.items()
        for _ in range(150)
    ]
    # Synthetic anomalies. The first duration is an outlier for user 1 but would be normal for user 2.
    injected_anomalies = [
        {"user_id": 1, "minutes": 115, "billable_rate": 100.0},
        {"user_id": 2, "minutes": 110, "billable_rate": 25_000.0},
        {"user_id": None, "minutes": 30, "billable_rate": 15.0},
    ]
    rule_violations = [
        {"user_id": 1, "minutes": 600, "hours": 10.0},
        {"user_id": 1, "minutes": 115, "task_id": None},
    ]
    unscored_entries = [
        {"user_id": 1, "minutes": 480, "task_id": 7001},
        {"user_id": 1, "minutes": 0},
        {"user_id": 1},
    ]
    timelogs = [
        {"timelog_id": timelog_id, "task_id": 5, "is_billable": True, **entry}
        for timelog_id, entry in enumerate(
            injected_anomalies + normal_entries + rule_violations + unscored_entries
        )
    ]
    anomalies_df = unusual_time_entries(shuffling_spark, folder_with(timelogs=timelogs))
    assert collect_sorted_rows(anomalies_df, "place", "timelog_id", "reason") == [
        (1, 1, "rate_too_high"),
        (2, 2, "rate_too_low"),
        (3, 0, "too_long"),
    ]
