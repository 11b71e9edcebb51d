"""Predict task effort as a starting point for tasks without an estimate."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from worklens import periods
from worklens.models import features
from worklens.operators.frames import cached, create_local_df
from worklens.reports import common
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, Tables, open_tables
from worklens.storage.files import Folder
from worklens.storage.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

HOLDOUT_MONTHS = 3
# Ridge penalty, expressed as a pseudo-count of average tasks per token.
PRIOR_TASKS = 10
# The solver requires an iteration limit, but training should stop on the convergence tolerance.
UNLIMITED_ITERATIONS = 2**31 - 1
PREDICTION_SCHEMA = "task_id bigint, actual_minutes bigint, predicted_minutes double"


def build_examples(tables: Tables, settings: Settings, train_before: date) -> DataFrame:
    """Tokenize non-deleted, non-leave tasks. Only completed tasks get a label, as only their logged time is final."""
    tasks = features.tasks_with_category(tables, "status", "activity").where(
        ~common.is_leave(settings)
    )
    actual_minutes = when(common.is_completed(), col("logged_minutes"))
    return tasks.join(common.minutes_per_task(tables), "task_id", "left").select(
        "task_id",
        actual_minutes.alias("actual_minutes"),
        concat(
            features.tokenize("name"),
            features.labels("activity", "tasklist_name", "category_name"),
        ).alias("tokens"),
        (actual_minutes.isNotNull() & features.created_before(train_before)).alias(
            "is_training"
        ),
    )


def train(train_df: DataFrame, num_tasks: int, path: str) -> tuple[PipelineModel, int]:
    """Fit a ridge regression on log minutes, since task type and size have multiplicative effects on effort.

    Return the model reloaded from `path` and the number of iterations it took to converge.
    """
    ridge = LinearRegression(
        regParam=PRIOR_TASKS / num_tasks,
        standardization=False,
        solver="l-bfgs",
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-4,
    )
    labelled_df = train_df.withColumn("label", F.log("actual_minutes"))
    model = Pipeline(stages=[features.build_hashing_tf(), ridge]).fit(labelled_df)
    return (
        features.save_and_reload(model, path),
        model.stages[-1].summary.totalIterations,
    )


def predict(model: PipelineModel, tasks: DataFrame) -> DataFrame:
    """Predict minutes to one decimal place, with a minimum of 1. Clamping prevents overflow on very long task names."""
    minutes = exp(least(greatest("prediction", lit(0.0)), lit(20.0)))
    return model.transform(tasks).select(
        "task_id", "actual_minutes", F.round(minutes, 1).alias("predicted_minutes")
    )


def compute_error_metrics(predictions: DataFrame, median_minutes: float) -> dict:
    """Compute mean absolute log error on completed tasks for the model and a training-median baseline."""

    def mean_abs_log_error(predicted: Column) -> Column:
        return avg(F.abs(F.log(predicted) - F.log("actual_minutes")))

    metrics = predictions.agg(
        count("actual_minutes").alias("finished_tasks"),
        mean_abs_log_error(col("predicted_minutes")).alias("model_error"),
        mean_abs_log_error(lit(median_minutes)).alias("median_error"),
    )
    return metrics.first().asDict()


def predict_task_effort(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    model_folder: str | None = None,
) -> DataFrame:
    """Train a regression model on older completed tasks and predict effort for all other tasks.

    Features are the task's name, activity, task list and project category, never its own estimate or
    logged time. The error on held-out completed tasks is logged and saved with the model in
    `model_folder`, which must be a new folder and defaults to scratch space.
    """
    folder = Folder(spark, model_folder or create_scratch_folder(spark, "effort-model"))
    train_before = periods.month_start(settings.today, -HOLDOUT_MONTHS)
    tasks = materialize(
        build_examples(open_tables(spark, source), settings, train_before)
    )
    with cached(tasks.where("is_training")) as (train_df,):
        num_tasks, median_minutes = train_df.agg(
            count("*"), percentile_approx("actual_minutes", 0.5)
        ).first()
        if not num_tasks:
            return create_local_df(spark, [], PREDICTION_SCHEMA)
        model, iterations = train(train_df, num_tasks, f"{folder.path}/model")
    predictions = materialize(predict(model, tasks.where(~col("is_training"))))
    metrics = compute_error_metrics(predictions, median_minutes) | {
        "iterations": iterations
    }
    folder.write_json("quality.json", metrics)
    log.info("effort predictions: %s", metrics)
    return predictions
