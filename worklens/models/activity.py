"""Suggest an activity for tasks that have none."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    concat,
    count,
    get,
    isnotnull,
    lit,
)

from worklens import periods
from worklens.models import features
from worklens.operators.frames import create_local_df
from worklens.operators.lookup import lookup
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, Tables, open_tables
from worklens.storage.files import Folder
from worklens.storage.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

HOLDOUT_MONTHS = 2
# Smoothing applies to every hashed feature, even unused ones, so a large value would dominate rare classes.
SMOOTHING = 0.01
SUGGESTION_SCHEMA = "task_id bigint, known_activity string, suggested_activity string, confidence double"


def build_examples(tables: Tables, train_before: date) -> DataFrame:
    """Tokenize non-deleted tasks. Only activities present in the lookup table are used as labels."""
    known_activities = tables["activity_groups"].select(
        "activity", col("activity").alias("known_activity")
    )
    task_details = features.tasks_with_category(tables, "description", "activity")
    tasks = lookup(
        task_details, known_activities, "activity", skew_from=tables["tasks"]
    )
    tokens = concat(
        features.tokenize("name"),
        features.tokenize("name", features.BIGRAM_PATTERN),
        features.tokenize("description"),
        features.labels("tasklist_name", "category_name"),
    )
    is_training = isnotnull("known_activity") & features.created_before(train_before)
    return tasks.select(
        "task_id",
        "known_activity",
        tokens.alias("tokens"),
        is_training.alias("is_training"),
    )


def train(train_df: DataFrame, path: str) -> PipelineModel:
    """Fit and save a naive Bayes model. It is count-based, so it takes one pass and is independent of partitioning."""
    indexer = StringIndexer(
        inputCol="known_activity", outputCol="label", stringOrderType="alphabetAsc"
    )
    classifier = NaiveBayes(smoothing=SMOOTHING)
    return features.save_and_reload(
        Pipeline(stages=[indexer, features.build_hashing_tf(), classifier]).fit(
            train_df
        ),
        path,
    )


def suggest(model: PipelineModel, tasks: DataFrame) -> DataFrame:
    """Predict each task's most likely activity and its probability. Existing labels are not used for scoring."""
    indexer, *scoring_stages = model.stages
    return (
        PipelineModel(scoring_stages)
        .transform(tasks)
        .select(
            "task_id",
            "known_activity",
            get(lit(list(indexer.labelsArray[0])), col("prediction").cast("int")).alias(
                "suggested_activity"
            ),
            F.round(array_max(vector_to_array("probability")), 6).alias("confidence"),
        )
    )


def evaluate_accuracy(suggestions: DataFrame) -> dict:
    is_correct = (col("known_activity") == col("suggested_activity")).cast("int")
    metrics = suggestions.agg(
        count("known_activity").alias("labelled_tasks"),
        avg(is_correct).alias("accuracy"),
    )
    return metrics.first().asDict()


def suggest_missing_activity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    model_folder: str | None = None,
) -> DataFrame:
    """Train a classifier on older labelled tasks and suggest an activity for all other tasks.

    Features are the task's text, task list and project category. Labelled tasks from recent months form
    the holdout set. Holdout accuracy is logged and saved with the model in `model_folder`, which must be
    a new folder and defaults to scratch space.
    """
    folder = Folder(
        spark, model_folder or create_scratch_folder(spark, "activity-model")
    )
    train_before = periods.month_start(settings.today, -HOLDOUT_MONTHS)
    tasks = materialize(build_examples(open_tables(spark, source), train_before))
    train_df = tasks.where("is_training")
    if train_df.isEmpty():
        return create_local_df(spark, [], SUGGESTION_SCHEMA)
    suggestions = materialize(
        suggest(
            train(train_df, f"{folder.path}/model"), tasks.where(~col("is_training"))
        )
    )
    metrics = evaluate_accuracy(suggestions)
    folder.write_json("quality.json", metrics)
    log.info("activity suggestions: %s", metrics)
    return suggestions
