"""Feature extraction and persistence helpers for the task models."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from worklens.functions.text import is_true
from worklens.operators.lookup import lookup
from worklens.reports.common import undeleted_tasks, deduplicated_projects
from worklens.sources.tables import Tables

# Feature hashing keeps the model size fixed regardless of the number of words and projects.
NUM_HASH_FEATURES = 2**15

WORD_PATTERN = r"(\p{L}+)"
BIGRAM_PATTERN = r"(?<!\p{L})(?=(\p{L}++\P{L}++\p{L}++))"


def tasks_with_category(tables: Tables, *columns: str) -> DataFrame:
    tasks = undeleted_tasks(tables).select(
        "task_id", "project_id", "name", "tasklist_name", "created_at", *columns
    )
    return lookup(tasks, deduplicated_projects(tables, "category_name"), "project_id")


def created_before(cutoff_date: date) -> Column:
    """Return the predicate for a time-based split: train on older tasks and score newer ones, as in production."""
    return is_true(
        col("created_at") < lit(datetime.combine(cutoff_date, time.min, UTC))
    )


def tokenize(column: str, pattern: str = WORD_PATTERN) -> Column:
    """Split the full text into lowercase tokens prefixed with the column name. Numbers are dropped as uninformative."""
    tokens = regexp_extract_all(lower(coalesce(column, lit(""))), lit(pattern))
    return transform(tokens, lambda token: concat(lit(f"{column}:"), token))


def labels(*columns: str) -> Column:
    """Encode each column's value as one categorical token. Nulls get their own token."""
    return array(
        *[concat_ws("=", lit(column), col(column).cast("string")) for column in columns]
    )


def build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save the fitted model to a new path and reload it, so that scoring uses the persisted model."""
    model.save(path)
    return PipelineModel.load(path)
