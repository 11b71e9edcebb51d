"""Quality filtering with two heuristic rules and a calibrated classifier on hashed word and character n-grams.

Scoring takes one pass over the texts without a shuffle. Each task holds one Arrow batch, the model's
fixed-size weight vector, and working memory proportional to the current text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when, xxhash64

from worklens.llm.batches import compute_text_columns
from worklens.llm.frames import read_corpus_table
from worklens.llm.logistic import NUM_FOLDS, SparseMatrix, fit_calibrated
from worklens.operators.frames import alias_columns

HASH_BITS = 16
MAX_CHAR_NGRAM_LENGTH = 3
# An odd number near 2**32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Thresholds:
    """Limits for the two heuristic rules, and the minimum probabilities to keep a text or rate it high quality."""

    min_words: int = 50
    max_repeated_percent: int = 50
    keep_from: float = 0.5
    high_from: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Calibrated logistic regression model with one weight per hash bucket and an intercept."""

    weights: np.ndarray
    intercept: float

    def probability(self, text: bytes) -> float:
        buckets, values = hashed_grams(text)
        logit = np.sum(self.weights[buckets] * values) + self.intercept
        return float(np.exp(-np.logaddexp(0, -logit)))


def hashed_grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's n-gram hash buckets and the square roots of their relative frequencies (an L2-normalized vector).

    A word bigram is hashed as the difference of its word hashes, so all doubled words map to the same feature.
    """
    word_hashes = (
        np.fromiter(map(zlib.crc32, text.split()), np.uint32) * HASH_MULTIPLIER
    )
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    hashes = [word_hashes, np.diff(word_hashes), code_points * HASH_MULTIPLIER]
    for offset in range(1, MAX_CHAR_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[offset:])
            * HASH_MULTIPLIER
        )
    buckets, counts = np.unique(
        np.concatenate(hashes) >> (32 - HASH_BITS), return_counts=True
    )
    return buckets.astype(np.int32), np.sqrt(
        counts / max(counts.sum(), 1), dtype=np.float32
    )


def compute_text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute the text statistics listed in COUNT_COLUMNS."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_ngrams(words),
    )


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    bigram_ids = word_ids[:-2] * len(word_ids) + word_ids[1:-1]
    third_word_ids = word_ids[2:]
    order = np.lexsort((third_word_ids, bigram_ids))
    is_duplicate = (np.diff(bigram_ids[order]) == 0) & (
        np.diff(third_word_ids[order]) == 0
    )
    starts = np.concatenate([order[:-1][is_duplicate], order[1:][is_duplicate]])
    covered = np.zeros(len(word_ids), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return int(covered.sum())


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 2000, l2: float = 1e-4
) -> QualityModel:
    """Train on the full texts of at most `max_examples` labelled documents, sampled by a hash of their id.

    `labels` has doc_id and quality (1 good, 0 bad); rows with other labels or no matching document are
    ignored. Conflicting labels resolve to bad, and an id with multiple texts uses the first in sort order.
    With no labels, every text gets probability 0.5; with a single class, predictions are close to that class.
    """
    labelled_df = (
        labels.where(col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(col("quality").cast("int")).alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sample_df = (
        docs.select("doc_id", col("text").cast("string"))
        .join(broadcast(labelled_df), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            "quality",
            *alias_columns(
                compute_text_columns(
                    hashed_grams, "buckets array<int>, shares array<float>"
                )
            ),
        )
    )
    training_df = sample_df.repartition(1).sortWithinPartitions("quality", "doc_id")
    model_rows = training_df.mapInArrow(
        partial(_fit_sample, l2=l2), "weights array<double>, intercept double"
    ).collect()
    weights, intercept = model_rows[0] if model_rows else (np.zeros(2**HASH_BITS), 0.0)
    return QualityModel(np.array(weights), intercept)


def _fit_sample(
    batches: Iterator[pa.RecordBatch], l2: float
) -> Iterator[pa.RecordBatch]:
    """Fit the model on the bounded sample in a single task, so only the weights are collected to the driver."""
    if not (record_batches := list(batches)):
        return
    sample = pa.Table.from_batches(record_batches)
    features = SparseMatrix(
        pc.list_parent_indices(sample["buckets"]).to_numpy(),
        pc.list_flatten(sample["buckets"]).to_numpy().astype(np.intp),
        pc.list_flatten(sample["shares"]).to_numpy(),
        (len(sample), 2**HASH_BITS),
    )
    model = fit_calibrated(
        features,
        sample["quality"].to_numpy(),
        np.arange(len(sample)) % NUM_FOLDS,
        2,
        l2,
    )
    yield pa.record_batch(
        {"weights": list(model.weights), "intercept": model.intercepts}
    )


def with_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add statistics and quality filter results for each full `text`, replacing columns with the same names.

    A word is a sequence of characters other than ASCII whitespace.

    - `n_words` and `word_chars`: the number of words and of code points in them.
    - `n_symbols`: characters among `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in any trigram that occurs more than once.
    - `base_failed`: too few words, or too many repeated words.
    - `quality_probability` and its `quality_band`: high, fair or low.
    - `kept`: the rules pass and the band is not low. A probability equal to a threshold gets the higher band.

    Rows are scored independently, so duplicates are preserved. A null text is treated as empty and fails.
    """
    schema = ", ".join(
        [*(f"{name} bigint" for name in COUNT_COLUMNS), "quality_probability double"]
    )
    scored_df = docs.withColumns(
        compute_text_columns(
            lambda text: (*compute_text_counts(text), model.probability(text)), schema
        )
    )
    word_count = col("n_words")
    probability = col("quality_probability")
    fails_rules = (word_count < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeated_percent * word_count
    )
    is_low_quality = probability < thresholds.keep_from
    band = (
        when(is_low_quality, "low")
        .when(probability < thresholds.high_from, "fair")
        .otherwise("high")
    )
    return scored_df.withColumns(
        {
            "base_failed": fails_rules,
            "quality_band": band,
            "kept": ~fails_rules & ~is_low_quality,
        }
    )


def keep_good_documents(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that `with_quality` marks as kept, with their original columns unchanged."""
    scored_df = with_quality(
        docs.select("text", struct("*").alias("row")), model, thresholds
    )
    return scored_df.where("kept").select("row.*")


def fit_corpus_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    return fit_quality_model(
        read_corpus_table(spark, corpus_dir, "documents"),
        read_corpus_table(spark, corpus_dir, "labels"),
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics and filter results, using a classifier trained on the corpus's labels."""
    scored_df = with_quality(
        read_corpus_table(spark, corpus_dir, "documents"),
        fit_corpus_quality_model(spark, corpus_dir),
    )
    return scored_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "quality_probability",
        "quality_band",
    )
