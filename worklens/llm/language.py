"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its longest known n-grams. The language with the highest mean word score is predicted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    crc32,
    explode,
    get,
    greatest,
    left,
    lit,
    sequence,
    struct,
    substring,
)

from worklens.llm.batches import concat_ranges, compute_text_columns
from worklens.llm.frames import read_corpus_table, text_bytes
from worklens.storage.scratch import materialize, materialize_counting

UNDETERMINED = "und"
# Up to 48 letters and combining marks. Longer runs, as in scripts without spaces, are split into several words.
WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]{0,47}")
WHOLE_WORD = 0
# A feature unseen in a language is assigned the model's lowest frequency divided by this factor.
UNSEEN_PENALTY_FACTOR = 10


def extract_words(text: bytes) -> list[str]:
    return WORD_PATTERN.findall(text.decode(errors="replace").lower())


@dataclass(frozen=True)
class LanguageModel:
    """Sparse log frequencies, with languages in descending order of training data size.

    Feature f is `spellings[f]`: a word if `lengths[f]` is 0, otherwise an n-gram. Its entries run from
    `starts[f]` to `starts[f + 1]` (CSR layout). Each holds a language and the feature's log frequency gain
    over an unseen feature. The model is serialized as these arrays, and the index is built lazily on use.
    """

    languages: Sequence[str]
    spellings: pa.Array
    lengths: np.ndarray
    starts: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    @cached_property
    def features(self) -> Sequence[Mapping[str, int]]:
        """Mappings from feature text to feature id, indexed by n-gram length (0 for whole words)."""
        ids_by_length = [
            np.flatnonzero(self.lengths == length)
            for length in range(self.lengths.max(initial=0) + 1)
        ]
        return [
            dict(
                zip(
                    self.spellings.take(ids).to_numpy(zero_copy_only=False),
                    ids.tolist(),
                )
            )
            for ids in ids_by_length
        ]

    def predict(self, text: bytes) -> tuple[str, float]:
        words = extract_words(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        word_ids = list(map(self.features[WHOLE_WORD].get, words))
        feature_ids = [word_id for word_id in word_ids if word_id is not None]
        features_per_word = [1] * len(feature_ids)
        for word, word_id in zip(words, word_ids):
            if word_id is None and (ngram_ids := self._longest_known_grams(word)):
                feature_ids += ngram_ids
                features_per_word.append(len(ngram_ids))
        counts = np.array(features_per_word, np.int64)
        scores = self._total_gains(
            np.array(feature_ids, np.int64), np.repeat(1 / counts, counts)
        ) / len(words)
        likelihoods = np.exp(scores)
        return self.languages[scores.argmax()], float(
            likelihoods.max() / (likelihoods.sum() + UNSEEN_PENALTY_FACTOR)
        )

    def _longest_known_grams(self, word: str) -> list[int]:
        padded = f" {word} "
        for length in range(len(self.features) - 1, 0, -1):
            get_id, starts = self.features[length].get, range(len(padded) - length + 1)
            if ngram_ids := [
                ngram_id
                for i in starts
                if (ngram_id := get_id(padded[i : i + length])) is not None
            ]:
                return ngram_ids
        return []

    def _total_gains(self, feature_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        entry_starts = self.starts[feature_ids]
        entry_counts = self.starts[feature_ids + 1] - entry_starts
        entry_indices = concat_ranges(entry_starts, entry_counts)
        gains = self.entry_gains[entry_indices] * np.repeat(weights, entry_counts)
        return np.bincount(
            self.entry_languages[entry_indices], gains, len(self.languages)
        )


def fit_language_model(
    docs_df: DataFrame,
    max_ngram_length: int = 4,
    min_frequency: float = 1e-6,
    max_entries: int = 5_000_000,
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of every `text` with a non-null `lang`, including duplicate rows.

    Each language keeps the words, and the n-grams of each length, whose relative frequency in that language
    is at least `min_frequency`. This bounds the model size regardless of corpus size; rarer words use the
    n-gram backoff. The model is sent to every executor, so exceeding `max_entries` raises ValueError.
    """
    labelled_df = docs_df.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_bytes().alias("text")
    )
    words_df = materialize(
        labelled_df.mapInArrow(_count_words, "lang string, word string, uses bigint")
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    # Count the n-grams of each length in a word padded with a space on both sides, excluding single spaces.
    lengths = range(2, max_ngram_length + 1)
    counts_per_word = [
        lit(1),
        F.length("word"),
        *[greatest(F.length("word") + 3 - n, lit(0)) for n in lengths],
    ]
    totals_df = words_df.groupBy("lang").agg(
        array(*[F.sum(col("uses") * count) for count in counts_per_word]).alias(
            "totals"
        )
    )
    totals_df = _limit_entries(totals_df, max_entries)
    entries_df = (
        words_df.select(
            "lang",
            lit(WHOLE_WORD).alias("length"),
            col("word").alias("feature"),
            "uses",
        )
        .unionByName(_count_ngrams(words_df, max_ngram_length))
        .join(broadcast(totals_df), "lang")
        .select(
            "length",
            "feature",
            "lang",
            (col("uses") / get("totals", "length")).alias("frequency"),
        )
        .where(col("frequency") >= min_frequency)
    )
    sorted_totals = sorted(
        totals_df.collect(), key=lambda row: (-row["totals"][WHOLE_WORD], row["lang"])
    )
    return _build_model(
        [row["lang"] for row in sorted_totals],
        _limit_entries(entries_df, max_entries).toArrow(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts_by_lang: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            counts_by_lang[lang].update(extract_words(text.as_py()))
        for lang, counts in counts_by_lang.items():
            if counts:
                yield pa.record_batch(
                    {
                        "lang": [lang] * len(counts),
                        "word": list(counts),
                        "uses": list(counts.values()),
                    }
                )


def _count_ngrams(words_df: DataFrame, max_ngram_length: int) -> DataFrame:
    """Count the longest n-gram at each position, then derive the shorter n-gram counts from their prefixes."""
    padded_df = words_df.select(
        "lang", "uses", concat(lit(" "), "word", lit(" ")).alias("padded")
    )
    longest_ngrams_df = (
        padded_df.withColumn("at", explode(sequence(lit(1), F.length("padded") - 1)))
        .groupBy("lang", substring("padded", col("at"), max_ngram_length).alias("gram"))
        .agg(F.sum("uses").alias("uses"))
    )
    return (
        longest_ngrams_df.withColumn(
            "length", explode(sequence(lit(1), F.length("gram")))
        )
        .groupBy("lang", "length", left("gram", col("length")).alias("feature"))
        .agg(F.sum("uses").alias("uses"))
        .where(col("feature") != " ")
    )


def _limit_entries(df: DataFrame, max_entries: int) -> DataFrame:
    materialized_df, counts = materialize_counting(df, entries=lit(True))
    if counts["entries"] > max_entries:
        raise ValueError(
            f"the model needs {counts['entries']} entries or more: raise min_frequency or max_entries"
        )
    return materialized_df


def _build_model(languages: list[str], entries: pa.Table) -> LanguageModel:
    entries = entries.sort_by(
        [(name, "ascending") for name in ("length", "feature", "lang")]
    )
    features = entries["feature"].combine_chunks()
    lengths = entries["length"].to_numpy()
    is_feature_start = np.ones(len(entries), bool)
    is_feature_start[1:] = np.asarray(pc.not_equal(features[1:], features[:-1])) | (
        lengths[1:] != lengths[:-1]
    )
    starts = np.flatnonzero(is_feature_start)
    frequencies = entries["frequency"].to_numpy()
    return LanguageModel(
        languages,
        features.take(starts),
        lengths[starts],
        np.append(starts, len(entries)),
        pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy(),
        np.log(frequencies * UNSEEN_PENALTY_FACTOR / frequencies.min(initial=1)),
    )


def with_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `lang_pred` and `score` columns, based only on each row's full `text`.

    The score is the predicted language's per-word likelihood, normalized over the known languages and a
    background class that treats every word as rare. It is near 1 for unambiguous text, near 0.5 for an even
    mix of two languages, and below 0.1 when no features match. Ties go to the language with the most
    training words. Text that is null or has no letters gets `und` with score 0, as does all text under an
    empty model. Duplicate rows are preserved, and no shuffle is needed.
    """
    return docs_df.withColumns(
        compute_text_columns(model.predict, "lang_pred string, score double")
    )


def keep_identified_documents(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in `languages` (default: all model languages).

    The default `min_score` keeps text that mixes two known languages and drops text in an unknown script.
    """
    allowed_langs = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    scored_df = with_language(docs_df.select("text", struct("*").alias("row")), model)
    return scored_df.where(
        col("lang_pred").isin(sorted(allowed_langs)) & (col("score") >= min_score)
    ).select("row.*")


def is_held_out() -> Column:
    """Flag the third of the ids that are held out of training to measure accuracy. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_corpus_language_model(spark: SparkSession, corpus_dir: str) -> LanguageModel:
    return fit_language_model(
        read_corpus_table(spark, corpus_dir, "documents").where(~is_held_out())
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    scored_df = with_language(
        read_corpus_table(spark, corpus_dir, "documents"),
        fit_corpus_language_model(spark, corpus_dir),
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
