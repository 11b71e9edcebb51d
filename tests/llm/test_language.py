from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    SYLLABLES,
    make_documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_by_key, collect_sorted_rows, get_sample_dir
from worklens.llm.language import (
    UNSEEN_PENALTY_FACTOR,
    document_languages,
    fit_language_model,
    keep_identified_documents,
    with_language,
)

TRAINING_DOCS = [
    (n, make_text(n, 60 + 10 * n, lang), lang) for n, lang in enumerate(SYLLABLES)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (7, None, "north"),
        (8, "12 34", "digits"),
        (None, make_text(9), None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_documents(spark, TRAINING_DOCS + invalid_rows), "word", "uses"
        )
    )


def char_ngrams(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return (
        [padded[start : start + n] for start in range(len(padded) - n + 1)]
        if n
        else [word]
    )


def reference_prediction(text: str) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for _, training_text, lang in TRAINING_DOCS:
        for n in range(5):
            counts[lang, n].update(
                ngram
                for word in training_text.split()
                for ngram in char_ngrams(word, n)
            )
    min_freq = min(
        min(counter.values()) / counter.total() for counter in counts.values()
    )

    def score_word(word: str, lang: str) -> float:
        for n in (0, 4, 3, 2, 1):
            known_ngrams = [
                ngram
                for ngram in char_ngrams(word, n)
                if any(counts[other, n][ngram] for other in SYLLABLES)
            ]
            freqs = [
                counts[lang, n][ngram] / counts[lang, n].total()
                for ngram in known_ngrams
            ]
            if known_ngrams:
                return sum(
                    math.log(freq or min_freq / UNSEEN_PENALTY_FACTOR) for freq in freqs
                ) / len(known_ngrams)
        return math.log(min_freq / UNSEEN_PENALTY_FACTOR)

    words = text.split()
    likelihoods = {
        lang: math.exp(sum(score_word(word, lang) for word in words) / len(words))
        for lang in SYLLABLES
    }
    return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / (
        sum(likelihoods.values()) + min_freq
    )


@pytest.mark.parametrize(
    "text",
    [
        make_text(20, 30, "south"),
        make_text(21, 9) + " 你好 lami",
        "bergfjvikaldsk",
        "ы",
        "zé ñ",
    ],
)
def test_scores_match_reference_backoff_model(model, text):
    lang, score = reference_prediction(text)
    assert model.predict(text.encode()) == (lang, pytest.approx(score))


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    mostly_south = make_text(1, 5000) + " " + make_text(2, 100_000, "south")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² Ⅷ _ !"),
        (4, "你好"),
        (5, mostly_south, "north"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows + [(None, make_text(3).upper())] * 2),
        "score",
        "LANG_PRED",
    )
    predictions_df = with_language(docs, model)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        *[(None, "north")] * 2,
        *[(n, "und") for n in (1, 2, 3)],
        (4, "east"),
        (5, "south"),
    ]
    identified_df = keep_identified_documents(docs, model)
    assert identified_df.columns == docs.columns and collect_sorted_rows(
        identified_df, "doc_id", "score"
    ) == [(n, "extra") for n in (None, None, 5)]
    assert collect_sorted_rows(
        keep_identified_documents(docs, model, languages=["south"]), "doc_id"
    ) == [(5,)]


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(make_documents(spark))
    assert empty_model.predict(b"word") == ("und", 0.0)
    assert (
        keep_identified_documents(
            make_documents(spark, TRAINING_DOCS), empty_model
        ).count()
        == 0
    )
    assert with_language(make_documents(spark), empty_model).count() == 0


def test_rejects_model_exceeding_max_entries(spark):
    with pytest.raises(ValueError, match="min_frequency"):
        fit_language_model(make_documents(spark, TRAINING_DOCS), max_entries=10)


def test_identifies_language_of_held_out_documents(spark):
    predictions = collect_by_key(
        document_languages(spark, get_sample_dir("sf0.01")), "doc_id"
    )
    held_out = [
        row
        for row in read_sample_rows("documents")
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.99 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, make_text(n), "leaked" if zlib.crc32(str(n).encode()) % 3 == 1 else "north")
        for n in range(12)
    ]
    predictions_df = document_languages(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )
    assert set(collect_sorted_rows(predictions_df, "held_out", "lang_pred")) == {
        (True, "north"),
        (False, "north"),
    }
