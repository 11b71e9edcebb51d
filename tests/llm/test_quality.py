from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents,
    make_junk_text,
    make_text,
    split_words,
    table,
    with_conflicting_columns,
)
from tests.support import (
    collect_by_key,
    get_query_plan,
    collect_sorted_rows,
    get_sample_dir,
)
from worklens.llm.frames import read_corpus_table
from worklens.llm.logistic import SparseMatrix, fit_calibrated
from worklens.llm.quality import (
    COUNT_COLUMNS,
    document_quality,
    fit_quality_model,
    keep_good_documents,
    compute_text_counts,
    with_quality,
)


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, make_text(n) if n % 2 else make_junk_text(n)) for n in range(40)] + [
        (1, make_text(1)),
        (40, None),
        (None, make_junk_text(0)),
    ]
    labels = [(n, n % 2) for n in range(41)] + [
        (0, 1),
        (3, None),
        (5, 7),
        (None, 1),
        (99, 0),
    ]
    return fit_quality_model(
        with_conflicting_columns(make_documents(spark, docs), "quality"),
        table(spark, "labels", labels),
    )


@given(
    st.lists(
        st.sampled_from(
            ["a", "b", "é#", "😀", "<", " ", " ", "\n", "\r", "\v", "\xa0", "\x1c"]
        )
    ).map("".join)
)
def test_text_counts_match_reference(text):
    words, lines = split_words(text), text.split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    assert compute_text_counts(text.encode()) == (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    )


def test_heuristic_rules_at_threshold_boundaries(spark, model):
    def make_repetitive_text(repeated_words: int, total_words: int) -> str:
        return " ".join(
            ["x"] * repeated_words
            + [f"w{n}" for n in range(total_words - repeated_words)]
        )

    texts = [
        make_repetitive_text(0, 49),
        make_repetitive_text(0, 50),
        make_repetitive_text(30, 60),
        make_repetitive_text(31, 60),
    ]
    scored_df = with_quality(make_documents(spark, enumerate(texts)), model)
    assert collect_sorted_rows(
        scored_df, "doc_id", "n_repeat_words", "base_failed"
    ) == [
        (0, 0, True),
        (1, 0, False),
        (2, 30, False),
        (3, 31, True),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    junk_with_clean_prefix = (
        make_text(1, 2000) + " " + " ".join(make_junk_text(n) for n in range(2000))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, make_text(100)),
        (3, make_text(100)),
        (None, make_junk_text(101)),
        (4, junk_with_clean_prefix),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows), "KEPT", "n_words")
    scored_df = with_quality(docs_df, model)
    assert collect_sorted_rows(scored_df, "doc_id", "kept") == [
        (doc_id, doc_id == 3) for doc_id in (None, 1, 2, 3, 3, 4)
    ]
    assert (
        collect_sorted_rows(scored_df.where("doc_id < 3"), *COUNT_COLUMNS)
        == [(0,) * 5] * 2
    )
    assert collect_sorted_rows(
        scored_df.where("doc_id = 4"), "n_words", "quality_band"
    ) == [(242_000, "low")]

    filtered_df = keep_good_documents(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(docs_df.where("doc_id = 3"))
    assert get_query_plan(filtered_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(filtered_df)
    assert with_quality(make_documents(spark), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(n, 1) for n in range(9)]])
def test_model_trained_without_negative_examples_predicts_positive(spark, labels):
    docs_df = make_documents(spark, [(n, make_text(n)) for n in range(9)])
    assert (
        fit_quality_model(docs_df, table(spark, "labels", labels)).probability(
            make_text(50).encode()
        )
        >= 0.5
    )


def test_classifies_held_out_documents_accurately(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, get_sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    fitted_model = fit_quality_model(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=150
    )
    holdout_df = (
        with_quality(docs_df, fitted_model)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("n_words >= 50")
    )
    true_labels, predictions, probabilities = np.array(
        collect_sorted_rows(holdout_df, "quality", "kept", "quality_probability")
    ).T
    assert len(true_labels) > 150 and np.mean(true_labels == predictions) >= 0.98
    assert np.mean((probabilities - true_labels) ** 2) < 0.02


def test_calibration_recovers_true_probabilities_from_overregularised_fit():
    true_probabilities = np.array([0.1, 0.5, 0.9])
    categories = np.random.default_rng(0).integers(3, size=6000)
    labels = (
        np.random.default_rng(1).random(6000) < true_probabilities[categories]
    ).astype(int)
    features = SparseMatrix(np.arange(6000), categories, np.ones(6000), (6000, 3))
    fitted_model = fit_calibrated(features, labels, np.arange(6000) % 3, 2, l2=0.3)
    assert 1 / (
        1 + np.exp(-fitted_model.weights[0] - fitted_model.intercepts[0])
    ) == pytest.approx(true_probabilities, abs=0.04)


def test_document_quality_scores_every_document(spark):
    scored_by_id = collect_by_key(
        document_quality(spark, get_sample_dir("sf0.001")), "doc_id"
    )
    assert len(scored_by_id) == 200 and not any(
        row["kept"] and row["base_failed"] for row in scored_by_id.values()
    )
