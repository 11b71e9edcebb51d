from __future__ import annotations

import json
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    make_documents,
    make_junk_text,
    make_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows
from worklens.storage.scratch import materialize

CLEAN_DOCS = [
    (n, make_text(n, 100, lang), lang, "ab"[n >= 10])
    for n, lang in enumerate(["north", "south"] * 20)
]
JUNK_DOCS = [(n, make_junk_text(n), "north", "a") for n in range(100, 120)]
NUMERIC_DOCS = [
    (n, " ".join(map(str, range(n, n + 100))), None, "a") for n in range(200, 206)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (300, CLEAN_DOCS[0][1].replace(" ", "\n", 3), "north", "b"),
    (None, *CLEAN_DOCS[2][1:]),
]
ROWS = [*CLEAN_DOCS, *JUNK_DOCS, *NUMERIC_DOCS, *DUPLICATE_DOCS, (400, None), (401, "")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    labels = [
        (row[0], int(row not in JUNK_DOCS))
        for row in CLEAN_DOCS[:30] + JUNK_DOCS[:15] + NUMERIC_DOCS
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), documents=ROWS, labels=labels
    )


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, folder):
    docs_df = with_conflicting_columns(
        make_documents(spark, ROWS), "kept", "score", "fingerprint", "slot", "token_ids"
    )
    columns, id_counts_per_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder))
        id_counts_per_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    quality_filtered, language_filtered, deduplicated, mixed, encoded = (
        id_counts_per_stage
    )
    assert quality_filtered == Counter(
        row[0] for row in CLEAN_DOCS + NUMERIC_DOCS + DUPLICATE_DOCS
    )
    assert language_filtered == Counter(row[0] for row in CLEAN_DOCS + DUPLICATE_DOCS)
    assert deduplicated == Counter(range(40))
    # Of the 4,000 words, 5/7 are sampled from source a (10 documents) and 2/7 from source b (30 documents).
    assert sorted(mixed[n] for n in range(10)) == [2] + [3] * 9
    assert sorted(mixed[n] for n in range(10, 40)) == [0] * 18 + [1] * 12
    assert encoded == mixed and collect_sorted_rows(
        docs_df.select("round_trip").distinct()
    ) == [(True,)]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(docs_df)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents=[], labels=[])
        ).collect()
        == []
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def make_filter_stage(condition: str):
        return lambda spark, docs_df, sf_dir: docs_df.where(condition)

    def failing_stage(spark, docs_df, sf_dir):
        raise OSError("made-up crash")

    output_dir = str(tmp_path / "stages")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id >= 200")), ("second", failing_stage)],
    )
    with pytest.raises(OSError, match="made-up crash"):
        corpus_pipeline.run_pipeline(spark, folder, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage("doc_id >= 400"))],
    )
    corpus_pipeline.main(["--input", folder, "--output", output_dir])
    assert json.loads(capsys.readouterr().out) == {
        "documents": len(ROWS),
        "first": 9,
        "second": 2,
    }
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_pipeline(spark, str(tmp_path / "another"), output_dir)
