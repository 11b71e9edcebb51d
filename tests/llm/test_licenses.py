from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import (
    assert_native_plan,
    make_documents,
    max_partition_size,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_sample_dir
from worklens.llm.license_notices import build_standard_notices
from worklens.llm.licenses import (
    document_licenses,
    fit_license_model,
    detect_licenses,
    aggregate_document_licenses,
)

# Synthetic paragraphs that are not in the training set.
HELD_OUT = {
    "The whole project is released under the MIT license, see the file COPYING.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Our photos are licensed under CC BY-SA 4.0, so share them.": "CC-BY-SA",
    "Text licensed under CC BY 4.0.": "CC-BY",
    "THIS ARTICLE IS LICENSED UNDER CC BY-NC-SA 4.0": "CC-BY-NC",
    "The tool is distributed under the terms of the GNU Lesser General Public License.": "LGPL",
    "The server is released under the GNU Affero General Public License v3.": "AGPL",
    "Widget is licensed under the GNU General Public License, version 2 or later.": "GPL",
    "© 2031 Sample Press. All Rights Reserved.": "proprietary",
    "Released under the Frobnicator License.": "unknown",
    "This work is licensed under the Imaginary Public License, version 7.": "unknown",
    "My fishing license was released to me under the bridge.": "unknown",
    "Rights were reserved for all.": "unknown",
    "Komm mit, wir gehen mit dem Hund.": "unknown",
    "An Apache helicopter flew over MIT.": "unknown",
}


@pytest.fixture(scope="module")
def model():
    return fit_license_model()


def test_classifies_held_out_paragraphs(spark, model):
    assert not set(HELD_OUT) & {text for _, text in build_standard_notices()}
    docs = make_documents(spark, enumerate(HELD_OUT))
    licenses_df = aggregate_document_licenses(docs, detect_licenses(docs, model))
    assert collect_sorted_rows(licenses_df, "doc_id", "license") == list(
        enumerate(HELD_OUT.values())
    )


def test_probabilities_match_softmax_and_low_template_similarity_is_unconfirmed(
    spark, model
):
    feature_indices = [
        model.features[ngram] for ngram in ("mit", "license", "mit license")
    ]
    odds = np.exp(
        np.append(
            0,
            model.classifier.weights[:, feature_indices].sum(axis=1)
            + model.classifier.intercepts,
        )
    )
    detection = detect_licenses(
        make_documents(spark, [(1, "zzz\nMIT license")]), model, 1.0, min_similarity=0.9
    ).first()
    assert (detection.paragraph, detection.family, detection.confirmed) == (
        1,
        "MIT",
        False,
    )
    assert detection.probability == pytest.approx(odds[1:].max() / odds.sum(), rel=1e-3)
    assert detection.unknown_probability == pytest.approx(1 / odds.sum(), rel=1e-3)


def test_sample_corpus_licenses_match_substring_search(spark):
    notices = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        (
            row["doc_id"],
            [family for family, notice in notices.items() if notice in row["text"]],
        )
        for row in read_sample_rows("documents")
    ]
    licenses_df = document_licenses(spark, get_sample_dir("sf0.01"))
    assert collect_sorted_rows(licenses_df, "doc_id", "licenses") == sorted(expected)
    assert_native_plan(licenses_df)


def test_handles_edge_case_rows_and_conflicting_columns(shuffling_spark, model):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (1, ""),
        (2, f"{make_text(2, 200_000)} {notice}"),
        *[(None, f"\n{notice}\n{notice}\nAll rights reserved.")] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents(shuffling_spark, rows), "paragraph", "license", "gram", "copies"
    )
    licenses_df = aggregate_document_licenses(docs, detect_licenses(docs, model))
    assert collect_sorted_rows(
        licenses_df, "doc_id", "licenses", "paragraph", "n_notices"
    ) == [
        *[(None, ["MIT", "proprietary"], 1, 3)] * 2,
        *[(1, [], None, 0)] * 2,
        (2, ["MIT"], 0, 1),
    ]
    empty_df = make_documents(shuffling_spark)
    assert (
        aggregate_document_licenses(
            empty_df, detect_licenses(empty_df, model)
        ).collect()
        == []
    )


def test_heavily_duplicated_row_does_not_skew_partitions(spreading_spark, model):
    docs = make_documents(
        spreading_spark,
        [*[(None, "Released under the MIT License.")] * 6000, (1, make_text(1))],
    )
    licenses_df = aggregate_document_licenses(docs, detect_licenses(docs, model))
    assert collect_sorted_rows(licenses_df, "doc_id", "license") == [
        *[(None, "MIT")] * 6000,
        (1, "unknown"),
    ]
    assert max_partition_size(licenses_df.where("n_notices >= 0")) < 3600
