from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.support import (
    assert_native_plan,
    make_documents,
    max_partition_size,
    make_text,
    read_sample_rows,
    split_words,
    with_conflicting_columns,
)
from tests.support import (
    collect_sorted_rows,
    get_sample_dir,
    create_session_with_options,
)
from worklens.llm.mixing import apply_mix, plan_mix, source_mix, count_sampled_words

BALANCED_DOCS = [(n, make_text(n, 10 + n % 7), None, "abc"[n % 3]) for n in range(600)]


def reference_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * source_sizes[source]
        ]
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(result_df, input_rows: list[tuple]) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in input_rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    actual_rows = result_df.collect()
    assert Counter(row[:2] for row in actual_rows) == Counter(
        (row[0], len(split_words(row[1]))) for row in input_rows
    )
    for row in actual_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        full_epochs = int(row.target // row.source_size) if row.size else 0
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_sample_corpus_mix_meets_targets(spark):
    result_df = source_mix(spark, get_sample_dir("sf0.01"))
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_sample_rows("documents")
    ]
    assert_meets_targets(result_df, rows)
    assert_native_plan(result_df)


def test_upsampling_caps_cascade_with_edge_case_rows(shuffling_spark):
    rows = [
        (1, "one two", None, "Z"),
        (2, make_text(2, 200_000), None, "a"),
        (3, make_text(3, 9000), None, "é"),
        (4, None, None, "\uff5e"),
        (5, " \n", None, "😀"),
        *[(6, "thrice\xa0the same", None, None)] * 3,
        (6, "another text", None, None),
        (None, make_text(7), None, ""),
    ]
    docs = with_conflicting_columns(
        make_documents(shuffling_spark, rows), "target", "copies", "origin"
    )
    assert_meets_targets(count_sampled_words(plan_mix(docs)), rows)


def test_blocks_have_equal_size_and_sliding_windows_preserve_source_proportions(spark):
    spans_df = plan_mix(make_documents(spark, BALANCED_DOCS), block_words=8).spans
    span_rows = collect_sorted_rows(
        spans_df, "slot", "position", "document.source", "words"
    )
    block_sizes = Counter()
    for slot, position, source, length in span_rows:
        assert position == block_sizes[slot, source]
        block_sizes[slot, source] += length
    assert (
        len({slot for slot, _ in block_sizes}) == len(block_sizes)
        and sum(size != 8 for size in block_sizes.values()) <= 3
    )
    source_order = [source for _, source in block_sizes]
    for start in range(len(source_order) - 48):
        window_counts = Counter(source_order[start : start + 48])
        assert all(
            abs(window_counts[source] - 6 * weight) <= 3
            for source, weight in zip("abc", (5, 2, 1))
        )


def test_mix_plan_depends_on_seed_but_not_partitioning(spark):
    def collect_spans(docs, seed):
        return collect_sorted_rows(
            plan_mix(docs, block_words=64, seed=seed).spans,
            "slot",
            "position",
            "document.doc_id",
        )

    repartitioned_df = make_documents(
        create_session_with_options(spark, {"spark.sql.shuffle.partitions": "13"}),
        BALANCED_DOCS[::-1],
    ).repartition(5)
    assert (
        collect_spans(make_documents(spark, BALANCED_DOCS), 0)
        == collect_spans(repartitioned_df, 0)
        != collect_spans(repartitioned_df, 1)
    )


def test_explicit_weights_upsample_and_drop_whole_rows(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (2, None, None, None),
        (3, make_text(3), None, "unnamed"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "slot", "position")
    mixed_df = apply_mix(docs, plan_mix(docs, {None: 1, "absent": 4}))
    assert (
        mixed_df.columns == docs.columns
        and collect_sorted_rows(mixed_df)
        == collect_sorted_rows(docs.where("doc_id = 1")) * 3
    )


def test_heavily_duplicated_row_is_numbered_without_partition_skew(spreading_spark):
    docs = make_documents(
        spreading_spark,
        [*[(None, "same again", None, "a")] * 6000, (1, "another text", None, "a")],
    )
    mix_plan = plan_mix(docs, share=2)
    assert collect_sorted_rows(
        mix_plan.members.where("document.doc_id IS NULL"), "copy"
    ) == list(zip(range(6000)))
    assert max_partition_size(mix_plan.members) < 3600
    assert Counter(row.doc_id for row in apply_mix(docs, mix_plan).collect()) == {
        None: 12_000,
        1: 2,
    }


def test_empty_input_returns_empty_mix(spark):
    mix_plan = plan_mix(make_documents(spark))
    assert (
        count_sampled_words(mix_plan).collect()
        == apply_mix(make_documents(spark), mix_plan).collect()
        == []
    )
