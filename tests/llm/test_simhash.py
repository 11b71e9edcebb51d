from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents,
    make_text,
    read_sample_rows,
    count_full_row_shuffles,
    split_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_query_plan, collect_sorted_rows
from worklens.llm import simhash
from worklens.llm.components import connected_components
from worklens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    simhash_components,
)
from worklens.operators.frames import create_local_df
from worklens.storage.scratch import materialize_counting


def reference_fingerprint(text: str) -> int:
    words = split_words(re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@given(st.text(alphabet="aAbÉé \t\n\xa0"))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_fingerprint_counts_every_shingle_in_long_text():
    text = "again " * 70_000 + make_text(1, 500)
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(
        "again again again"
    )


def test_components_match_brute_force_on_sample_corpus_with_near_duplicates(
    spark, tmp_path
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("documents", "sf0.001")
    }
    texts |= {-1 - doc_id: f"{text} and more" for doc_id, text in texts.items()}
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    )
    assert (
        collect_sorted_rows(
            simhash_components(
                spark, write_corpus(spark, tmp_path, documents=texts.items())
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "max_distance, crowded_above", [(2, 1000), (2, 3), (0, 1), (1, 64), (3, 5)]
)
def test_edges_preserve_components_with_skewed_buckets(
    shuffling_spark, max_distance, crowded_above
):
    rng, fingerprints = random.Random(0), {0, 1 | 1 << 63, 3 << 31}
    for cluster_size in (2, 3, 5, 8, 13, 250):
        centre, bits = rng.getrandbits(64), [
            0,
            31,
            32,
            63,
            *rng.sample(range(1, 31), 8),
            40,
            50,
            60,
        ]
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 7)))
            for _ in range(cluster_size)
        }
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    roots = reference_components(
        signed_fingerprints,
        [
            pair
            for pair in combinations(signed_fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ],
    )
    fingerprints_df = create_local_df(
        shuffling_spark, zip(signed_fingerprints), "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        build_fingerprint_edges(fingerprints_df, max_distance, crowded_above)
    )
    assert (
        all(hamming_distance(*edge) <= max_distance for edge in edges)
        and reference_components(signed_fingerprints, edges) == roots
    )


def test_segments_and_variants_are_not_broadcast_even_for_small_input(
    spark, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df, **conditions):
        plans.append(get_query_plan(df))
        return materialize_counting(df, **conditions)

    monkeypatch.setattr(simhash, "materialize_counting", capture_plan_and_materialize)
    edges_df = build_fingerprint_edges(
        create_local_df(spark, zip([0, 3, 1 | 1 << 40, -1]), "fingerprint bigint")
    )
    assert plans and not any(
        "Broadcast" in plan for plan in [*plans, get_query_plan(edges_df)]
    )
    assert {tuple(sorted(edge)) for edge in collect_sorted_rows(edges_df)} == {
        (0, 3),
        (0, 1 | 1 << 40),
        (3, 1 | 1 << 40),
    }


def test_components_merge_across_tasks(shuffling_spark):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    chain = list(zip(nodes[:149], nodes[1:150]))
    star = [(max(nodes[150:]), node) for node in nodes[150:]]
    edges_df = create_local_df(
        shuffling_spark, [*chain, *star, *star, (None, 1)], "a bigint, b bigint"
    )
    expected = sorted(
        (node, root)
        for node, root in reference_components(nodes, chain + star).items()
        if node != root
    )
    assert (
        collect_sorted_rows(connected_components(edges_df, links_per_task=100))
        == expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(shuffling_spark):
    long_text = make_text(1, 20_000)
    rows = [
        (4, None),
        (2, " "),
        (None, ""),
        *[(5, long_text)] * 3,
        (6, long_text.upper() + " more"),
        (6, make_text(2)),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(shuffling_spark, rows), "fingerprint", "leader"
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df).selectExpr(
            "document.doc_id AS own", "leader.doc_id"
        )
    ) == [
        (None, None),
        (None, 2),
        (2, 2),
        (4, 2),
        *[(5, 5)] * 3,
        (6, 5),
        (6, 6),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and count_full_row_shuffles(deduplicated_df) == 1
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "x"),
        (2, " "),
        (5, long_text),
        (6, make_text(2)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark)).collect() == []
