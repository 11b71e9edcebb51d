from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import make_junk_text, make_text, write_corpus
from tests.support import collect_sorted_rows
from worklens.llm.cli import main
from worklens.llm.revisits import build_response_records
from worklens.llm.warc import read_archives, write_archives

CLEAN_DOCS = [
    (n, make_text(n, 100, lang), lang, "ab"[n >= 10])
    for n, lang in enumerate(["north", "south"] * 10)
]
JUNK_DOCS = [(n, make_junk_text(n), "north", "a") for n in range(100, 110)]
# A synthetic license notice, too short to pass the quality filter.
LICENSE_DOC = (200, "Licensed under the Apache License, Version 2.0", None, "a")
PAGES = [
    (1, "http://a.example/", "x" * 2000),
    (2, "http://b.example/", "x" * 2000),
    (3, None, None),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[*CLEAN_DOCS, *JUNK_DOCS, LICENSE_DOC, (300, *CLEAN_DOCS[0][1:])],
        labels=[(row[0], int(row in CLEAN_DOCS)) for row in CLEAN_DOCS + JUNK_DOCS],
        pages=PAGES,
        embeddings=[(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])],
    )


@pytest.fixture
def run(tmp_path):
    def run_command(command: str, input_path: str, *options: str) -> str:
        main(
            [
                command,
                "--input",
                input_path,
                "--output",
                str(tmp_path / command),
                *options,
            ]
        )
        return str(tmp_path / command)

    return run_command


def test_commands_chain_from_documents_to_token_shards(spark, corpus, run):
    filtered_path = run(
        "filter-quality",
        f"{corpus}/documents.parquet",
        "--labels",
        f"{corpus}/labels.parquet",
    )
    deduplicated_path = run(
        "deduplicate", run("filter-language", filtered_path, "--languages", "north")
    )
    assert collect_sorted_rows(spark.read.parquet(deduplicated_path)) == CLEAN_DOCS[::2]
    tokens_path = run(
        "tokenize", run("mix", deduplicated_path, "--weights", "a=1", "b=0")
    )
    sharded_rows = spark.read.parquet(
        run("shard", tokens_path, "--shards", "2")
    ).collect()
    assert Counter(row.doc_id for row in sharded_rows) == dict.fromkeys(
        range(0, 10, 2), 2
    )
    assert Counter(row.shard for row in sharded_rows if row.round_trip) == {0: 5, 1: 5}


def test_filter_urls_applies_rules_file_and_does_not_overwrite_output(
    spark, corpus, run, tmp_path
):
    (tmp_path / "rules.csv").write_text(
        "rule,verdict\nexample,allow\nb.example,block\n"
    )
    args = (
        "filter-urls",
        f"{corpus}/pages.parquet",
        "--rules",
        str(tmp_path / "rules.csv"),
    )
    allowed_path = run(*args, "--default", "block")
    with pytest.raises(AnalysisException, match="already exists"):
        run(*args)
    assert collect_sorted_rows(spark.read.parquet(allowed_path)) == PAGES[:1]


def test_deduplicate_archives_writes_revisit_records(spark, corpus, run, tmp_path):
    records = build_response_records(
        spark.read.parquet(f"{corpus}/pages.parquet"), datetime(2026, 1, 1, tzinfo=UTC)
    )
    write_archives(records, str(tmp_path / "crawl"))
    deduplicated_df = read_archives(
        spark, run("deduplicate-archives", str(tmp_path / "crawl"))
    )
    assert collect_sorted_rows(deduplicated_df, "page_id", "record_type") == [
        (1, "revisit"),
        (2, "response"),
        (3, "response"),
    ]


def test_scan_licenses_and_find_neighbours_write_expected_rows(spark, corpus, run):
    licenses_df = spark.read.parquet(
        run("scan-licenses", f"{corpus}/documents.parquet")
    )
    assert collect_sorted_rows(licenses_df.where("n_notices > 0"), "doc_id") == [(200,)]
    embeddings_path = f"{corpus}/embeddings.parquet"
    neighbours_df = spark.read.parquet(
        run("find-neighbours", embeddings_path, "--queries", embeddings_path, "-k", "1")
    )
    assert collect_sorted_rows(neighbours_df, "query_id", "vec_id") == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]


@pytest.mark.parametrize("weight", ["5", "web=much"])
def test_rejects_malformed_weight(run, weight):
    with pytest.raises(SystemExit, match="2"):
        run("mix", "documents", "--weights", weight)
