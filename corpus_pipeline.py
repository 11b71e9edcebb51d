"""Build training tokens from raw documents: filter by quality and language, deduplicate, mix and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory, and processes the full output
of the previous stage. The two filters fit their models on that directory's `documents` and `labels` tables.
Every stage except the last returns unmodified rows of `docs` with all of their columns, and returns an empty
result for empty input.

To run as a resumable job: spark-submit corpus_pipeline.py --input CORPUS --output FOLDER
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from worklens.llm.frames import read_corpus_table
from worklens.llm.language import fit_corpus_language_model, keep_identified_documents
from worklens.llm.mixing import apply_mix, plan_mix
from worklens.llm.pieces import load_tokenizer, tokenize_documents
from worklens.llm.quality import fit_corpus_quality_model, keep_good_documents
from worklens.llm.simhash import drop_near_duplicates
from worklens.session import build_session
from worklens.storage.files import Folder, Journal
from worklens.storage.scratch import RollingScratch, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or classified as low quality."""
    return keep_good_documents(docs, fit_corpus_quality_model(spark, sf_dir))


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not identified as one of the corpus languages."""
    return keep_identified_documents(docs, fit_corpus_language_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3x) so each source reaches its target share of words."""
    return apply_mix(docs, plan_mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs and check that they decode to the original text."""
    return tokenize_documents(docs, load_tokenizer())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`.

    Each result is materialized as Parquet in the shared directory and deleted once the next one is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = RollingScratch()
    for _, stage in STAGES:
        with scratch.step():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Write each stage's result to `output/<stage name>` and return the row counts.

    Stage outputs are committed atomically and completed stages are skipped, so an interrupted run
    resumes where it stopped. Raises ValueError if `output` was initialized for a different corpus directory.
    """
    output_dir = Folder(spark, output)
    corpus_path = Folder(spark, sf_dir).path
    origin_journal = Journal(output_dir, "origin")
    origin_journal.update(
        lambda _, existing: None if existing else {"corpus": corpus_path}
    )
    if (recorded_path := origin_journal.latest()[1]["corpus"]) != corpus_path:
        raise ValueError(f"{output_dir.path} holds the stages of {recorded_path}")
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = RollingScratch()
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        if not output_dir.has(name):
            staging_dir = output_dir.reserve(label=f"_{name}-")
            with scratch.step():
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.claim(name)
        docs = spark.read.parquet(f"{output_dir.path}/{name}")
        row_counts[name] = docs.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    print(
        json.dumps(
            run_pipeline(
                SparkSession.getActiveSession() or build_session(),
                args.input,
                args.output,
            )
        )
    )


if __name__ == "__main__":
    main()
