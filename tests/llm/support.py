"""Helpers for building small test corpora. All texts, pages and URLs here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import get_query_plan, get_sample_dir
from worklens.operators.frames import create_local_df
from worklens.statements import load_statements

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}
SYLLABLES = {
    "north": "sk tr un or ald vik fj berg".split(),
    "south": "la mi zo ñe qua ri to pé".split(),
    "east": "да ни ко шу вы ле мо жа".split(),
}


def make_text(seed: int, num_words: int = 120, lang: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_junk_text(seed: int) -> str:
    return " ".join(f"{word.upper()}$$$" for word in make_text(seed).split())


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, name: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Create a DataFrame with the named corpus table's schema, padding missing trailing columns with nulls."""
    num_columns = SCHEMAS[name].count(",") + 1
    return create_local_df(
        spark,
        [(*row, *[None] * (num_columns - len(row))) for row in rows],
        SCHEMAS[name],
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
    return table(spark, "documents", rows)


def write_corpus(
    spark: SparkSession, output_dir: Path, **tables: Iterable[Sequence]
) -> str:
    for name, rows in tables.items():
        pq.write_table(
            table(spark, name, rows).toArrow(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, columns that collide with operator internals, and one whose name needs quoting."""
    default_names = [
        "row",
        "document",
        "size",
        "count",
        "draw",
        "_bucket",
        "_slot",
        "a.b c",
    ]
    return df.withColumns(dict.fromkeys([*default_names, *names], lit("extra")))


def read_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{name}.parquet").to_pylist()


def run_reference_sql_on_pages(query_name: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{corpus_dir}/pages.parquet'")
        return connection.sql(load_statements()[query_name]).to_arrow_table()


def count_full_row_shuffles(df: DataFrame) -> int:
    """Count exchanges that shuffle full rows, either as the `row` struct or as its `first` aggregation buffer."""
    return len(re.findall(r"\) Exchange\nInput .*\b(?:row|first)#", get_query_plan(df)))


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(df))


def max_partition_size(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
