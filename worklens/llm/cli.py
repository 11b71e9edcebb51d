"""Command line: python -m worklens.llm COMMAND --input PATH --output NEW_FOLDER.

Tables are read and written as Parquet, so one command's output can be the next one's input.
"""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, struct

from worklens.llm import (
    language,
    licenses,
    mixing,
    neighbours,
    pieces,
    quality,
    revisits,
    sharding,
    simhash,
    urls,
)
from worklens.llm.warc import read_archives, write_archives
from worklens.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="worklens.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[SparkSession, Namespace], None], given: str
    ) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.add_argument("--input", required=True, help=given)
        sub.add_argument(
            "--output", required=True, help="a folder that doesn't exist yet"
        )
        sub.set_defaults(command=command)
        return sub

    sub = add(filter_quality, "table with doc_id and text")
    sub.add_argument(
        "--labels", required=True, help="table with doc_id and quality (1 good, 0 bad)"
    )
    sub.add_argument("--min-words", type=int, default=quality.Thresholds.min_words)
    sub.add_argument(
        "--keep-from",
        type=float,
        default=quality.Thresholds.keep_from,
        help="least probability to keep",
    )

    sub = add(filter_language, "table with text")
    sub.add_argument(
        "--learn-from", help="table with text and lang; default: the input"
    )
    sub.add_argument(
        "--languages", nargs="+", help="those to keep; default: all that are learned"
    )

    add(scan_licenses, "table with doc_id and text")

    sub = add(filter_urls, "table with url")
    sub.add_argument("--rules", required=True, help="CSV with the header rule,verdict")
    sub.add_argument(
        "--default",
        choices=["allow", "block"],
        default="allow",
        help="verdict where no rule fits",
    )

    sub = add(deduplicate, "table with doc_id and text")
    sub.add_argument("--shingle-words", type=int, default=3)
    sub.add_argument(
        "--max-distance",
        type=int,
        default=2,
        choices=range(simhash.MAX_HAMMING_DISTANCE + 1),
    )

    sub = add(deduplicate_archives, "folder of .warc and .warc.gz files")
    sub.add_argument(
        "--min-bytes",
        type=int,
        default=1000,
        help="smaller payloads are stored each time",
    )

    sub = add(find_neighbours, "table with vec_id and embedding")
    sub.add_argument("--queries", required=True, help="table with vec_id and embedding")
    sub.add_argument("-k", type=int, default=5, help="neighbours for each query")
    sub.add_argument("--recall", type=float, default=0.95)

    sub = add(mix, "table with doc_id, text and source")
    sub.add_argument(
        "--weights",
        required=True,
        nargs="+",
        type=_named_weight,
        metavar="SOURCE=WEIGHT",
    )
    sub.add_argument(
        "--share",
        type=float,
        default=1.0,
        help="size of the mix as a multiple of the input's words",
    )
    sub.add_argument("--max-epochs", type=int, default=3)
    sub.add_argument("--seed", type=int, default=0)

    sub = add(shard, "any table")
    sub.add_argument("--shards", required=True, type=int)
    sub.add_argument("--seed", type=int, default=0)

    sub = add(tokenize, "table with doc_id and text")
    sub.add_argument(
        "--model",
        help=f"SentencePiece model file; default: {pieces.DEFAULT_MODEL} in TOKENIZER_DIR",
    )
    return parser


def filter_quality(spark: SparkSession, options: Namespace) -> None:
    """Keep the documents that pass the rules and a classifier learned from the labels."""
    docs = spark.read.parquet(options.input)
    model = quality.fit_quality_model(docs, spark.read.parquet(options.labels))
    thresholds = quality.Thresholds(
        min_words=options.min_words, keep_from=options.keep_from
    )
    quality.keep_good_documents(docs, model, thresholds).write.parquet(options.output)


def filter_language(spark: SparkSession, options: Namespace) -> None:
    """Keep the documents that are recognised as one of the wanted languages."""
    model = language.fit_language_model(
        spark.read.parquet(options.learn_from or options.input)
    )
    kept = language.keep_identified_documents(
        spark.read.parquet(options.input), model, languages=options.languages
    )
    kept.write.parquet(options.output)


def scan_licenses(spark: SparkSession, options: Namespace) -> None:
    """List the licence families whose notices each document carries."""
    docs = spark.read.parquet(options.input)
    findings = licenses.detect_licenses(docs, licenses.fit_license_model())
    licenses.aggregate_document_licenses(docs, findings).write.parquet(options.output)


def filter_urls(spark: SparkSession, options: Namespace) -> None:
    """Keep the pages whose url the rules allow."""
    index = urls.build_rule_index(spark.read.csv(options.rules, header=True))
    pages = spark.read.parquet(options.input).select("url", struct("*").alias("row"))
    allowed = urls.classify_urls(pages, index, options.default).where(
        col("verdict") == "allow"
    )
    allowed.select("row.*").write.parquet(options.output)


def deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Keep one document of each group of copies and near copies."""
    docs = spark.read.parquet(options.input)
    simhash.drop_near_duplicates(
        docs, options.shingle_words, options.max_distance
    ).write.parquet(options.output)


def deduplicate_archives(spark: SparkSession, options: Namespace) -> None:
    """Write the responses of web archives anew, with revisit records in place of repeated payloads."""
    records = revisits.deduplicate_records(
        read_archives(spark, options.input), options.min_bytes
    )
    write_archives(records, options.output)


def find_neighbours(spark: SparkSession, options: Namespace) -> None:
    """List the vectors that are nearest to each query by cosine."""
    queries = spark.read.parquet(options.queries)
    vectors = spark.read.parquet(options.input)
    neighbours.nearest_neighbours(
        queries, vectors, options.k, options.recall
    ).write.parquet(options.output)


def mix(spark: SparkSession, options: Namespace) -> None:
    """Leave out or repeat documents until each source has its share of the words."""
    docs = spark.read.parquet(options.input)
    plan = mixing.plan_mix(
        docs,
        dict(options.weights),
        options.share,
        options.max_epochs,
        seed=options.seed,
    )
    mixing.apply_mix(docs, plan).write.parquet(options.output)


def shard(spark: SparkSession, options: Namespace) -> None:
    """Shuffle the rows uniformly into shards of equal row counts."""
    sharded = sharding.shuffle_into_shards(
        spark.read.parquet(options.input), options.shards, options.seed
    )
    sharding.write_shards(sharded, options.output)


def tokenize(spark: SparkSession, options: Namespace) -> None:
    """Turn each document into SentencePiece ids."""
    tokenizer = pieces.load_tokenizer(options.model)
    pieces.tokenize_documents(
        spark.read.parquet(options.input), tokenizer
    ).write.parquet(options.output)


def _named_weight(text: str) -> tuple[str, float]:
    source, separator, weight = text.rpartition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form SOURCE=WEIGHT")
    return source, float(weight)
