"""Allow and block rules for URLs, looked up in a memory-mapped array of sorted 64-bit digests.

Spark sorts the rules by XXH64 digest and writes them as Arrow files. Each executor fetches the files
once and its Python workers memory-map them, so millions of rules are stored once per machine and never
parsed. Each batch of URLs is probed with one vectorized binary search. Every hit is checked against the
stored rule, so hash collisions cannot change a verdict. The URLs are not shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    regexp_extract,
    shiftright,
    substring_index,
    translate,
    when,
    xxhash64,
)

from worklens.llm.frames import read_corpus_table, literal_frame, write_binary_files
from worklens.storage.scratch import create_scratch_folder

# Must match the seed of Spark's xxhash64.
HASH_SEED = 42
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# Fixed overhead per rule: digest, string offset and verdict.
BYTES_PER_RULE = 13
SEGMENT_BYTES = 64 * 2**20
PROBE_BATCH_SIZE = 2**16
MATCH_TYPE = pa.struct([("rule", pa.string()), ("blocks", pa.bool_())])

# Policy for the sample crawl. Each rule is a host (including its subdomains) followed by a path prefix.
CRAWL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


@dataclass(frozen=True)
class RuleIndex:
    """Segment file names (range-partitioned by digest) and the host and path lengths that bound candidate rules."""

    segments: Sequence[str]
    longest_host: int
    path_lengths: Sequence[int]
    digest_bits: int

    def best_matches(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        segments = [
            pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name))).read_next_batch()
            for name in self.segments
        ]
        matches: list[tuple[str, bool] | None] = [None] * len(hosts)
        probes = self._probes(hosts.to_pylist(), paths.to_pylist())
        while batch := list(islice(probes, PROBE_BATCH_SIZE)):
            rows, rules = zip(*batch)
            digests = np.fromiter(
                map(xxhash.xxh64_intdigest, map(str.encode, rules), repeat(HASH_SEED)),
                np.uint64,
            )
            keys, rule_array = digests.view(np.int64) >> (
                64 - self.digest_bits
            ), pa.array(rules)
            for probe, is_blocked in sorted(
                hit
                for segment in segments
                for hit in _probe_segment(segment, keys, rule_array)
            ):
                row, rule = rows[probe], rules[probe]
                if matches[row] is None or len(rule) > len(matches[row][0]):
                    matches[row] = (rule, is_blocked)
        return pa.array(matches, MATCH_TYPE)

    def _probes(self, hosts: list[str], paths: list[str]) -> Iterator[tuple[int, str]]:
        """Yield (row index, candidate rule) for every rule that could match a row, longest host first."""
        for row, (host, path) in enumerate(zip(hosts, paths)):
            prefixes = [
                path[:length] for length in self.path_lengths if length <= len(path)
            ]
            domain = f".{host}"[-self.longest_host - 1 :]
            while domain := domain.partition(".")[2]:
                yield from ((row, domain + prefix) for prefix in prefixes)


def _probe_segment(
    segment: pa.RecordBatch, keys: np.ndarray, rules: pa.Array
) -> Iterator[tuple[int, bool]]:
    """Yield (probe index, block flag) for each candidate rule found in the segment."""
    digests = segment["digest"].to_numpy()
    probes = np.flatnonzero((keys >= digests[0]) & (keys <= digests[-1]))
    positions = np.searchsorted(digests, keys[probes])
    while len(probes):
        is_hit = (positions < len(digests)) & (
            digests.take(positions, mode="clip") == keys[probes]
        )
        probes = probes[is_hit]
        positions = positions[is_hit]
        is_match = pc.equal(
            segment["rule"].take(positions), rules.take(probes)
        ).to_numpy(zero_copy_only=False)
        yield from zip(
            probes[is_match].tolist(),
            segment["blocks"].take(positions[is_match]).to_pylist(),
        )
        probes = probes[~is_match]
        positions = positions[~is_match] + 1


def build_rule_index(
    rules: DataFrame, max_bytes: int = 2**32, digest_bits: int = 64
) -> RuleIndex:
    """Indexes the columns `rule` (such as `example.com/en/`, or a bare host) and `verdict` for this application.

    Hosts are lower-cased. Rows without a host, or whose verdict isn't `allow` or `block`, are ignored,
    and a rule that is given both ways blocks. Every executor stores the index on its disk, so one above
    `max_bytes` is refused. Fewer `digest_bits` cause collisions, but change no verdict.
    """
    spark = rules.sparkSession
    rule_text = col("rule").cast("string")
    host = _lower_ascii(substring_index(rule_text, "/", 1))
    path = regexp_extract(rule_text, "(?s)/.*", 0)
    valid_rules = rules.where((host != "") & col("verdict").isin("allow", "block"))
    total_bytes, longest_host, path_lengths = valid_rules.agg(
        F.sum(octet_length(rule_text) + BYTES_PER_RULE),
        F.max(F.length(host)),
        collect_set(F.length(path)),
    ).first()
    if not total_bytes:
        return RuleIndex([], 0, [], digest_bits)
    if total_bytes > max_bytes:
        raise ValueError(f"the rules take {total_bytes} bytes, more than max_bytes")
    segments = (
        valid_rules.groupBy(concat(host, path).alias("rule"))
        .agg(bool_or(col("verdict") == "block").alias("blocks"))
        .withColumn("digest", shiftright(xxhash64("rule"), 64 - digest_bits))
        .repartitionByRange(ceil(total_bytes / SEGMENT_BYTES), "digest")
        .sortWithinPartitions("digest", "rule")
        .mapInArrow(_serialize_segment, "segment binary")
    )
    files = write_binary_files(
        segments,
        f"{create_scratch_folder(spark, 'url-rules')}/index",
        ".arrows",
        blobs_per_file=1,
    )
    for file in files:
        spark.sparkContext.addFile(file)
    return RuleIndex(
        [file.rpartition("/")[2] for file in files],
        longest_host,
        sorted(path_lengths),
        digest_bits,
    )


def _serialize_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, partition_batches[0].schema) as writer:
            writer.write_batch(pa.concat_batches(partition_batches))
        yield pa.record_batch({"segment": [sink.getvalue().to_pybytes()]})


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns for each `url`, replacing any columns with those names.

    The host runs from the first `://` to `/`, `?` or `#`, so it includes any port or user info, and is
    ASCII-lowercased. The path ends at `?` or `#`. Both are empty if the URL is null or has no `://`.

    A rule matches its host and all subdomains by path prefix. The longest match takes precedence, with
    ties broken by the longer host. If no rule matches, `rule` is null and the verdict is `default`.
    Rows are classified independently, so duplicates are preserved.
    """

    @arrow_udf("rule string, blocks boolean")
    def find_best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return index.best_matches(hosts, paths)

    url = coalesce(col("url").cast("string"), lit(""))
    url_parts = {
        "host": _lower_ascii(regexp_extract(url, URL_PARTS_PATTERN, 1)),
        "path": regexp_extract(url, URL_PARTS_PATTERN, 2),
    }
    match = find_best_match("host", "path")
    verdict = (
        when(match["blocks"], "block")
        .when(~match["blocks"], "allow")
        .otherwise(default)
    )
    return pages.withColumns(url_parts).withColumns(
        {"rule": match["rule"], "verdict": verdict}
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict and matching rule under the crawl policy. Unmatched pages are allowed."""
    index = build_rule_index(
        literal_frame(spark, CRAWL_RULES, "rule string, verdict string")
    )
    return classify_urls(read_corpus_table(spark, folder, "pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )
