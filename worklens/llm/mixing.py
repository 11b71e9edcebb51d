"""Weighted source mixing on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are randomly permuted for every epoch and concatenated until the source reaches
its target. That stream is split into blocks of equal word count, which are permuted as well. Slot i of
the mix is assigned to the source whose cumulative weight interval contains the i-th golden-ratio point,
and a source's r-th slot gets its r-th block. As a result, any contiguous range of the mix, however
short, stays close to the target proportions.

Planning a mix shuffles only ids and sizes, and no task ranks a whole source. The unpartitioned windows
process just one row per source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from worklens.llm.frames import (
    bucket_bits,
    read_corpus_table,
    document_key,
    int_divide,
    exclusive_cumsum,
    with_offsets,
)
from worklens.operators.lookup import lookup
from worklens.storage.scratch import materialize, materialize_counting

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DEFAULT_WEIGHT_CYCLE = (5, 2, 1)
# The unit interval and the fractional part of the golden ratio, in 64-bit fixed point.
PHASE_MODULUS = Decimal(2**64)
GOLDEN_RATIO_STEP = Decimal(0x9E3779B97F4A7C15)
# Every gap between m golden-ratio points is below 2 / m, so two points per block guarantee each block a slot.
POINTS_PER_BLOCK = 2
# Duplicate rows are counted first, then numbered in runs of at most this size to spread them across tasks.
COPIES_PER_RUN = 128

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `document` is a struct of doc_id, text_hash and source; `copy` indexes duplicate rows.

    `members` has one row per input row: document, copy, size, source_size and target.
    `spans` assigns document spans to slots: slot, position (within the block), document, copy, epoch,
    first_word (zero-based) and words. Slots define the order; a few slot numbers near the end are unused.
    `has_crowds` flags skew: whether any row has more than `COPIES_PER_RUN` copies.
    """

    members: DataFrame
    spans: DataFrame
    has_crowds: bool


def plan_mix(
    docs_df: DataFrame,
    weights: Weights = DEFAULT_WEIGHT_CYCLE,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count from doc_id, text and source, ignoring other columns.

    `weights` is either a mapping from source to weight (0 if omitted) or a sequence that is cycled over
    the sources in code-point order. Null counts as a source and sorts last. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed to the other sources by weight.
    Each source contributes exactly its target, rounded to a word, so at most one of its documents is truncated.

    A word is a run of characters other than ASCII whitespace; null and blank texts have size 0 and are
    never sampled. Rows with duplicate or null ids are treated as ordinary documents. Empty input gives an
    empty mix. The plan depends only on the rows and the seed, not on row order or partitioning.
    """
    word_count = regexp_count(
        coalesce(col("text").cast("string"), lit("")), lit(WORD_PATTERN)
    ).cast("long")
    doc_counts_df = docs_df.groupBy(
        document_key("source").alias("document"), word_count.alias("size")
    ).count()
    runs_df, counts = materialize_counting(
        _split_into_runs(doc_counts_df).repartition("document", "run"),
        crowded=col("run") > 0,
    )
    doc_sizes_df = runs_df.withColumn("origin", struct("document.source"))
    sources_df = materialize(
        _with_block_counts(
            _compute_targets(doc_sizes_df, weights, share, max_epochs), block_words
        )
    )
    members_df = (
        lookup(doc_sizes_df, sources_df, "origin", "inner")
        .withColumn("copy", _explode_range(col("copies")))
        .withColumn("copy", col("run") * COPIES_PER_RUN + col("copy"))
    )
    spans_df = _split_into_blocks(members_df, block_words, seed).join(
        _schedule_blocks(sources_df, seed), ["source_no", "block"]
    )
    return MixPlan(
        members_df.select("document", "copy", "size", "source_size", "target"),
        spans_df.select(
            "slot", "position", "document", "copy", "epoch", "first_word", "words"
        ),
        counts["crowded"] > 0,
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count - 1))


def _split_into_runs(doc_counts_df: DataFrame) -> DataFrame:
    """Split each row's `count` into one row per `run`, each with at most `COPIES_PER_RUN` `copies`."""
    count = col("count")
    runs_df = doc_counts_df.withColumn(
        "run", _explode_range(int_divide(count - 1, COPIES_PER_RUN) + 1)
    )
    copies = least(count - col("run") * COPIES_PER_RUN, lit(COPIES_PER_RUN))
    return runs_df.withColumn("copies", copies).drop("count")


def _source_weight(weights: Weights) -> Column:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("a mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        cases = [
            when(col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    return get(
        lit([float(weight) for weight in weights]), col("source_no") % len(weights)
    )


def _compute_targets(
    doc_sizes_df: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common level, limited to its cap.

    Sources reach their caps in ascending order of cap / weight. Capping any prefix of that order gives
    a candidate level for the remaining sources, and the final level is the maximum of those candidates.
    """
    weight = col("weight")
    cap = col("cap")
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(try_divide(cap, weight), "source_no")
    remaining_words = F.sum("source_size").over(
        global_window
    ) * share - exclusive_cumsum(cap, asc_window)
    desc_window = Window.orderBy(try_divide(cap, weight).desc(), desc("source_no"))
    remaining_weight = F.sum(weight).over(desc_window)
    return (
        doc_sizes_df.groupBy("origin")
        .agg(F.sum(col("size") * col("copies")).alias("source_size"))
        .withColumn(
            "source_no",
            row_number().over(Window.orderBy(asc_nulls_last("origin.source"))) - 1,
        )
        .withColumn("weight", _source_weight(weights))
        .withColumn(
            "cap", when(weight > 0, col("source_size") * max_epochs).otherwise(0)
        )
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .withColumn("target", least(cap, weight * F.max("level").over(global_window)))
        .select("origin", "source_no", "source_size", "target")
    )


def _with_block_counts(sources_df: DataFrame, block_words: int) -> DataFrame:
    return (
        sources_df.withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", int_divide(col("quota") + block_words - 1, block_words))
        .withColumn(
            "blocks_before",
            exclusive_cumsum(col("blocks"), Window.orderBy("source_no")),
        )
    )


def _schedule_blocks(sources_df: DataFrame, seed: int) -> DataFrame:
    """Assign a slot to each (source_no, block), weighting each source by its block count."""
    spark = sources_df.sparkSession
    total_blocks = sources_df.agg(F.sum("blocks")).first()[0] or 0
    bits = bucket_bits(spark)
    bin_width = (total_blocks >> bits) + 1
    point = col("point")
    first = col("blocks_before")
    last = col("blocks_before") + col("blocks") - 1
    # Split the cumulative weights into equal-width bins to turn the range join into an equi-join without skew.
    bins_df = sources_df.where("blocks > 0").withColumn(
        "cell",
        explode(sequence(int_divide(first, bin_width), int_divide(last, bin_width))),
    )

    def with_source(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("cell", int_divide(point, bin_width))
            .join(bins_df, "cell")
            .where(point.between(first, last))
        )

    golden_ratio_point = int_divide(
        (col("id") + 1) * lit(GOLDEN_RATIO_STEP) % lit(PHASE_MODULUS) * total_blocks,
        lit(PHASE_MODULUS),
    )
    points_df = spark.range(POINTS_PER_BLOCK * total_blocks).select(
        col("id").alias("slot"), golden_ratio_point.alias("point")
    )
    slots_df = with_source(points_df).select("source_no", "slot")
    blocks_df = with_source(spark.range(total_blocks).toDF("point")).select(
        "source_no",
        (point - first).alias("block"),
        xxhash64(lit(seed), point).alias("draw"),
    )
    ranked_slots_df = with_offsets(
        slots_df,
        "rank",
        lit(1),
        "source_no",
        int_divide(col("slot"), bin_width),
        "slot",
    )
    ranked_blocks_df = with_offsets(
        blocks_df,
        "rank",
        lit(1),
        "source_no",
        shiftright("draw", 64 - bits),
        "draw",
        "block",
    )
    return ranked_slots_df.join(ranked_blocks_df, ["source_no", "rank"]).select(
        "source_no", "block", "slot"
    )


def _split_into_blocks(members_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each document into spans, one for each block it overlaps in its source's stream."""
    bits = bucket_bits(members_df.sparkSession)
    size = col("size")
    quota = col("quota")
    start = col("start")
    epochs_df = (
        members_df.where((size > 0) & (quota > 0))
        .withColumn(
            "epoch", _explode_range(int_divide(quota - 1, col("source_size")) + 1)
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", "document", "copy"))
        .select("source_no", "quota", "document", "copy", "size", "epoch", "draw")
    )
    bucket = shiftleft("epoch", bits) + shiftright("draw", 64 - bits)
    offsets_df = with_offsets(
        epochs_df, "start", size, "source_no", bucket, "draw", "document", "copy"
    ).where(start < quota)
    end = least(start + size, quota)
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return offsets_df.withColumn(
        "block",
        explode(
            sequence(int_divide(start, block_words), int_divide(end - 1, block_words))
        ),
    ).withColumns(
        {
            "position": span_start - block_start,
            "first_word": span_start - start,
            "words": least(end, block_start + block_words) - span_start,
        }
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return doc_id, size, source_size, target, taken (words sampled over all epochs) and source per input row."""
    sampled_words_df = plan.spans.groupBy("document", "copy").agg(
        F.sum("words").alias("taken")
    )
    joined_df = plan.members.join(
        sampled_words_df, ["document", "copy"], "left"
    ).fillna({"taken": 0})
    return joined_df.select(
        "document.doc_id", "size", "source_size", "target", "taken", "document.source"
    )


def apply_mix(docs_df: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as complete, unchanged rows of `docs_df`, one for each time a document is sampled.

    Rows are sorted by the slot of their first word. A document truncated by its source's target is still
    returned in full. When duplicate rows cause skew, the join is salted by run at the cost of an extra shuffle.
    """
    run = int_divide(col("copy"), COPIES_PER_RUN).alias("run")
    first_spans_df = plan.spans.where("first_word = 0").select(
        "document", run, "slot", "position"
    )
    keyed_df = docs_df.select(
        document_key("source").alias("document"), struct("*").alias("row")
    )
    doc_counts_df = keyed_df.groupBy("document").agg(
        F.first("row").alias("row"), F.count("*").alias("count")
    )
    texts_df, join_keys = (
        (_split_into_runs(doc_counts_df), ["document", "run"])
        if plan.has_crowds
        else (doc_counts_df, ["document"])
    )
    return (
        texts_df.join(first_spans_df, join_keys)
        .orderBy("slot", "position")
        .select("row.*")
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with source weights cycling 5, 2, 1."""
    return count_sampled_words(
        plan_mix(read_corpus_table(spark, corpus_dir, "documents"))
    )
