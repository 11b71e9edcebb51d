"""License notice detection by paragraph classification and template matching, using only DataFrame functions.

The classifier is a multinomial logistic regression on a paragraph's word unigrams and bigrams. Its
baseline class, `unknown`, covers ordinary prose and licenses it was not trained to recognize, and is
calibrated on held-out notices. The model is a small table that is broadcast joined to every n-gram of
every paragraph, so only the ids of matching features are shuffled.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    explode_outer,
    inline_outer,
    lit,
    lower,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
)

from worklens.llm.frames import read_corpus_table, document_key, literal_frame
from worklens.llm.license_notices import UNKNOWN, build_standard_notices
from worklens.llm.logistic import NUM_FOLDS, LinearModel, SparseMatrix, fit_calibrated
from worklens.operators.lookup import lookup
from worklens.storage.scratch import materialize

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
# English stop words. N-grams that consist only of these are excluded from the features.
STOP_WORDS = frozenset(
    "a an and any are as at be by can for from in is it may not of on or that the this to was with you".split()
)
VARIANTS_PER_NOTICE = 3
NOISE_WORD_COUNT = 12


@dataclass(frozen=True)
class LicenseModel:
    """The n-gram vocabulary, the classifier, and the templates for each license family.

    A template is a list of (feature id, normalized weight) pairs. An n-gram is weighted inversely to the
    number of families that use it, so a license name counts far more than the boilerplate around it.
    """

    features: Mapping[str, int]
    classifier: LinearModel
    templates: Mapping[str, Sequence[Sequence[tuple[int, float]]]]


def fit_license_model(
    notices: Sequence[tuple[str, str]] | None = None, l2: float = 3e-5, seed: int = 0
) -> LicenseModel:
    """Fit a model on (family, text) pairs (default: the standard notices), which also serve as the templates.

    Each notice is augmented with noise words from the `unknown` examples to simulate a surrounding
    paragraph. The model size depends only on the notices, never on the corpus.
    """
    tokenized = [
        (family, _extract_words(text))
        for family, text in (build_standard_notices() if notices is None else notices)
    ]
    families = sorted({family for family, _ in tokenized} - {UNKNOWN})
    if not families:
        raise ValueError("the notices name no licence family")
    vocab = {
        ngram: i
        for i, ngram in enumerate(
            sorted(
                {ngram for _, words in tokenized for ngram in _extract_ngrams(words)}
            )
        )
    }

    def encode(words: list[str]) -> list[int]:
        return sorted(
            {vocab[ngram] for ngram in _extract_ngrams(words) if ngram in vocab}
        )

    noise_words = sorted(
        {word for family, words in tokenized if family == UNKNOWN for word in words}
    )
    rng, examples = random.Random(seed), []
    for notice_idx, (family, words) in enumerate(tokenized):
        for variant in range(VARIANTS_PER_NOTICE):
            noise = (
                rng.choices(noise_words, k=rng.randint(1, NOISE_WORD_COUNT))
                if variant and noise_words
                else []
            )
            examples.append(
                (
                    encode(words + noise),
                    [UNKNOWN, *families].index(family),
                    notice_idx % NUM_FOLDS,
                )
            )
        examples.append((encode(noise), 0, notice_idx % NUM_FOLDS))
    feature_ids, labels, folds = zip(*examples)
    rows = np.repeat(np.arange(len(feature_ids)), [len(ids) for ids in feature_ids])
    matrix = SparseMatrix(
        rows,
        np.fromiter(chain(*feature_ids), np.intp),
        np.ones(len(rows)),
        (len(feature_ids), len(vocab)),
    )
    family_counts = Counter(
        feature
        for _, feature in {
            (family, i) for family, words in tokenized for i in encode(words)
        }
    )

    def build_template(words: list[str]) -> list[tuple[int, float]]:
        total_weight = sum(1 / family_counts[feature] for feature in encode(words))
        return [
            (feature, round(1 / family_counts[feature] / total_weight, 6))
            for feature in encode(words)
        ]

    return LicenseModel(
        vocab,
        fit_calibrated(
            matrix, np.array(labels), np.array(folds), len(families) + 1, l2
        ),
        {
            name: [
                build_template(words) for family, words in tokenized if family == name
            ]
            for name in families
        },
    )


def _extract_words(text: str) -> list[str]:
    return [word for word in regex.split(WORD_SEPARATOR_PATTERN, text.lower()) if word]


def _extract_ngrams(words: list[str]) -> list[str]:
    return [
        " ".join(ngram)
        for ngram in chain(zip(words), pairwise(words))
        if not STOP_WORDS.issuperset(ngram)
    ]


def detect_licenses(
    docs_df: DataFrame,
    model: LicenseModel,
    max_unknown_probability: float = 0.5,
    min_similarity: float = 0.7,
    paragraph_separator: str = "\n",
) -> DataFrame:
    """Return a row for each paragraph of the full `text` with an `unknown` probability below `max_unknown_probability`.

    Columns: `document` (a struct of doc_id and text_hash), `paragraph` (zero-based), the most likely
    `family` (first by name on ties), its `probability`, `unknown_probability`, `similarity` (the highest
    weighted containment of any of the family's templates in the paragraph) and `confirmed`.

    `paragraph_separator` is a regex; for hard-wrapped text, pass one that matches a blank line. Null and
    empty texts produce no detections, rows are deduplicated by id and text, and other columns are ignored.
    """
    spark = docs_df.sparkSession
    templates_df = literal_frame(
        spark,
        [
            (i, family, templates)
            for i, (family, templates) in enumerate(model.templates.items(), 1)
        ],
        "family_no bigint, family string, templates array<array<array<double>>>",
    )
    return (
        _classify_paragraphs(
            _extract_paragraph_features(docs_df, model, paragraph_separator), model
        )
        .where(col("unknown_probability") < max_unknown_probability)
        .join(broadcast(templates_df), "family_no")
        .withColumn(
            "similarity",
            F.round(array_max(transform("templates", _containment_score)), 4),
        )
        .select(
            "document",
            "paragraph",
            "family",
            "probability",
            "unknown_probability",
            "similarity",
        )
        .withColumn("confirmed", col("similarity") >= min_similarity)
    )


def _containment_score(template: Column) -> Column:
    matched_ngrams = F.filter(
        template, lambda ngram: array_contains("features", ngram[0].cast("int"))
    )
    return aggregate(matched_ngrams, lit(0.0), lambda acc, ngram: acc + ngram[1])


def _extract_paragraph_features(
    docs_df: DataFrame, model: LicenseModel, paragraph_separator: str
) -> DataFrame:
    """Return the feature ids in each paragraph. Paragraphs with none are implicitly `unknown` and are omitted."""
    vocab_df = literal_frame(
        docs_df.sparkSession, model.features.items(), "gram string, feature int"
    )
    paragraphs_df = docs_df.select(
        document_key().alias("document"), col("text").cast("string")
    ).select(
        "document",
        posexplode(split("text", paragraph_separator)).alias("paragraph", "content"),
    )
    next_words = F.slice("word", 2, size("word")).alias("following")
    # The outer generators stop Spark from splitting each paragraph a second time just to check that it has words.
    ngrams_df = (
        paragraphs_df.withColumn(
            "word", split(lower("content"), WORD_SEPARATOR_PATTERN)
        )
        .select("document", "paragraph", inline_outer(arrays_zip("word", next_words)))
        .withColumn(
            "gram", explode_outer(array("word", concat("word", lit(" "), "following")))
        )
    )
    matched_df = ngrams_df.join(broadcast(vocab_df), "gram")
    return matched_df.groupBy("document", "paragraph").agg(
        array_sort(collect_set("feature")).alias("features")
    )


def _classify_paragraphs(paragraphs_df: DataFrame, model: LicenseModel) -> DataFrame:
    weight_rows = enumerate(model.classifier.weights.T.round(4).tolist())
    weights_df = literal_frame(
        paragraphs_df.sparkSession, weight_rows, "feature int, weights array<double>"
    )
    margins = [
        F.sum(col("weights")[i]) + bias
        for i, bias in enumerate(model.classifier.intercepts.tolist())
    ]
    max_margin = col("best")
    # Softmax denominator, shifted by the top family's margin. The margin of `unknown` is zero.
    denominator = aggregate(
        "margins", exp(-max_margin), lambda acc, margin: acc + exp(margin - max_margin)
    )
    return (
        paragraphs_df.select(
            "document", "paragraph", explode("features").alias("feature")
        )
        .join(broadcast(weights_df), "feature")
        .groupBy("document", "paragraph")
        .agg(
            collect_list("feature").alias("features"), array(*margins).alias("margins")
        )
        .withColumn("best", array_max("margins"))
        .withColumns(
            {
                "family_no": array_position("margins", max_margin),
                "probability": 1 / denominator,
            }
        )
        .withColumn(
            "unknown_probability",
            1 / aggregate("margins", lit(1.0), lambda acc, m: acc + exp(m)),
        )
    )


def aggregate_document_licenses(
    docs_df: DataFrame, detections_df: DataFrame
) -> DataFrame:
    """Return doc_id, the confirmed `licenses` sorted by name, and the top match for each row of `docs_df`.

    `license` is the most probable confirmed family, with its `paragraph`, `probability` and `similarity`.
    Without a confirmed notice it is `unknown` and those columns are null. `n_notices` and `n_unconfirmed`
    count paragraphs. Duplicate rows are preserved, and skewed keys are salted in the join.
    """
    is_confirmed = col("confirmed")
    rank_key = struct(
        "probability",
        (-col("paragraph")).alias("earliness"),
        "paragraph",
        "family",
        "similarity",
    )
    summaries_df = detections_df.groupBy("document").agg(
        array_sort(collect_set(when(is_confirmed, col("family")))).alias("licenses"),
        F.max(when(is_confirmed, rank_key)).alias("surest"),
        count_if(is_confirmed).alias("n_notices"),
        count_if(~is_confirmed).alias("n_unconfirmed"),
    )
    keys_df = materialize(docs_df.select(document_key().alias("document")))
    return lookup(keys_df, summaries_df, "document").select(
        "document.doc_id",
        coalesce("surest.family", lit(UNKNOWN)).alias("license"),
        coalesce("licenses", array()).alias("licenses"),
        "surest.paragraph",
        "surest.probability",
        "surest.similarity",
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("n_notices", "n_unconfirmed")
        ],
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the license families detected in each document."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    return aggregate_document_licenses(
        docs_df, detect_licenses(docs_df, fit_license_model())
    )
