"""SentencePiece encoding and decoding of a text column, without a shuffle.

Unigram models produce the same ids as SentencePiece. BPE models store merge ranks rather than log
scores, so their pieces are scored by rank using Zipf's law. The resulting ids are valid for the
vocabulary and decode to the same text, but may differ from those produced by BPE merging.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    is_valid_utf8,
    lit,
    make_valid_utf8,
)
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from worklens.llm.frames import read_corpus_table
from worklens.llm.trie import DoubleArrayTrie
from worklens.llm.unigram import Unigram, apply_in_slices

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10

PieceType = ModelProto.SentencePiece


@dataclass(frozen=True)
class Tokenizer:
    """A SentencePiece vocabulary with an optional text normalizer."""

    pieces: Unigram
    normalizer: SentencePieceProcessor | None

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.normalizer:
            normalized = [
                text and self.normalizer.normalize(text).replace(SPACE_MARKER, " ")
                for text in texts.to_pylist()
            ]
            texts = pa.array(
                [text and text[self.pieces.adds_space :] for text in normalized],
                pa.large_string(),
            )
        return apply_in_slices(self.pieces.encode, texts, pc.binary_length(texts))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        return apply_in_slices(self.pieces.decode, token_ids, token_ids.value_lengths())


def load_tokenizer(path: str | Path | None = None) -> Tokenizer:
    """Load a SentencePiece model file, defaulting to DEFAULT_MODEL in the TOKENIZER_DIR directory."""
    model_bytes = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = ModelProto.FromString(model_bytes)
    if model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(
            "models that put the white-space marker after the word are not supported"
        )
    piece_types = np.array([piece.type for piece in model.pieces])
    surface_forms = [
        _decode_piece(piece, model.trainer_spec.unk_surface) for piece in model.pieces
    ]
    vocab = {
        surface_forms[i]: i
        for i in np.flatnonzero(
            np.isin(piece_types, [PieceType.NORMAL, PieceType.USER_DEFINED])
        )
    }
    byte_ids = {
        surface_forms[i][0]: i for i in np.flatnonzero(piece_types == PieceType.BYTE)
    }
    unigram = Unigram(
        trie=DoubleArrayTrie.of(vocab),
        scores=log_scores(model),
        spellings=pa.array(surface_forms, pa.large_binary()),
        opens_with_marker=np.array(
            [piece.piece.startswith(SPACE_MARKER) for piece in model.pieces]
        ),
        unknown_id=int(np.flatnonzero(piece_types == PieceType.UNKNOWN)[0]),
        byte_ids=(
            np.array([byte_ids[byte] for byte in range(256)])
            if model.trainer_spec.byte_fallback
            else None
        ),
        adds_space=model.normalizer_spec.add_dummy_prefix,
        splits_at_spaces=b" " in vocab
        and not any(b" " in surface.lstrip(b" ") for surface in vocab),
    )
    needs_normalizer = (
        model.normalizer_spec.precompiled_charsmap
        or model.normalizer_spec.remove_extra_whitespaces
    )
    return Tokenizer(
        unigram,
        SentencePieceProcessor(model_proto=model_bytes) if needs_normalizer else None,
    )


def _decode_piece(piece: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    if piece.type == PieceType.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: unk_surface}
        .get(piece.type, piece.piece.replace(SPACE_MARKER, " "))
        .encode()
    )


def log_scores(model: ModelProto) -> np.ndarray:
    """Return each piece's log score. User-defined pieces score zero, so they take priority wherever they match."""
    piece_types = np.array([piece.type for piece in model.pieces])
    scores = np.array([piece.score for piece in model.pieces])
    is_normal = piece_types == PieceType.NORMAL
    if model.trainer_spec.model_type != TrainerSpec.UNIGRAM:
        zipf_weights = 1 / np.arange(1, is_normal.sum() + 1)
        scores[is_normal] = np.log(zipf_weights / zipf_weights.sum()).astype(np.float32)
    scores[piece_types == PieceType.USER_DEFINED] = 0
    scores[piece_types == PieceType.UNKNOWN] = (
        scores[is_normal].min(initial=0) - UNKNOWN_PENALTY
    )
    return scores


def encode(text: Column, tokenizer: Tokenizer) -> Column:
    """Encode each full text as token ids. Null returns null, and an empty text returns an empty array.

    Out-of-vocabulary characters use byte fallback if the model supports it, otherwise the unknown token.
    Control token names are treated as ordinary text, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    return encode_texts(make_valid_utf8(text.cast("string")))


def decode(token_ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode token ids to text, preserving nulls. Whitespace markers become spaces, except for the dummy prefix.

    Control tokens decode to empty strings, and byte tokens that form invalid UTF-8 decode to U+FFFD.
    """

    @arrow_udf("binary")
    def decode_pieces(encoded: pa.Array) -> pa.Array:
        return tokenizer.decode(encoded).cast(pa.binary())

    return make_valid_utf8(decode_pieces(token_ids.cast("array<int>")).cast("string"))


def tokenize_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return doc_id, token_ids, n_tokens and round_trip (whether decoding restores the text), in input order.

    A null text has null ids and a token count of zero. Duplicate rows are preserved; other columns are ignored.
    """

    @arrow_udf("token_ids array<int>, round_trip boolean")
    def encode_and_check(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer.encode(texts)
        round_trip_ok = pc.equal(
            tokenizer.decode(token_ids), texts.cast(pa.large_binary())
        ).fill_null(True)
        return pa.StructArray.from_arrays(
            [token_ids, round_trip_ok], ["token_ids", "round_trip"]
        )

    text = col("text").cast("string")
    encoded = encode_and_check(make_valid_utf8(text))
    return docs.select(
        "doc_id",
        encoded["token_ids"].alias("token_ids"),
        coalesce(array_size(encoded["token_ids"]), lit(0))
        .cast("long")
        .alias("n_tokens"),
        (encoded["round_trip"] & (text.isNull() | is_valid_utf8(text))).alias(
            "round_trip"
        ),
    )


def document_pieces(
    spark: SparkSession, corpus_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document with SentencePiece and run a round-trip check."""
    return tokenize_documents(
        read_corpus_table(spark, corpus_dir, "documents"), load_tokenizer(model_path)
    )
