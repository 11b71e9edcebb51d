from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import (
    make_documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    collect_by_key,
    get_query_plan,
    collect_sorted_rows,
    get_sample_dir,
)
from worklens.llm import unigram
from worklens.llm.pieces import (
    DEFAULT_MODEL,
    PieceType,
    decode,
    document_pieces,
    encode,
    load_tokenizer,
    log_scores,
    tokenize_documents,
)
from worklens.llm.trie import STOP_BYTE, DoubleArrayTrie

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "tab\tline\n",
    "<s> <0x41> <unk>",
    "😀 𓀀 梦 ß",
    " " * 40 + "x",
    "a" * 300,
    "\0",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def load_tokenizer_and_reference(model: ModelProto, model_dir: Path):
    (model_dir / "test.model").write_bytes(model.SerializeToString())
    return load_tokenizer(model_dir / "test.model"), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


@given(
    st.sets(
        st.binary(min_size=1, max_size=4).map(
            lambda key: bytes(b % 3 * 120 for b in key)
        )
    ),
    st.binary(),
)
def test_trie_finds_every_key_at_every_offset(keys, random_bytes):
    entries = {key: n for n, key in enumerate(keys)}
    text = bytes([*(b % 3 * 120 for b in random_bytes), STOP_BYTE])
    matches = DoubleArrayTrie.of(entries).matches(
        np.frombuffer(text, np.uint8), np.arange(len(text))
    )
    actual = {
        (start, length, value)
        for length, starts, values in matches
        for start, value in zip(starts, values)
    }
    offsets = range(len(text))
    assert actual == {
        (offset, len(key), n)
        for key, n in entries.items()
        for offset in offsets
        if text.startswith(key, offset)
    }


@pytest.mark.parametrize("window_bytes", [unigram.WINDOW_BYTES, 257])
def test_token_ids_match_sentencepiece(tmp_path, monkeypatch, window_bytes):
    monkeypatch.setattr(unigram, "WINDOW_BYTES", window_bytes)
    model = ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )
    # Multiples of 1/16 sum exactly in SentencePiece's single-precision arithmetic and produce many ties.
    for piece, score in zip(model.pieces, log_scores(model)):
        piece.score = round(score * 16) / 16
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    custom_tokenizer, reference = load_tokenizer_and_reference(model, tmp_path)
    texts = (
        [row["text"] for row in read_sample_rows("documents")]
        + EDGE_CASE_TEXTS
        + ["梦😀théß" * 9000]
    )
    assert custom_tokenizer.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts
    )


def test_model_with_whitespace_normalization_and_no_byte_fallback(tmp_path):
    model = ModelProto()
    model.pieces.add(piece="<unk>", type=PieceType.UNKNOWN)
    for piece, score in {
        "▁": -1,
        "a": -2,
        "b": -2,
        "c": -2,
        "ab": -1.5,
        "bc": -1,
        "a▁b": -2,
        "xy": -3,
    }.items():
        model.pieces.add(piece=piece, score=score)
    custom_tokenizer, reference = load_tokenizer_and_reference(model, tmp_path)
    texts = ["abc", "  a   b ", "a??é b?", "xyx", "", " "]
    encoded = custom_tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == reference.encode(texts)
    assert custom_tokenizer.decode(encoded).cast(
        pa.string()
    ).to_pylist() == reference.decode(reference.encode(texts))


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(alphabet="▁ ab\n")))
def test_encode_decode_round_trip(tokenizer, texts):
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(texts, pa.string())))
        .cast(pa.string())
        .to_pylist()
        == texts
    )


def test_sentencepiece_decodes_tokenized_sample_corpus(spark):
    encoded_df = document_pieces(spark, get_sample_dir("sf0.001"))
    reference = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    encoded_by_id = collect_by_key(encoded_df, "doc_id")
    for row in read_sample_rows("documents", "sf0.001"):
        actual = encoded_by_id[row["doc_id"]]
        assert reference.decode(actual["token_ids"]) == row["text"]
        assert actual["round_trip"] and actual["n_tokens"] == len(actual["token_ids"])
    assert (
        "Exchange" not in get_query_plan(encoded_df)
        and get_query_plan(encoded_df).count("encode_and_check(") == 1
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer):
    rows = [
        (None, None),
        (0, ""),
        (1, make_text(1, 200_000)),
        (2, "ab" * 20_000),
        *[(3, "▁")] * 2,
    ]
    encoded_df = tokenize_documents(
        with_conflicting_columns(make_documents(spark, rows), "token_ids"), tokenizer
    )
    actual = collect_sorted_rows(encoded_df, "doc_id", "n_tokens", "round_trip")
    assert len(actual) == 6 and all(row[2] for row in actual)
    assert actual[:2] + actual[4:] == [
        (None, 0, True),
        (0, 0, True),
        (3, 4, True),
        (3, 4, True),
    ]
    assert tokenize_documents(make_documents(spark), tokenizer).collect() == []


def test_decodes_control_tokens_and_invalid_ids(spark, tokenizer):
    word_ids = spark.range(1).select(encode(lit("word"), tokenizer)).first()[0]
    lone_continuation_byte = int(tokenizer.pieces.byte_ids[0x80])
    cases = [
        [1, *word_ids, 2],
        [*word_ids, lone_continuation_byte],
        [99_999],
        [-1, None],
        [1],
    ]
    decoded = (
        spark.range(1).select(*[decode(lit(ids), tokenizer) for ids in cases]).first()
    )
    assert list(decoded) == ["word", "word\ufffd", " ⁇ ", " ⁇  ⁇ ", ""]
