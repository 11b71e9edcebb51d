"""SentencePiece unigram tokenizer (Kudo, 2018) for Arrow arrays, with Viterbi encoding and a decoder.

Pieces are stored with each whitespace marker replaced by a space. A literal marker character therefore
matches no piece and uses byte fallback, so text that contains it round-trips unchanged.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from worklens.llm.batches import lengths_to_offsets, concat_ranges
from worklens.llm.trie import STOP_BYTE, DoubleArrayTrie

SPACE = ord(" ")
MAX_UTF8_CHAR_BYTES = 4
TERMINATOR = pa.scalar(bytes([STOP_BYTE]), pa.large_binary())
EMPTY_BINARY = pa.scalar(b"", pa.large_binary())
# A lattice needs on the order of 100 bytes per input byte, so build it per slice of words or window of a long word.
SLICE_SIZE = 2**19
WINDOW_BYTES = 2**15


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], values: pa.Array, sizes: pa.Array
) -> pa.Array:
    """Apply `func` to consecutive slices of `values` whose sizes sum to about SLICE_SIZE."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // SLICE_SIZE
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return pa.concat_arrays(
        [func(values[start:end]) for start, end in pairwise(bounds)]
    )


@dataclass(frozen=True)
class Unigram:
    """Unigram tokenizer model.

    `scores` (log scores), `spellings` (decoded bytes) and `opens_with_marker` are indexed by piece id.
    `byte_ids` maps each byte to its piece id, or is None if byte fallback is disabled.
    `splits_at_spaces` is true if no piece spans from a word into the space that follows it.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    spellings: pa.LargeBinaryArray
    opens_with_marker: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray | None
    adds_space: bool
    splits_at_spaces: bool

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode valid UTF-8 texts as their highest-scoring piece ids. Each distinct word is segmented once."""
        normalized = texts.cast(pa.large_binary()).fill_null(EMPTY_BINARY)
        if self.adds_space:
            normalized = pc.if_else(
                pc.equal(normalized, EMPTY_BINARY),
                normalized,
                pc.binary_replace_slice(normalized, 0, 0, b" "),
            )
        data, text_offsets = _flatten_binary_array(normalized)
        is_word_start = np.zeros(len(data) + 1, bool)
        if self.splits_at_spaces:
            is_word_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = _build_binary_array(data, word_offsets).dictionary_encode()
        pieces = apply_in_slices(
            self._segment, words.dictionary, pc.binary_length(words.dictionary)
        ).take(words.indices)
        offsets = pieces.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(offsets, pieces.values, mask=texts.is_null())

    def decode(self, encoded: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of piece ids to bytes. Null and out-of-range ids decode as the unknown piece."""
        ids = encoded.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.scores)), ids, self.unknown_id)
        data, piece_offsets = _flatten_binary_array(self.spellings.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        ]
        texts = _build_binary_array(data, offsets)
        if self.adds_space and len(ids):
            first_nonempty = (
                np.searchsorted(piece_offsets[:-1], offsets[:-1], "right") - 1
            )
            has_leading_marker = self.opens_with_marker[ids[first_nonempty]]
            texts = pc.if_else(
                has_leading_marker, pc.binary_replace_slice(texts, 0, 1, b""), texts
            )
        return pc.if_else(encoded.is_null(), None, texts)

    def _segment(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        text, offsets = _flatten_binary_array(
            pc.binary_join_element_wise(words, TERMINATOR, EMPTY_BINARY)
        )
        if np.diff(offsets).max(initial=0) > WINDOW_BYTES:
            starts, ends, ids = self._best_paths_by_windows(text)
        else:
            starts, ends, ids = self._lattice(text)
            path = _viterbi_decode(starts, ends, self.scores[ids], len(text))
            starts = starts[path]
            ends = ends[path]
            ids = ids[path]
        is_unknown = ids == self.unknown_id
        if self.byte_ids is None:
            follows_unknown = np.roll(is_unknown, 1) & (np.roll(ends, 1) == starts)
            starts = starts[~(is_unknown & follows_unknown)]
            ids = ids[~(is_unknown & follows_unknown)]
        else:
            widths = np.where(is_unknown, ends - starts, 1)
            starts = concat_ranges(starts, widths)
            ids = np.where(
                np.repeat(is_unknown, widths),
                self.byte_ids[text[starts]],
                np.repeat(ids, widths),
            )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets).astype(np.int32), ids.astype(np.int32)
        )

    def _best_paths_by_windows(self, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run exact Viterbi in windows for words too long for one lattice, keeping only the best edge into each byte."""
        overlap = max(
            pc.max(pc.binary_length(self.spellings)).as_py(), MAX_UTF8_CHAR_BYTES
        )
        best_scores, backpointers, best_ids = (
            array(typecode, [fill]) * len(text)
            for typecode, fill in zip("dii", (-math.inf, -1, -1))
        )
        for offset in range(0, len(text), WINDOW_BYTES):
            starts, ends, ids = self._lattice(
                np.append(text[offset : offset + WINDOW_BYTES + overlap], STOP_BYTE)
            )
            in_window = np.argsort(starts)[: np.count_nonzero(starts < WINDOW_BYTES)]
            edges = (
                starts[in_window] + offset,
                ends[in_window] + offset,
                ids[in_window],
                self.scores[ids[in_window]],
            )
            for start, end, piece_id, score in zip(
                *[column.tolist() for column in edges]
            ):
                path_score = (
                    score if backpointers[start] < 0 else score + best_scores[start]
                )
                if path_score > best_scores[end]:
                    best_scores[end], backpointers[end], best_ids[end] = (
                        path_score,
                        start,
                        piece_id,
                    )
        on_path = bytearray(len(text))
        for cursor in np.flatnonzero(text == STOP_BYTE).tolist():
            while backpointers[cursor] >= 0:
                on_path[cursor], cursor = 1, backpointers[cursor]
        ends = np.flatnonzero(on_path)
        return np.asarray(backpointers)[ends], ends, np.asarray(best_ids)[ends]

    def _lattice(self, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (starts, ends, ids) of all matching pieces, plus unknown edges for out-of-vocabulary characters."""
        boundaries = np.flatnonzero(text & 0xC0 != 0x80)
        char_indices = np.flatnonzero(text[boundaries] != STOP_BYTE)
        starts = boundaries[char_indices]
        ends = boundaries[char_indices + 1]
        unmatched_widths = np.zeros(len(text), np.int8)
        unmatched_widths[starts] = ends - starts
        edges = []
        for length, match_starts, ids in self.trie.matches(text, starts):
            edges.append((match_starts, match_starts + length, ids))
            unmatched_widths[match_starts[unmatched_widths[match_starts] == length]] = 0
        unknown = np.flatnonzero(unmatched_widths)
        edges.append(
            (
                unknown,
                unknown + unmatched_widths[unknown],
                np.full(len(unknown), self.unknown_id),
            )
        )
        return tuple(np.concatenate(column) for column in zip(*edges))


def _viterbi_decode(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices of the Viterbi path in text order, breaking ties in favor of the longer last edge.

    Positions that no edge spans are cut points, which every path visits. The spans between cut points
    are independent, so they are all processed together, one byte per vectorized step.
    """
    positions = np.arange(size)
    max_ends = positions.copy()
    np.maximum.at(max_ends, starts + 1, ends)
    is_cut = np.maximum.accumulate(max_ends) == positions
    steps = (positions - np.maximum.accumulate(positions * is_cut))[starts]
    order = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )

    best_scores = np.full(size, -np.inf)
    best_edges = np.full(size, -1)
    for step, (low, high) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(steps)))
    ):
        edges = order[low:high]
        path_scores = (
            scores[edges] + best_scores[starts[edges]] if step else scores[edges]
        )
        targets = ends[edges]
        improved = (path_scores > best_scores[targets]).nonzero()
        improved_targets = targets[improved]
        best_scores[improved_targets], best_edges[improved_targets] = (
            path_scores[improved],
            edges[improved],
        )

    on_path = np.zeros(size, bool)
    cursors = np.flatnonzero(is_cut & (best_edges >= 0))
    while len(cursors):
        on_path[cursors] = True
        cursors = starts[best_edges[cursors]]
        cursors = cursors[~is_cut[cursors]]
    return best_edges[on_path]


def _flatten_binary_array(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and their zero-based offsets, including the final end offset."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
