"""Helpers for operators that process Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from worklens.llm.frames import text_bytes


def compute_text_columns(
    compute_fn: Callable[[bytes], tuple], schema: str
) -> dict[str, Column]:
    """Apply `compute_fn` to the full UTF-8 bytes of each `text` in one pass and return the output columns by name."""
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @arrow_udf(struct_type)
    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.array([compute_fn(text.as_py()) for text in texts], arrow_type)

    result = compute_batch(text_bytes())
    return {name: result[name] for name in struct_type.names}


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
