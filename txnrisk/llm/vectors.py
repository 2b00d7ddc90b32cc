"""Quantise embeddings to integer-valued vectors so that their inner products are exact.

Components are stored as doubles, which can represent the floor of any finite component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, raise_error, transform, when

from txnrisk.llm.arrays import concat_ranges

# The largest double that fits in a BIGINT. Tasks clip larger scores to this value, so they still rank above all others.
SCORE_LIMIT = 2**63 - 1024


def quantise_embeddings(
    embeddings_df: DataFrame, scale: float, *extra_cols: Column | str
) -> DataFrame:
    """Return `vec_id`, `vector` (floor(scale * x) for each component x of `embedding`) and any `extra_cols`.

    Rows are dropped if their id or embedding is null, or if any component is null or not finite.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    valid_df = embeddings_df.filter(
        col("vec_id").isNotNull() & forall(scaled, lambda x: F.abs(x) < float("inf"))
    )
    quantised = transform(
        scaled, lambda x: when(F.abs(x) < 2.0**52, floor(x).cast("double")).otherwise(x)
    )
    return valid_df.select(
        col("vec_id").cast("long"), quantised.alias("vector"), *extra_cols
    )


def check_score_overflow(score_col: str) -> Column:
    """Return the score column for final output, failing the job if a value overflows a BIGINT."""
    overflow_error = raise_error(
        "an inner product does not fit 64 bits; quantise with a smaller scale"
    )
    return (
        when(F.abs(score_col) < SCORE_LIMIT, col(score_col))
        .otherwise(overflow_error)
        .alias(score_col)
    )


def to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding the shorter vectors."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix


def to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert an integer-valued array to Python ints, for arithmetic that might overflow 64 bits."""
    return np.frompyfunc(int, 1, 1)(values)


def clip_scores(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT).astype(np.int64)
