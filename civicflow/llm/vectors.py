"""Vectors of a table as integer matrices, for jobs whose results must be exact."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(vector: str) -> Column:
    """Whether a vector is there and none of its components is null, infinite or not a number."""
    return F.coalesce(F.expr(f"forall(`{vector}`, x -> x is not null and abs(x) < double('infinity'))"), F.lit(False))


def widest(rows: DataFrame, vector: str) -> int:
    """The largest number of components; shorter vectors are filled up with zeros."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def whole_matrix(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of complete vectors, one a row, filled up with zeros to ``width`` columns.

    Components are held within a bound, in the tens of thousands for common widths, so that squared distances and inner
    products of two rows stay exact integers."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    limit = 2.0 ** math.floor((61 - math.log2(max(width, 1))) / 2)
    out = np.zeros((len(sizes), width), np.int64)
    with np.errstate(over="ignore"):
        out[np.arange(width) < sizes[:, None]] = np.clip(np.floor(flat * scale), -limit, limit)
    return out
