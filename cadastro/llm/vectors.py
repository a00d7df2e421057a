"""Tables of vectors: which rows can be compared, and their values in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array) -> np.ndarray:
    """A column of arrays of one length as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(column), -1)


def is_finite(vector: str) -> Column:
    """Whether a vector is there and has a finite number in every place; null counts as no."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def of_common_length(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vectors have the length that most have; of equally common ones, the shorter."""
    most = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size(vector) == (most["length"] if most else 0))
