"""Reading tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding as doubles, without vectors that are null, empty or hold null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))


def by_length(vectors: DataFrame, column: str) -> list[DataFrame]:
    """The vectors of each length in a table of their own, as only those can be compared."""
    lengths = vectors.select(F.size(column).alias("n")).distinct().collect()  # no more than the longest vector has components
    return [vectors.where(F.size(column) == row.n) for row in sorted(lengths)]


def matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of an Arrow column as rows."""
    flat = np.asarray(column.flatten())
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))
