"""Embeddings as integer vectors, and exact products of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Components below this size give scores and distances that fit a long, with up to 4,096 of them.
LARGEST = 1 << 24


def whole_vector(embedding: Column) -> Column:
    """Whether a vector is there, with every component a finite number."""
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def integers(embedding: Column, scale: int) -> Column:
    """Each component as ``floor(scale * x)``, worked out in doubles; one too large for exact scores is an error."""
    too_large = F.raise_error(F.lit(f"a component times {scale} is beyond {LARGEST}")).cast("int")
    return F.transform(embedding, lambda x: F.when(F.abs(x.cast("double") * scale) < LARGEST,
                                                   F.floor(x.cast("double") * scale).cast("int")).otherwise(too_large))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long integer lists as rows of a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer matrices, in the fastest number type that holds every partial sum exactly."""
    peak = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if peak < 1 << 24 else np.float64 if peak < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T
