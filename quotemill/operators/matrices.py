"""Arrow columns as NumPy matrices, for work inside tasks."""

import numpy as np
import pyarrow as pa


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix with one row each; nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
