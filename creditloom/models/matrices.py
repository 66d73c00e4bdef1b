"""Feature vectors as they reach a task, turned into numpy matrices.

A vector is either a dense array, or a struct of ``positions`` and ``values`` as ``Encoder.sparse_vector`` makes it.
The sparse form is cheaper to shuffle, cache and send to Python, because it does not grow with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Short runs of rows keep a matrix, and the hidden layers computed from it, in the processor's cache.
ROWS_PER_MATRIX = 1024
# Up to this width, multiplying expanded rows is faster than gathering the weights of their entries.
WIDEST_EXPANDED = 2048


def iter_matrices(
    columns: Sequence[pa.Array], width: int, dtype=np.float64
) -> Iterator[np.ndarray]:
    """Runs of rows with ``width`` entries from the first column's vectors and one from each further column.

    Nulls become 0.
    """
    for start in range(0, max(len(columns[0]), 1), ROWS_PER_MATRIX):
        vectors, *scalars = (column.slice(start, ROWS_PER_MATRIX) for column in columns)
        matrix = np.zeros((len(vectors), width + len(scalars)), dtype)
        if pa.types.is_struct(vectors.type):
            positions = vectors.field("positions")
            values = vectors.field("values")
            matrix[positions.value_parent_indices(), positions.flatten()] = (
                values.flatten().fill_null(0)
            )
        else:
            matrix[:, :width] = (
                vectors.flatten().fill_null(0).to_numpy().reshape(len(vectors), width)
            )
        for place, scalar in enumerate(scalars, width):
            matrix[:, place] = scalar.fill_null(0)
        yield matrix


def to_dense_vectors(matrix: np.ndarray) -> pa.Array:
    """One dense vector per row of a matrix."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def products(vectors: pa.Array, matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Runs of rows of ``vectors @ matrix``. Vectors that are mostly zeros are never expanded."""
    if not pa.types.is_struct(vectors.type) or len(matrix) <= WIDEST_EXPANDED:
        yield from (rows @ matrix for rows in iter_matrices([vectors], len(matrix)))
        return
    for start in range(0, max(len(vectors), 1), ROWS_PER_MATRIX):
        positions, values = (
            vectors.field(name).slice(start, ROWS_PER_MATRIX)
            for name in ("positions", "values")
        )
        result = np.zeros((len(positions), matrix.shape[1]))
        terms = (
            values.flatten().fill_null(0).to_numpy()[:, None]
            * matrix[positions.flatten()]
        )
        np.add.at(result, positions.value_parent_indices().to_numpy(), terms)
        yield result
