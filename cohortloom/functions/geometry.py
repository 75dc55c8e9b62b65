"""Euclidean distance helpers: SQL expressions for Spark codegen and NumPy for per-block work.

Distances are rounded to nine decimal places. Features are discrete (whole days, tenths of a score),
so ties and distances equal to a radius are common and must not depend on floating-point error.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

ROUNDING_TOLERANCE = 2e-9

_CHUNK_ROWS = 48


def double(value: float) -> str:
    """Return a SQL expression for ``value`` as a double, without loss of precision."""
    return f"double('{float(value)!r}')"


def axis_column_names(prefix: str, axes: Sequence[str]) -> list[str]:
    """Return one column name per axis: ``prefix`` followed by the axis index."""
    return [f"{prefix}{index}" for index in range(len(axes))]


def squared_norm_sql(components: Iterable[str]) -> str:
    """Return a SQL expression for the squared Euclidean norm of a vector."""
    return (
        "("
        + " + ".join(f"({component}) * ({component})" for component in components)
        + ")"
    )


def length(components: Iterable[str]) -> str:
    """Return a SQL expression for the rounded Euclidean norm of a vector."""
    return f"(rint(sqrt{squared_norm_sql(components)} * 1e9) / 1e9)"


def distance(left: Sequence[str], right: Sequence[str]) -> str:
    """Return a SQL expression for the rounded distance between two points."""
    return length(f"{a} - {b}" for a, b in zip(left, right))


def to_coordinate_matrix(
    table: pa.Table | pa.RecordBatch, axes: Sequence[str]
) -> np.ndarray:
    """Convert the ``axes`` columns of a table to a matrix with one row per point."""
    return np.array([table[axis].to_numpy() for axis in axes], dtype=float).T


def reshape_to_matrix(values: pa.Array, nb_rows: int) -> np.ndarray:
    """Reshape the flattened values of equal-length lists into a matrix with one row per list."""
    return values.to_numpy().reshape(nb_rows, -1)


def row_chunks(nb_rows: int) -> Iterator[slice]:
    """Return row slices small enough for their distances to a block to fit in the CPU cache."""
    return (
        slice(start, start + _CHUNK_ROWS) for start in range(0, nb_rows, _CHUNK_ROWS)
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the rounded distance from each point in ``left`` to each point in ``right``."""
    distances = np.zeros((len(left), len(right)))
    columns = np.ascontiguousarray(right.T)
    for row_slice in row_chunks(len(left)):
        chunk = distances[row_slice]
        for axis, column in enumerate(columns):
            diff = left[row_slice, axis, None] - column
            chunk += np.square(diff, out=diff)
        np.sqrt(chunk, out=chunk)
        chunk *= 1e9
        np.rint(chunk, out=chunk)
        chunk /= 1e9
    return distances


def bounding_box_distances(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each point's rounded distance to the bounding box of ``candidates``.

    This is a lower bound on the point's distance to any candidate.
    """
    squared_dist = np.zeros(len(points))
    for column, values in zip(points.T, candidates.T):
        squared_dist += np.square(
            column - np.minimum(np.maximum(column, values.min()), values.max())
        )
    return np.rint(np.sqrt(squared_dist) * 1e9) / 1e9
