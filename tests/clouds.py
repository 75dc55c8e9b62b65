"""Synthetic point sets that cover edge cases for distance-based operators."""

import numpy as np
import pyarrow as pa

FEATURE_COLUMNS = ("a", "b", "c", "d")


def make_edge_case_points(seed=3):
    """Generate blobs, two lattices exactly 0.6 apart and outliers; a third of the rows coincide."""
    rng = np.random.default_rng(seed)
    centres = [(0, 0, 0, 0), (1.6, 0.5, 0, 0), (-4, 0, 2, 1)]
    blobs = [rng.normal(centre, 0.3, (70, 4)) for centre in centres]
    lattice = [
        (6 + x / 10, y / 10, 0, z) for x in range(7) for y in range(7) for z in (0, 0.6)
    ]
    outliers = rng.uniform(-5, 7, (25, 4))
    dupes = np.repeat(
        [blobs[0][0], blobs[1][0], blobs[2][0], outliers[0]], [170, 2, 1, 6], axis=0
    )
    return rng.permutation(np.vstack([*blobs, lattice, outliers, dupes]))


def make_blobs(size=200, seed=5):
    """Return the points and labels of three well-separated Gaussian clusters."""
    rng = np.random.default_rng(seed)
    labels = rng.permutation(np.repeat(np.arange(3), size))
    return rng.normal(8 * np.eye(4)[labels], [1, 1, 0.3, 0.3]), labels


def key(row):
    return f"k{row:05d}"


def create_points_df(spark, points, **extra):
    """Create a DataFrame of points with keys that increase in row order."""
    columns = {"id": pa.array(map(key, range(len(points))), pa.string())}
    return spark.createDataFrame(
        pa.table(columns | dict(zip(FEATURE_COLUMNS, points.T)) | extra)
    )


def collect_matrix(df, columns, order_by="id"):
    """Collect the given columns into a NumPy matrix, sorted by ``order_by``."""
    table = df.toArrow().sort_by(order_by)
    return np.column_stack([table[name].to_numpy() for name in columns])
