"""Quadrature rules that approximate the sum of any smooth function of one or two columns with a few weighted nodes.

The domain is divided into grid cells, and within each cell the function is replaced by its Chebyshev interpolant.
The sum of the interpolant over the rows is a weighted sum over the interpolation nodes, with weights that don't
depend on the function (Fong and Darve, 2009). The weights are computed in one pass; later sums don't scan the data.
"""

from itertools import product

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame

from millrace.operators.batches import total

NODES_PER_AXIS = 16


def quadrature(
    df: DataFrame, ndim: int, cell_width: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature nodes and weights for a non-empty DataFrame with array columns ``point`` and ``masses``.

    Only occupied cells get nodes. Standardised points occupy few cells, since very few can lie far from the mean.
    """
    if ndim > 2:
        raise ValueError("a quadrature is for one or two dimensions")
    unit_nodes = chebyshev.chebpts1(NODES_PER_AXIS)
    inverse_vandermonde = np.linalg.inv(
        chebyshev.chebvander(unit_nodes, NODES_PER_AXIS - 1)
    )

    def compute_cell_weights(
        points: np.ndarray, masses: np.ndarray
    ) -> dict[tuple, np.ndarray]:
        corners, local_coords = np.divmod(points / cell_width, 1)
        basis = (
            chebyshev.chebvander(2 * local_coords - 1, NODES_PER_AXIS - 1)
            @ inverse_vandermonde
        )
        weights = (
            masses
            if ndim == 1
            else (basis[:, 1, :, None] * masses[:, None]).reshape(len(points), -1)
        )
        cells, cell_ids = np.unique(corners, axis=0, return_inverse=True)
        return {
            tuple(corner): (
                basis[cell_ids == index, 0].T @ weights[cell_ids == index]
            ).reshape(-1, masses.shape[1])
            for index, corner in enumerate(cells)
        }

    cells = total(df.select("point", "masses"), compute_cell_weights)
    offsets = (np.array(list(product(unit_nodes, repeat=ndim))) + 1) / 2
    return np.vstack([(corner + offsets) * cell_width for corner in cells]), np.vstack(
        list(cells.values())
    )
