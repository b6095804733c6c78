"""Hilbert curve sort key that preserves spatial locality."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from larder.functions import ColumnOrName

# The largest bit width at which three coordinates fit in a bigint.
_BITS_PER_AXIS = 21


def hilbert_key(
    x: ColumnOrName, y: ColumnOrName, z: ColumnOrName, cell_size: float
) -> Column:
    """Compute a point's index on a 3D Hilbert curve.

    The grid extends about a million cells in each direction from the origin. Points outside it
    are clamped to the boundary.
    """

    @F.pandas_udf(LongType())
    def hilbert_udf(xs: pd.Series, ys: pd.Series, zs: pd.Series) -> pd.Series:
        bound = 2 ** (_BITS_PER_AXIS - 1) - 1
        cells = (
            np.clip([xs, ys, zs], -bound * cell_size, bound * cell_size) // cell_size
            + bound
            + 1
        )
        return pd.Series(_hilbert_index(cells.astype(np.int64)))

    return hilbert_udf(x, y, z)


def _hilbert_index(cells: np.ndarray) -> np.ndarray:
    """Compute Hilbert indices using Skilling's method (2004).

    Each step consumes one bit per axis, then rotates and reflects the remaining bits.
    """
    index = np.zeros(cells.shape[1], dtype=np.int64)
    for bit in reversed(range(_BITS_PER_AXIS)):
        lower_mask = (1 << bit) - 1
        for axis in cells:
            is_set = (axis >> bit) & 1
            index = (index << 1) | ((index & 1) ^ is_set)
            swap_mask = (cells[0] ^ axis) & (lower_mask * (1 - is_set))
            cells[0] ^= (lower_mask * is_set) | swap_mask
            axis ^= swap_mask
    return index
