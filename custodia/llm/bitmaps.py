"""Sets of hashed values as bitmaps of bounded size, small enough to broadcast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most bits of a set: 32 MB.
MOST_CELLS = 2**28


def cells_for(n: int, most: int = MOST_CELLS) -> int:
    """A power of two with some eight cells for each of ``n`` values, within bounds."""
    return min(max(2**15, 1 << (8 * n).bit_length()), most)


def bitmap(cells: DataFrame, n_cells: int) -> np.ndarray:
    """Bytes whose bits are set for the values of ``cells (cell)``, from 0 to n_cells - 1."""
    place = F.col("cell") + 1
    bits = cells.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    found = np.zeros(max(n_cells // 8, 1), np.uint8)
    for row in bits.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        start = (row["bucket"] - 1) * len(part)
        found[start : start + len(part)] = part[: len(found) - start]
    return found


def contains(found: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (found[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
