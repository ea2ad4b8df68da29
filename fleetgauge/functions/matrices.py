"""Convert Arrow lists of hourly values to matrices for the numeric kernels."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def build_hourly_matrix(
    series: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot lists of (`at`, `value`) into sorted distinct times and a matrix with one row per list (NaN for gaps)."""
    entries = pc.list_flatten(series)
    times, column_indices = np.unique(
        pc.struct_field(entries, "at").to_numpy(), return_inverse=True
    )
    matrix = np.full((len(series), len(times)), np.nan)
    matrix[pc.list_parent_indices(series).to_numpy(), column_indices] = pc.struct_field(
        entries, "value"
    ).to_numpy()
    return times, matrix


def row_medians(matrix: np.ndarray) -> np.ndarray:
    """Return the median of each row as a column vector, ignoring NaNs. All-NaN rows yield NaN."""
    sorted_rows = np.sort(matrix, axis=1)
    count = (~np.isnan(matrix)).sum(axis=1, keepdims=True)
    return (
        np.take_along_axis(sorted_rows, (count - 1) // 2, 1)
        + np.take_along_axis(sorted_rows, count // 2, 1)
    ) / 2
