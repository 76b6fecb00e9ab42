"""Index arithmetic for ragged arrays: variable-length lists stored in one flat array."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target number of flat elements per chunk. Intermediate arrays use a few hundred bytes per element.
PART_ELEMENTS = 200_000


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flat element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def build_list_array(values: pa.Array, row_idx: np.ndarray, rows: int) -> pa.ListArray:
    """Build one list per row from flat values that are sorted by row."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_idx, minlength=rows)), values
    )


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], rows: pa.Array, sizes: np.ndarray
) -> pa.Array:
    """Apply a row-wise ``func`` to chunks of rows whose ``sizes`` sum to about ``PART_ELEMENTS``.

    Spark sizes batches by row count, so long texts would otherwise use unbounded memory.
    """
    split_points = run_starts(lengths_to_offsets(sizes)[:-1] // PART_ELEMENTS)[
        1:
    ].tolist()
    chunk_bounds = pairwise([0, *split_points, len(rows)])
    return pa.concat_arrays([func(rows[start:stop]) for start, stop in chunk_bounds])


def inner_lengths(rows: pa.ListArray, inner_lists: pa.ListArray) -> np.ndarray:
    """Sum the lengths of ``inner_lists`` per row, given one inner list per element of each row."""
    return np.diff(
        lengths_to_offsets(list_lengths(inner_lists))[
            lengths_to_offsets(list_lengths(rows))
        ]
    )


def concat_texts(texts: pa.StringArray) -> str:
    """Concatenate all non-null texts into a single string."""
    non_null = texts.drop_null()
    return pc.binary_join(pa.ListArray.from_arrays([0, len(non_null)], non_null), "")[
        0
    ].as_py()
