"""Exact similarity self-join of a single region that fits in a task's memory."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from shelfscout.functions.kernels.ragged import list_lengths, parent_indices

_MATRIX_CELLS = 1 << 22


def self_join_region(threshold: Fraction, members: pa.Table) -> pa.Table:
    """Return (point, root, links) for each member with a match at the Jaccard threshold or above.

    ``links`` is the total weight of its matches, and ``root`` is the smallest point in its
    connected component. Pairs with overlapping ``marks`` are handled by another region. Pairs are
    aggregated within the task, so the result is no larger than the region.
    """
    members = members.sort_by("point")
    points, sizes, weights = (
        members[name].to_numpy() for name in ("point", "size", "weight")
    )
    intersection_sizes = pairwise_intersection_sizes(members["core"].combine_chunks())
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    adjacency = (
        threshold.denominator * intersection_sizes >= threshold.numerator * union_sizes
    )
    adjacency &= pairwise_intersection_sizes(members["marks"].combine_chunks()) == 0
    np.fill_diagonal(adjacency, False)
    weighted_degrees = adjacency @ weights
    result = pa.table(
        {
            "point": points,
            "root": points[_find_component_roots(adjacency)],
            "links": weighted_degrees,
        }
    )
    return result.filter(weighted_degrees > 0)


def pairwise_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every pair of sets using incidence matrix products."""
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements)
    equals_previous = np.zeros(len(elements) + 1, bool)
    equals_previous[1:-1] = elements[order[1:]] == elements[order[:-1]]
    is_duplicate = equals_previous[:-1] | equals_previous[1:]
    rows = parent_indices(list_lengths(sets))[order[is_duplicate]]
    columns = np.cumsum(~equals_previous[:-1][is_duplicate]) - 1
    counts = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, (start, start + chunk_size)))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        np.minimum.at(min_roots, roots, min_roots.copy())
        roots = min_roots[min_roots]
