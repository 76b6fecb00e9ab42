"""Find repeated substrings in the suffix subtrees of a prefix group that fits in memory.

A subtree is stored as its leaves from left to right, each with the length of its longest common
prefix (LCP) with the previous leaf. An internal node is then an LCP interval: a maximal run of
leaves whose LCPs are at least the node's depth.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfscout.functions.kernels.ragged import (
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from shelfscout.llm.kernels.sampling import SampledSuffixes


class InternalNodes(NamedTuple):
    """Internal suffix tree nodes, each with its string depth and leaf range."""

    depth: np.ndarray
    first_leaf: np.ndarray
    n_leaves: np.ndarray


def find_repeats_of_earlier_texts(
    symbols: np.ndarray,
    counts: np.ndarray,
    text_ranks: np.ndarray,
    suffixes: SampledSuffixes,
    prefix_length: int,
    window_size: int,
) -> tuple[np.ndarray, ...]:
    """Return (text, start, end, source) repeats covering each window found in a lower-ranked text.

    The leaves below an internal node share a right-maximal substring. Extending it to the left as
    far as a leaf matches one from an earlier text gives a maximal repeat. The trees are truncated
    at depth ``window_size``, so longer repeats are returned as overlapping spans.
    """
    max_extension = window_size - prefix_length
    padded, text_offsets = _pad_texts(symbols, counts, window_size)
    positions = text_offsets[suffixes.text] + suffixes.position
    leaves, lcps = _sort_leaves(sliding_window_view(padded, window_size)[positions])
    nodes = internal_nodes(lcps, prefix_length)

    left_contexts = sliding_window_view(padded, max_extension + 1)[
        positions - max_extension - 1, ::-1
    ]
    left_ranks = np.argsort(_lexicographic_order(left_contexts))
    node_indices = parent_indices(nodes.n_leaves)
    node_leaves = leaves[ranges(nodes.first_leaf, nodes.n_leaves)]
    node_leaves = node_leaves[np.lexsort((left_ranks[node_leaves], node_indices))]
    left_lcps = _common_prefix_lengths(left_contexts[:, :max_extension], node_leaves)
    left_lcps[lengths_to_offsets(nodes.n_leaves)[:-1]] = -1

    text_indices = suffixes.text[node_leaves]
    depth = nodes.depth[node_indices]
    extension, matches = _nearest_earlier(text_ranks[text_indices], left_lcps)
    rev_extension, rev_matches = _nearest_earlier(
        text_ranks[text_indices][::-1], np.roll(left_lcps[::-1], 1)
    )
    matches = np.where(
        rev_extension[::-1] > extension,
        len(node_leaves) - 1 - rev_matches[::-1],
        matches,
    )
    extension = np.maximum(extension, rev_extension[::-1])
    repeats = np.flatnonzero((extension >= 0) & (extension + depth >= window_size))
    anchors = suffixes.position[node_leaves[repeats]]
    return (
        text_indices[repeats],
        anchors - extension[repeats],
        anchors + depth[repeats],
        text_indices[matches[repeats]],
    )


def internal_nodes(lcps: np.ndarray, min_depth: int) -> InternalNodes:
    """Return nodes of at least ``min_depth``, given each leaf's LCP with the previous leaf."""
    intervals = [np.empty((3, 0), np.int64)]
    for depth in np.unique(lcps[lcps >= min_depth]):
        starts = np.flatnonzero(lcps < depth)
        is_branching = np.logical_or.reduceat(lcps == depth, starts)
        sizes = np.diff(starts, append=len(lcps))
        intervals.append(
            np.stack((np.full_like(starts, depth), starts, sizes))[:, is_branching]
        )
    return InternalNodes(*np.hstack(intervals))


def _pad_texts(
    symbols: np.ndarray, counts: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text on both sides with a unique sentinel; return the array and text offsets."""
    sentinels = len(symbols) + np.arange(len(counts), dtype=np.uint32)
    padded = np.repeat(sentinels, counts + 2 * pad_width)
    text_offsets = lengths_to_offsets(counts + 2 * pad_width)[:-1] + pad_width
    padded[ranges(text_offsets, counts)] = symbols
    return padded, text_offsets


def _sort_leaves(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = _lexicographic_order(labels)
    return order, _common_prefix_lengths(labels, order)


def _lexicographic_order(labels: np.ndarray) -> np.ndarray:
    return np.argsort(
        np.ascontiguousarray(labels).view(f"S{4 * labels.shape[1]}")[:, 0]
    )


def _common_prefix_lengths(labels: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row in ``order`` with the preceding row."""
    lcps = np.zeros(len(order), np.int64)
    equal = np.ones(max(len(order) - 1, 0), bool)
    for column in np.ascontiguousarray(labels.T):
        symbols = column[order]
        equal &= symbols[1:] == symbols[:-1]
        lcps[1:] += equal
    return lcps


def _nearest_earlier(
    text_ranks: np.ndarray, lcps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's nearest preceding entry of lower rank and the minimum LCP between them.

    An LCP of -1 ends the search. Pointer jumping skips entries that a candidate already ruled out.
    """
    min_lcps = lcps.copy()
    matches = np.arange(len(text_ranks)) - 1
    active = np.flatnonzero(min_lcps >= 0)
    while len(active := active[text_ranks[matches[active]] >= text_ranks[active]]):
        skipped = matches[active]
        min_lcps[active] = np.minimum(min_lcps[active], min_lcps[skipped])
        matches[active] = matches[skipped]
        active = active[min_lcps[active] >= 0]
    return min_lcps, matches
