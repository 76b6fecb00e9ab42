"""Cover density ranking (Clarke, Cormack and Tudhope, 2000) for a batch of query-document pairs.

Composite keys of the form ``parent_index << 32 | position`` give the whole batch a single
ordering, so one sort or cumulative maximum processes all pairs at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfscout.functions.kernels.ragged import (
    apply_in_chunks,
    inner_lengths,
    concat_texts,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    run_starts,
)

# Weight of an occurrence in the name, brand, category and description, respectively.
WEIGHT_VALUES = {"A": 1.0, "B": 0.4, "C": 0.2, "D": 0.1}

_POSITION_MASK = (1 << 32) - 1
_POSITION_SENTINEL = _POSITION_MASK


def cover_density(terms: pa.ListArray) -> pa.FloatArray:
    """Score each pair from its list of (grp, shift, positions, weights), one per query term."""
    _, _, positions, _ = terms.flatten().flatten()
    return apply_in_chunks(
        _compute_cover_density, terms, inner_lengths(terms, positions)
    )


def _compute_cover_density(terms: pa.ListArray) -> pa.FloatArray:
    row_idx = parent_indices(list_lengths(terms))
    group_ids, shift, positions, weights = terms.flatten().flatten()
    term_idx = parent_indices(list_lengths(positions))
    pos = positions.flatten().to_numpy()
    starts, ends = _filter_minimal_spans(
        *_find_covering_spans(
            row_idx << 32 | group_ids.to_numpy(), shift.to_numpy(), term_idx, pos
        )
    )

    position_keys, first_idx = np.unique(
        row_idx[term_idx] << 32 | pos, return_index=True
    )
    weight_letters = np.frombuffer(concat_texts(weights).encode(), np.uint8)
    inv_weight_cumsum = lengths_to_offsets(
        1 / np.array([*WEIGHT_VALUES.values()])[weight_letters[first_idx] - ord("A")]
    )
    low = np.searchsorted(position_keys, starts)
    high = np.searchsorted(position_keys, ends, "right")
    harmonic_mean = (high - low) / (inv_weight_cumsum[high] - inv_weight_cumsum[low])
    gaps = (ends - starts + 1) - (high - low)
    scores = np.bincount(starts >> 32, harmonic_mean / (1 + gaps), len(terms))
    return pa.array(scores.astype(np.float32))


def _find_covering_spans(
    group_key: np.ndarray, shift: np.ndarray, term_idx: np.ndarray, pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest span from each clause occurrence that covers all clauses in its group."""
    first_term = np.flatnonzero(shift == 0)
    clause_sizes = np.diff(first_term, append=len(shift))
    starts = pos - shift[term_idx]
    candidate_keys, term_counts = np.unique(
        (parent_indices(clause_sizes)[term_idx] << 32 | starts)[starts > 0],
        return_counts=True,
    )
    match_keys = candidate_keys[term_counts == clause_sizes[candidate_keys >> 32]]
    clause_idx = match_keys >> 32
    starts = match_keys & _POSITION_MASK
    ends = starts + shift[first_term + clause_sizes - 1][clause_idx]

    # A span must extend at least to the first occurrence of each clause. Once its start moves
    # past an occurrence, it must extend to the next occurrence of that clause.
    first_match = run_starts(clause_idx)
    first_end = np.full(len(clause_sizes), _POSITION_SENTINEL)
    first_end[clause_idx[first_match]] = ends[first_match]
    next_end = np.roll(ends, -1)
    next_end[first_match - 1] = _POSITION_SENTINEL
    first_clause = run_starts(group_key[first_term])
    group_idx = parent_indices(np.diff(first_clause, append=len(clause_sizes)))[
        clause_idx
    ]
    order = np.argsort(group_idx << 32 | starts, kind="stable")
    required_end = np.roll(next_end[order], 1)
    group_starts = run_starts(group_idx)
    required_end[group_starts] = np.maximum.reduceat(first_end, first_clause)[
        group_idx[group_starts]
    ]
    span_ends = np.maximum.accumulate(group_idx << 32 | required_end) & _POSITION_MASK
    row_key = group_key[first_term][clause_idx] & ~_POSITION_MASK
    is_complete = span_ends != _POSITION_SENTINEL
    return (row_key | starts[order])[is_complete], (row_key | span_ends)[is_complete]


def _filter_minimal_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate spans and drop any that contain another span."""
    order = np.lexsort((-ends, starts))
    starts, ends = starts[order], ends[order]
    min_later_end = np.minimum.accumulate(
        np.append(ends, np.iinfo(np.int64).max)[::-1]
    )[::-1][1:]
    return starts[ends < min_later_end], ends[ends < min_later_end]
