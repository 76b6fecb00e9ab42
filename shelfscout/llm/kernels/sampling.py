"""Sample suffixes using minimizers, so identical windows always select the same suffix."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfscout.functions.kernels.ragged import lengths_to_offsets
from shelfscout.llm.kernels.hashing import doubling_steps, window_hashes

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class SampledSuffixes(NamedTuple):
    """Suffixes in text order. Each is the minimizer of windows starting in ``[start, stop)``."""

    text: np.ndarray
    position: np.ndarray
    prefix_hash: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def sample_suffixes(
    codes: np.ndarray, counts: np.ndarray, prefix_length: int, window_size: int
) -> SampledSuffixes:
    """Select the suffix with the lowest prefix hash in each window, taking the leftmost on ties.

    The prefix must lie within the window. Adjacent windows usually share a minimizer, so the
    sampling density is about ``2 / (window_size - prefix_length + 2)``.
    """
    hashes = window_hashes(codes, prefix_length)
    minimizers = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in doubling_steps(window_size - prefix_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    offsets = lengths_to_offsets(counts)
    is_run_start = np.ones(len(minimizers), bool)
    is_run_start[1:] = minimizers[1:] != minimizers[:-1]
    is_run_start[offsets[:-1][counts >= window_size]] = True
    starts = np.flatnonzero(is_run_start)
    stops = np.append(starts, len(minimizers))[1:]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(stops, offsets[text_indices + 1] - window_size + 1)
    in_bounds = starts < stops
    text_indices = text_indices[in_bounds]
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    positions = (minimizers[starts] & _LOW_32_MASK).view(np.int64)
    text_offsets = offsets[text_indices]
    keys = hashes[positions].view(np.int64)
    return SampledSuffixes(
        text_indices,
        positions - text_offsets,
        keys,
        starts - text_offsets,
        stops - text_offsets,
    )
