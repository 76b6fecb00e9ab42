"""Trigram word similarity for a batch of text-name pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscout.functions.kernels.ragged import (
    concat_texts,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_starts,
)

# Number of pairs scored per chunk, chosen so that intermediate arrays fit in the CPU cache.
_CHUNK_SIZE = 2000


def best_run_similarity(texts: pa.StringArray, names: pa.StringArray) -> pa.DoubleArray:
    """Return the maximum Jaccard index of each text's trigrams and a contiguous run of its name's.

    Both inputs must consist of padded words.
    """
    scores = np.zeros(len(texts))
    for start in range(0, len(texts), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        scores[chunk] = _score_pairs(
            texts[chunk].dictionary_encode(), names[chunk].dictionary_encode()
        )
    return pa.array(scores)


def _score_pairs(texts: pa.DictionaryArray, names: pa.DictionaryArray) -> np.ndarray:
    text_idx = texts.indices.to_numpy()
    name_idx = names.indices.to_numpy()
    text_parent_idx, text_trigrams = _encode_trigrams(texts.dictionary)
    name_parent_idx, name_trigrams = _encode_trigrams(names.dictionary)
    codes = (
        pa.array(np.append(name_trigrams, text_trigrams))
        .dictionary_encode()
        .indices.to_numpy()
    )
    name_codes, text_codes = np.split(codes, [len(name_trigrams)])
    text_keys = np.sort(text_parent_idx << 32 | text_codes)
    text_set_sizes = np.bincount(
        text_keys[run_starts(text_keys)] >> 32, minlength=len(texts)
    )

    # Text-by-trigram membership matrix. Trigrams that appear in no name share the last column.
    num_columns = name_codes.max(initial=0) + 2
    has_trigram = np.zeros((len(texts.dictionary), num_columns), bool)
    has_trigram[text_parent_idx, np.minimum(text_codes, num_columns - 1)] = True
    name_lengths = np.bincount(name_parent_idx, minlength=len(names))
    lengths = name_lengths[name_idx]
    trigram_idx = ranges(lengths_to_offsets(name_lengths)[name_idx], lengths)
    is_shared = has_trigram.take(
        np.repeat(text_idx * np.int64(num_columns), lengths)
        + name_codes.take(trigram_idx)
    )
    prev_distance = _distance_to_previous_occurrence(
        name_parent_idx << 32 | name_codes
    ).take(trigram_idx)
    return _score_best_runs(is_shared, prev_distance, lengths, text_set_sizes[text_idx])


def _score_best_runs(
    is_shared: np.ndarray,
    prev_distance: np.ndarray,
    name_lengths: np.ndarray,
    text_set_sizes: np.ndarray,
) -> np.ndarray:
    """Return the Jaccard index of each pair's best run.

    An optimal run starts where a block of shared trigrams starts, so iteration n evaluates the
    runs starting at each pair's n-th block.
    """
    match_idx = np.flatnonzero(is_shared)
    pair_idx = parent_indices(name_lengths).take(match_idx)
    stop = np.zeros(len(text_set_sizes), np.int64)
    np.maximum.at(stop, pair_idx, match_idx + 1)
    is_block_start = np.diff(match_idx + pair_idx, prepend=-2) > 1
    block_starts = match_idx[is_block_start]
    pair_idx = pair_idx[is_block_start]

    best_scores = np.zeros(len(text_set_sizes))
    while len(block_starts):
        block_idx = run_starts(pair_idx)
        start = block_starts[block_idx]
        active_pairs = pair_idx[block_idx]
        block_starts = np.delete(block_starts, block_idx)
        pair_idx = np.delete(pair_idx, block_idx)
        lengths = stop[active_pairs] - start
        trigram_idx = ranges(start, lengths)
        offsets = lengths_to_offsets(lengths)[:-1]
        is_first_seen = prev_distance.take(trigram_idx) > trigram_idx - np.repeat(
            start, lengths
        )
        is_match = is_shared.take(trigram_idx)
        intersection_size = _running_count(
            is_first_seen & is_match, offsets, lengths, 0
        )
        union_size = _running_count(
            is_first_seen & ~is_match, offsets, lengths, text_set_sizes[active_pairs]
        )
        best_scores[active_pairs] = np.maximum(
            best_scores[active_pairs],
            np.maximum.reduceat(intersection_size / union_size, offsets),
        )
    return best_scores


def _encode_trigrams(padded_texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent text index and the three packed code points of every trigram, in order."""
    code_points = np.frombuffer(
        concat_texts(padded_texts).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    parent_idx = parent_indices(pc.utf8_length(padded_texts).to_numpy())
    is_space = code_points == ord(" ")
    is_valid = (parent_idx[:-2] == parent_idx[2:]) & ~(is_space[1:-1] & is_space[2:])
    return (
        parent_idx[:-2][is_valid],
        (code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:])[is_valid],
    )


def _distance_to_previous_occurrence(keys: np.ndarray) -> np.ndarray:
    """Return the distance to each key's previous occurrence, or ``len(keys)`` if there is none."""
    order = np.argsort(keys, kind="stable")
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    distance = np.full(len(keys), len(keys))
    distance[order[duplicate_idx + 1]] = order[duplicate_idx + 1] - order[duplicate_idx]
    return distance


def _running_count(
    flags: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    initial: np.ndarray | int,
) -> np.ndarray:
    """Return the cumulative count of true flags, restarting from ``initial`` for each list."""
    running_total = np.cumsum(flags)
    return running_total - np.repeat(
        running_total[offsets] - flags[offsets] - initial, lengths
    )
