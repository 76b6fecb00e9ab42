"""Vectorized 64-bit hashing of words and sliding word windows over a batch of texts.

Results are flat arrays, paired with the number of values that belong to each text.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscout.functions.kernels.ragged import lengths_to_offsets, ranges, run_starts


def _build_translation_table(separators: str, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


# Byte translation tables for tokenization: any byte mapped to a space is a word separator.
PRESERVE_CASE = _build_translation_table(string.whitespace, lower=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower=True)
LOWER_CASE_UNPUNCTUATED = _build_translation_table(
    string.whitespace + string.punctuation, lower=True
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 18
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield slices with about ``target_bytes`` of ``text``, so their arrays fit the CPU cache."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        for start, stop in pairwise([*run_starts(ends // target_bytes), len(batch)]):
            chunk = batch.slice(start, stop - start)
            yield chunk, chunk["text"].to_pylist()


def mix_hash(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Apply a salted, bijective mixing function to 64-bit values."""
    mixed = values * _HASH_MULTIPLIER
    mixed += np.asarray(salt).astype(np.uint64)
    mixed ^= mixed >> np.uint64(29)
    mixed *= _HASH_MULTIPLIER
    return mixed


def word_hashes(texts: list[bytes], spelling: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    joined = b" ".join([b"", *texts, b" " * 8]).translate(spelling)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts
    u64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = mix_hash(u64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)], lengths)
    # Read the tail of a long word backwards in 8-byte chunks, so no chunk crosses a word boundary.
    long_words = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_words] - 1) >> 3
    chunk_ids = ranges(np.ones_like(chunk_counts), chunk_counts)
    tail_hashes = mix_hash(
        mix_hash(
            u64_view[np.repeat(ends[long_words], chunk_counts) - 8 * chunk_ids],
            chunk_ids,
        ),
        0,
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(chunk_counts)[:-1]
    )
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` codes, doubling the hashed span at each step."""
    for step in doubling_steps(width):
        codes = mix_hash(codes[:-step], step) + codes[step:]
    return mix_hash(codes, 0)


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to ``width`` by merging it with a shifted copy."""
    span = 1
    while span < width:
        yield min(span, width - span)
        span *= 2


def shingle_hashes(
    texts: list[bytes], spelling: bytes, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash all ``width``-word shingles in text order. A shorter text counts as one shingle."""
    hashes, word_counts = word_hashes(texts, spelling)
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], word_counts)] = hashes
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return (
        window_hashes(padded, width)[ranges(starts[:-1], shingle_counts)],
        shingle_counts,
    )


def shingle_sets(texts: list[bytes], spelling: bytes, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes as signed integers in ascending order."""
    hashes, counts = shingle_hashes(texts, spelling, width)
    sets = []
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        ordered = np.sort(hashes[start:stop].view(np.int64))
        sets.append(
            np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))
        )
    return sets


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow ListArray with one list per array."""
    lengths = np.array([len(array) for array in arrays])
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), np.concatenate(arrays))
