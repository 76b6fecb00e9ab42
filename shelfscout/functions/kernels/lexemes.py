"""Convert a batch of word lists to positioned lexemes. Each distinct token is stemmed once."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscout.functions.kernels.ragged import (
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_starts,
)
from shelfscout.functions.kernels.stemmer import stem

SynonymRules = Mapping[tuple[str, ...], tuple[str, ...]]


class Lexicon(dict):
    """Token-to-lexeme mapping, cached for the duration of a task.

    Stop words map to None, tokens containing a numeric character are unchanged, and all others
    are stemmed. ``load_word_lists`` returns the stop words and the synonym rules.
    """

    CAPACITY = 500_000

    def __init__(
        self, load_word_lists: Callable[[], tuple[frozenset[str], SynonymRules]]
    ):
        super().__init__()
        self._word_lists = load_word_lists

    @property
    def synonyms(self) -> SynonymRules:
        """The synonym rules, mapping source lexemes to target lexemes."""
        return self._word_lists()[1]

    def __missing__(self, token: str) -> str | None:
        if token in self._word_lists()[0]:
            return None
        if not token.isalpha() and any(
            unicodedata.category(c).startswith("N") for c in token
        ):
            return token
        if len(self) >= self.CAPACITY:
            self.clear()
        return self.setdefault(token, stem(token))


def assign_lexeme_positions(batch: pa.ListArray, lexicon: Lexicon) -> pa.ListArray:
    """Convert each row's word lists (passages) to (passage, pos, lexeme, replaced) structs.

    A hyphenated compound takes one position, followed by one for each of its parts. Stop words
    leave gaps, and each passage's positions continue from the last preceding lexeme.
    """
    passages = batch.flatten()
    words = passages.flatten().dictionary_encode()
    word_tokens = [
        [w, *w.split("-")] if "-" in w else [w] for w in words.dictionary.to_pylist()
    ]
    lexemes = [lexicon[token] for tokens in word_tokens for token in tokens]
    vocab_token_counts = np.array([*map(len, word_tokens)], np.int64)
    word_codes = words.indices.to_numpy()
    token_counts = vocab_token_counts[word_codes]
    first_synonym_code = len(lexemes)
    codes = ranges(lengths_to_offsets(vocab_token_counts)[word_codes], token_counts)
    passage_idx = np.repeat(parent_indices(list_lengths(passages)), token_counts)
    if synonyms := lexicon.synonyms:
        in_compound = np.repeat(token_counts > 1, token_counts)
        codes, passage_idx, lexemes = _apply_synonyms(
            codes, passage_idx, lexemes, in_compound, synonyms
        )
    lexemes = pa.array(lexemes, pa.string())

    valid_idx = np.flatnonzero(lexemes.is_valid().to_numpy(zero_copy_only=False)[codes])
    passage_offsets = lengths_to_offsets(
        np.bincount(passage_idx, minlength=len(passages))
    )
    codes = codes[valid_idx]
    passage_idx = passage_idx[valid_idx]
    pos = valid_idx - passage_offsets[passage_idx] + 1
    max_pos = np.zeros(len(passages), np.int64)
    np.maximum.at(max_pos, passage_idx, pos)
    row_idx = parent_indices(list_lengths(batch))[passage_idx]
    first_passage = lengths_to_offsets(list_lengths(batch))[row_idx]
    pos_offsets = lengths_to_offsets(max_pos)
    fields = {
        "passage": (passage_idx - first_passage).astype(np.int32),
        "pos": (pos + pos_offsets[passage_idx] - pos_offsets[first_passage]).astype(
            np.int32
        ),
        "lexeme": lexemes.take(codes),
        "replaced": codes >= first_synonym_code,
    }
    return build_list_array(
        pa.StructArray.from_arrays([*fields.values()], list(fields)),
        row_idx,
        len(batch),
    )


def map_words_to_lexemes(batch: pa.ListArray, lexicon: Lexicon) -> pa.ListArray:
    """Map each word or compound part in each row's word list to its (pos, lexeme) structs."""
    parts = pc.split_pattern(batch.flatten(), "-")
    part_counts = list_lengths(parts)
    tokens = parts.flatten().dictionary_encode()
    lexemes = [lexicon[token] for token in tokens.dictionary.to_pylist()]
    codes = tokens.indices.to_numpy()
    row_idx = np.repeat(parent_indices(list_lengths(batch)), part_counts)
    lexeme_starts = codes.astype(np.int64)
    lexeme_counts = np.array([lexeme is not None for lexeme in lexemes], np.int64)[
        codes
    ]
    matches = _find_synonym_matches(
        codes,
        row_idx,
        lexemes,
        np.repeat(part_counts > 1, part_counts),
        lexicon.synonyms,
    )
    for start, end, target in list(matches):
        lexeme_starts[start:end], lexeme_counts[start:end] = len(lexemes), len(target)
        lexemes.extend(target)
    word_idx = parent_indices(lexeme_counts)
    pos = (
        word_idx
        - lengths_to_offsets(np.bincount(row_idx, minlength=len(batch)))[
            row_idx[word_idx]
        ]
        + 1
    )
    fields = [
        pos.astype(np.int32),
        pa.array(lexemes, pa.string()).take(ranges(lexeme_starts, lexeme_counts)),
    ]
    return build_list_array(
        pa.StructArray.from_arrays(fields, ["pos", "lexeme"]),
        row_idx[word_idx],
        len(batch),
    )


def group_by_lexeme(batch: pa.ListArray, weights: str) -> pa.StructArray:
    """Group each row's positioned lexemes into parallel lists, given one weight per passage."""
    entries = batch.flatten()
    row_idx = parent_indices(list_lengths(batch))
    lexemes = entries.field("lexeme").dictionary_encode()
    sort_key = row_idx << 32 | pc.rank(lexemes.dictionary).take(
        lexemes.indices
    ).to_numpy().astype(np.int64)
    order = np.argsort(sort_key, kind="stable")
    starts = run_starts(sort_key[order])
    offsets = np.append(starts, len(order)).astype(np.int32)
    weight_letters = np.frombuffer(weights.encode(), np.uint8)[
        entries.field("passage").to_numpy()[order]
    ]
    columns = {
        "lexemes": entries.field("lexeme").take(order[starts]),
        "positions": pa.ListArray.from_arrays(
            offsets, entries.field("pos").take(order)
        ),
        "weights": pa.StringArray.from_buffers(
            len(starts), *map(pa.py_buffer, (offsets, weight_letters))
        ),
    }
    list_arrays = [
        build_list_array(values, row_idx[starts], len(batch))
        for values in columns.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(columns))


def _apply_synonyms(
    codes: np.ndarray,
    passage_idx: np.ndarray,
    lexemes: list,
    is_protected: np.ndarray,
    synonyms: SynonymRules,
) -> tuple[np.ndarray, np.ndarray, list]:
    """Replace matched source phrases with their targets, which get codes after the existing ones."""
    repeats = np.ones(len(codes), np.int64)
    is_replaced = np.zeros(len(codes), bool)
    targets = []
    for start, end, target in _find_synonym_matches(
        codes, passage_idx, lexemes, is_protected, synonyms
    ):
        repeats[start:end] = 0
        repeats[start], is_replaced[start] = len(target), True
        targets.extend(target)
    codes = np.repeat(codes, repeats)
    codes[np.repeat(is_replaced, repeats)] = len(lexemes) + np.arange(len(targets))
    return codes, np.repeat(passage_idx, repeats), lexemes + targets


def _find_synonym_matches(
    codes: np.ndarray,
    passage_idx: np.ndarray,
    lexemes: list,
    is_protected: np.ndarray,
    synonyms: SynonymRules,
) -> Iterator[tuple[int, int, tuple[str, ...]]]:
    """Yield (start, end, target) for each non-overlapping, leftmost-longest synonym match."""
    max_source_lengths = {
        source[0]: len(source) for source in sorted(synonyms, key=len)
    }
    is_rule_start = np.array([lexeme in max_source_lengths for lexeme in lexemes], bool)
    last_match_end = 0
    for start in np.flatnonzero(is_rule_start[codes] & ~is_protected).tolist():
        if start < last_match_end:
            continue
        for end in range(
            min(start + max_source_lengths[lexemes[codes[start]]], len(codes)),
            start,
            -1,
        ):
            target = synonyms.get(tuple(lexemes[c] for c in codes[start:end].tolist()))
            if (
                target
                and passage_idx[start] == passage_idx[end - 1]
                and not is_protected[start:end].any()
            ):
                yield start, end, target
                last_match_end = end
                break
