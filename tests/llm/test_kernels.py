import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscout.llm.kernels.hashing import (
    PRESERVE_CASE,
    LOWER_CASE,
    shingle_sets,
    word_hashes,
)
from shelfscout.llm.kernels.induced_sort import iter_sorted_suffixes
from shelfscout.llm.kernels.sampling import sample_suffixes
from shelfscout.llm.kernels.spill import RankQueue, SpillStore
from shelfscout.llm.kernels.subtrees import (
    internal_nodes,
    find_repeats_of_earlier_texts,
)
from tests.llm import brute_force
from tests.llm.corpus import generate_text, words

texts = st.lists(st.text("aAb \n\x00é", max_size=60), min_size=1, max_size=6)
sequences = st.lists(st.lists(st.integers(0, 1), max_size=40), min_size=1, max_size=6)


@given(texts)
def test_word_hashes_match_iff_words_match(docs):
    hashes, counts = word_hashes([text.encode() for text in docs], PRESERVE_CASE)
    words = [word for text in docs for word in brute_force.split_words(text)]
    assert counts.tolist() == [len(brute_force.split_words(text)) for text in docs]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_words_that_differ_in_two_bytes_do_not_collide():
    words = {
        b"x" * a
        + bytes([first_byte])
        + b"x" * b
        + bytes([second_byte])
        + b"x" * (18 - a - b)
        for a in range(19)
        for b in range(19 - a)
        for first_byte in range(48, 112)
        for second_byte in range(48, 112)
    }
    assert len(np.unique(word_hashes([b" ".join(words)], PRESERVE_CASE)[0])) == len(
        words
    )


@given(texts, st.integers(1, 6))
def test_shingle_set_sizes_and_overlaps_match_brute_force(docs, width):
    actual = [
        set(s)
        for s in shingle_sets([text.encode() for text in docs], LOWER_CASE, width)
    ]
    expected = [brute_force.shingles(text, width) for text in docs]
    assert [len(s & actual[0]) for s in actual] == [
        len(s & expected[0]) for s in expected
    ]
    assert list(map(len, actual)) == list(map(len, expected))


def assert_suffixes_sorted(symbols, spill):
    text = [*symbols, 0]
    blocks = iter_sorted_suffixes(
        spill.concatenate([np.array(text)], np.int32), max(text) + 1, spill
    )
    order, successors, lcp = (
        np.concatenate(part).tolist() for part in zip(*blocks, strict=True)
    )
    assert order == sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    assert successors[:-1] == order[1:]
    pairs = zip(order, order[1:], strict=False)
    assert lcp == [
        *(len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairs),
        0,
    ]


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=40), st.integers(1, 4))
def test_induced_sort_returns_suffix_order_and_lcp(symbols, repetitions):
    assert_suffixes_sorted(symbols * repetitions, SpillStore("unused:", 1 << 16))


def test_induced_sort_handles_long_runs_and_large_alphabet_in_memory():
    symbols = [
        *generate_text(150, 1).encode(),
        *range(1, 400),
        *[9] * 300,
        *range(1, 390),
        *[9] * 299,
    ]
    assert_suffixes_sorted(symbols * 2, SpillStore("unused:", 1 << 16))


def fibonacci_word(length):
    previous, current = [1], [1, 2]
    while len(current) < length:
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize(
    "symbols",
    [
        list((generate_text(200, 1) * 2).encode()),
        fibonacci_word(1500),
        [7] * 700,
        [
            number * number % 5 + 1
            for number in range(150)
            for _ in range(number * 7 % 23)
        ],
        list("".join(f"{word} " * (5 + len(word)) for word in words(40, 1)).encode()),
        list(range(1, 700)),
    ],
    ids=[
        "prose",
        "deep recursion",
        "one run",
        "many runs",
        "repeated words",
        "ascending",
    ],
)
def test_induced_sort_spills_when_shard_exceeds_memory(symbols, tmp_path, monkeypatch):
    spill = SpillStore(tmp_path.as_uri(), capacity=32)
    write_sizes = []
    original_put = spill.put
    monkeypatch.setattr(
        spill,
        "put",
        lambda values: write_sizes.append(values.size) or original_put(values),
    )
    assert_suffixes_sorted(symbols, spill)
    assert len(write_sizes) >= len(symbols) // spill.capacity
    assert max(write_sizes) <= 3 * 2 * spill.capacity
    assert isinstance(spill.full(len(symbols), 0, np.int32).base, np.memmap)
    assert not list(tmp_path.iterdir())


def test_rank_queue_pops_in_order_and_raises_on_missing_rank(tmp_path):
    queue = RankQueue(101, SpillStore(tmp_path.as_uri(), 8), np.int32)
    for ranks in np.array_split(np.array(random.Random(1).sample(range(100), 100)), 9):
        queue.push(ranks, 2 * ranks, 3 * ranks)
    popped = []
    with pytest.raises(RuntimeError, match="Rank 100"):
        popped.extend(queue.pop_all())
    assert np.hstack(popped).tolist() == [
        list(range(0, 200, 2)),
        list(range(0, 300, 3)),
    ]


def build_suffix_sample(docs, prefix, window):
    codes = np.array([symbol for text in docs for symbol in text], np.uint64)
    counts = np.array([len(text) for text in docs])
    return codes, counts, sample_suffixes(codes, counts, prefix, window)


@given(sequences, st.integers(1, 6), st.integers(0, 6))
def test_samples_one_suffix_per_window_consistently_across_equal_windows(
    docs, prefix, extra
):
    window, seen, starts = prefix + extra, {}, []
    for text, position, key, start, stop in zip(
        *build_suffix_sample(docs, prefix, window)[2], strict=True
    ):
        for offset in range(start, stop):
            choice = (position - offset, key)
            assert (
                seen.setdefault(tuple(docs[text][offset : offset + window]), choice)
                == choice
            )
            starts.append((text, offset))
    assert starts == [
        (n, offset)
        for n, text in enumerate(docs)
        for offset in range(len(text) - window + 1)
    ]


def test_internal_nodes_of_banana():
    # LCP array for the sorted suffixes (leaves): a, ana, anana, banana, na, nana.
    nodes = internal_nodes(np.array([0, 1, 3, 0, 0, 2]), 1)
    assert list(zip(*nodes, strict=True)) == [(1, 0, 3), (2, 4, 2), (3, 1, 2)]


@settings(deadline=None, max_examples=300)
@given(sequences, st.integers(1, 5), st.integers(0, 5), st.randoms())
def test_repeats_of_earlier_texts_match_brute_force(docs, prefix, extra, rng):
    window = prefix + extra
    ranks = np.array([rng.randrange(4) for _ in docs])
    codes, counts, suffixes = build_suffix_sample(docs, prefix, window)
    symbols = np.unique(codes, return_inverse=True)[1]
    masks = [[False] * len(text) for text in docs]
    repeats = find_repeats_of_earlier_texts(
        symbols, counts, ranks, suffixes, prefix, window
    )
    for text, start, end, source in zip(*repeats, strict=True):
        assert ranks[source] < ranks[text]
        assert bytes(docs[text][start:end]) in bytes(docs[source])
        masks[text][start:end] = [True] * (end - start)
    for text, rank, mask in zip(docs, ranks, masks, strict=True):
        earlier = b" ".join(
            bytes(other) for other, r in zip(docs, ranks, strict=True) if r < rank
        )
        assert mask == brute_force.repeat_mask(
            bytes(text), window, earlier.__contains__
        )
