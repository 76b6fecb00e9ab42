"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter
from itertools import groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PUNCTUATION_TO_SPACE = str.maketrans(string.punctuation, " " * len(string.punctuation))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, width):
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def shingles(text, width=5):
    words = tuple(split_words((text or "").translate(_LOWER)))
    return set(sliding_windows(words, width)) or ({words} if words else set())


def repeat_mask(sequence, width, is_repeat):
    """Return a boolean mask of the elements covered by a window that satisfies ``is_repeat``."""
    mask = [False] * len(sequence)
    for start, window in enumerate(sliding_windows(sequence, width)):
        if is_repeat(window):
            mask[start : start + width] = [True] * width
    return mask


def find_runs(mask):
    runs, start = [], 0
    for flag, group in groupby(mask):
        end = start + len(list(group))
        runs += [(start, end)] * flag
        start = end
    return tuple(runs)


def without_repeated_bytes(documents, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in documents]
    counts = Counter(
        window for _, text in texts for window in sliding_windows(text, width)
    )
    for doc_id, text in texts:
        mask = repeat_mask(text, width, lambda window: counts[window] > 1)
        deduplicated = bytes(
            byte for byte, flag in zip(text, mask, strict=True) if not flag
        )
        yield doc_id, len(text), sum(mask), find_runs(mask), deduplicated


def without_repeated_passages(documents, width):
    texts = [(doc_id, tuple(split_words(text))) for doc_id, text, *_ in documents]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in texts if row[0] is not None):
        for window in sliding_windows(words, width):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, words in texts:
        mask = repeat_mask(
            words,
            width,
            lambda w, id_=doc_id: id_ is not None and first_doc_ids[w] < id_,
        )
        deduplicated = " ".join(
            word for word, flag in zip(words, mask, strict=True) if not flag
        )
        yield doc_id, len(words), sum(mask), find_runs(mask), deduplicated


def cluster_near_duplicates(documents, threshold_pct=80, width=5):
    rows = [
        (doc_id, shingles(text, width))
        for doc_id, text, *_ in documents
        if doc_id is not None
    ]
    neighbors = [[] for _ in rows]
    for a, (_, left) in enumerate(rows):
        for b, (_, right) in enumerate(rows[:a]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                neighbors[a].append(b)
                neighbors[b].append(a)
    for start, (doc_id, doc_shingles) in enumerate(rows):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - visited
        yield doc_id, len(doc_shingles), min(rows[node][0] for node in visited), len(
            neighbors[start]
        )


def contamination(documents, benchmark, threshold_pct=80):
    def shingle_rows(rows):
        return [
            (r[0], shingles(r[1].translate(_PUNCTUATION_TO_SPACE)))
            for r in rows
            if None not in r[:2]
        ]

    best_matches, items = {}, shingle_rows(benchmark)
    for doc_id, doc_shingles in shingle_rows(documents):
        for item_id, item_shingles in items:
            overlap = len(item_shingles & doc_shingles)
            if item_shingles and 100 * overlap >= threshold_pct * len(item_shingles):
                match = (overlap / len(item_shingles), overlap, len(item_shingles))
                best_matches[doc_id, item_id] = max(
                    match, best_matches.get((doc_id, item_id), match)
                )
    return [
        (*pair, overlap, size, containment)
        for pair, (containment, overlap, size) in best_matches.items()
    ]


def quality_counts(text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 8))
    n_repeated = sum(repeat_mask(words, 8, lambda window: counts[window] > 1))
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def find_base_pii_spans(text):
    """Return (kind, start, end) PII spans sorted by start, with ties in detector order."""

    def extract_digits(match):
        return [int(character) for character in match if character in string.digits]

    def is_valid_card(match):
        luhn_terms = (
            sum(divmod(d << i % 2, 10))
            for i, d in enumerate(extract_digits(match)[::-1])
        )
        return 12 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
