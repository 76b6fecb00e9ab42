"""Brute-force reference implementations of text analysis, matching, ranking and similarity."""

from __future__ import annotations

import re
import string
import unicodedata
from fractions import Fraction
from functools import cache
from itertools import groupby

import numpy as np

from shelfscout.functions.kernels.stemmer import stem

# ASCII transliterations for letters that have no canonical decomposition.
TRANSLITERATION_PAIRS = """
    ß ss, ẞ SS, æ ae, Æ AE, œ oe, Œ OE, ø o, Ø O, ł l, Ł L, đ d, Đ D, ð d, Ð D, þ th, Þ TH, ı i
"""
TRANSLITERATIONS = dict(pair.split() for pair in TRANSLITERATION_PAIRS.split(","))
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
WEIGHTS = {
    "A": Fraction(1),
    "B": Fraction(2, 5),
    "C": Fraction(1, 5),
    "D": Fraction(1, 10),
}


def float32(number):
    return float(np.float32(float(number)))


def is_blank(text):
    return not (text or "").strip(WHITE_SPACE)


def normalize_text(text):
    return re.sub(f"[{WHITE_SPACE}]+", " ", text.lower()).strip(" ")


def is_alphanumeric(character):
    return unicodedata.category(character)[0] in "LN"


@cache
def fold_character(character):
    base, *marks = unicodedata.normalize("NFD", character)
    if marks and base in string.ascii_letters:
        return base
    return "" if "̀" <= character <= "ͯ" else TRANSLITERATIONS.get(character, character)


def fold(text):
    return None if text is None else "".join(map(fold_character, text))


def word_spans(text):
    def is_word_char(i):
        neighbors = text[i - 1 : i] + text[i + 1 : i + 2]
        between_digits = len(neighbors) == 2 and all(
            c in string.digits for c in neighbors
        )
        return is_alphanumeric(text[i]) or (text[i] == "." and between_digits)

    runs = [
        list(run) for is_word, run in groupby(range(len(text)), is_word_char) if is_word
    ]
    return [(run[0], run[-1] + 1) for run in runs]


@cache
def tokens(raw):
    """Tokenize raw text into (token, kind) pairs."""
    text = fold(raw or "").lower()
    word_groups, previous_end = [], 0
    for start, end in word_spans(text):
        word = text[start:end]
        if (
            word_groups
            and text[previous_end:start] == "-"
            and (word_groups[-1][-1] + word).isalpha()
        ):
            word_groups[-1].append(word)
        else:
            word_groups.append([word])
        previous_end = end
    result = []
    for group in word_groups:
        if len(group) == 1:
            result.append((group[0], "word"))
        else:
            result += [
                ("-".join(group), "compound"),
                *((part, "part") for part in group),
            ]
    return result


class Analyzer:
    def __init__(self, stop_words=(), synonyms=None):
        self.stop_words = set(stop_words)
        self.synonyms = synonyms or {}
        self.longest = max(map(len, self.synonyms), default=0)

    def lexeme(self, token):
        if token in self.stop_words:
            return None
        return (
            token
            if any(unicodedata.category(c)[0] == "N" for c in token)
            else stem(token)
        )

    def analyze(self, text):
        """Return (pos, lexeme, replaced) tuples, where ``replaced`` flags synonym replacements."""
        stream = [(self.lexeme(token), kind) for token, kind in tokens(text)]
        terms, offset = [], 0
        while offset < len(stream):
            for length in range(min(self.longest, len(stream) - offset), 0, -1):
                source, kinds = zip(*stream[offset : offset + length])
                if source in self.synonyms and set(kinds) == {"word"}:
                    terms += [(lexeme, True) for lexeme in self.synonyms[source]]
                    offset += length
                    break
            else:
                terms.append((stream[offset][0], False))
                offset += 1
        return [
            (pos, *term) for pos, term in enumerate(terms, 1) if term[0] is not None
        ]

    def carried(self, text):
        """Return each word's set of lexemes after synonym replacement, without accent folding."""
        spans = word_spans(text)
        words = [text[start:end] for start, end in spans]
        lexemes = [self.lexeme(word.lower()) for word in words]
        hyphen_boundaries = [
            i
            for i in range(1, len(words))
            if text[spans[i - 1][1] : spans[i][0]] == "-"
            and (words[i - 1] + words[i]).isalpha()
        ]
        compound_indices = {*hyphen_boundaries, *(i - 1 for i in hyphen_boundaries)}
        lexeme_sets = []
        while (offset := len(lexeme_sets)) < len(lexemes):
            for end in range(min(offset + self.longest, len(lexemes)), offset, -1):
                target = self.synonyms.get(tuple(lexemes[offset:end]))
                if target and compound_indices.isdisjoint(range(offset, end)):
                    lexeme_sets += [set(target)] * (end - offset)
                    break
            else:
                lexeme_sets.append({lexemes[offset]})
        return lexeme_sets

    def lexemes(self, text):
        return {lexeme for _, lexeme, _ in self.analyze(text)}

    def phrase(self, text):
        terms = self.analyze(text)
        return [(lexeme, pos - terms[0][0]) for pos, lexeme, _ in terms]

    def document(self, product):
        category_text = f"{product['category'] or ''} {product['subcategory'] or ''}"
        texts = (
            product["name"],
            product["brand"],
            category_text,
            product["description"],
        )
        return self.document_of(dict(zip("ABCD", texts)))

    def document_of(self, fields):
        entries = []
        for weight, text in fields.items():
            offset = entries[-1][0] if entries else 0
            entries += [
                (offset + pos, lexeme, weight, replaced)
                for pos, lexeme, replaced in self.analyze(text)
            ]
        return Document(entries)

    def parse(self, q):
        """Parse a query into OR-separated groups of (negated, phrase) clauses."""
        groups = [[]]
        for item in items(fold(q or "")):
            if item.lower() == "or":
                groups.append([])
            elif self.phrase(item):
                groups[-1].append((item.startswith("-"), self.phrase(item)))
        return [group for group in groups if group]


def items(text):
    start = 0
    while start < len(text):
        end = start + 1
        if text.startswith(('"', '-"'), start):
            closing_quote = text.find('"', text.index('"', start) + 1)
            end = len(text) if closing_quote < 0 else closing_quote + 1
            yield text[start:end]
        elif text[start] not in WHITE_SPACE:
            while end < len(text) and text[end] not in WHITE_SPACE + '"':
                end += 1
            yield text[start:end]
        start = end


class Document:
    def __init__(self, entries):
        self.entries = entries
        self.weight = {pos: weight for pos, _, weight, _ in entries}
        self.positions = {}
        for pos, lexeme, _, _ in entries:
            self.positions.setdefault(lexeme, []).append(pos)

    def weights(self, lexeme):
        return "".join(self.weight[pos] for pos in self.positions.get(lexeme, ()))

    def starts(self, phrase):
        return [
            start
            for start in self.positions.get(phrase[0][0], ())
            if all(
                start + offset in self.positions.get(lexeme, ())
                for lexeme, offset in phrase
            )
        ]

    def matches(self, query):
        return any(
            all(bool(self.starts(p)) != negated for negated, p in group)
            for group in query
        )

    def rank(self, query):
        groups = [
            [phrase for negated, phrase in group if not negated] for group in query
        ]
        lexemes = {
            lexeme for group in groups for phrase in group for lexeme, _ in phrase
        }
        positions = sorted(
            pos for lexeme in lexemes for pos in self.positions.get(lexeme, ())
        )
        spans = [
            [[(s, s + p[-1][1]) for s in self.starts(p)] for p in g]
            for g in groups
            if g
        ]

        def covers_query(low, high):
            return any(
                all(any(low <= s and e <= high for s, e in c) for c in g) for g in spans
            )

        score = Fraction(0)
        for low in positions:
            high = next(
                (end for end in positions if end >= low and covers_query(low, end)),
                None,
            )
            if high is not None and not covers_query(low + 1, high):
                covered = [pos for pos in positions if low <= pos <= high]
                harmonic_mean = len(covered) / sum(
                    1 / WEIGHTS[self.weight[pos]] for pos in covered
                )
                score += harmonic_mean / (1 + (high - low + 1) - len(covered))
        return float32(score)


def alphanumeric_runs(text):
    return [
        "".join(run) for is_alnum, run in groupby(text, is_alphanumeric) if is_alnum
    ]


@cache
def trigrams(text):
    words = alphanumeric_runs((text or "").lower())
    return [f"  {word} "[i : i + 3] for word in words for i in range(len(word) + 1)]


def jaccard(left, right):
    union = set(left) | set(right)
    return Fraction(len(set(left) & set(right)), len(union) or 1)


def word_similarity(text, name):
    query_trigrams = set(trigrams(text))
    name_trigrams = trigrams(name)
    match_indices = [
        i for i, trigram in enumerate(name_trigrams) if trigram in query_trigrams
    ]
    runs = (
        name_trigrams[i : j + 1] for i in match_indices for j in match_indices if i <= j
    )
    return max((jaccard(query_trigrams, run) for run in runs), default=Fraction(0))


@cache
def _like_regex(pattern):
    characters, parts = iter(pattern), []
    for c in characters:
        literal = re.escape(next(characters) if c == "\\" else c)
        parts.append({"%": ".*", "_": "."}.get(c, literal))
    return re.compile("".join(parts), re.DOTALL)


def like(text, pattern):
    return text is not None and bool(_like_regex(pattern).fullmatch(text))
