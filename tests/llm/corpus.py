"""A small corpus of edge-case documents. All texts are synthetic test data."""

from __future__ import annotations

import base64
import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
_SYLLABLES = "ka lo mi ne ru sta ver on is the and é ül".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(4)}"
    return " ".join(tokens)


def edge_case_texts() -> list[str | None]:
    original = generate_text(300, 1)
    passage = generate_text(70, 2)
    template = generate_text(120, 3)
    return [
        None,
        "",
        " \t\n",
        "one",
        "One",
        "two words",
        "no\u00a0break\u2003space \x00 \x1c \ufeff 😀",
        original,
        original,
        original.upper(),
        original.replace(" ", " \n\t"),
        *(apply_random_edits(original, n_edits, n_edits) for n_edits in range(1, 12)),
        *(
            f"{generate_text(n, 10 + n)} {passage} {generate_text(60 - n, 99 + n)}"
            for n in range(0, 61, 5)
        ),
        *(f"{template} serial{i}" for i in range(6)),
        *(" ".join(original.split()[:count]) for count in (49, 50, 51)),
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "ab" * 400,
        "ha " * 120,
        "ha " * 60,
        "\n".join([generate_text(12, 4)] * 9),
        f"{generate_text(45, 5)} {generate_text(400, 6)} {generate_text(45, 5)}",
        " ".join(
            base64.b64encode(random.Random(n).randbytes(90)).decode() for n in range(60)
        ),
        *(generate_text(25 + 30 * i, 200 + i) for i in range(12)),
        f"{generate_text(21_000, 7)} {passage} {generate_text(3_000, 8)} {original}",
    ]


def as_documents(texts: list[str | None]) -> list[tuple]:
    """Build document rows with large, unordered IDs drawn from negative and positive values."""
    ids = random.Random(0).sample(range(-5, 3 * len(texts)), len(texts))
    languages = ("en", "en", "de", "fr", None)
    sources = ("web", "web", "books", None)
    return [
        (id_ << 33, text, languages[n % 5], sources[n % 4], text and len(text) or None)
        for n, (id_, text) in enumerate(zip(ids, texts, strict=True))
    ]


def edge_case_documents() -> list[tuple]:
    """Return the edge-case texts as rows, plus a duplicate row, a conflicting ID and null IDs."""
    rows = as_documents(edge_case_texts())
    duplicate_row = (7, generate_text(80, 300), "en", "web", 1)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (8, generate_text(90, 301), "de", "web", 1),
        (8, generate_text(90, 302), "de", "web", 1),
        (None, generate_text(300, 1), "en", "web", 1),
        (None, None, None, None, None),
    ]
