"""Convert text to lexemes and search documents.

Folding and tokenization use native Spark functions. Spark has no built-in stemmer, so word lists
go through a single Arrow UDF, which also assigns positions. A search document therefore depends
only on its own row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfscout.config import TextConfig
from shelfscout.functions.kernels.lexemes import (
    Lexicon,
    map_words_to_lexemes,
    group_by_lexeme,
    assign_lexeme_positions,
)
from shelfscout.functions.kernels.ragged import apply_in_chunks, inner_lengths
from shelfscout.functions.text import words

# A search document is three parallel arrays: its sorted distinct lexemes, the ascending positions
# of each lexeme, and the weight letters for those positions.
DOCUMENT_COLUMNS = ("lexemes", "positions", "weights")

_DOCUMENT_SCHEMA = "struct<lexemes: array<string>, positions: array<array<int>>, weights: array<string>>"
_POSITIONED_LEXEMES_SCHEMA = (
    "array<struct<passage: int, pos: int, lexeme: string, replaced: boolean>>"
)


def product_fields() -> dict[str, Column]:
    """Return the searchable product fields by weight letter. Tags are internal and excluded."""
    return {
        "A": F.col("name"),
        "B": F.col("brand"),
        "C": F.concat_ws(" ", "category", "subcategory"),
        "D": F.col("description"),
    }


def analyze_word_lists(word_lists: Column, config: TextConfig) -> Column:
    """Return (passage, pos, lexeme, replaced) for each retained token in an array of word lists.

    ``passage`` is the index of the word list. Stop words leave gaps in ``pos``, each passage's
    positions continue from the last preceding lexeme, and synonyms never match across passages.
    """
    lexicon = _build_lexicon(config)

    @F.arrow_udf(_POSITIONED_LEXEMES_SCHEMA)
    def to_lexemes(batch: pa.Array) -> pa.Array:
        return assign_lexeme_positions(batch, lexicon)

    return to_lexemes(word_lists)


def lexemes_by_word(word_list: Column, config: TextConfig) -> Column:
    """Map words to (pos, lexeme) pairs, where ``pos`` is the word's position in the original text.

    Each part of a compound counts as a word. A word matched by a synonym rule maps to all of the
    rule's target lexemes.
    """
    lexicon = _build_lexicon(config)

    @F.arrow_udf("array<struct<pos: int, lexeme: string>>")
    def to_word_lexemes(batch: pa.Array) -> pa.Array:
        return map_words_to_lexemes(batch, lexicon)

    return to_word_lexemes(word_list)


def analyze_passages(passages: Column, config: TextConfig) -> Column:
    """Tokenize an array of raw texts and apply :func:`analyze_word_lists`."""
    return analyze_word_lists(F.transform(passages, words), config)


def analyze(text: Column, config: TextConfig) -> Column:
    """Tokenize a single raw text as plain words and apply :func:`analyze_word_lists`."""
    return analyze_passages(F.array(text), config)


def normalize_token(token: Column, config: TextConfig) -> Column:
    """Return the lexeme of a single token without applying synonyms, or null for a stop word."""
    positioned_lexemes = analyze_word_lists(
        F.array(F.array(token)), config.without_synonyms()
    )
    return F.get(F.filter(positioned_lexemes, lambda entry: entry["pos"] == 1), 0)[
        "lexeme"
    ]


def build_search_document(fields: Mapping[str, Column], config: TextConfig) -> Column:
    """Build a struct of :data:`DOCUMENT_COLUMNS` from text fields keyed by weight letter."""
    lexicon = _build_lexicon(config)
    weights = "".join(fields)

    def analyze_chunk(chunk: pa.Array) -> pa.Array:
        return group_by_lexeme(assign_lexeme_positions(chunk, lexicon), weights)

    @F.arrow_udf(_DOCUMENT_SCHEMA)
    def to_document(batch: pa.Array) -> pa.Array:
        return apply_in_chunks(
            analyze_chunk, batch, inner_lengths(batch, batch.flatten())
        )

    return to_document(F.transform(F.array(*fields.values()), words))


def _build_lexicon(config: TextConfig) -> Lexicon:
    config_broadcast = _broadcast_config(SparkSession.active().sparkContext, config)
    return Lexicon(lambda: config_broadcast.value)


@lru_cache(maxsize=8)
def _broadcast_config(context: SparkContext, config: TextConfig) -> Broadcast:
    """Broadcast the stop words and synonym rules so that each executor fetches them once."""
    return context.broadcast((config.stop_words, dict(config.synonyms)))
