"""Trigram extraction and trigram-based similarity measures."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscout.functions.kernels.similarity import best_run_similarity
from shelfscout.functions.text import ALPHANUMERIC_RUN, find_all


def padded_words(text: Column) -> Column:
    """Join the lowercased alphanumeric words, padding each with two spaces before and one after."""
    words = find_all(F.lower(text), ALPHANUMERIC_RUN)
    return F.concat(F.lit("  "), F.concat_ws("   ", words), F.lit(" "))


def trigram_sequence(padded: Column) -> Column:
    """Return the trigrams of :func:`padded_words` output in order, including duplicates.

    Trigrams never cross word boundaries.
    """
    return find_all(padded, "(?=(.(?!  )..)).", 1)


def trigram_set(padded: Column) -> Column:
    """Return the distinct trigrams of :func:`padded_words` output."""
    return F.array_distinct(trigram_sequence(padded))


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard index of two sets: intersection size divided by union size."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )


def word_similarity(padded_text: Column, padded_name: Column) -> Column:
    """Score the similarity of a text to the best-matching substring of a name, from 0 to 1.

    The score is the maximum Jaccard index between the text's trigrams and any contiguous slice of
    the name's trigram sequence. It is computed with a single division, so comparisons with a
    threshold such as ``2 / 5`` are exact.
    """

    @F.arrow_udf("double")
    def similarity_udf(texts: pa.Array, names: pa.Array) -> pa.Array:
        return best_run_similarity(texts, names)

    return similarity_udf(padded_text, padded_name)
