"""Build the search index tables derived from products."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.config import TextConfig
from shelfscout.functions.analysis import (
    DOCUMENT_COLUMNS,
    analyze_passages,
    normalize_token,
    product_fields,
    build_search_document,
)
from shelfscout.functions.special_forms import (
    classify_special_form,
    extract_special_forms,
)
from shelfscout.functions.text import fold_case_and_accents, tokens, tokens_of, words
from shelfscout.functions.trigrams import padded_words, trigram_sequence, trigram_set

# Product columns needed for filtering and sorting, stored alongside the search document.
LISTING_COLUMNS = ("id", "name", "category", "in_stock")


def extract_field_texts(products: DataFrame) -> DataFrame:
    """Return one (id, field, text) row per product and searchable field."""
    fields = [
        F.struct(F.lit(label).alias("field"), text.alias("text"))
        for label, text in product_fields().items()
    ]
    return products.select("id", F.inline(F.array(*fields)))


def field_tokens(products: DataFrame) -> DataFrame:
    """Return one (id, field, pos, token, kind) row per token, numbered from 1 in each field."""
    return (
        extract_field_texts(products)
        .select(
            "id", "field", F.posexplode(tokens(F.col("text"))).alias("pos", "typed")
        )
        .select(
            "id", "field", (F.col("pos") + 1).alias("pos"), "typed.token", "typed.kind"
        )
    )


def extract_special_tokens(products: DataFrame) -> DataFrame:
    """Return (id, field, pos, token, kind) for addresses, markup, versions and other non-words."""
    exploded_tokens = F.posexplode(extract_special_forms(F.col("text"))).alias(
        "pos", "token"
    )
    kind = classify_special_form(F.col("token")).alias("kind")
    return (
        extract_field_texts(products)
        .select("id", "field", exploded_tokens)
        .select("id", "field", (F.col("pos") + 1).alias("pos"), "token", kind)
    )


def build_vocabulary(products: DataFrame, config: TextConfig) -> DataFrame:
    """Return each distinct token with its lexeme, stop word flag and occurrence count."""
    return (
        extract_field_texts(products)
        .select(F.explode(words(F.col("text"))).alias("word"))
        .groupBy("word")
        .count()
        .select(F.inline(tokens_of(F.col("word"))), "count")
        .groupBy("token")
        .agg(F.sum("count").alias("occurrences"))
        .withColumn("lexeme", normalize_token(F.col("token"), config))
        .select("token", "lexeme", F.isnull("lexeme").alias("is_stop"), "occurrences")
    )


def build_document_entries(products: DataFrame, config: TextConfig) -> DataFrame:
    """Return the search documents as positional entries: (id, pos, lexeme, weight, replaced)."""
    fields = product_fields()
    tagged = analyze_passages(F.array(*fields.values()), config)
    weight = F.lit(list(fields))[F.col("passage")].alias("weight")
    return products.select("id", F.inline(tagged)).select(
        "id", "pos", "lexeme", weight, "replaced"
    )


def search_documents(
    rows: DataFrame,
    config: TextConfig,
    keep: Sequence[str] = LISTING_COLUMNS,
    fields: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row's ``keep`` columns and search document, using product fields by default."""
    document = build_search_document(fields or product_fields(), config)
    return rows.select(*keep, document.alias("document")).select(*keep, "document.*")


def postings(documents: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Build the inverted index: one row per lexeme and document, with positions and weights."""
    entries = documents.select(*keep, F.inline(F.arrays_zip(*DOCUMENT_COLUMNS)))
    return entries.select(
        F.col("lexemes").alias("lexeme"), *keep, "positions", "weights"
    )


def documents_from_postings(entries: DataFrame) -> DataFrame:
    """Rebuild a partial search document for each ``id`` from the given postings.

    Short lexemes are the most common, so sorting them first lets lookups in long documents exit
    early. Postings are clustered by lexeme, so partial aggregation before the shuffle won't help.
    """
    entry_sql = "struct(length(lexeme), lexeme AS lexemes, positions, weights)"
    by_id = entries.repartition("id").groupBy("id")
    collected = by_id.agg(F.expr(f"sort_array(collect_list({entry_sql})) AS held"))
    return collected.select(
        "id", *(F.col("held")[name].alias(name) for name in DOCUMENT_COLUMNS)
    )


def with_listings(
    documents: DataFrame, listings: DataFrame, keep_unmatched: bool
) -> DataFrame:
    """Join listings to documents. With ``keep_unmatched``, missing documents default to empty."""
    array_columns = [
        F.coalesce(name, F.array()).alias(name) for name in DOCUMENT_COLUMNS
    ]
    joined = listings.join(
        documents.hint("merge"), "id", "left" if keep_unmatched else "inner"
    )
    return joined.select(*listings.columns, *array_columns)


def lexeme_counts(documents: DataFrame) -> DataFrame:
    """Return the document frequency of each lexeme."""
    return (
        documents.select(F.explode("lexemes").alias("lexeme")).groupBy("lexeme").count()
    )


def name_counts(products: DataFrame) -> DataFrame:
    """Build the name table: total and in-stock product counts per name and category."""
    return products.groupBy("name", "category").agg(
        F.count("*").alias("products"),
        F.count_if("in_stock").alias("in_stock_products"),
    )


def sum_name_counts(names: DataFrame, *group_columns: str) -> DataFrame:
    """Sum the name table's product counts by ``group_columns``."""
    totals = [
        F.sum(column).alias(column) for column in ("products", "in_stock_products")
    ]
    return names.groupBy(*group_columns).agg(*totals)


def build_name_dictionary(names: DataFrame) -> DataFrame:
    """Return each distinct name with its case- and accent-folded form, length and counts."""
    return sum_name_counts(names, "name").select(
        "name",
        fold_case_and_accents(F.col("name")).alias("folded"),
        F.length("name").alias("name_length"),
        "products",
        "in_stock_products",
    )


def with_trigrams(names: DataFrame) -> DataFrame:
    """Add the distinct ``trigrams`` of each row's name."""
    return names.withColumn("trigrams", trigram_set(padded_words(F.col("name"))))


def name_trigrams(names: DataFrame) -> DataFrame:
    """Build the trigram index for fuzzy matching: (trigram, name, first_pos, trigram_count)."""
    return (
        names.select("name")
        .distinct()
        .withColumn("sequence", trigram_sequence(padded_words(F.col("name"))))
        .withColumn("trigram_count", F.size(F.array_distinct("sequence")))
        .withColumn("trigram", F.explode(F.array_distinct("sequence")))
        .withColumn(
            "first_pos", F.array_position("sequence", F.col("trigram")).cast("int")
        )
        .select("trigram", "name", "first_pos", "trigram_count")
    )


def folded_trigrams(names: DataFrame) -> DataFrame:
    """Build the trigram index for autocomplete: (trigram, name, folded)."""
    trigram = F.explode(trigram_set(padded_words(F.col("folded")))).alias("trigram")
    return build_name_dictionary(names).select(trigram, "name", "folded")
