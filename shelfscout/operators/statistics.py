"""Exact and approximate statistics of the product table and its indexes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.trigrams import padded_words, trigram_set
from shelfscout.operators.indexing import sum_name_counts
from shelfscout.sources.schemas import PRODUCT_VALUE_COLUMNS

PROFILED_COLUMNS = tuple(name for name in PRODUCT_VALUE_COLUMNS if name != "tags")
# 2^14 HyperLogLog registers give distinct counts with a standard error of about 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000


def column_statistics(products: DataFrame) -> DataFrame:
    """Compute exact counts, the mode and the mean length of each scalar column, cast to string.

    Rows are pre-aggregated by value, so the per-column aggregation only merges partial totals.
    """
    as_strings = products.select(
        *(F.col(name).cast("string") for name in PROFILED_COLUMNS)
    )
    unpivoted = as_strings.unpivot([], list(PROFILED_COLUMNS), "column_name", "value")
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholders = products.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(PROFILED_COLUMNS))).alias("column_name"),
        F.col("id").alias("count"),
    )
    value_counts = unpivoted.groupBy("column_name", "value").count()
    value, count = F.col("value"), F.col("count")
    non_null_count = F.when(value.isNotNull(), count).otherwise(0)
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-count, value)))
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(count - non_null_count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            most_frequent["value"].alias("top_value"),
            F.max(non_null_count).alias("top_count"),
            F.try_divide(F.sum(F.length(value) * count), F.sum(non_null_count)).alias(
                "mean_length"
            ),
        )
    )


def lexeme_statistics(documents: DataFrame) -> DataFrame:
    """Build the term dictionary: product, occurrence, name-match and category counts per lexeme."""
    per_category = (
        documents.select("category", F.inline(F.arrays_zip("lexemes", "weights")))
        .groupBy(F.col("lexemes").alias("lexeme"), "category")
        .agg(
            F.count("*").alias("products"),
            F.sum(F.length("weights")).alias("occurrences"),
            F.count_if(F.col("weights").startswith("A")).alias("name_products"),
        )
    )
    totals = [
        F.sum(name).alias(name) for name in ("products", "occurrences", "name_products")
    ]
    return per_category.groupBy("lexeme").agg(*totals, F.count("*").alias("categories"))


def trigram_statistics(names: DataFrame) -> DataFrame:
    """Count the distinct names and the products that contain each trigram."""
    trigram = F.explode(trigram_set(padded_words(F.col("name")))).alias("trigram")
    return (
        sum_name_counts(names, "name")
        .select(trigram, "products")
        .groupBy("trigram")
        .agg(F.count("*").alias("names"), F.sum("products").alias("products"))
    )


def approx_category_statistics(products: DataFrame) -> DataFrame:
    """Estimate distinct names and brands and p50/p95 price per category with mergeable sketches."""

    def estimate_distinct_count(column: str) -> Column:
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))

    price_quantiles = F.percentile_approx("price_cents", [0.5, 0.95], QUANTILE_ACCURACY)
    return products.groupBy("category").agg(
        F.count("*").alias("products"),
        estimate_distinct_count("name").alias("names"),
        estimate_distinct_count("brand").alias("brands"),
        price_quantiles[0].alias("price_p50"),
        price_quantiles[1].alias("price_p95"),
    )


def approx_common_lexemes(
    documents: DataFrame, min_support: float = 0.02, tolerance: float = 0.002
) -> DataFrame:
    """Find lexemes in at least a ``min_support`` fraction of documents, using lossy counting.

    Every document is read, but each batch emits only the lexemes that occur in more than a
    ``tolerance`` fraction of its documents, so the long tail of the vocabulary is never shuffled.
    Counts are underestimated by at most ``tolerance`` times the number of documents, and are never
    overestimated.
    """

    def count_frequent_lexemes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lexemes, counts = batch.column("lexemes").flatten().value_counts().flatten()
            lexeme_counts = pa.record_batch({"lexeme": lexemes, "products": counts})
            yield lexeme_counts.filter(counts.to_numpy() > tolerance * batch.num_rows)

    return (
        documents.select("lexemes")
        .mapInArrow(count_frequent_lexemes, "lexeme string, products bigint")
        .groupBy("lexeme")
        .agg(F.sum("products").alias("products"))
        .filter(F.col("products") >= (min_support - tolerance) * documents.count())
    )
