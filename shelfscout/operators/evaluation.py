"""Evaluate ranking and fuzzy matching against human relevance grades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.config import TextConfig
from shelfscout.functions import query as Q
from shelfscout.functions.trigrams import padded_words, word_similarity
from shelfscout.operators.indexing import search_documents
from shelfscout.operators.ordering import top_k
from shelfscout.operators.ranking import hit_order
from shelfscout.operators.requests import with_query
from shelfscout.sources.scratch import materialize, measure

RELEVANT_GAIN = 2
NDCG_DEPTH = 10
THRESHOLD_PERCENTAGES = range(10, 100, 10)


def graded_pairs(labels: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per graded pair of query ``q`` and existing product, with all product columns.

    ``gain`` is the mean grade, and ``relevant`` is true if it is at least ``RELEVANT_GAIN``.
    """
    gains = (
        labels.filter("grade IS NOT NULL")
        .groupBy("q", F.col("product_id").alias("id"))
        .agg(F.avg("grade").alias("gain"))
        .withColumn("relevant", F.col("gain") >= RELEVANT_GAIN)
    )
    return products.join(measure(gains).join_side, "id")


def with_document(pairs: DataFrame, config: TextConfig) -> DataFrame:
    """Add the product's search document to graded pairs."""
    documents = search_documents(pairs, config, keep=pairs.columns)
    return documents.withColumn("lexeme_list", Q.lexeme_list())


def with_match_and_rank(pairs: DataFrame, config: TextConfig) -> DataFrame:
    """Add the search document, and its ``matched`` flag and ``rank`` for ``q``, to graded pairs."""
    parsed = with_query(with_document(pairs, config), config).withColumns(
        {"matched": Q.matches("query"), "terms": Q.scoring_terms("query")}
    )
    # Materialize first: Spark cannot plan a UDF whose argument has the scoring terms' nested lambdas.
    parsed = materialize(parsed.drop("query"))
    return parsed.withColumn("rank", Q.cover_rank(Q.locate_terms("terms"))).drop(
        "terms"
    )


def name_similarity() -> Column:
    """Return the trigram word similarity between a pair's query and product name."""
    return word_similarity(padded_words(F.col("q")), padded_words(F.col("name")))


def evaluate_ranking(pairs: DataFrame, config: TextConfig) -> DataFrame:
    """Compute NDCG over each query's graded products, returning (q, judged, matched, ndcg)."""
    scored = with_match_and_rank(pairs, config)
    scored = materialize(
        scored.select("q", "gain", "matched", "rank", "in_stock", "name", "id")
    )

    def compute_dcg(
        df: DataFrame, order: Sequence[Column], output_column: str
    ) -> DataFrame:
        top_hits = top_k(df, ["q"], order, NDCG_DEPTH)
        return top_hits.groupBy("q").agg(
            F.expr("sum(gain / log2(pos + 1))").alias(output_column)
        )

    return (
        scored.groupBy("q")
        .agg(F.count("*").alias("judged"), F.count_if("matched").alias("matched"))
        .join(compute_dcg(scored, [F.desc("gain")], "ideal"), "q")
        .join(
            compute_dcg(scored.filter("matched"), hit_order(), "reached"), "q", "left"
        )
        .selectExpr(
            "q", "judged", "matched", "try_divide(nvl(reached, 0), ideal) AS ndcg"
        )
    )


def evaluate_thresholds(
    pairs: DataFrame, threshold_pcts: Sequence[int] = THRESHOLD_PERCENTAGES
) -> DataFrame:
    """Compute fuzzy matching precision and recall for each similarity threshold, in one pass."""

    def build_counts_expr(threshold_pct: int) -> str:
        accepted = f"similarity >= {threshold_pct}D / 100"
        return f"""
            struct({threshold_pct} AS threshold_pct,
                   count_if({accepted}) AS accepted,
                   count_if({accepted} AND relevant) AS accepted_relevant,
                   count_if(relevant) AS all_relevant)
        """

    return (
        pairs.select("relevant", name_similarity().alias("similarity"))
        .selectExpr(
            f"array({', '.join(map(build_counts_expr, threshold_pcts))}) AS tallies"
        )
        .selectExpr("inline(tallies)")
        .selectExpr(
            "threshold_pct",
            "accepted",
            "accepted_relevant",
            "try_divide(accepted_relevant, accepted) AS precision",
            "try_divide(accepted_relevant, all_relevant) AS recall",
        )
    )
