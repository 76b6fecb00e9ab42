"""Compare the products that different matchers find for the same saved search terms."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.config import TextConfig
from shelfscout.functions import query as Q
from shelfscout.functions.analysis import product_fields, build_search_document
from shelfscout.operators import substring
from shelfscout.operators.containment import containment_join, containment_probes
from shelfscout.operators.index import CatalogTables
from shelfscout.operators.indexing import lexeme_counts
from shelfscout.operators.joins import look_up
from shelfscout.operators.matching import match_batch
from shelfscout.operators.requests import WHOLE_CATALOG, digest, with_query, with_scope
from shelfscout.parallel import run_in_parallel
from shelfscout.sources.scratch import materialize


def substring_counts(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Return (term, substring_rows) for each distinct term with a substring match."""
    distinct_terms = terms.selectExpr("term AS term_id", "term").distinct()
    matches = substring.find_substring_matches(products, distinct_terms)
    return matches.groupBy(F.col("term_id").alias("term")).agg(
        F.count("*").alias("substring_rows")
    )


def fulltext_counts(index: CatalogTables, terms: DataFrame) -> DataFrame:
    """Return (term, fulltext_rows, both_rows) for each distinct term with a full-text match.

    The raw substring check runs inline on each match, so no pairs are materialized or shuffled.
    """
    distinct_terms = substring.with_pattern(
        terms.selectExpr("term", "term AS q").distinct()
    )
    corpus, batch = index.prepare(distinct_terms)
    documents = corpus.documents.join(
        substring.lowercase_product_texts(index.products).hint("merge"), "id"
    )
    in_name, in_description = substring.pattern_match_columns().values()
    return (
        match_batch(replace(corpus, documents=documents), batch)
        .groupBy("term")
        .agg(
            F.count("*").alias("fulltext_rows"),
            F.count_if(in_name | in_description).alias("both_rows"),
        )
    )


class MultiConfigAnalysis:
    """Products and saved search terms analysed under several named text configurations.

    Each product or term has one row holding its analysis under every configuration. A match under
    one configuration can thus be checked inline against the others, and only counts are shuffled.
    """

    def __init__(self, products: DataFrame, terms: DataFrame, **configs: TextConfig):
        self._names = list(configs)
        self._terms = terms.selectExpr("term_id", "term AS q").withColumn(
            "search_key", digest("q")
        )
        searches = with_scope(self._terms.drop("term_id").distinct())
        for name, config in configs.items():
            searches = with_query(searches, config).withColumnRenamed(
                "query", f"{name}_query"
            )
        document_columns = [
            build_search_document(product_fields(), cfg).alias(name)
            for name, cfg in configs.items()
        ]
        self._documents, self._searches = run_in_parallel(
            products.sparkSession,
            lambda: materialize(products.select("id", "category", *document_columns)),
            lambda: materialize(searches.drop("q")),
        )

    def count(self, name: str, **setups: tuple[str, str]) -> DataFrame:
        """Count ``{name}_matches`` per ``term_id``, using config ``name`` for index and query.

        Each setup is an (index config, query config) pair of names, and adds a column counting
        how many of those matches it also finds.
        """

        def document_struct(config_name: str) -> Column:
            lexeme_list = Q.lexeme_list(f"{config_name}.lexemes").alias("lexeme_list")
            return F.struct(lexeme_list, f"{config_name}.positions").alias(config_name)

        other_configs = sorted(
            {index_config for index_config, _ in setups.values()} - {name}
        )
        documents = self._documents.select(
            "id", "category", f"{name}.*", *map(document_struct, other_configs)
        )
        words = F.array_distinct(
            F.concat(
                *(Q.all_lexemes(f"{config_name}_query") for config_name in self._names)
            )
        )
        probes = containment_probes(
            self._searches.withColumn("words", words),
            Q.candidate_sets(f"{name}_query"),
            materialize(lexeme_counts(documents)),
        )
        match_flags = {
            column: Q.matches(
                f"{query_config}_query", None if index_config == name else index_config
            )
            for column, (index_config, query_config) in setups.items()
        }
        pairs = containment_join(
            documents,
            probes,
            open_scopes=F.lit([WHOLE_CATALOG]),
            condition=Q.matches(f"{name}_query"),
            **match_flags,
        )
        counts = {f"{name}_matches": F.count("*")} | {
            column: F.count_if(column) for column in setups
        }
        totals = pairs.groupBy("search_key").agg(
            *(expr.alias(column) for column, expr in counts.items())
        )
        by_term = look_up(self._terms, totals, ["search_key"])
        return by_term.select("term_id", *counts).fillna(0, list(counts))
