"""Scale benchmark: reseed the catalog and compare substring and full-text matching."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.config import TextConfig
from shelfscout.operators.generator import DEFAULT_COUNT, DEFAULT_SEED
from shelfscout.operators.matching import match_terms
from shelfscout.operators.substring import find_substring_matches
from shelfscout.plans import loading, serving
from shelfscout.plans.stored_index import StoredIndex
from shelfscout.sources.store import Store
from shelfscout.sources.text_files import CATALOG_FILES

LOG = logging.getLogger(__name__)


def reseed_and_compare(
    store: Store,
    vocabulary: DataFrame,
    terms: DataFrame,
    config: TextConfig,
    count: int = DEFAULT_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate, export, load and index ``count`` products, then publish a matcher comparison.

    Load and matcher durations are recorded in the store's properties, in seconds. Returns the new
    products with their matching term ids in ``substring_terms`` and ``fulltext_terms``.
    """
    loading.generate(vocabulary, store.root, count, seed)
    start_time = time.perf_counter()
    records = store.spark.read.text(store.snapshot().folders(CATALOG_FILES)).selectExpr(
        "bigint(regexp_extract(get_json_object(value, '$.sku'), '[0-9]+$', 0)) AS record_no",
        "value AS body",
    )
    loading.load(store, records, config, strict=True)
    load_seconds = time.perf_counter() - start_time
    LOG.info("The load took %.2f s", load_seconds)
    store.annotate(load_seconds=load_seconds)

    index = StoredIndex(store.snapshot(), config)
    serving.compare_matchers(index, terms, store.root)
    matches_by_column = {
        "substring_terms": find_substring_matches(index.products, terms),
        "fulltext_terms": match_terms(index, terms),
    }
    products = index.table("products").select(
        "id", "sku", "name", "brand", "category", "subcategory", "description"
    )
    for column, matches in matches_by_column.items():
        term_ids = matches.groupBy("id").agg(
            F.sort_array(F.collect_list("term_id")).alias(column)
        )
        products = products.join(term_ids, "id", "left").withColumn(
            column, F.coalesce(column, F.array())
        )
    return products
