"""Input tables and output store for a single job run."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfscout.config import TextConfig
from shelfscout.operators.evaluation import graded_pairs
from shelfscout.operators.index import CatalogTables
from shelfscout.operators.requests import normalize_requests
from shelfscout.operators.synonyms import parse_rules, build_base_config, synonym_config
from shelfscout.plans.maintenance import build
from shelfscout.plans.stored_index import StoredIndex
from shelfscout.sources.scratch import output_folder
from shelfscout.sources.store import Store, publish_table
from shelfscout.sources.tables import read_table


class ShopDataset:
    """The input tables in ``data_dir``, with an initially empty store for results."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, table: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, f"{self.data_dir}/{table}.parquet", table)

    @cached_property
    def store(self) -> Store:
        """The output store for this job run."""
        return Store(self.spark, output_folder(self.spark, "store"))

    @cached_property
    def products(self) -> DataFrame:
        """The product table."""
        return self.read("products")

    @cached_property
    def requests(self) -> DataFrame:
        """The normalized search requests."""
        return normalize_requests(self.read("search_requests"))

    @cached_property
    def graded_pairs(self) -> DataFrame:
        """The query-product pairs with human relevance labels."""
        return graded_pairs(self.read("relevance_labels"), self.products)

    @cached_property
    def config(self) -> TextConfig:
        """The base text configuration, with stop words but no synonyms."""
        return build_base_config(self.read("stop_words"))

    @cached_property
    def synonym_rules(self) -> DataFrame:
        """The parsed lines of the synonym file."""
        return parse_rules(self.read("synonym_lines"), self.config)

    @cached_property
    def synonym_config(self) -> TextConfig:
        """The text configuration with stop words and active synonym rules."""
        return synonym_config(self.synonym_rules, self.config)

    @cached_property
    def index(self) -> CatalogTables:
        """Search tables derived on demand and not written to the store."""
        return CatalogTables(self.products, self.config)

    def build(
        self, tables: Collection[str], config: TextConfig | None = None
    ) -> StoredIndex:
        """Build and publish the given catalog tables from the products."""
        return build(self.store, self.products, config, tables)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as ``table`` and return the stored table."""
        return publish_table(df, self.store.root, table)
