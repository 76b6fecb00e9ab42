from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import SCHEMA, edge_case_documents

# The operators' output and intermediate column names, plus two names that require quoting.
CONFLICTING_COLUMNS = (
    "row digest spans result removed kept_text n_words n_bytes ratio kept reason size first version"
    " shared leads component_id item items key cell probability sampled topic n_tokens bucket"
    " arrival position shard SLOT count masked_text a.b `c`"
).split()


def with_conflicting_columns(df, names=CONFLICTING_COLUMNS):
    return df.select("*", *(F.lit("clash").alias(name) for name in names))


def assert_same_rows(df, expected):
    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    actual_counts = Counter(map(to_hashable, df.collect()))
    expected_counts = Counter(map(to_hashable, expected))
    differences = {
        "unexpected": actual_counts - expected_counts,
        "missing": expected_counts - actual_counts,
    }
    summary = {
        name: [str(row)[:160] for row in rows][:4] for name, rows in differences.items()
    }
    assert not any(summary.values()), summary


@pytest.fixture(scope="session")
def rows():
    return edge_case_documents()


@pytest.fixture(scope="session")
def documents(spark, rows, tmp_path_factory):
    """Return the edge-case documents, with extra columns to expose column name collisions."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return with_conflicting_columns(spark.read.parquet(path))


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.filter("doc_id = 12345")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample corpus table as a list of tuples."""

    def read_table(table):
        records = pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        return [tuple(row.values()) for row in records]

    return read_table
