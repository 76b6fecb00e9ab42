from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfscout.session import get_session
from shelfscout.sources.store import Store
from tests.brute_force.shop import ShopModel
from tests.odd_shop import arrow_table, make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        # A half-hour offset exposes code that uses local time where UTC is required.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = get_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample shops sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory):
    """Write the edge-case dataset and return its brute-force reference model."""
    data_dir = tmp_path_factory.mktemp("odd-shop")
    write_tables(data_dir, make_edge_case_tables())
    return ShopModel(data_dir)


@pytest.fixture(scope="session")
def sample_shop(data_root):
    """Return the brute-force reference model of a realistic dataset large enough for training."""
    return ShopModel(data_root / "sf0.01")


@pytest.fixture
def run(spark, shop):
    """Return a function that runs a query on the edge-case dataset."""
    return lambda query: query(spark, shop.folder)


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame with an input table's schema."""
    return lambda table, rows: spark.createDataFrame(arrow_table(table, rows))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def scratch(spark, monkeypatch):
    """Record DataFrames materialized to scratch space as Parquet ``tables`` or ``checkpoints``."""
    materialized = SimpleNamespace(tables=[], checkpoints=[])
    empty_df = spark.range(0)
    original_parquet = type(empty_df.write).parquet
    original_checkpoint = type(empty_df).checkpoint

    def parquet_spy(writer, *args, **kwargs):
        materialized.tables.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    def checkpoint_spy(df):
        materialized.checkpoints.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(type(empty_df.write), "parquet", parquet_spy)
    monkeypatch.setattr(type(empty_df), "checkpoint", checkpoint_spy)
    return materialized
