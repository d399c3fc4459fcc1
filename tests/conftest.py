import os

import pytest
from pyspark.sql import DataFrameWriter

from hourcast.session import build_session
from hourcast.sources.store import Store
from tests.support import get_executed_plan


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "2",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_dataset_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def data_dir():
    return _get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return _get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir():
    """Return the dataset directory with nulls, duplicate rows and duplicate keys; skip if absent."""
    if not os.path.isdir(_get_dataset_dir("odd")):
        pytest.skip("TEST_DATA_DIR holds no folder named odd")
    return _get_dataset_dir("odd")


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the executed plan of every DataFrame checkpointed or written to Parquet in a test."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        captured_plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def parquet_spy(writer, path):
        captured_plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return captured_plans


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
