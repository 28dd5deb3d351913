import os
from pathlib import Path

import pytest

from ratewright.session import build_session
from tests import books


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("ratewright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def book_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample sources.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_book() -> str:
    return book_path("sf0.001")


@pytest.fixture(scope="session")
def medium_book() -> str:
    return book_path("sf0.01")


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory) -> str:
    """Write a synthetic dataset with nulls, duplicates, ties, edge-case strings and hot keys (a third of the rows)."""
    return books.write(tmp_path_factory.mktemp("odd"), **books.edge_case_tables())


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    tables = books.edge_case_tables()
    return books.write(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(tables, ()) | {"fraud_trees": books.TREES}
    )


@pytest.fixture(params=["small_book", "odd_book"])
def book(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
