"""Shared fixtures for the Spark session, sample datasets and generated test tables."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import builders
from tillwatch.models.trees import TreeModel
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def saved_models(small_tables: str) -> Path:
    return Path(small_tables, "model_trees.parquet")


@pytest.fixture(scope="session")
def model(spark: SparkSession, saved_models: Path) -> TreeModel:
    return TreeModel.load(spark, str(saved_models))


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory, saved_models: Path
) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"),
        builders.make_edge_case_records(),
        saved_models,
    )


@pytest.fixture(scope="session")
def empty_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory, saved_models: Path
) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"), {}, saved_models)


@pytest.fixture
def lake(tmp_path: Path, saved_models: Path) -> Lakehouse:
    """Return an empty lakehouse that uses the saved sample models."""
    return Lakehouse.under(str(tmp_path / "lake"), model=str(saved_models))


@pytest.fixture
def failing(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[object, str], AbstractContextManager[None]]:
    """Provide a context manager that patches the named function to raise and asserts that the error propagates."""

    def raise_error(*_: object, **__: object) -> None:
        raise OSError("stopped for the test")

    @contextmanager
    def inject_failure(target: object, name: str) -> Iterator[None]:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(target, name, raise_error)
            yield

    return inject_failure
