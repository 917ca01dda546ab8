import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_raw_tables
from tests.odd_feeds import write_edge_case_feeds
from wattshed import Dataset, build_session
from wattshed.sources.store import Store


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
            # Half-hour offset and its own DST rules: results must not depend on the session zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("odd-feeds"))


@pytest.fixture
def dataset_of(spark: SparkSession, tmp_path_factory) -> Callable[..., Dataset]:
    """Return a factory that builds a Dataset from rows keyed by raw table name."""
    return lambda **tables: Dataset(
        spark, write_raw_tables(tmp_path_factory.mktemp("feeds"), **tables)
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stopped_before_commit(monkeypatch: pytest.MonkeyPatch):
    """Return a context manager that fails a job after it writes its files but before it commits."""

    def fail_commit(*args, **kwargs):
        raise InterruptedError("stopped before the commit")

    @contextmanager
    def simulate_commit_failure():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped before"
        ):
            patch.setattr(Store, "commit", fail_commit)
            yield

    return simulate_commit_failure
