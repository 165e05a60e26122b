"""SparkSession and test data fixtures. TEST_DATA_DIR contains sf0.001, sf0.01 and sf0.1."""

import os
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import LARGE_DATA_CONF, configured
from tests.website import CATALOG, write_history
from understudy.plans.workspace import Workspace
from understudy.session import build_session
from understudy.sources.history import History
from understudy.sources.output import OutputFolder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so compiling generated code dominates the runtime.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small_dir, folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(small_dir, folder)
    return str(folder)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["plain", "odd"])
def any_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield the standard data directory, or the edge-case one with large-data config and DST."""
    if request.param == "plain":
        yield request.getfixturevalue("data_dir")
    else:
        with configured(
            spark, LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/New_York"}
        ):
            yield request.getfixturevalue("odd_dir")


@pytest.fixture
def mount(spark: SparkSession) -> Callable[[Path | str], str]:
    """Return a function that mounts a folder at a ViewFS URI only this session can resolve."""

    def mount_folder(folder: Path | str) -> str:
        mount_table = f"m{uuid.uuid4().hex}"
        spark.conf.set(
            f"fs.viewfs.mounttable.{mount_table}.link./data", Path(folder).as_uri()
        )
        return f"viewfs://{mount_table}/data"

    return mount_folder


@pytest.fixture(scope="session")
def history(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> History:
    folder = tmp_path_factory.mktemp("history")
    write_history(folder)
    return History(spark, str(folder))


@pytest.fixture
def restart(
    spark: SparkSession, history: History, tmp_path: Path
) -> Callable[..., Workspace]:
    """Return a Workspace factory that simulates a process restart on a given day in February."""

    def open_workspace(today=1, catalog=CATALOG, folder="output"):
        output = OutputFolder(spark, str(tmp_path / folder))
        return Workspace(
            history, output, catalog, clock=lambda: datetime(2025, 2, today, 9)
        )

    return open_workspace
