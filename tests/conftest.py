from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up_shop
from tests.comparing import assert_scalable_plan
from tests.inputs import ShopHarness, write_inputs
from tillhouse.session import LOCAL_DISK_SETTINGS, build_session
from tillhouse.streaming.tables import VersionedTable

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def spark(shared_folder) -> Iterator[SparkSession]:
    settings = {
        **LOCAL_DISK_SETTINGS,
        "spark.checkpoint.dir": shared_folder,
        "spark.default.parallelism": "3",
        "spark.driver.memory": "8g",
        # The tests run many tiny jobs, for which the JVM's optimising compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with DST that is neither UTC nor the shop's.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample() -> str:
    """Source directory of the sf0.01 sample dataset."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_inputs() -> dict[str, list[tuple]]:
    return made_up_shop.generate_inputs(seed=1)


@pytest.fixture(scope="session")
def odd_source(odd_inputs, tmp_path_factory) -> str:
    """Source directory of a small synthetic dataset in which nearly every row is an edge case."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_inputs)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def failing_warehouses():
    """Mutable set of warehouse directories in which a failure is injected after every table commit.

    The query plan of each such commit is also checked, since the plan of a job's result only covers the table read.
    """
    warehouse_dirs = set()
    original_publish = VersionedTable._publish

    def publish_then_fail(table, segment, df):
        original_publish(table, segment, df)
        if table.path.startswith(tuple(warehouse_dirs)):
            assert_scalable_plan(df)
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "_publish", publish_then_fail)
        yield warehouse_dirs


@pytest.fixture
def shop(tmp_path) -> ShopHarness:
    """An empty shop harness to which a test can send messages incrementally."""
    return ShopHarness(tmp_path)


def _runs_concurrently(item: pytest.Item) -> bool:
    return item.get_closest_marker("side_by_side") is not None


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_runs_concurrently)


@pytest.fixture(scope="session", autouse=True)
def _start_side_by_side(request, tmp_path_factory) -> Iterator[None]:
    """Submit tests marked `side_by_side` to a thread pool, since a single small Spark job leaves most cores idle."""

    def resolve_kwargs(item: pytest.Function) -> dict[str, object]:
        test_dir = tmp_path_factory.mktemp("own")
        params = item.callspec.params if hasattr(item, "callspec") else {}
        overrides = {"tmp_path": test_dir, "shop": ShopHarness(test_dir), **params}
        arg_names = inspect.signature(item.function).parameters
        return {
            name: (
                overrides[name] if name in overrides else request.getfixturevalue(name)
            )
            for name in arg_names
        }

    kwargs_by_item = {
        item: resolve_kwargs(item)
        for item in request.session.items
        if _runs_concurrently(item)
    }
    pool = ThreadPoolExecutor(7)
    for item, kwargs in kwargs_by_item.items():
        item.stash[_FUTURE_KEY] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for a test already submitted to the thread pool instead of running it again."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
