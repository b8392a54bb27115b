"""Fixtures shared by all tests, including the Spark session and the data directories."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from gradeloom.session import MAX_GROUP_ROWS_KEY, build_session
from gradeloom.sources import batches
from gradeloom.workspace import CHECKPOINT_DIR, write_note
from tests.support.catalogue import QUERIES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "4",
            # Results must be in UTC and skewed joins must be split despite these two settings.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.hadoop.fs.viewfs.mounttable.tests.link./mount": (
                tmp_path_factory.getbasetemp().as_uri()
            ),
        }
    )
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrise a test over realistic data and data with every edge case the tables allow."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run(spark, request):
    """Return a function that runs a named query on a data directory and caches its rows.

    Small jobs leave most cores idle, so the first call for a directory also runs, concurrently,
    every other query whose name appears in the name of a selected test.
    """
    selected = {
        name for name in QUERIES if any(name in t.name for t in request.session.items)
    }
    futures = {}

    def execute_query(name: str, folder: str):
        return QUERIES[name](spark, folder).toArrow()

    def get_rows(name: str, folder: str) -> list[dict]:
        with ThreadPoolExecutor(5) as pool:
            for query_name in sorted(selected | {name}):
                if (query_name, folder) not in futures:
                    futures[query_name, folder] = pool.submit(
                        execute_query, query_name, folder
                    )
        return futures[name, folder].result().to_pylist()

    return get_rows


@pytest.fixture
def configure(spark):
    """Override session config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def mounted(tmp_path) -> str:
    """Return ``tmp_path`` as a Hadoop ViewFS URI, which only Spark can resolve."""
    return f"viewfs://tests/mount/{tmp_path.name}"


@pytest.fixture
def unreadable():
    """Return a context manager that temporarily corrupts files to prove a job never reads them."""

    @contextmanager
    def corrupt_files(paths):
        original_contents = {path: path.read_bytes() for path in paths}
        assert original_contents
        for path in original_contents:
            path.write_bytes(
                b"damage that is made up for the test: reading this file fails"
            )
        yield
        for path, content in original_contents.items():
            path.write_bytes(content)

    return corrupt_files


@pytest.fixture
def small_tasks(configure):
    """Lower the group size limit so that even small groups are too large for a single task."""
    configure(MAX_GROUP_ROWS_KEY, 4)


@pytest.fixture
def stop_once(monkeypatch):
    """Interrupt a job once, just before it commits the first batch with a matching marker path."""

    def inject_failure(pattern: str) -> None:
        def fail_or_write(session, marker_path: str, text: str) -> None:
            if re.search(pattern, marker_path):
                monkeypatch.setattr(batches, "write_note", write_note)
                raise InterruptedError("stopped by the test")
            write_note(session, marker_path, text)

        monkeypatch.setattr(batches, "write_note", fail_or_write)

    return inject_failure
