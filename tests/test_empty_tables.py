"""Tests that every query handles empty input tables."""

import pytest

from tests.support.catalogue import QUERIES
from tests.support.tables import write_warehouse


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(run, empty_dir, name):
    assert run(name, empty_dir) == []
