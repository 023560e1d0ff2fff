"""Shared fixtures for the Spark session and test data directories."""

import pytest

from daybook.sources.warehouse import Warehouse
from tests.awkward_data import awkward_tables
from tests.support import get_test_session, get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    return get_test_session()


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
