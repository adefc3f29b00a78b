"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings

from tastemill.sources.warehouse import Warehouse
from tests.odd_data import build_odd_tables, write_data_folder
from tests.support import (
    AT_SCALE_CONF,
    configured,
    get_data_folder,
    create_local_session,
)

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(params=["small", "at_scale"])
def either_plan(request, spark):
    """Run a test twice: with the query plans for small data and for large, skewed data."""
    with configured(spark, AT_SCALE_CONF if request.param == "at_scale" else {}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_dir():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), build_odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
