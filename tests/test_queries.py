"""Compare each built-in query that has a SQL equivalent with that SQL's result in DuckDB."""

from __future__ import annotations

import sys

import pytest

from tastemill.queries import available_queries
from tests.support import (
    AT_SCALE_CONF,
    SLOW_OPERATORS,
    assert_matches_sql,
    configured,
    refusing_slow_plans,
    run_selected_queries,
)

QUERIES = available_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
LEGACY_SESSION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}
SETUPS = {
    "generated": ("small_dir", {}),
    "odd": ("odd_dir", {}),
    "odd_at_scale": ("odd_dir", AT_SCALE_CONF),
    "odd_in_a_legacy_session": ("odd_dir", LEGACY_SESSION_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SETUPS)
def finished(request, spark):
    dir_fixture, conf = SETUPS[request.param]
    data_dir = request.getfixturevalue(dir_fixture)
    with configured(spark, conf), refusing_slow_plans(spark):
        return data_dir, run_selected_queries(request, QUERIES, data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(finished, name):
    data_dir, results = finished
    result = results[name].result()
    assert_matches_sql(result, STATEMENTS[name], data_dir)
    for slow_operator in SLOW_OPERATORS:
        assert slow_operator not in result.plan
