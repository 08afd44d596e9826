"""Check queries against their DuckDB reference SQL on typical, edge-case and empty tables."""

import re

import pytest

from offblock.queries import named_queries
from tests.comparing import assert_matches_sql, plan_of, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}

# Queries whose plan changes when a key is skewed or a table is too large to broadcast.
ADAPTIVE = [
    "assemble_features",
    "backfill_labels",
    "conflicting_flight_keys",
    "feature_drift",
    "historical_rate_baseline",
    "index_categories",
    "knock_on_delays",
    "missed_delay_minutes",
    "prediction_history",
    "rescore_stored_flights",
    "stream_add_route_history",
    "stream_match_outcomes",
    "stream_screen_messages",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    query = QUERIES_WITH_SQL[name]
    result = query(spark, data_dir)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(result))
    assert_matches_sql(result, data_dir, get_reference_sql(query))


@pytest.mark.parametrize("name", ADAPTIVE)
def test_large_data_plan_matches_reference_sql(spark, awkward_dir, tight_limits, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, awkward_dir),
        awkward_dir,
        get_reference_sql(QUERIES_WITH_SQL[name]),
    )
