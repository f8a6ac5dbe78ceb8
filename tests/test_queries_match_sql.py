"""Each query with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from cabwise.plans import  loading, trips
from cabwise.streaming import late
from tests.oracle import assert_same_rows

# Slow multi-step loads, compared on the small scale only.
SLOW_CASES = [
    (loading.monthly_trip_merge, loading.MONTHLY_TRIP_MERGE_SQL),
    (loading.warehouse_trip_merge, loading.WAREHOUSE_TRIP_MERGE_SQL),
    (loading.green_warehouse_merge, loading.GREEN_WAREHOUSE_MERGE_SQL),
    (loading.interval_refresh, loading.INTERVAL_REFRESH_SQL),
]


def _ids(cases):
    return [fn.__name__ for fn, _ in cases]


@pytest.mark.parametrize("fn,sql", SLOW_CASES, ids=_ids(SLOW_CASES))
def test_loads_match_sql(spark, small_tables, fn, sql):
    assert_same_rows(fn(spark, small_tables), small_tables, sql)
