"""Queries whose result plain SQL can state, checked against DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from compare import duck
from tripmart.plans import cleaning, dimensions, quality

CASES = [
    (cleaning.trip_measures, cleaning.TRIP_MEASURES_SQL, ["trip_id"]),
    (quality.repeated_trips, quality.REPEATED_TRIPS_SQL, ["trip_id"]),
    (quality.null_profile, quality.NULL_PROFILE_SQL, ["table_name", "column_name"]),
    (dimensions.dim_stand, dimensions.DIM_STAND_SQL, ["stand_id"]),
    (dimensions.dim_time, dimensions.DIM_TIME_SQL, ["time_id"]),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql, key):
    base = os.path.join(data_root, folder)
    got = query(spark, base).toPandas()
    want = duck(base).execute(sql).df()
    assert_same_rows(got, want, key)
