"""Reports over kept trips against DuckDB SQL over the same kept trips."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import assert_same_rows
from tripmart.plans import cleaning, reports

CASES = [
    (reports.trips_by_hour, reports.TRIPS_BY_HOUR_SQL, ["hour"]),
    (reports.trips_by_weekday, reports.TRIPS_BY_WEEKDAY_SQL, ["dow"]),
    (reports.holiday_trips, reports.HOLIDAY_TRIPS_SQL, ["position"]),
    (reports.speed_by_hour, reports.SPEED_BY_HOUR_SQL, ["hour"]),
    (reports.trips_by_month, reports.TRIPS_BY_MONTH_SQL, ["month_start"]),
]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def kept(request, spark, data_root, tmp_path_factory):
    base = os.path.join(data_root, request.param)
    path = str(tmp_path_factory.mktemp("kept") / "clean_trips")
    cleaning.clean_trips(spark, base).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW clean_trips AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return base, con


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, kept, query, sql, key):
    base, con = kept
    got = query(spark, base).toPandas()
    want = con.execute(sql).df()
    assert_same_rows(got, want, key)


def test_speed_rows_are_slowest_first(spark, kept):
    base, _ = kept
    rows = reports.speed_by_hour(spark, base).collect()
    assert [(r["avg_velocity"], r["hour"]) for r in rows] == sorted(
        (r["avg_velocity"], r["hour"]) for r in rows)
