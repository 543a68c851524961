"""Placing trips takes most of the time of many queries, so none of them does it twice."""

from __future__ import annotations

import pytest

from tripmart.plans import activity, hotspots, network, taxis


@pytest.mark.parametrize("query", [
    taxis.taxi_shifts, taxis.taxi_utilisation, taxis.taxi_next_trip, activity.od_hourly_profile,
    activity.stand_demand_gap, hotspots.taxi_idle_hotspots], ids=lambda q: q.__name__)
def test_a_query_reads_the_trips_once(spark, data_root, capsys, query):
    query(spark, f"{data_root}/sf0.001").explain()
    assert capsys.readouterr().out.count("/trips.parquet") <= 1


def test_the_flow_walk_does_not_read_the_trips(spark, data_root, capsys, monkeypatch):
    monkeypatch.setattr(network, "flow_rank", lambda edges: edges.explain() or edges.selectExpr("src AS node", "w AS rank"))
    network.parish_flow_rank(spark, f"{data_root}/sf0.001")
    assert "/trips.parquet" not in capsys.readouterr().out
