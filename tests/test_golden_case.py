"""A small warehouse worked out by hand: 13 trips made up so that each rule decides about one of them."""

from __future__ import annotations

import datetime

import pytest

from tripmart.plans import activity, cleaning, facts, placement, reports
from tripmart.schemas import INPUT_SCHEMAS

HOLE = [(-8.53, 41.17), (-8.52, 41.17), (-8.52, 41.18), (-8.53, 41.18), (-8.53, 41.17)]
ZONES = [(1, "PORTO", "M1", "Sé", -8.625, -8.5625, 41.125, 41.1875), (2, "PORTO", "M1", "Bonfim", -8.5625, -8.5, 41.125, 41.1875),
         (3, "PORTO", "M2", "Sé", -8.625, -8.5625, 41.1875, 41.25), (4, "BRAGA", "M3", "Norte", -8.625, -8.5625, 41.25, 41.3125)]
STANDS = [(1, "Praça", (-8.6, 41.15)), (2, "Estação", (-8.6, 41.151)), (3, "Limite", (-8.5628, 41.15)), (4, "Fora", (-8.6, 41.2505))]
# Each point with the location it belongs to.
POINTS = {
    "A": (-8.61, 41.13, 3), "B": (-8.55, 41.14, 2), "C": (-8.6, 41.22, 4),
    "D": (-8.6, 41.30, 1),       # in another district
    "E": (-8.7, 41.15, 1),       # in no zone
    "F": (-8.6, 41.1507, 6),     # two stands in range, the second is nearer
    "G": (-8.5622, 41.15, 7),    # in one parish, near a stand in the next
    "H": (-8.5625, 41.17, 1),    # on the border of two parishes
    "I": (-8.625, 41.16, 1),     # on the district's outer border
    "J": (-8.525, 41.175, 1),    # in the hole
    "K": (-8.6, 41.2499, 4),     # near a stand of another district
    "L": (-8.6, 41.14911, 5),    # just within 100 m of a stand
    "M": (-8.6, 41.1491, 3),     # just beyond
}
TRIPS = [
    (1, 101, "2015-01-01 08:10", 600, "AB", None), (2, 101, "2015-01-01 08:55", 900, "AB", None),
    (3, 102, "2015-01-04 10:00", 700, "FC", None), (4, 102, "2015-01-04 10:30", 700, "FC", None),
    (5, 101, "2015-04-24 23:30", 1200, "GD", None), (6, 102, "2015-05-01 08:00", 1000, "HE", None),
    (7, 101, "2015-05-01 10:00", 800, "LJ", None), (8, 101, "2015-05-01 10:20", 60, "MB", None),
    (9, 102, "2015-06-10 12:00", 6175, "AB", None), (10, 103, "2015-06-10 12:00", 6176, "AB", "too_slow"),
    (11, 103, "2015-06-10 15:00", 59, "AB", "too_short"), (12, 103, "2015-06-10 16:00", 600, "IE", "outside"),
    (13, 103, "2015-06-10 17:00", 900, "DE", "outside"),
]
# Hour, location and license; then trips, seconds and metres of the pickups and of the drop-offs.
FACTS = {
    ("2015-01-01 08", 2, 101): (0, 0, 0, 2, 1500, 10292), ("2015-01-01 08", 3, 101): (2, 1500, 10292, 0, 0, 0),
    ("2015-01-04 10", 4, 102): (0, 0, 0, 2, 1400, 15410), ("2015-01-04 10", 6, 102): (2, 1400, 15410, 0, 0, 0),
    ("2015-04-24 23", 1, 101): (0, 0, 0, 1, 1200, 16976), ("2015-04-24 23", 7, 101): (1, 1200, 16976, 0, 0, 0),
    ("2015-05-01 08", 1, 102): (1, 1000, 11723, 1, 1000, 11723), ("2015-05-01 10", 1, 101): (0, 0, 0, 1, 800, 6907),
    ("2015-05-01 10", 2, 101): (0, 0, 0, 1, 60, 4307), ("2015-05-01 10", 3, 101): (1, 60, 4307, 0, 0, 0),
    ("2015-05-01 10", 5, 101): (1, 800, 6907, 0, 0, 0), ("2015-06-10 12", 2, 102): (0, 0, 0, 1, 6175, 5146),
    ("2015-06-10 12", 3, 102): (1, 6175, 5146, 0, 0, 0),
}


def seconds(text: str) -> int:
    return int(datetime.datetime.fromisoformat(f"{text}+00:00").timestamp())


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("golden")
    zones = [(i, d, m, p, [[[(w, s), (e, s), (e, n), (w, n), (w, s)], *([HOLE] if i == 2 else [])]])
             for i, d, m, p, w, e, s, n in ZONES]
    trips = [(i, taxi, seconds(at), seconds(at) + n, POINTS[ends[0]][:2], POINTS[ends[1]][:2])
             for i, taxi, at, n, ends, _ in TRIPS]
    for name, rows in (("zones", zones), ("stands", STANDS), ("trips", trips + trips[:2])):
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_rule_rejects_its_trip(spark, base):
    rejects = {r.trip_id: r.reason for r in cleaning.trip_rejects(spark, base).collect()}
    assert rejects == {i: reason for i, *_, reason in TRIPS if reason}
    assert {r.trip_id for r in cleaning.clean_trips(spark, base).collect()} == {i for i, *_, r in TRIPS if r is None}


def test_each_end_finds_its_location(spark, base):
    found = {(r.trip_id, r.side): r.location_id for r in placement.endpoint_locations(spark, base).collect()}
    assert found == {(i, side): POINTS[end][2] for i, *_, ends, reason in TRIPS if reason is None
                     for side, end in zip(("initial", "final"), ends)}
    some = {r.stand_id: (r.municipality, r.parish) for r in placement.stands_in_zones(spark, base).collect()}
    assert some == {1: ("M1", "Sé"), 2: ("M1", "Sé"), 3: ("M1", "Sé")}


def test_report_order(spark, base):
    assert [r.dow for r in reports.trips_by_weekday(spark, base).collect()] == [0, 3, 4, 5]
    assert [r.hour for r in reports.trips_by_hour(spark, base).collect()] == [8, 10, 12, 23]
    assert [r.hour for r in reports.speed_by_hour(spark, base).collect()] == [12, 8, 10, 23]
    assert [r.parish for r in reports.top_parishes(spark, base).collect()] == ["Sé", "Bonfim", "OUTSIDE"]
    assert reports.holiday_mean(spark, base).first()[0] == 0.75
    ends = {(r.municipality, r.parish): (r.n_pickups, r.n_dropoffs) for r in activity.parish_activity(spark, base).collect()}
    assert ends[("M1", "Sé")] == (8, 0) and ends[("M2", "Sé")] == (0, 2) and ends[("OUTSIDE", "OUTSIDE")] == (1, 3)
