"""Text deliveries with lines broken on purpose: each line is read whole or set aside whole."""

from __future__ import annotations

from tripmart.sources import text


def test_trip_lines(spark, tmp_path):
    good = {"1,20,300,400,-8.6,41.1,1e-3,.5": (1, 20, 300, 400, (-8.6, 41.1), (0.001, 0.5)),
            "2,,,,,,,": (2, None, None, None, None, None), "3,5,-1,0,,41.5,-8,": (3, 5, -1, 0, (None, 41.5), (-8.0, None))}
    bad = ["", "4", ",20,300,400,1,2,3,4", "5,?,?,?,?,?,?,?", "6,1,2,3,4,5,6", "7,1,2,3,4,5,6,7,8", "8,1.5,2,3,4,5,6,7",
           "99999999999999999999,1,2,3,4,5,6,7", "9,x,2,3,4,5,6,7", '"10",1,2,3,4,5,6,7', "11,1,2,3,1d,5,6,7"]
    (tmp_path / "in.csv").write_text("\n".join([*good, *bad, "2,,,,,,,"]) + "\n")
    rows = text.load_trips_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out")).collect()
    assert sorted(r.bad_line for r in rows if r.bad_line is not None) == sorted(bad)
    assert all(v is None for r in rows if r.bad_line is not None for v in tuple(r)[:-1])
    read = sorted((tuple(r)[:-1] for r in rows if r.bad_line is None), key=lambda r: r[0])
    assert read == sorted([*good.values(), good["2,,,,,,,"]], key=lambda r: r[0])


def test_zone_lines(spark, tmp_path):
    ring = "[[-8.6,41.1],[-8.5,41.1],[-8.5,41.2],[-8.6,41.1]]"
    vertices = [(-8.6, 41.1), (-8.5, 41.1), (-8.5, 41.2), (-8.6, 41.1)]

    def feature(zone: str, kind: str, coordinates: str) -> str:
        names = '"district":"PORTO","municipality":" Póvoa","parish":"Sé"'
        return (f'{{"type":"Feature","properties":{{"zone_id":{zone},{names}}},'
                f'"geometry":{{"type":"{kind}","coordinates":{coordinates}}}}}')

    good = [feature("1", "Polygon", f"[{ring},{ring}]"), feature("2", "MultiPolygon", f"[[{ring}],[{ring},{ring}]]")]
    bad = ['{"type":"Feature","id":20', "", "[]", feature("null", "Polygon", f"[{ring}]"), feature("3", "Point", "[1,2]"),
           feature("4", "Polygon", "null"), good[0][:-1], '{"type":"FeatureCollection"}', feature("5", "Polygon", '["x"]')]
    (tmp_path / "in.json").write_text("\n".join(good + bad) + "\n", encoding="utf-8")
    rows = text.load_zones_geojson(spark, str(tmp_path / "in.json"), str(tmp_path / "out")).collect()
    assert sorted(r.bad_line for r in rows if r.bad_line is not None) == sorted(bad)
    first, second = sorted((r for r in rows if r.bad_line is None), key=lambda r: r.zone_id)
    assert tuple(first)[:4] == (1, "PORTO", " Póvoa", "Sé")
    assert first.geom == [[vertices, vertices]] and second.geom == [[vertices], [vertices, vertices]]
