"""Deliveries of small files in several formats."""

import json
import sqlite3
import struct

import pytest
from parcelspark.sources.delivery import delivered_layers, read_delivery

KML = """<?xml version="1.0"?><kml xmlns="http://www.opengis.net/kml/2.2" xmlns:gx="http://www.google.com/kml/ext/2.2"><Document><name>All</name>
<Placemark id="a"><name>Two &amp; two</name><ExtendedData><Data name="kind"><value>market</value></Data></ExtendedData><MultiGeometry>
  <Polygon><outerBoundaryIs><LinearRing><coordinates>145,-37,0 146,-37,0 146,-36,0 145,-37,0</coordinates></LinearRing></outerBoundaryIs></Polygon>
  <Polygon><outerBoundaryIs><LinearRing><coordinates>0,0 9,0 9,9 0,0</coordinates></LinearRing></outerBoundaryIs>
    <innerBoundaryIs><LinearRing><coordinates>3,1 4,1 4,2 3,1</coordinates></LinearRing></innerBoundaryIs></Polygon></MultiGeometry></Placemark>
<Placemark><gx:balloonVisibility>1</gx:balloonVisibility><Point><coordinates> 145.5,-37.5 </coordinates></Point></Placemark>
<Placemark><name>No shape</name></Placemark><Placemark><Point><coordinates>here</coordinates></Point></Placemark></Document></kml>"""


def geopackage(path, layers):
    """A file with one table per layer: (name, SRID, [(code, x, y) or (code, None, None)])."""
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT, geometry_type_name TEXT, srs_id INTEGER, z INTEGER, m INTEGER)")
    for name, srid, rows in layers:
        con.execute("INSERT INTO gpkg_geometry_columns VALUES (?, 'geom', 'POINT', ?, 0, 0)", (name, srid))
        con.execute(f"CREATE TABLE {name} (code TEXT, geom BLOB)")
        point = [(c, x if x is None else b"GP\0\1" + struct.pack("<iBIdd", srid, 1, 1, x, y)) for c, x, y in rows]
        con.executemany(f"INSERT INTO {name} VALUES (?, ?)", point)
    con.commit()
    con.close()


@pytest.fixture()
def folder(tmp_path):
    geopackage(str(tmp_path / "plan.gpkg"), [("zones", 3111, [("A", 2500000.0, 2500000.0), ("B", None, None)]), ("stops", 4326, [("C", 145.0, -37.0)])])
    (tmp_path / "markets.kml").write_text(KML)
    (tmp_path / "trees").mkdir()
    for i in range(2):
        tree = {"type": "Feature", "geometry": {"type": "Point", "coordinates": [145 + i, -37]}, "properties": {"code": f"T{i}", "age": None}}
        (tmp_path / "trees" / f"{i}.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": [tree]}))
    return str(tmp_path)


def test_every_layer_comes_in_one_coordinate_system(spark, folder):
    assert [layer[2:] for layer in delivered_layers(spark, folder)] == [("trees", 4326), ("stops", 4326), ("zones", 3111), ("markets", 4326)]
    rows = read_delivery(spark, folder).collect()
    assert len(rows) == 9
    found = {(r.layer, (r.properties.get("code") or r.properties.get("name"))): r for r in rows}
    zone = found["zones", "A"].geom
    assert (zone.bbox.xmin, zone.bbox.ymin) == (pytest.approx(145), pytest.approx(-37))
    assert found["zones", "B"].geometry is None and found["stops", "C"].geometry == "POINT (145.0 -37.0)"
    assert found["trees", "T1"].properties == {"code": "T1"}
    market = found["markets", "Two & two"]
    assert market.properties == {"name": "Two & two", "kind": "market"}
    assert [len(p.rings) for p in market.geom.parts] == [1, 2] and market.geom.type.upper() == "MULTIPOLYGON"
    assert sorted(r.geometry or "" for r in rows if r.layer == "markets")[:3] == ["", "", market.geometry]


def test_well_known_binary_and_other_systems(spark, folder):
    stop = read_delivery(spark, folder, srid=3111, geometry_format="wkb").where("layer = 'stops'").first()
    x, y = struct.unpack("<dd", bytes.fromhex(stop.geometry)[5:])
    assert (x, y) == (pytest.approx(2500000), pytest.approx(2500000))


def test_faulty_deliveries_fail(spark, folder, tmp_path):
    with pytest.raises(Exception, match="(?i)path"):
        read_delivery(spark, f"{folder}/nothing-here")
    geopackage(str(tmp_path / "other.gpkg"), [("roads", 28355, [("R", 1.0, 2.0)])])
    with pytest.raises(ValueError, match="cannot reproject layer 'roads'"):
        read_delivery(spark, folder)
    (tmp_path / "broken.gpkg").write_text("This is no database.")
    with pytest.raises(ValueError, match="cannot read .*broken.gpkg"):
        read_delivery(spark, folder)
