"""A candidate table kept up to date must equal one that is made from the last delivery alone."""

from parcelspark.plans import refresh
from parcelspark.sources.layers import parse_layer

from . import helpers
from .helpers import parcels

# The state grid's false origin, which lies at 145 E, 37 S.
ORIGIN = 2_500_000


def box(*corners):
    return helpers.box(*(c + ORIGIN for c in corners))


def cover_zone(spark):
    return helpers.cover_zone(spark, "GRZ1", [ORIGIN - 1000] * 2 + [ORIGIN + 1000] * 2)


def made_up_layers(spark):
    def layer(rows, schema, srid=3111):
        return parse_layer(spark.createDataFrame(rows, schema), srid)

    return {
        "zones": cover_zone(spark),
        "overlays": layer([(1, "HO7", box(0, 0, 5, 5))], "overlay_ufi bigint, zone_code string, geometry string"),
        "roads": layer([(1, "High St", 6, f"LINESTRING ({ORIGIN - 50} {ORIGIN - 1}, {ORIGIN + 150} {ORIGIN - 1})")], "road_ufi bigint, road_name string, class_code int, geometry string"),
        "pt_stops": layer([(1, "Metro Train", "POINT (145 -37)")], "stop_id bigint, mode string, geometry string", 4326),
        "activity_centres": layer([(1, "Centre", "Major Activity Centre", "POINT (145 -37)")], "centre_ufi bigint, centre_nam string, pm2017_cat string, geometry string"),
    }


def test_later_deliveries_update_the_candidates(spark, tmp_path):
    layers = made_up_layers(spark)
    street = [(f"p{i}", f"PS1000{i // 3}A", box(20 * i, 0, 20 * i + 20, 30)) for i in range(8)]
    first = parcels(spark, street)
    # The first lot leaves, the last one grows over a gap to a new neighbour; the others are delivered as before.
    grown = [*street[1:7], ("p7", "PS10002A", box(140, 0, 165, 30)), ("p8", "PS10001A", box(165, 0, 185, 30))]
    second = parcels(spark, [street[0], *grown]).where("parcel_pfi <> 'p0'")
    kept, alone = str(tmp_path / "kept"), str(tmp_path / "alone")

    report = refresh.take_delivery(first, layers, kept).collect()
    assert {(r.change, r.old_score) for r in report} == {("added", None)} and len(report) == 8
    report = {r.parcel_id: r for r in refresh.take_delivery(second, layers, kept).collect()}
    assert report["p0"].change == "removed" and report["p0"].new_rank is None
    assert report["p8"].change == "added"
    changed = {r[0] for r in spark.read.parquet(f"{kept}/2/changed").collect()}
    assert changed == {"p0", "p7", "p8"}

    refresh.take_delivery(second, layers, alone)
    now, anew = (refresh.candidates(spark, f).select("parcel_id", "num_adjacent_parcels", "lots_in_plan", "suitability_score", "rank") for f in (kept, alone))
    assert sorted(now.collect()) == sorted(anew.collect()) and now.count() == 8

    again = refresh.take_delivery(second, layers, kept)
    assert again.where("change <> 'unchanged' or old_rank <> new_rank").count() == 0 and again.count() == 8
    assert refresh.candidates(spark, kept).inputFiles()[0].split("/")[-3:-1] == ["2", "candidates"]
