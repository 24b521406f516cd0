"""Disjoint pairs against going through them in order, weight scenarios, filter counts and sites by area."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.plans import jobs, reports
from parcelspark.plans import scoring as sc

from .test_scoring import SCHEMA

PAIRS = "parcel_1 string, parcel_2 string, combined_score int, shared_boundary_m double"


def taken_in_order(rows):
    used, out = set(), set()
    for a, b, *_ in sorted(rows, key=lambda r: (-r[2], -r[3], r[0], r[1])):
        if not {a, b} & used:
            used |= {a, b}
            out.add((a, b))
    return out


def test_weight_scenarios(spark):
    columns = [c.split(" ") for c in SCHEMA.split(", ")]
    rows = spark.createDataFrame([("train", True, 0), ("listed", False, 1), ("both", True, 1), ("none", False, 0)], "parcel_id string, within_800m_train boolean, has_heritage_overlay int")
    rows = rows.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in columns if c not in rows.columns])
    given = {"usual": {}, "transit": {"pt_proximity": 90}}
    found = {(r.scenario, r.parcel_id): r for r in sc.weight_scenarios(sc.score(rows), given).collect()}
    assert len(found) == 8
    assert {p: found["usual", p].rank for p in ("train", "none", "both", "listed")} == {"train": 1, "none": 2, "both": 3, "listed": 4}
    assert not any(found["usual", p].rank_change or found["usual", p].tier_changed for p in ("train", "none", "both", "listed"))
    both = found["transit", "both"]
    assert (both.suitability_score, both.suitability_tier, both.rank, both.rank_change, both.tier_changed) == (40, "Tier 4 - Moderate", 2, 1, True)
    with pytest.raises(TypeError):
        sc.weight_scenarios(sc.score(rows), {"wrong": {"no_such_term": 1}})


def test_filter_counts_equal_filtering(spark):
    rows = list(itertools.product(["GRZ1", "MUZ", "", None], ["T1", "T2"], ["HUME", "", None], [True, False, None]))
    rows = [(*r, score) for score, r in enumerate(rows)] + [("GRZ1", "T1", "HUME", False, 500)]
    cands = spark.createDataFrame(rows, "zone_code string, suitability_tier string, lga_name string, is_growth_area_lga boolean, suitability_score int")
    want = set()
    for *chosen, outside in itertools.product(["GRZ1", "MUZ", None], ["T1", "T2", None], ["HUME", None], [True, False]):
        scores = [r[4] for r in rows if all(c in (None, v) for c, v in zip(chosen, r)) and (r[3] is False or not outside)]
        want.add((*chosen, outside, len(scores), min(scores), max(scores)))
    found = [tuple(r) for r in reports.map_filter_counts(cands).collect()]
    assert set(found) == want and len(found) == len(want)


@pytest.mark.parametrize(
    ("shown", "ids"),
    [({}, "abcde"), ({"zone": "GRZ1"}, "ab"), ({"tiers": ("T1", "T2")}, "abd"), ({"lga": "HUME"}, "ac"), ({"min_score": 0}, "abc"),
     ({"exclude_growth_areas": True}, "bd"), ({"zone": "GRZ1", "min_score": 5, "tiers": ("T1",)}, "a")],
)
def test_map_filter(spark, shown, ids):
    rows = [("a", "GRZ1", "T1", "HUME", True, 9), ("b", "GRZ1", "T2", "KNOX", False, 0), ("c", "GRZ1 ", "T3", "HUME", None, 4), ("d", "MUZ", "T1", "", False, -5), ("e", None, "T3", None, None, None)]
    cands = spark.createDataFrame(rows, "parcel_id string, zone_code string, suitability_tier string, lga_name string, is_growth_area_lga boolean, suitability_score int")
    assert "".join(sorted(r.parcel_id for r in reports.MapFilter(**shown).apply(cands).collect())) == ids


def test_lists_and_exports_follow_the_filters(spark, data_dir):
    layers, shown = f"{data_dir}/sf0.001", reports.MapFilter(zone="GRZ1", min_score=40)
    wanted = jobs.filter_candidates(spark, layers, tiers=(), min_score=40, exclude_growth_areas=False).count()
    assert 0 < wanted < jobs.top_candidates(spark, layers, 10_000).count()
    for job in (jobs.top_candidates, jobs.list_parcels_page, jobs.export_candidates_geojson, jobs.export_candidates_ndjson):
        assert job(spark, layers, shown=shown).count() == wanted


def test_lists_write_no_outlines(spark, monkeypatch):
    """A list shows no outlines, so the table that holds all of them as text is not made for it."""
    kinds = {"centroid_lon": "double", "centroid_lat": "double", "suitability_score": "int"}
    measures = ("area_sqm", "perimeter_m", "longest_shared_boundary_m", "nearest_any_pt_m", "compactness_index", "aspect_ratio", "elongation_index")
    values = {"parcel_id": "id", "suitability_score": "id * 10", "centroid_lon": "if(id = 3, null, 145)", "centroid_lat": "-37"}
    columns = [f"cast({values.get(c, 'null')} as {'double' if c in measures else kinds.get(c, 'string')}) {c}" for c in sc.CANDIDATE_COLUMNS]
    cands = spark.range(5).selectExpr(*columns, "'POINT (2500000 2500000)' wkt")
    monkeypatch.setattr(jobs, "_candidates", lambda *_: G.with_geometry(cands, "wkt", "geom", 3111))
    for job in (jobs.top_candidates, jobs.list_parcels_page):
        found = job(spark, "own rows", 3)
        assert found.inputFiles() == []
        assert [r.parcel_id for r in found.orderBy("position").collect()] == ["4", "2", "1"]
    assert jobs.candidates_flat_export(spark, "own rows").where("geometry_wkt like 'POINT%'").count() == 4
