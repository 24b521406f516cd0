import os

import duckdb
import pytest

from parcelspark.plans import jobs


def _duck(sf_dir, sql):
    con = duckdb.connect()
    for t in ("roads", "overlays", "parcels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_road_classification_matches_sql(spark, data_dir, sf):
    d = os.path.join(data_dir, sf)
    got = sorted(tuple(r) for r in jobs.road_classification(spark, d).collect())
    assert got == sorted(_duck(d, jobs.ROAD_CLASS_COUNTS_SQL))


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_overlay_code_counts_matches_sql(spark, data_dir, sf):
    d = os.path.join(data_dir, sf)

    def key(r):
        return (r[0] is None, r[0] or "")

    got = sorted((tuple(r) for r in jobs.overlay_code_counts(spark, d).collect()), key=key)
    want = sorted((tuple(r) for r in _duck(d, jobs.OVERLAY_CODE_COUNTS_SQL)), key=key)
    assert got == want


def test_distinct_plan_estimate_within_tolerance(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    got = {r.pc_lgac: r for r in jobs.approx_distinct_plans_per_lga(spark, d).collect()}
    for lgac, rows, exact in _duck(d, jobs.PLANS_PER_LGA_SQL):
        assert got[lgac].parcel_rows == rows
        assert abs(got[lgac].approx_distinct_plans - exact) <= 0.05 * exact


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_points_to_line_matches_sql(spark, data_dir, sf):
    d = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pt_stops AS SELECT * FROM read_parquet('{os.path.join(d, 'pt_stops.parquet')}')")
    want = {r[0]: r[1:] for r in con.execute(jobs.STOP_LINES_SQL).fetchall()}
    got = {r.mode: (r.num_points, r.first_stop_id, r.last_stop_id, r.length_deg) for r in jobs.points_to_line(spark, d).collect()}
    assert set(got) == set(want)
    for m, (n, a, b, length) in got.items():
        assert (n, a, b) == tuple(want[m][:3])
        assert length == pytest.approx(want[m][3], rel=1e-12, abs=1e-12)


def test_score_histogram_edges(spark):
    from parcelspark.plans.reports import score_distribution

    # scores 0..30 with hi - lo = 30: each integer score sits exactly on a bin's lower edge
    scores = spark.createDataFrame([(i,) for i in range(31)] + [(30,)], "suitability_score int")
    out = {r.bin: r for r in score_distribution(scores, bins=30).collect()}
    assert len(out) == 30
    assert all(out[b].parcel_count == 1 for b in range(1, 30)) and out[30].parcel_count == 3
    assert out[1].bin_start == 0.0 and out[30].bin_end == 30.0
    assert out[1].median_score == 15.5 and out[1].mean_score == pytest.approx(495 / 32)
