import os

from parcelspark.plans import jobs


def test_full_run_is_repeatable(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    first = jobs.suitability_full_run(spark, d).collect()
    second = jobs.suitability_full_run(spark, d).collect()
    assert len(first) > 0 and sorted(first) == sorted(second)
    # one row per parcel id, ranks consistent with scores
    ids = [r.parcel_id for r in first]
    assert len(ids) == len(set(ids))
    by_score = {}
    for r in first:
        by_score.setdefault(r.suitability_score, set()).add(r.rank)
    assert all(len(v) == 1 for v in by_score.values())
    top = max(by_score)
    assert by_score[top] == {1}
