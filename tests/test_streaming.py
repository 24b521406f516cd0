import os
import tempfile

from pyspark.sql import functions as F

from parcelspark.streaming.ingest import PARCEL_COLUMNS, ingest_parcels


def _write_parts(spark, data_dir, folder, n):
    src = spark.read.parquet(os.path.join(data_dir, "sf0.001", "parcels.parquet"))
    parts = src.randomSplit([1.0] * n, seed=3)
    for i, p in enumerate(parts):
        p.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch{i}"))
        (f,) = [x for x in os.listdir(os.path.join(folder, f"batch{i}")) if x.endswith(".parquet")]
        os.replace(os.path.join(folder, f"batch{i}", f), os.path.join(folder, f"parcels-{i}.parquet"))
    return src


def test_restart_neither_loses_nor_repeats(spark, data_dir):
    base = tempfile.mkdtemp(prefix="ingest-test-")
    src_dir = os.path.join(base, "in")
    os.makedirs(src_dir)
    src = _write_parts(spark, data_dir, src_dir, 4)
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")

    # first run: only the first file has arrived
    os.makedirs(os.path.join(base, "later"))
    for i in (1, 2, 3):
        os.replace(os.path.join(src_dir, f"parcels-{i}.parquet"), os.path.join(base, "later", f"parcels-{i}.parquet"))
    first = ingest_parcels(spark, src_dir, table, ckpt).count()
    # the rest arrive; a restart from the same checkpoint picks up only what is new, twice over
    for i in (1, 2, 3):
        os.replace(os.path.join(base, "later", f"parcels-{i}.parquet"), os.path.join(src_dir, f"parcels-{i}.parquet"))
    ingest_parcels(spark, src_dir, table, ckpt)
    out = ingest_parcels(spark, src_dir, table, ckpt)
    assert 0 < first < out.count()
    cols = list(PARCEL_COLUMNS)
    assert out.select(*cols).exceptAll(src.select(*cols)).count() == 0
    assert src.select(*cols).exceptAll(out.select(*cols)).count() == 0
    ok = out.groupBy("geometry_ok").count().collect()
    assert {r.geometry_ok for r in ok} == {True, False}
    assert out.filter(F.col("geometry").isNull() & F.col("geometry_ok")).count() == 0


def test_a_layer_may_be_one_file_or_a_folder_of_files(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from parcelspark.plans.jobs import parcel_layer_stream_ingest

    def rows(start, n):
        table = {c: [f"{c}{i}" for i in range(start, start + n)] for c in PARCEL_COLUMNS}
        return pa.table(table | {"ufi": list(range(start, start + n)), "geometry": ["POLYGON ((0 0, 1 0, 1 1, 0 0))"] * n})

    one, many = tmp_path / "one", tmp_path / "many"
    one.mkdir()
    (many / "parcels.parquet").mkdir(parents=True)
    pq.write_table(rows(0, 5), one / "parcels.parquet")
    pq.write_table(rows(0, 2), many / "parcels.parquet" / "part-0.parquet")
    pq.write_table(rows(2, 3), many / "parcels.parquet" / "part-1.parquet")
    for folder in (one, many):
        got = parcel_layer_stream_ingest(spark, str(folder))
        assert sorted(r.ufi for r in got.collect()) == [0, 1, 2, 3, 4] and got.where("geometry_ok").count() == 5

