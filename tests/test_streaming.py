"""Landing streams: upserts keep the newest version per id across restarts, late rows and repeats."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from wideframe.sources.appended import AppendedRows
from wideframe.sources.tables import FEATURES
from wideframe.streaming import landing


def _batch(spark, folder, name, rows):
    # Made-up raw rows: id, snapshot day, landing day, first feature value.
    data = []
    for ident, snap, load, v in rows:
        s = dt.datetime(2026, 6, snap, 12, 0, tzinfo=dt.timezone.utc)
        ld = dt.datetime(2026, 6, load, 13, 0, tzinfo=dt.timezone.utc)
        data.append((ident, v, *([1.0] * (len(FEATURES) - 1)), s, ld))
    schema = "id_code string, " + ", ".join(f"{c} double" for c in FEATURES) + ", snapshot_at timestamp, loaded_at timestamp"
    df = spark.createDataFrame(data, schema)
    tmp = tempfile.mkdtemp(dir=folder)
    df.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/out")
    part = [p for p in os.listdir(f"{tmp}/out") if p.endswith(".parquet")][0]
    os.replace(f"{tmp}/out/{part}", f"{folder}/landing/{name}.parquet")


def test_dedup_and_counts_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="landing-test-")
    os.makedirs(f"{root}/landing")
    empty = f"{root}/empty"
    os.makedirs(empty)
    _batch(spark, root, "00001", [("a", 1, 1, 1.0), ("b", 1, 1, 2.0), ("b", 1, 1, 2.0)])
    _batch(spark, root, "00002", [("a", 3, 3, 3.0), ("c", 2, 3, float("nan"))])
    work = f"{root}/job"
    schema_only = spark.createDataFrame([], landing.raw_schema(False))
    schema_only.write.mode("overwrite").parquet(empty)
    out = landing.stream_landing_dedup(spark, empty, f"{root}/landing", work)
    first = {r.id_code: r for r in out.collect()}
    assert first["a"].features[0] == 3.0 and first["c"].features[0] is None
    # restart: a late, older version of a and a repeat of b arrive; nothing already applied is re-applied
    _batch(spark, root, "00003", [("a", 2, 9, 99.0), ("b", 1, 9, 2.0)])
    out = landing.stream_landing_dedup(spark, empty, f"{root}/landing", work)
    again = {r.id_code: r for r in out.collect()}
    assert set(again) == {"a", "b", "c"} and again["a"].features[0] == 3.0
    assert again["a"].snapshot_at == first["a"].snapshot_at

    counts = landing.stream_snapshot_counts(spark, empty, f"{root}/landing", f"{root}/counts")
    got = {(r.source, r.snapshot_date.day): r for r in counts.collect()}
    assert got[("test_rows", 1)].rows_landed == 4 and got[("test_rows", 1)].repeat_rows == 2
    assert got[("test_rows", 1)].distinct_ids == 2
    assert got[("test_rows", 2)].late_rows == 2


def test_streams_without_rows_give_empty_tables(spark, tmp_path):
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], landing.raw_schema(True)).write.parquet(empty)
    assert landing.stream_landing_dedup(spark, empty, empty, str(tmp_path / "dedup")).isEmpty()
    assert landing.stream_snapshot_counts(spark, empty, empty, str(tmp_path / "counts")).isEmpty()


def test_a_batch_of_counts_leaves_the_rows_of_earlier_batches_as_they_were_written(spark, tmp_path):
    root, empty = str(tmp_path), str(tmp_path / "empty")
    os.makedirs(f"{root}/landing")
    spark.createDataFrame([], landing.raw_schema(True)).write.parquet(empty)
    held = []
    for name, rows in (("00001", [("a", 1, 1, 1.0), ("b", 1, 1, 2.0)]), ("00002", [("a", 1, 9, 1.0)])):
        _batch(spark, root, name, rows)
        counts = landing.stream_snapshot_counts(spark, empty, f"{root}/landing", f"{root}/job").collect()
        held.append(set(AppendedRows(spark, f"{root}/job/state").read().inputFiles()))
    assert held[0] and held[0] < held[1]
    assert [(r.rows_landed, r.distinct_ids, r.late_rows, r.repeat_rows) for r in counts] == [(3, 2, 1, 1)]


def test_only_rows_newer_than_all_scored_ones_are_scored(spark):
    batch = spark.createDataFrame([("a", 2), ("a", 3), ("b", 1), ("c", 5)], "id_code string, snapshot_at int")
    scored = spark.createDataFrame([("a", 1), ("b", 1), ("c", 4), ("c", 6)], "id_code string, snapshot_at int")
    assert [tuple(r) for r in landing.newly_newest(batch, scored).collect()] == [("a", 3)]
