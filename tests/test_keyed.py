"""Keyed tables: upserts touch only their parts, survive restarts and are seen wholly or not at all."""

import pytest
from pyspark.sql import functions as F

from wideframe.plans import landing
from wideframe.sources.keyed import KeyedTable
from wideframe.sources.newest import NewestRows


def _sum(held, batch):
    both = batch if held is None else held.unionByName(batch)
    return both.groupBy("id_code").agg(F.sum("n").alias("n"))


def _rows(spark, **counts):
    return spark.createDataFrame(list(counts.items()), "id_code string, n long")


def test_an_upsert_rewrites_only_the_parts_it_touches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), parts=16)
    assert table.read() is None and table.mark is None
    table.upsert(_rows(spark, **{f"k{i}": i for i in range(40)}), _sum, 1)
    before = table.folders
    table.upsert(_rows(spark, k3=100), _sum, 2)
    assert sum(before[p] != f for p, f in table.folders.items()) == 1
    assert {r.id_code: r.n for r in table.read().collect()} == {f"k{i}": i + 100 * (i == 3) for i in range(40)}


def test_another_writer_goes_on_where_the_last_one_stopped(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), parts=4).upsert(_rows(spark, a=1, b=2), _sum, "2026-06-01")
    with pytest.raises(ZeroDivisionError):  # a merge that dies changes nothing
        KeyedTable(spark, str(tmp_path)).upsert(_rows(spark, a=5), lambda held, batch: 1 / 0, "2026-06-02")
    stale, again = (KeyedTable(spark, str(tmp_path), parts=99) for _ in range(2))
    assert again.mark == "2026-06-01"
    for day in range(2, 6):  # older folders are cleared away, the current ones are not
        again.upsert(_rows(spark, a=1), _sum, f"2026-06-0{day}")
    again.upsert(_rows(spark), _sum, "2026-06-06")
    last = KeyedTable(spark, str(tmp_path))
    assert last.mark == "2026-06-06" and {r.id_code: r.n for r in last.read().collect()} == {"a": 5, "b": 2}
    with pytest.raises(RuntimeError):  # it does not know of the later upserts
        stale.upsert(_rows(spark, a=1), _sum, "2026-06-02")


def test_daily_merge_resumes_and_equals_the_current_rows(spark, sf0001, tmp_path):
    landing.merge_daily_batches(spark, sf0001, str(tmp_path), stop_after=3)
    early = KeyedTable(spark, str(tmp_path)).mark
    merged = landing.merge_daily_batches(spark, sf0001, str(tmp_path))
    assert early < KeyedTable(spark, str(tmp_path)).mark
    columns = ["id_code", "is_train", "target", "snapshot_at", "features"]
    want = landing.current_rows(spark, sf0001).select(columns)
    assert merged.count() == want.count() and merged.select(columns).exceptAll(want).isEmpty()


def test_later_batches_do_not_write_held_rows_again(spark, tmp_path):
    def rows(day, *idents):
        return spark.createDataFrame([(i, day) for i in idents], "id_code string, day int").selectExpr(
            "id_code", "timestamp_seconds(day * 86400) snapshot_at", "day", "repeat(id_code, 100) wide")

    def files():
        return {p for p in tmp_path.rglob("*.parquet") if "wide" in spark.read.parquet(str(p)).columns}

    table = NewestRows(spark, str(tmp_path))
    table.upsert(rows(5, *"abcdefgh", "a"), 1)
    first = files()
    table.upsert(rows(7, "a").unionByName(rows(3, "b")).unionByName(rows(5, "c")), 2)
    assert first <= files() and sum(spark.read.parquet(str(p)).count() for p in files() - first) == 3
    found = {r.id_code: (r.day, r.versions) for r in NewestRows(spark, str(tmp_path)).read().collect()}
    assert found == {"a": (7, 2), "b": (5, 2), **{i: (5, 1) for i in "cdefgh"}}
