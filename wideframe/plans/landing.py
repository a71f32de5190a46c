"""Landing jobs: current rows, validated ingestion, daily upserts and type narrowing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideframe.functions.columns import utc_date
from wideframe.operators.profile import apply_downcast, downcast_plan
from wideframe.session import work_folder
from wideframe.sources.current import (TEST, TRAIN, as_feature_array, clean, current_rows as _current_rows,
                                       current_table, latest_per_key)
from wideframe.sources.newest import NewestRows
from wideframe.plans import sqlparts as _q
from wideframe.sources.tables import FEATURES, read_table


def current_rows(spark: SparkSession, base: str) -> DataFrame:
    """The latest version of every labelled and unlabelled id, flagged by origin, features as a list."""
    return _current_rows(spark, base)


def validate_raw(df: DataFrame, labelled: bool) -> None:
    """Reject a raw batch whose schema differs from the landing contract."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    want = {"id_code": T.StringType(), "snapshot_at": T.TimestampType(), "loaded_at": T.TimestampType()}
    if labelled:
        want["target"] = T.IntegerType()
    want.update({c: T.DoubleType() for c in FEATURES})
    bad = [f"{c}: {types.get(c)} (want {t.simpleString()})" for c, t in want.items() if types.get(c) != t]
    if bad:
        raise ValueError("raw batch rejected, schema mismatch: " + "; ".join(bad[:10]))


def _ingest_one(spark: SparkSession, base: str, table: str, out: str) -> DataFrame:
    raw = read_table(spark, base, table)
    labelled = table == TRAIN
    validate_raw(raw, labelled)
    null_ids = raw.where(F.col("id_code").isNull()).limit(1).count()
    if null_ids:
        raise ValueError(f"raw batch {table} rejected: id_code is null in some rows")
    kept = latest_per_key(raw, ["id_code"], "snapshot_at")
    staged = kept.select("id_code", *(["target"] if labelled else []), *[clean(c).alias(c) for c in FEATURES],
                         "snapshot_at", "loaded_at")
    if labelled:
        staged.where(F.col("target").isNotNull()).write.mode("overwrite").parquet(f"{out}/{table}")
        staged.where(F.col("target").isNull()).write.mode("overwrite").parquet(f"{out}/{table}_quarantine")
    else:
        staged.write.mode("overwrite").parquet(f"{out}/{table}")
    pairs = raw.groupBy("id_code", "snapshot_at").agg(F.count(F.lit(1)).alias("n"))
    read = pairs.agg(F.sum("n").alias("rows_read"), F.count(F.lit(1)).alias("distinct_rows"),
                     F.countDistinct("id_code").alias("rows_kept"))
    nan_row = sum((F.isnan(F.col(c)).cast("long") for c in FEATURES), F.lit(0))
    null_row = sum(((F.col(c).isNull() | F.isnan(F.col(c))).cast("long") for c in FEATURES), F.lit(0))
    target_null = F.col("target").isNull() if labelled else F.lit(False)
    cells = kept.agg(F.count_if(target_null).alias("null_target"), F.sum(nan_row).alias("nan_cells"),
                     F.sum(null_row).alias("null_cells"))
    r = read.collect()[0]
    c = cells.collect()[0]
    return spark.createDataFrame(
        [(table, r["rows_read"], r["rows_read"] - r["distinct_rows"], r["distinct_rows"] - r["rows_kept"],
          r["rows_kept"], c["null_target"], c["nan_cells"] or 0, c["null_cells"] or 0)],
        "source string, rows_read long, exact_repeats long, superseded long, rows_kept long, "
        "null_target long, nan_cells long, null_cells long")


def ingest_raw_rows(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate both raw tables, stage their current rows, quarantine unlabelled train rows, report counts.

    The report has one row per source table and is also written next to the
    staged tables.
    """
    out = out or work_folder(spark, "ingest")
    report = _ingest_one(spark, base, TRAIN, out).unionByName(_ingest_one(spark, base, TEST, out))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def _landing_rows(spark: SparkSession, base: str) -> DataFrame:
    tr = read_table(spark, base, TRAIN).select("id_code", F.lit(1).alias("is_train"), "target",
                                               "snapshot_at", "loaded_at", *[clean(c).alias(c) for c in FEATURES])
    te = read_table(spark, base, TEST).select("id_code", F.lit(0).alias("is_train"),
                                              F.lit(None).cast("int").alias("target"),
                                              "snapshot_at", "loaded_at", *[clean(c).alias(c) for c in FEATURES])
    return tr.unionByName(te).withColumn("load_date", utc_date("loaded_at"))


def merge_daily_batches(spark: SparkSession, base: str, folder: str | None = None,
                        stop_after: int | None = None) -> DataFrame:
    """Upsert raw rows one landing date at a time into a staged table keyed by id.

    Each merge writes the day's rows once and marks the table with the day, so
    a restart resumes after the last one merged.  ``stop_after`` merges at most
    that many dates (to exercise restarts).
    """
    table = NewestRows(spark, folder or work_folder(spark, "daily-merge"))
    rows = _landing_rows(spark, base)
    dates = [r[0] for r in rows.select("load_date").distinct().orderBy("load_date").collect()]
    waiting = [d for d in dates if table.mark is None or d.isoformat() > table.mark]
    for d in waiting[:stop_after]:
        table.upsert(rows.where(F.col("load_date") == F.lit(d)).drop("load_date"), d.isoformat())
    final = table.read()
    if final is None:
        return spark.createDataFrame([], "id_code string, is_train int, target int, snapshot_at timestamp, "
                                         "loaded_at timestamp, versions int, features array<double>")
    return final.select("id_code", F.col("is_train").cast("int"), F.col("target").cast("int"), "snapshot_at",
                        "loaded_at", F.col("versions").cast("int"),
                        as_feature_array().alias("features"))


def downcast_numeric(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Narrowest type per column of the current labelled table; the narrowed table is written."""
    cur = current_table(spark, base, TRAIN)
    cols = ["target", *FEATURES]
    plan = downcast_plan(cur, cols)
    rows = plan.collect()
    out = out or work_folder(spark, "downcast")
    apply_downcast(cur.select("id_code", *cols), rows).write.mode("overwrite").parquet(f"{out}/train_rows")
    return spark.createDataFrame(rows, plan.schema)


# Reference SQL (DuckDB) stating what the exact landing jobs return.
CURRENT_ROWS_SQL = (
    f"SELECT id_code, 1 AS is_train, target, snapshot_at, [{', '.join(FEATURES)}] AS features "
    f"FROM ({_q.current('train_rows')}) UNION ALL "
    f"SELECT id_code, 0, CAST(NULL AS INTEGER), snapshot_at, [{', '.join(FEATURES)}] "
    f"FROM ({_q.current('test_rows', target=False)})")

_DC = _q.unpivot(_q.current("train_rows"), [], ["target", *FEATURES], "column_name")
DOWNCAST_NUMERIC_SQL = f"""
SELECT column_name, CASE WHEN column_name = 'target' THEN 'int' ELSE 'double' END AS source_type, min(value) AS min,
  max(value) AS max,
  CASE WHEN min(value) IS NULL THEN (CASE WHEN column_name = 'target' THEN 'int' ELSE 'double' END)
       WHEN column_name = 'target' THEN (CASE WHEN min(value) > -128 AND max(value) < 127 THEN 'byte'
            WHEN min(value) > -32768 AND max(value) < 32767 THEN 'short'
            WHEN min(value) > -2147483648 AND max(value) < 2147483647 THEN 'int' ELSE 'long' END)
       WHEN min(value) > -3.4028235e38 AND max(value) < 3.4028235e38 THEN 'float' ELSE 'double' END AS chosen_type
FROM ({_DC}) GROUP BY column_name"""
