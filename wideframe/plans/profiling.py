"""Profiling jobs over a folder of raw tables: nulls, cardinality, summaries, correlation, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.operators import drift, errors, profile
from wideframe.session import work_folder
from wideframe.sources.current import TEST, TRAIN, current_table, pooled_current
from wideframe.plans import sqlparts as _q
from wideframe.sources.tables import FEATURES


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and missing values per column, for current labelled (1) and unlabelled (0) rows."""
    tr = profile.null_counts(current_table(spark, base, TRAIN), ["target", *FEATURES])
    te = profile.null_counts(current_table(spark, base, TEST, with_target=False), FEATURES)
    return (tr.select(F.lit(1).alias("is_train"), "*").unionByName(te.select(F.lit(0).alias("is_train"), "*"))
            .select("is_train", "column_name", F.col("n_rows").cast("long"), F.col("n_null").cast("long")))


def column_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct known values of every column of the pooled current rows."""
    pooled = pooled_current(spark, base)
    return profile.column_cardinality(pooled, FEATURES, other=["id_code", "target", "is_train"])


def approx_column_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct counts per column of the pooled current rows, within a few percent."""
    pooled = pooled_current(spark, base)
    return profile.approx_column_cardinality(pooled, FEATURES, ["id_code", "target", "is_train"])


def low_cardinality_columns(spark: SparkSession, base: str) -> DataFrame:
    """The 28 features with the fewest distinct values, the inputs of count features."""
    pooled = pooled_current(spark, base)
    card = profile.column_cardinality(pooled, FEATURES)
    return profile.low_cardinality(card, FEATURES, 28)


def describe_column(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every column of current labelled rows."""
    return profile.describe_columns(current_table(spark, base, TRAIN), ["target", *FEATURES])


def approx_describe(spark: SparkSession, base: str) -> DataFrame:
    """As ``describe_column`` with sketch quartiles (rank error well under 1%)."""
    return profile.approx_describe_columns(current_table(spark, base, TRAIN), ["target", *FEATURES])


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """Nulls, distinct values, moments and exact median of every feature over pooled current rows."""
    return profile.profile_columns(pooled_current(spark, base), FEATURES)


def pearson_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair of numeric labelled-table columns."""
    cols = ["target", *FEATURES]
    cur = current_table(spark, base, TRAIN).select(*[F.col(c).cast("double").alias(c) for c in cols])
    return errors.pairwise_pearson(cur, cols, cols)


def ks_two_sample(spark: SparkSession, base: str) -> DataFrame:
    """Exact two-sample KS statistic and p-value per feature, unlabelled against labelled rows."""
    return drift.ks_two_sample(pooled_current(spark, base), FEATURES)


def approx_ks_two_sample(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based KS statistic per feature with the drift verdict."""
    return drift.approx_ks_two_sample(pooled_current(spark, base), FEATURES)


def drift_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per-feature KS drift verdict (rank, statistic, p-value, kept) without writing anything."""
    return drift.drift_filter(drift.ks_two_sample(pooled_current(spark, base), FEATURES))


def ks_drift_filter(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-feature drift verdict; the feature tables are written without the discarded columns."""
    pooled = pooled_current(spark, base)
    verdict = drift.drift_filter(drift.ks_two_sample(pooled, FEATURES))
    rows = verdict.collect()
    keep = [r["column_name"] for r in sorted(rows, key=lambda r: int(r["column_name"].split("_")[1])) if r["kept"]]
    out = out or work_folder(spark, "drift-filter")
    pooled.where(F.col("is_train") == 1).select("id_code", "target", *keep).write.mode("overwrite").parquet(f"{out}/train")
    pooled.where(F.col("is_train") == 0).select("id_code", *keep).write.mode("overwrite").parquet(f"{out}/test")
    return spark.createDataFrame(rows, verdict.schema)


# Reference SQL (DuckDB) stating what the exact profiling jobs return.

_TR = _q.current("train_rows")
_TE = _q.current("test_rows", target=False)
_NUM = ["target", *FEATURES]

NULL_COUNTS_SQL = (
    f"SELECT 1 AS is_train, column_name, count(*) AS n_rows, CAST(count(*) - count(value) AS BIGINT) AS n_null "
    f"FROM ({_q.unpivot(_TR, [], _NUM, 'column_name')}) GROUP BY column_name UNION ALL "
    f"SELECT 0, column_name, count(*), CAST(count(*) - count(value) AS BIGINT) "
    f"FROM ({_q.unpivot(_TE, [], FEATURES, 'column_name')}) GROUP BY column_name")

COLUMN_CARDINALITY_SQL = (
    f"WITH p AS ({_q.pooled()}) "
    f"SELECT param, count(DISTINCT value) AS nmods FROM ({_q.unpivot('SELECT * FROM p', [], FEATURES, 'param')}) "
    f"GROUP BY param UNION ALL SELECT 'id_code', count(DISTINCT id_code) FROM p UNION ALL "
    f"SELECT 'target', count(DISTINCT target) FROM p UNION ALL SELECT 'is_train', count(DISTINCT is_train) FROM p")

LOW_CARDINALITY_COLUMNS_SQL = (
    f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY nmods, CAST(substr(param, 5) AS INTEGER)) - 1 AS INTEGER)"
    f" AS rank, param AS column_name, nmods FROM (SELECT param, count(DISTINCT value) AS nmods FROM "
    f"({_q.unpivot(_q.pooled(), [], FEATURES, 'param')}) GROUP BY param)) WHERE rank < 28")

DESCRIBE_COLUMN_SQL = (
    f"SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, "
    f"quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, "
    f"max(value) AS max FROM ({_q.unpivot(_TR, [], _NUM, 'column_name')}) GROUP BY column_name")

PROFILE_COLUMNS_SQL = (
    f"SELECT column_name, count(*) AS n_rows, CAST(count(*) - count(value) AS BIGINT) AS n_null, "
    f"count(DISTINCT value) AS nmods, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, "
    f"quantile_cont(value, 0.5) AS p50, max(value) AS max "
    f"FROM ({_q.unpivot(_q.pooled(), [], FEATURES, 'column_name')}) GROUP BY column_name")

_KS_LONG = _q.unpivot(_q.pooled(), ["is_train"], FEATURES, "column_name")
KS_TWO_SAMPLE_SQL = f"""
WITH v AS (SELECT column_name, value, sum(CASE WHEN is_train = 0 THEN 1 ELSE 0 END) AS te,
                  sum(CASE WHEN is_train = 1 THEN 1 ELSE 0 END) AS tr
           FROM ({_KS_LONG}) WHERE value IS NOT NULL GROUP BY column_name, value),
c AS (SELECT column_name, sum(te) OVER w / sum(te) OVER (PARTITION BY column_name) AS f_te,
             sum(tr) OVER w / sum(tr) OVER (PARTITION BY column_name) AS f_tr,
             sum(te) OVER (PARTITION BY column_name) AS n, sum(tr) OVER (PARTITION BY column_name) AS m
      FROM v WINDOW w AS (PARTITION BY column_name ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT column_name, max(abs(f_te - f_tr)) AS d, CAST(max(n) AS BIGINT) AS n_test,
             CAST(max(m) AS BIGINT) AS n_train FROM c GROUP BY column_name),
l AS (SELECT *, (sqrt(n_test * n_train / (n_test + n_train)) + 0.12
                 + 0.11 / sqrt(n_test * n_train / (n_test + n_train))) * d AS lam FROM d)
SELECT column_name, d, CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(2 * (
  SELECT sum(CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * j * j * lam * lam)) FROM range(1, 101) r(j)), 0.0), 1.0)
  END AS p_value, n_test, n_train FROM l"""
