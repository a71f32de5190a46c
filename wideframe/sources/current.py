"""Current rows: the latest version of every id of the raw labelled and unlabelled tables.

Raw tables carry exact repeats, corrected versions (later ``snapshot_at``) and
late landings.  The current row of an id is the one with the greatest
``snapshot_at``; rows equal in id and snapshot are identical, so the choice
among them does not matter.  ``loaded_at`` plays no part.

The dedup is a ``row_number() = 1`` window over ``id_code``; Spark plans it
with a partial group limit before the shuffle, so repeats are dropped map-side.
Columns are chosen before the window so the scan reads only what a job needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wideframe.sources.tables import FEATURES, read_table

TRAIN, TEST = "train_rows", "test_rows"


def clean(col: str | Column) -> Column:
    """NaN becomes NULL; every other value, extremes included, is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_table(spark: SparkSession, base: str, table: str,
                  features: Sequence[str] | None = None,
                  with_target: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """Current rows of one raw table with the chosen features cleaned of NaN."""
    feats = list(FEATURES if features is None else features)
    cols = ["id_code", "snapshot_at", *extra]
    if with_target and table == TRAIN:
        cols.append("target")
    raw = read_table(spark, base, table).select(*dict.fromkeys(cols + feats))
    cur = latest_per_key(raw, ["id_code"], "snapshot_at")
    out = [c for c in dict.fromkeys(cols)]
    if with_target and table == TEST:
        cur = cur.withColumn("target", F.lit(None).cast("int"))
        out.append("target")
    return cur.select(*out, *[clean(c).alias(c) for c in feats])


def pooled_current(spark: SparkSession, base: str,
                   features: Sequence[str] | None = None,
                   extra: Sequence[str] = ()) -> DataFrame:
    """Current train rows (``is_train`` 1) stacked on current test rows (0) by name."""
    tr = current_table(spark, base, TRAIN, features, extra=extra).withColumn("is_train", F.lit(1))
    te = current_table(spark, base, TEST, features, extra=extra).withColumn("is_train", F.lit(0))
    return tr.unionByName(te)


def as_feature_array(features: Sequence[str] = FEATURES) -> Column:
    """The features as one ``array<double>``: entry j is ``var_j``."""
    return F.array(*[F.col(c) for c in features])


def current_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct id of both raw tables: flag, label, snapshot and feature list."""
    pooled = pooled_current(spark, base)
    return pooled.select(
        "id_code", F.col("is_train").cast("int").alias("is_train"),
        F.col("target").cast("int").alias("target"), "snapshot_at",
        as_feature_array().alias("features"))


def labels(spark: SparkSession, base: str) -> DataFrame:
    """``id_code, target`` of current train rows (target may be null)."""
    return current_table(spark, base, TRAIN, features=[])


def long_features(df: DataFrame, features: Sequence[str], keep: Sequence[str],
                  name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot the chosen feature columns into ``(keep..., name, value)`` rows."""
    return df.unpivot(list(keep), list(features), name, value)
