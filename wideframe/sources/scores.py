"""Stored scores of earlier runs.

``run_predictions`` may hold exact repeats and rewrites (a restarted run
writes some ids twice).  The valid score of ``(run_id, repeat, kind, id_code)``
is the one with the latest ``written_at``.  Filters on the run, repeat and
kind are applied before the dedup, so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.sources.current import latest_per_key
from wideframe.sources.tables import read_table

SCORE_KEY = ["run_id", "repeat", "kind", "id_code"]


def latest_scores(spark: SparkSession, base: str, where: Column | None = None) -> DataFrame:
    """``run_id, repeat, kind, id_code, fold, prediction, written_at``, latest write per key."""
    raw = read_table(spark, base, "run_predictions")
    if where is not None:
        raw = raw.where(where)
    return latest_per_key(raw, SCORE_KEY, "written_at")


def run_scores(spark: SparkSession, base: str, run_id: int, repeat: int, kind: str) -> DataFrame:
    """``id_code, fold, prediction`` of one run, repeat and kind."""
    cond = (F.col("run_id") == run_id) & (F.col("repeat") == repeat) & (F.col("kind") == kind)
    return latest_scores(spark, base, cond).select("id_code", "fold", "prediction")


def classification_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose task is classification of the ``target`` label."""
    return (read_table(spark, base, "runs")
            .where((F.col("task") == "classification") & (F.col("label_column") == "target")))


def regression_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "runs").where(F.col("task") == "regression")
