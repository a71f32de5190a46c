"""Reading the raw tables of a workflow folder.

A folder holds one Parquet table per name: ``train_rows``, ``test_rows``,
``submission_template``, ``run_predictions``, ``runs``, ``fold_importances``,
``tree_nodes``, ``trial_log`` and, for text features, ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

N_FEATURES = 200
FEATURES = [f"var_{j}" for j in range(N_FEATURES)]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def feature_index(name: str) -> int:
    """Position of ``var_<j>`` in the feature list."""
    return int(name.split("_", 1)[1])
