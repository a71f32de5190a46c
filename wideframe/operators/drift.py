"""Train/test drift: two-sample Kolmogorov-Smirnov per feature and the drift filter.

The exact statistic needs both empirical distribution functions at every
distinct value.  The values are unpivoted, pre-aggregated to one row per
``(feature, value)`` with a count per side, and the running counts come from
the range-bucketed ``cumulative_before``, so no feature's values are sorted
in a single task.  The approximate variant keeps only bounded quantile
sketches per feature and side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideframe.functions.metrics import ks_pvalue
from wideframe.functions.ordered import cumulative_before


def ks_statistic(rows: DataFrame, keys: Sequence[str], value: str, first: str, second: str) -> DataFrame:
    """Largest gap between two samples' distribution functions per group: ``keys, d`` and the sizes ``n<first>, n<second>``.

    The columns ``first`` and ``second`` say how often a row's non-null value
    occurs in each sample.  ``d`` is null where a sample is empty.
    """
    keys, sizes = list(keys), [f"n{first}", f"n{second}"]
    ranked = cumulative_before(rows, keys, [value], [first, second])
    n = ranked.groupBy(*keys).agg(F.sum(first).alias(sizes[0]), F.sum(second).alias(sizes[1]))
    below = [(F.col(f"{c}_before") + F.col(c)) / F.col(s) for c, s in zip((first, second), sizes)]
    gap = F.when((F.col(sizes[0]) > 0) & (F.col(sizes[1]) > 0), F.abs(below[0] - below[1]))
    return ranked.join(n, keys).groupBy(*keys).agg(F.max(gap).alias("d"), *(F.first(s).alias(s) for s in sizes))


def ks_two_sample(pooled: DataFrame, features: Sequence[str], test_flag: str = "is_train") -> DataFrame:
    """``column_name, d, p_value, n_test, n_train`` with test rows (flag 0) against train rows (1)."""
    long = pooled.select(
        (F.col(test_flag) == 0).cast("long").alias("_te"), (F.col(test_flag) == 1).cast("long").alias("_tr"),
        *features).unpivot(["_te", "_tr"], list(features), "column_name", "value") \
        .where(F.col("value").isNotNull())
    d = ks_statistic(long, ["column_name"], "value", "_te", "_tr").withColumnsRenamed({"n_te": "n_test", "n_tr": "n_train"})
    names = pooled.sparkSession.createDataFrame([(c,) for c in features], "column_name string")
    out = names.join(d, "column_name", "left")
    return out.select("column_name", "d", ks_pvalue("d", "n_test", "n_train").alias("p_value"),
                      F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
                      F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"))


def approx_ks_two_sample(pooled: DataFrame, features: Sequence[str], test_flag: str = "is_train",
                         levels: int = 1000, accuracy: int = 10000) -> DataFrame:
    """KS statistic from quantile sketches of each side; error of order ``1 / levels``."""
    probs = [i / (levels - 1) for i in range(levels)]
    long = pooled.select(test_flag, *features).unpivot([test_flag], list(features), "column_name", "_x")
    te = F.when(F.col(test_flag) == 0, F.col("_x"))
    tr = F.when(F.col(test_flag) == 1, F.col("_x"))
    per = long.groupBy("column_name").agg(
        F.count(te).alias("n_test"), F.count(tr).alias("n_train"),
        F.percentile_approx(te, probs, accuracy).alias("qa"), F.percentile_approx(tr, probs, accuracy).alias("qb"))

    def estimate(batches):
        for pdf in batches:
            ds = []
            for qa, qb in zip(pdf.qa, pdf.qb):
                if qa is None or qb is None or len(qa) == 0 or len(qb) == 0:
                    ds.append(None)
                    continue
                qa, qb = np.asarray(qa, float), np.asarray(qb, float)
                t = np.union1d(qa, qb)
                fa = np.searchsorted(qa, t, side="right") / len(qa)
                fb = np.searchsorted(qb, t, side="right") / len(qb)
                ds.append(float(np.max(np.abs(fa - fb))))
            yield pdf.drop(columns=["qa", "qb"]).assign(d=ds)

    est = per.mapInPandas(estimate, "column_name string, n_test long, n_train long, d double")
    p = ks_pvalue("d", "n_test", "n_train")
    return est.select("column_name", "d", p.alias("p_value"), F.coalesce(p >= 0.1, F.lit(True)).alias("kept"),
                      "n_test", "n_train")


def drift_filter(ks: DataFrame, alpha: float = 0.1) -> DataFrame:
    """``rank, column_name, d, p_value, kept``; kept means p >= alpha (null p is kept)."""
    num = F.regexp_extract("column_name", r"(\d+)$", 1).cast("int")
    w = Window.orderBy(F.col("p_value").asc_nulls_last(), num)
    return ks.select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "d", "p_value",
                     F.coalesce(F.col("p_value") >= alpha, F.lit(True)).alias("kept"))
