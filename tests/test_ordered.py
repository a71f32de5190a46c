"""Running counts, exact quantiles, AUC and folds against brute force on small built tables."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wideframe.functions.metrics import grouped_auc, ks_pvalue
from wideframe.functions.ordered import cumulative_before, order_statistics


def brute_auc(y, s):
    pos, neg = s[y == 1], s[y != 1]
    if len(pos) == 0 or len(neg) == 0:
        return None
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))


def test_order_statistics_hot_group_and_nulls(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 3000), "x": np.round(rng.normal(size=3000), 2)})
    pdf.loc[pdf.g == 0, "x"] = 5.0183
    pdf.loc[:20, "x"] = None
    df = spark.createDataFrame(pdf.astype({"x": "float64"})).withColumn("x", F.nanvl("x", F.lit(None)))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = order_statistics(df, ["g"], "x", probs).toPandas()
    for g, sub in pdf.dropna().groupby("g"):
        exp = np.quantile(sub.x.to_numpy(), probs)
        res = got[got.g == g].sort_values("q_index")["quantile"].to_numpy()
        np.testing.assert_allclose(res, exp, rtol=1e-12)


def test_cumulative_before_matches_sort(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"k": rng.integers(0, 2, 500), "v": rng.choice([-3.5, -0.0, 0.0, 1e-300, 2.0, 2.0, 1e7], 500),
                        "w": rng.integers(1, 4, 500)})
    out = cumulative_before(spark.createDataFrame(pdf), ["k"], ["v"], ["w"]).toPandas()
    for _, r in out.iterrows():
        sub = pdf[(pdf.k == r.k) & (pdf.v < r.v)]
        assert r.w_before == sub.w.sum()


def test_grouped_auc_ties_and_single_class(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 1200), "s": np.round(rng.random(1200), 2),
                        "y": rng.integers(0, 2, 1200)})
    pdf.loc[pdf.g == 2, "y"] = 1
    got = grouped_auc(spark.createDataFrame(pdf), ["g"], "s", "y").toPandas().set_index("g")
    for g, sub in pdf.groupby("g"):
        exp = brute_auc(sub.y.to_numpy(), sub.s.to_numpy())
        if exp is None:
            assert pd.isna(got.loc[g, "auc"])
        else:
            assert abs(got.loc[g, "auc"] - exp) < 1e-12


def test_auc_worked_examples(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert grouped_auc(df.withColumn("g", F.lit(1)), ["g"], "s", "y").collect()[0]["auc"] == 0.875
    const = spark.createDataFrame([(0, 0.0), (1, 0.0), (1, 0.0)], "y int, s double").withColumn("g", F.lit(1))
    assert grouped_auc(const, ["g"], "s", "y").collect()[0]["auc"] == 0.5


def test_ks_pvalue_expression(spark):
    df = spark.createDataFrame([(0.5, 4, 4), (0.0, 10, 10), (0.9, 1000, 1000)], "d double, n long, m long")
    p = [r[0] for r in df.select(ks_pvalue("d", "n", "m")).collect()]
    assert p[1] == 1.0 and 0 <= p[2] < 1e-6 and 0 < p[0] <= 1
