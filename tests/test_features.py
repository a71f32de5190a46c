"""Worked examples and edge cases of the feature operators on small built tables."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wideframe.operators import curves, drift, features as feat, profile
from wideframe.operators.text import tfidf


def test_row_stats_skips_nulls(spark):
    df = spark.createDataFrame([("a", 1.0, None, 3.0), ("b", None, None, None)], "id_code string, x double, y double, z double")
    r = {row.id_code: row for row in feat.row_stats(df, ["x", "y", "z"], ["id_code"]).collect()}
    assert r["a"].sum_col == 4 and r["a"].median_col == 2 and abs(r["a"].std_col - 1.414214) < 1e-6
    assert r["a"].spread_col == 2
    assert r["b"].sum_col == 0 and r["b"].min_col is None and r["b"].median_col is None and r["b"].std_col is None


def test_equal_width_bins_right_closed(spark):
    df = spark.createDataFrame([(str(i), float(i)) for i in range(5)] + [("n", None)], "id_code string, x double")
    got = {r.id_code: r.bin for r in feat.equal_width_bins(df, ["x"], ["id_code"], 4).collect()}
    assert [got[str(i)] for i in range(5)] == [0, 0, 1, 2, 3] and got["n"] is None


def test_equal_width_constant_column(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", 2.0)], "id_code string, x double")
    assert {r.bin for r in feat.equal_width_bins(df, ["x"], ["id_code"], 50).collect()} == {0}


def test_quantile_bins_example(spark):
    df = spark.createDataFrame([(str(i), float(i)) for i in range(1, 6)], "id_code string, x double")
    got = {r.id_code: r.bin for r in feat.quantile_bins(df, ["x"], ["id_code"], 2).collect()}
    assert [got[str(i)] for i in range(1, 6)] == [0, 0, 0, 1, 1]


def test_modulo_is_exact_remainder(spark):
    df = spark.createDataFrame([("a", -0.07), ("b", 0.3), ("c", None)], "id_code string, x double")
    got = {(r.id_code, r.modulus): r.value for r in feat.modulo_features(df, ["x"], ["id_code"], [0.05]).collect()}
    assert abs(got[("a", 0.05)] - 0.03) < 1e-15
    assert got[("b", 0.05)] == 0.049999999999999975 == math.fmod(0.3, 0.05)
    assert got[("c", 0.05)] is None


def test_impute_from_key_only_single_known_value(spark):
    rows = [("1", "a", 1.0), ("2", "a", None), ("3", "b", 1.0), ("4", "b", 2.0), ("5", "b", None),
            ("6", "c", None), ("7", None, 5.0), ("8", None, None)]
    df = spark.createDataFrame(rows, "id_code string, k string, v double")
    got = {r.id_code: (r.v, r.imputed) for r in feat.impute_from_key(df, "v", ["k"]).collect()}
    assert got["2"] == (1.0, True)
    assert got["5"] == (None, False) and got["6"] == (None, False) and got["8"] == (None, False)


def test_downcast_bounds_are_strict(spark):
    df = spark.createDataFrame([(-127, 0, -128), (126, 127, 0)], "a int, b int, c int")
    got = {r.column_name: r.chosen_type for r in profile.downcast_plan(df, ["a", "b", "c"]).collect()}
    assert got == {"a": "byte", "b": "short", "c": "short"}


def test_ks_statistic_example(spark):
    rows = [(0, float(v)) for v in (1, 2, 3, 4)] + [(1, float(v)) for v in (3, 4, 5, 6)]
    df = spark.createDataFrame(rows, "is_train int, x double")
    r = drift.ks_two_sample(df, ["x"]).collect()[0]
    assert r.d == 0.5 and r.n_test == 4 and r.n_train == 4


def test_curve_features_straight_line():
    res = curves.fit_sorted(np.arange(200, dtype=float))
    integral, residual, *slopes, knots = res[0]
    assert abs(integral - 19800.5) < 1e-6 and residual < 1e-12 and knots == 0
    assert all(abs(s - 1) < 1e-9 for s in slopes)


def test_csv_read_round_trip(spark, tmp_path):
    from wideframe.sources.files import raw_schema, read_csv, stage
    feats = ["var_0", "var_1"]
    # Made-up raw rows, including a missing feature and a missing label.
    rows = [("train_0", 1, 0.5, None), ("train_1", None, -2.25, 7.0)]
    df = spark.createDataFrame(rows, raw_schema(True, feats, timestamps=False))
    df.write.option("header", True).csv(str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), True, feats, timestamps=False)
    assert sorted(back.collect()) == sorted(df.collect())
    staged = stage(back, str(tmp_path / "staged"))
    assert sorted(staged.collect()) == sorted(df.collect())


def test_curves_meet_their_budget_with_the_smoothest_spline():
    rows = np.sort(np.random.default_rng(0).normal(size=(30, 40)) * 20, axis=1)
    rows[0, -1] = 1e7
    integral, residual, first, _, _, knots = curves.fit_sorted(rows, (10, 20, 500)).T
    assert (residual <= 40 * (1 + 1e-9)).all() and np.allclose(residual[knots > 0], 40) and (knots > 0).sum() > 20
    # The same spline from coefficients and a weight, by least squares.
    x, shift = np.arange(40.0), np.arange(44) - 5
    design, sixth = curves._bumps(x[:, None] - shift, 5), np.diff(np.eye(44), n=6, axis=0)
    for row in np.flatnonzero(knots > 0)[1:4]:
        low, high = -15.0, 15.0
        for _ in range(60):
            weight = (low + high) / 2
            c = np.linalg.lstsq(np.vstack([design, 10 ** (weight / 2) * sixth]), np.r_[rows[row], np.zeros(38)], rcond=None)[0]
            low, high = (low, weight) if ((design @ c - rows[row]) ** 2).sum() > 40 else (weight, high)
        assert abs(curves._bumps(10.0 - shift, 4) @ c - first[row]) < 1e-3 * max(1, abs(first[row]))
        grid = np.linspace(0, 39, 20_001)
        assert abs(np.trapezoid(curves._bumps(grid[:, None] - shift, 5) @ c, grid) - integral[row]) < 1e-2 * max(1, abs(integral[row]))


def test_short_curves_have_no_spline(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("b", None, 3.0)], "id_code string, x double, y double")
    rows = curves.curve_features(df, ["x", "y"]).collect()
    assert len(rows) == 2 and all(r.knots == 0 and r.integral is None for r in rows)


def test_terms_are_counted_and_normalised_where_their_document_is(spark):
    docs = spark.createDataFrame([(1, "aa bb bb"), (2, "aa cc"), (None, "aa dd"), (1, "aa")], "doc_id long, text string")
    weights = tfidf(docs)
    plan = weights._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(doc_id[^)]*\), (\w+)", plan)) == {"REPARTITION_BY_NUM"}
    rows = weights.toPandas()
    assert sorted(zip(rows.doc_id, rows.term)) == [(1, "aa"), (1, "bb"), (2, "aa"), (2, "cc")]
    assert np.allclose((rows.weight ** 2).groupby(rows.doc_id).sum(), 1)
