"""Curve features: each row's sorted values smoothed by a quintic spline.

The ``m`` sorted known values of a row stand at ``x = 0..m-1``.  The spline may
leave a residual sum of squares of ``m`` and is otherwise as smooth as
possible: it minimises the residual plus a weight times the squared sixth
differences of its coefficients (a penalised spline).  Sixth differences
vanish for quintic polynomials, so with a growing weight the spline turns into
the least-squares polynomial.  A row whose polynomial is within the budget gets
that polynomial; for all others the weight is found at which the residual
meets the budget.  The spline has a knot at every point and can go through all
of them, so there always is such a weight.

In the basis of the singular vectors of the penalty every weight only scales
coordinates.  The basis depends on ``m`` alone, so all rows of equal length
are fitted together: one matrix product, a bisection on whole columns, and one
more product for the integral over ``[0, m - 1]`` and the slopes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEGREE = 5
POSITIONS = (10, 100, 189)
OUTPUT = ("integral", "residual", "left_derivative", "center_derivative", "right_derivative")


def _bumps(u: np.ndarray, power: int) -> np.ndarray:
    """The quintic B-spline on knots 0..6 at ``u`` (power 5), its derivative (4) or its integral from 0 (6)."""
    u = np.clip(u, 0, DEGREE + 1)
    terms = [(-1) ** k * comb(DEGREE + 1, k) * np.maximum(u - k, 0.0) ** power for k in range(DEGREE + 2)]
    return sum(terms) / factorial(power)


@lru_cache(maxsize=256)
def _basis(m: int, positions: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows of ``m`` values: coordinates of the values, penalty of each coordinate, and what each adds to the output.

    The first six coordinates are polynomials, without penalty.  What is left
    comes from coefficients given by their sixth differences, which adding up
    six times turns into coefficients again.
    """
    half, grid, at = (m - 1) / 2, np.arange(m), np.minimum(np.array(positions, dtype=float), m - 1)
    powers = np.arange(DEGREE + 1)
    polynomials, triangle = np.linalg.qr(np.vander(grid / half - 1, DEGREE + 1, increasing=True), mode="complete")
    whole = half * (1 - (-1.0) ** (powers + 1)) / (powers + 1)
    slopes = powers * (at[:, None] / half - 1) ** np.maximum(powers - 1, 0) / half
    of_polynomials = np.vstack([whole, slopes]) @ np.linalg.inv(triangle[:DEGREE + 1])

    shift = np.arange(m + DEGREE - 1) - DEGREE  # splines with a knot at every point
    sums = np.eye(len(shift), len(shift) - DEGREE - 1, -(DEGREE + 1))
    for _ in range(DEGREE + 1):
        sums = np.cumsum(sums, axis=0)
    values = _bumps(grid[:, None] - shift, DEGREE) @ sums
    whole = _bumps(m - 1.0 - shift, DEGREE + 1) - _bumps(-shift.astype(float), DEGREE + 1)
    of_splines = np.vstack([whole, _bumps(at[:, None] - shift, DEGREE - 1)]) @ sums
    of_splines -= of_polynomials @ (polynomials[:, :DEGREE + 1].T @ values)

    rest = polynomials[:, DEGREE + 1:]
    left, size, right = np.linalg.svd(rest.T @ values, full_matrices=False)
    return (np.hstack([polynomials[:, :DEGREE + 1], rest @ left]), np.concatenate([np.zeros(DEGREE + 1), size ** -2.0]),
            np.hstack([of_polynomials, of_splines @ right.T / size]).T)


def fit_sorted(values: np.ndarray, positions: Sequence[int] = POSITIONS) -> np.ndarray:
    """Integral, residual, slopes and number of inner knots (0 for a polynomial) of rows of equal length.

    Slopes at positions beyond the last value are those at the last value.
    Rows of five values or fewer have no quintic and give NaN and 0 knots.
    """
    values = np.atleast_2d(np.asarray(values, dtype=float))
    n, m = values.shape
    if m <= DEGREE:
        return np.column_stack([np.full((n, 2 + len(positions)), np.nan), np.zeros(n)])
    basis, penalty, effect = _basis(m, tuple(positions))
    level = values.mean(axis=1, keepdims=True)  # a constant has no penalty: taken out for exactness
    z = (values - level) @ basis

    def residual(weight: np.ndarray) -> np.ndarray:
        part = weight[:, None] * penalty
        return ((z * part / (1 + part)) ** 2).sum(axis=1)

    curved = penalty > 0
    polynomial = (z[:, curved] ** 2).sum(axis=1)
    knotted = polynomial > m
    kept = np.tile(np.where(curved, 0.0, 1.0), (n, 1))
    if knotted.any():
        z = z[knotted]
        low, high = np.full(len(z), -40.0), np.full(len(z), 40.0)  # logarithms; at the lower end all residuals are within budget
        for _ in range(60):
            middle = (low + high) / 2
            over = residual(10 ** middle) > m
            low, high = np.where(over, low, middle), np.where(over, middle, high)
        kept[knotted] = 1 / (1 + 10 ** low[:, None] * penalty)
        polynomial[knotted] = residual(10 ** low)
        z = (values - level) @ basis
    out = (z * kept) @ effect
    out[:, 0] += level[:, 0] * (m - 1)
    return np.column_stack([out[:, 0], polynomial, out[:, 1:], np.where(knotted, m - 2, 0)])


def curve_features(df: DataFrame, features: Sequence[str], id_col: str = "id_code",
                   positions: Sequence[int] = POSITIONS) -> DataFrame:
    """``id, integral, residual, left/center/right_derivative, knots`` per row with enough known values."""
    features = list(features)
    positions = tuple(positions)
    src = df.select(id_col, F.array_sort(F.array_compact(F.array(*[F.col(c) for c in features]))).alias("_v"))

    def run(batches):
        for pdf in batches:
            for _, rows in pdf.groupby(pdf["_v"].map(len)):
                out = pd.DataFrame(fit_sorted(np.stack(rows["_v"]), positions), columns=[*OUTPUT, "knots"])
                yield out.assign(**{id_col: rows[id_col].to_numpy()}, knots=out["knots"].astype("int32"))[[id_col, *OUTPUT, "knots"]]

    schema = f"{id_col} string, " + ", ".join(f"{c} double" for c in OUTPUT) + ", knots int"
    return src.mapInPandas(run, schema)
