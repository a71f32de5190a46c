"""Principal components of the pooled rows and hexagonal binning of the first two scores.

The covariance is accumulated by MLlib's distributed PCA fit (a tree
aggregate of d x d partial Gramians, d = number of features) and decomposed
on the driver, where a d x d matrix is small.  Scores are one projection of
the centred feature vector per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.functions.columns import one_row
from wideframe.operators.profile import collect_stats


@dataclass
class PcaFit:
    means: np.ndarray
    signs: np.ndarray        # +1 / -1 per component, making the largest-magnitude loading positive
    components: np.ndarray   # d x k, columns are unit eigenvectors (signed)
    eigenvalues: np.ndarray  # k sample-covariance eigenvalues
    total_variance: float
    n: int
    model: object            # the fitted MLlib PCAModel (unsigned components)


def _centred_vectors(df: DataFrame, features: Sequence[str], means: np.ndarray, keep: Sequence[str]) -> DataFrame:
    centred = df.select(*keep, *[(F.col(c) - F.lit(float(m))).alias(c) for c, m in zip(features, means)])
    return VectorAssembler(inputCols=list(features), outputCol="_x").transform(centred).select(*keep, "_x")


def fit_pca(df: DataFrame, features: Sequence[str], k: int = 50) -> PcaFit:
    """Centred, unscaled PCA; each component signed so its largest-magnitude loading is positive."""
    features = list(features)
    stats = collect_stats(df, features, {"n": lambda x: F.count(F.lit(1)), "m": F.avg, "v": F.var_samp})
    means = np.array([stats[c]["m"] or 0.0 for c in features])
    total = float(sum(stats[c]["v"] or 0.0 for c in features))
    model = PCA(k=k, inputCol="_x", outputCol="_pc").fit(_centred_vectors(df, features, means, []))
    comps = model.pc.toArray().copy()
    signs = np.ones(comps.shape[1])
    for i in range(comps.shape[1]):
        j = int(np.argmax(np.abs(comps[:, i])))
        if comps[j, i] < 0:
            signs[i] = -1.0
    ratios = np.array(model.explainedVariance.toArray())
    return PcaFit(means, signs, comps * signs, ratios * total, total, int(stats[features[0]]["n"]), model)


def project(df: DataFrame, fit: PcaFit, features: Sequence[str], keep: Sequence[str], prefix: str = "pc_") -> DataFrame:
    """Scores ``pc_0..pc_{k-1}`` of the centred rows."""
    vec = _centred_vectors(df, list(features), fit.means, keep)
    arr = vector_to_array(F.col("_pc"))
    return fit.model.transform(vec).select(
        *keep, *[(arr[i] * F.lit(float(sg))).alias(f"{prefix}{i}") for i, sg in enumerate(fit.signs)])


def variance_table(fit: PcaFit, spark) -> DataFrame:
    """``component, ratio, singular_value, cumulative`` per component."""
    ratio = fit.eigenvalues / fit.total_variance if fit.total_variance else np.zeros_like(fit.eigenvalues)
    cum = np.cumsum(ratio)
    sv = np.sqrt(np.maximum((fit.n - 1) * fit.eigenvalues, 0.0))
    rows = [(i, float(ratio[i]), float(sv[i]), float(cum[i])) for i in range(len(ratio))]
    return spark.createDataFrame(rows, "component int, ratio double, singular_value double, cumulative double")


def hexbin(df: DataFrame, x: str, y: str, gridsize: int = 30) -> DataFrame:
    """Counts per hexagonal cell: the nearer centre of two offset rectangular lattices.

    ``gridsize`` hexagons span the x range; the y spacing keeps the hexagons
    regular.  Output: ``lattice, i, j, x_center, y_center, n`` for occupied cells.
    """
    st = one_row(df.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")))
    if st.get("x0") is None:
        return df.sparkSession.createDataFrame([], "lattice int, i long, j long, x_center double, y_center double, n long")
    nx = gridsize
    ny = max(1, int(round(gridsize / math.sqrt(3))))
    sx = (st["x1"] - st["x0"]) / nx or 1.0
    sy = (st["y1"] - st["y0"]) / ny or 1.0
    px = (F.col(x) - F.lit(st["x0"])) / F.lit(sx)
    py = (F.col(y) - F.lit(st["y0"])) / F.lit(sy)
    i1, j1 = F.round(px), F.round(py)
    i2, j2 = F.floor(px), F.floor(py)
    d1 = (px - i1) ** 2 + 3 * (py - j1) ** 2
    d2 = (px - i2 - 0.5) ** 2 + 3 * (py - j2 - 0.5) ** 2
    first = d1 <= d2
    cells = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.when(first, 0).otherwise(1).alias("lattice"),
        F.when(first, i1).otherwise(i2).cast("long").alias("i"),
        F.when(first, j1).otherwise(j2).cast("long").alias("j"))
    counts = cells.groupBy("lattice", "i", "j").agg(F.count(F.lit(1)).alias("n"))
    off = F.col("lattice") * 0.5
    return counts.select("lattice", "i", "j", (F.lit(st["x0"]) + (F.col("i") + off) * sx).alias("x_center"),
                         (F.lit(st["y0"]) + (F.col("j") + off) * sy).alias("y_center"), "n")
