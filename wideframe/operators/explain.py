"""Local surrogate explanations: a kernel-weighted linear fit to a model on perturbed copies of a row.

Following the tabular method of Ribeiro et al. (2016): every feature is cut
into quartile bins over the training rows; a perturbed copy draws, per
feature, a bin with the training bin frequencies and a value inside it; the
copy is described by indicators "same bin as the explained row"; copies are
weighted by an exponential kernel of width ``0.75 sqrt(d)`` on the distance
between indicator vectors; and a ridge regression on the ``top_k`` features
with the largest first-pass weights explains the model's probability.

The rows to explain are chosen in Spark; each one is a group of one row
handled by ``applyInPandas``, which draws its copies from a generator seeded
by ``(seed, id)`` (so results do not depend on partitioning), scores them
with the vectorised forest and fits the ridge models.  The work per group is
fixed by the ``samples`` parameter.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideframe.functions.columns import edges_below, one_row
from wideframe.operators import trees
from wideframe.operators.features import quantile_edges

def local_surrogate(rows: DataFrame, models: dict, features: Sequence[str], model_features: Sequence[str],
                    per_class: int = 3, samples: int = 5000, top_k: int = 10, seed: int = 0,
                    ridge_alpha: float = 1.0) -> DataFrame:
    """Explanations of the rows the model misses most, per class.

    Output: ``id_code, target, probability, rank, feature, weight, intercept,
    score, local_prediction``, one row per explained row and selected feature.
    """
    features = list(features)
    model_features = list(model_features)
    scored = trees.forest_probability(rows.select("id_code", "target", *features), models, model_features,
                                      ["id_code", "target", *features], "_p")
    w = Window.partitionBy("target").orderBy(F.abs(F.col("target") - F.col("_p")).desc(), "id_code")
    chosen = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_class).drop("_r")
    edges = quantile_edges(rows, features, 4)
    st = one_row(rows.agg(*[F.min(c).alias(f"{c}__lo") for c in features],
                          *[F.max(c).alias(f"{c}__hi") for c in features]))
    binned = rows.select(*[edges_below(F.col(c), edges[c]).alias(c) for c in features])
    freq = one_row(binned.agg(*[F.count_if(F.col(c) == b).alias(f"{c}__{b}") for c in features for b in range(4)]))

    bounds, cums = {}, {}
    for c in features:
        lo, hi = st[f"{c}__lo"], st[f"{c}__hi"]
        counts = np.array([freq[f"{c}__{b}"] or 0 for b in range(4)], dtype=float)
        if lo is None or counts.sum() == 0:
            continue
        bounds[c] = np.array([lo, *edges[c], hi], dtype=float)
        cums[c] = np.cumsum(counts) / counts.sum()
    forest = trees.Forest(list(models.values()), model_features)
    width = 0.75 * math.sqrt(len(features))
    names = np.array(features, dtype=object)
    col_pos = {c: i for i, c in enumerate(features)}

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        ident = str(row["id_code"])
        rng = np.random.default_rng([seed, zlib.crc32(ident.encode())])
        x0 = np.array([np.nan if row[c] is None else float(row[c]) for c in features], dtype=float)
        X = np.tile(x0, (samples, 1))
        Z = np.ones((samples, len(features)))
        for c, bnd in bounds.items():
            j = col_pos[c]
            b = np.minimum(np.searchsorted(cums[c], rng.random(samples), side="right"), 3)
            vals = bnd[b] + rng.random(samples) * (bnd[b + 1] - bnd[b])
            own = np.searchsorted(bnd[1:4], x0[j], side="left") if not np.isnan(x0[j]) else -1
            X[1:, j] = vals[1:]
            Z[1:, j] = (b[1:] == own).astype(float)
        y = (1.0 / (1.0 + np.exp(-forest.margins(X[:, [col_pos[f] for f in model_features]])))).mean(axis=1)
        d = np.sqrt(((Z - 1.0) ** 2).sum(axis=1))
        wts = np.sqrt(np.exp(-(d ** 2) / width ** 2))

        def ridge(A):
            sw = np.sqrt(wts)[:, None]
            ma = np.average(A, axis=0, weights=wts)
            my = np.average(y, weights=wts)
            Ac, yc = (A - ma) * sw, (y - my) * sw[:, 0]
            coef = np.linalg.solve(Ac.T @ Ac + ridge_alpha * np.eye(A.shape[1]), Ac.T @ yc)
            return coef, my - ma @ coef

        coef, _ = ridge(Z)
        sel = np.argsort(-np.abs(coef), kind="stable")[:top_k]
        c2, b2 = ridge(Z[:, sel])
        pred = Z[:, sel] @ c2 + b2
        ss_res = np.sum(wts * (y - pred) ** 2)
        ss_tot = np.sum(wts * (y - np.average(y, weights=wts)) ** 2)
        score = 1 - ss_res / ss_tot if ss_tot > 0 else 0.0
        order = np.argsort(-np.abs(c2), kind="stable")
        return pd.DataFrame({
            "id_code": ident, "target": int(row["target"]), "probability": float(row["_p"]),
            "rank": np.arange(1, len(sel) + 1, dtype=np.int32), "feature": names[sel][order],
            "weight": c2[order], "intercept": float(b2), "score": float(score),
            "local_prediction": float(b2 + c2.sum())})

    schema = ("id_code string, target int, probability double, rank int, feature string, weight double, "
              "intercept double, score double, local_prediction double")
    return chosen.groupBy("id_code").applyInPandas(fit, schema)
