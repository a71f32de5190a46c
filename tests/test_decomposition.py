"""Principal components against NumPy's eigendecomposition of the sample covariance."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wideframe.operators import decomposition


def test_pca_matches_numpy_and_scores_are_uncorrelated(spark):
    rng = np.random.default_rng(4)
    # Made-up correlated features.
    base = rng.normal(size=(300, 3))
    X = np.hstack([base, base @ rng.normal(size=(3, 3)) + 0.1 * rng.normal(size=(300, 3))])
    cols = [f"f{i}" for i in range(6)]
    df = spark.createDataFrame(pd.DataFrame(X, columns=cols).assign(id_code=[str(i) for i in range(300)]))
    fit = decomposition.fit_pca(df, cols, 3)
    w = np.sort(np.linalg.eigvalsh(np.cov(X, rowvar=False)))[::-1]
    np.testing.assert_allclose(fit.eigenvalues, w[:3], rtol=1e-8)
    scores = decomposition.project(df, fit, cols, ["id_code"]).toPandas()[["pc_0", "pc_1", "pc_2"]].to_numpy()
    np.testing.assert_allclose(scores.var(axis=0, ddof=1), w[:3], rtol=1e-8)
    c = np.corrcoef(scores, rowvar=False)
    assert np.abs(c - np.eye(3)).max() < 1e-8
    for i in range(3):
        j = np.argmax(np.abs(fit.components[:, i]))
        assert fit.components[j, i] > 0
    table = decomposition.variance_table(fit, spark).orderBy("component").toPandas()
    np.testing.assert_allclose(table.ratio, w[:3] / w.sum(), rtol=1e-8)
    np.testing.assert_allclose(table.singular_value, np.sqrt(299 * w[:3]), rtol=1e-8)
