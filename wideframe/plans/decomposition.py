"""Principal components, hexagonal density and density clustering of the pooled current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.operators import clustering, decomposition
from wideframe.sources.current import pooled_current
from wideframe.sources.tables import FEATURES

N_COMPONENTS = 50


def _points(spark: SparkSession, base: str) -> DataFrame:
    pooled = pooled_current(spark, base)
    return pooled.select("id_code", F.col("is_train").cast("int"), *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                                                                   for c in FEATURES])


def _scores(spark: SparkSession, base: str):
    pts = _points(spark, base)
    fit = decomposition.fit_pca(pts, FEATURES, N_COMPONENTS)
    return decomposition.project(pts, fit, FEATURES, ["id_code", "is_train"]), fit


def pca_project(spark: SparkSession, base: str) -> DataFrame:
    """First 50 principal-component scores of the pooled rows, plus the first two rounded half-even."""
    scores, _ = _scores(spark, base)
    return scores.withColumn("pca_0_0", F.bround("pc_0", 0)).withColumn("pca_0_1", F.bround("pc_1", 0))


def pca_variance(spark: SparkSession, base: str) -> DataFrame:
    """Explained-variance ratio, singular value and cumulative ratio of the first 50 components."""
    fit = decomposition.fit_pca(_points(spark, base), FEATURES, N_COMPONENTS)
    return decomposition.variance_table(fit, spark)


def hexbin_density(spark: SparkSession, base: str) -> DataFrame:
    """Counts of pooled rows in hexagonal cells over the first two component scores."""
    scores, _ = _scores(spark, base)
    return decomposition.hexbin(scores, "pc_0", "pc_1")


def dbscan(spark: SparkSession, base: str, eps: float = 0.3, min_samples: int = 10) -> DataFrame:
    """DBSCAN clusters of the pooled rows in the 50-component score space."""
    scores, _ = _scores(spark, base)
    return clustering.dbscan(scores, "id_code", [f"pc_{i}" for i in range(N_COMPONENTS)], eps, min_samples)


def dbscan_summary(spark: SparkSession, base: str) -> DataFrame:
    """Core and border members per DBSCAN cluster and the number of noise points."""
    return clustering.dbscan_summary(dbscan(spark, base))
