"""Density-based clustering (DBSCAN) with grid blocking and label propagation.

A point is core if at least ``min_samples`` points, itself included, lie
within Euclidean distance ``eps``.  Clusters are the connected components of
core points (two cores linked when within ``eps``), named by their smallest
id; a non-core point within ``eps`` of a core is a border point of the
smallest such cluster; the rest is noise.

Neighbour pairs are found without comparing all pairs: points are placed in
grid cells of side ``CELL * eps`` on the first ``block_dims`` coordinates, each
point is matched only against the cells that it is within ``eps`` of, one or
two for each coordinate, and the full distance filters the candidates -- no
pair within ``eps`` is lost.  Identical
points are merged first and carry a multiplicity.  Clusters are the connected
components of the core-core edges, whose rounds grow with the logarithm of the
longest chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.functions.components import connected_components
from wideframe.session import cut_lineage


#: Side of a grid cell in units of ``eps``.  With wide cells few points are near a border and go to more than one.
CELL = 4


def neighbour_pairs(points: DataFrame, coords: Sequence[str], eps: float, block_dims: int = 4) -> DataFrame:
    """``a, b, w_b`` for every ordered pair of distinct locations within ``eps`` (self pairs included)."""
    coords = list(coords)
    blocks = range(min(block_dims, len(coords)))
    cells = [f"_c{i}" for i in blocks]
    side, reach = CELL * eps, 1.001 * eps  # the reach leaves room for rounding

    def cell(x: F.Column) -> F.Column:
        return F.floor(x / side).cast("long")

    vectors = points.select("loc", "w", F.array(*[F.col(c) for c in coords]).alias("_v"))
    probe = vectors.select(F.col("loc").alias("a"), F.col("_v").alias("_va"))
    for i, c in enumerate(cells):
        probe = probe.select("*", F.explode(F.sequence(cell(F.col("_va")[i] - reach), cell(F.col("_va")[i] + reach))).alias(c))
    target = vectors.select(F.col("loc").alias("b"), F.col("w").alias("w_b"), F.col("_v").alias("_vb"),
                            *[cell(F.col("_v")[i]).alias(c) for i, c in enumerate(cells)])
    cand = probe.join(target, cells)
    for i in blocks:  # cheaper than the full distance
        cand = cand.where(F.abs(F.col("_va")[i] - F.col("_vb")[i]) <= reach)
    d2 = F.aggregate(F.zip_with("_va", "_vb", lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda acc, z: acc + z)
    return cand.where(d2 <= eps * eps).select("a", "b", "w_b")


def dbscan(points: DataFrame, id_col: str, coords: Sequence[str], eps: float = 0.3, min_samples: int = 10,
           block_dims: int = 4) -> DataFrame:
    """``id, cluster, is_core`` for every point; cluster is null for noise."""
    coords = list(coords)
    points = cut_lineage(points.select(id_col, *coords))
    locs = points.groupBy(*coords).agg(F.min(id_col).alias("loc"), F.count(F.lit(1)).alias("w"))
    members = points.join(locs, coords).select(id_col, "loc")
    pairs = cut_lineage(neighbour_pairs(locs, coords, eps, block_dims))
    counts = pairs.groupBy("a").agg(F.sum("w_b").alias("_n"))
    core = counts.where(F.col("_n") >= min_samples).select(F.col("a").alias("loc"))
    edges = (pairs.join(core.withColumnRenamed("loc", "a"), "a")
             .join(core.withColumnRenamed("loc", "b"), "b").select("a", "b"))
    labels = connected_components(edges).select(F.col("node").alias("loc"), F.col("component").alias("label"))
    border = (pairs.join(labels.withColumnRenamed("loc", "b"), "b")
              .join(core.withColumnRenamed("loc", "a"), "a", "left_anti")
              .groupBy("a").agg(F.min("label").alias("label")).withColumnRenamed("a", "loc"))
    assigned = labels.withColumn("is_core", F.lit(True)).unionByName(border.withColumn("is_core", F.lit(False)))
    return members.join(assigned, "loc", "left").select(
        id_col, F.col("label").alias("cluster"), F.coalesce("is_core", F.lit(False)).alias("is_core"))


def dbscan_summary(clusters: DataFrame) -> DataFrame:
    """``cluster, n_core, n_border`` per cluster, plus a noise row (cluster null) that is always present."""
    per = clusters.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count_if("is_core").alias("n_core"), F.count_if(~F.col("is_core")).alias("n_border"))
    noise = clusters.agg(F.lit(None).cast("string").alias("cluster"), F.lit(0).cast("long").alias("n_core"),
                         F.count_if(F.col("cluster").isNull()).alias("n_border"))
    return per.select("cluster", F.col("n_core").cast("long"), F.col("n_border").cast("long")).unionByName(noise)
