"""DBSCAN against a brute-force implementation on a small made-up point set."""

import numpy as np
import pandas as pd

from wideframe.operators.clustering import dbscan, dbscan_summary


def brute_dbscan(ids, X, eps, min_samples):
    d = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= min_samples
    label = {}
    for i in np.argsort(ids):
        if not core[i] or i in label:
            continue
        comp, stack = [], [i]
        seen = {i}
        while stack:
            j = stack.pop()
            comp.append(j)
            for k in np.where(nb[j] & core)[0]:
                if k not in seen:
                    seen.add(k)
                    stack.append(k)
        name = min(ids[j] for j in comp)
        for j in comp:
            label[j] = name
    out = {}
    for i in range(len(ids)):
        if core[i]:
            out[ids[i]] = (label[i], True)
        else:
            adj = [label[k] for k in np.where(nb[i] & core)[0]]
            out[ids[i]] = (min(adj) if adj else None, False)
    return out


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0, 0], [3, 3, 0], [0, 4, 1]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.25, size=(60, 3)) for c in centres] + [rng.uniform(-2, 6, size=(40, 3))])
    pts = np.vstack([pts, pts[:3]])  # exact duplicates
    ids = np.array([f"p{i:03d}" for i in range(len(pts))])
    pdf = pd.DataFrame(pts, columns=["x", "y", "z"]).assign(id_code=ids)
    got = {r.id_code: (r.cluster, r.is_core) for r in
           dbscan(spark.createDataFrame(pdf), "id_code", ["x", "y", "z"], eps=0.4, min_samples=6).collect()}
    exp = brute_dbscan(ids, pts, 0.4, 6)
    assert got == exp
    summary = dbscan_summary(spark.createDataFrame(
        [(k, v[0], v[1]) for k, v in got.items()], "id_code string, cluster string, is_core boolean")).collect()
    noise = [r for r in summary if r.cluster is None]
    assert len(noise) == 1 and noise[0].n_border == sum(1 for v in exp.values() if v[0] is None)


def test_a_long_chain_is_one_cluster(spark):
    df = spark.createDataFrame([(f"p{(i * 137) % 500:03d}", 0.1 * i, 0.0) for i in range(500)], "id_code string, x double, y double")
    rows = dbscan(df, "id_code", ["x", "y"], eps=0.25, min_samples=5).collect()
    assert len(rows) == 500 and {r.cluster for r in rows if r.is_core} == {min(r.id_code for r in rows if r.is_core)}
    assert sum(r.is_core for r in rows) == 496 and all(r.cluster for r in rows)


def test_points_apart_in_later_coordinates_are_not_compared(spark):
    # Alike in the first two coordinates: 900 million pairs if only those dealt them out.
    points = spark.range(30_000).selectExpr("string(id) id", "0.1D x", "0.2D y", "id div 3 + id % 3 * 0.1D z")
    sizes = dbscan(points, "id", ["x", "y", "z"], eps=0.3, min_samples=3).where("is_core").groupBy("cluster").count()
    assert sizes.count() == 10_000 and sizes.where("count <> 3").isEmpty()
