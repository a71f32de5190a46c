"""Jobs over stored boosted-stump models: scoring, staged evaluation, importances, contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.functions.metrics import grouped_auc
from wideframe.operators import explain, trees
from wideframe.operators.features import quantile_edges
from wideframe.functions.columns import edges_below
from wideframe.sources.current import TEST, TRAIN, current_table, labels
from wideframe.sources.scores import latest_scores
from wideframe.sources.tables import FEATURES, read_table

CONTRIBUTION_MODEL = (1007, 0, 0)
SURROGATE_RUN, SURROGATE_MODEL = 1007, 0


def _models(spark: SparkSession, base: str, where=None) -> dict:
    return trees.load_models(read_table(spark, base, "tree_nodes"), where)


def _used_features(models: dict) -> list[str]:
    out: set[str] = set()
    for m in models.values():
        out |= set(m.features())
    return [f for f in FEATURES if f in out]


def ensemble_predict(spark: SparkSession, base: str) -> DataFrame:
    """Mean fold-model probability of every stored run and repeat for each current test row."""
    models = _models(spark, base)
    feats = _used_features(models)
    rows = current_table(spark, base, TEST, feats, with_target=False)
    return trees.forest_ensemble(rows, models, feats)


def _oof_folds(spark: SparkSession, base: str, run_repeats: list[tuple[int, int]]) -> DataFrame:
    cond = F.lit(False)
    for run, rep in run_repeats:
        cond = cond | ((F.col("run_id") == run) & (F.col("repeat") == rep))
    return latest_scores(spark, base, cond & (F.col("kind") == "oof")) \
        .where(F.col("fold").isNotNull()).select("run_id", "repeat", "id_code", F.col("fold").cast("int"))


def score_oof_with_trees(spark: SparkSession, base: str) -> DataFrame:
    """Each current train row scored by the stored fold model that held it out."""
    models = _models(spark, base)
    pairs = sorted({(k[0], k[1]) for k in models})
    feats = _used_features(models)
    rows = current_table(spark, base, TRAIN, feats)
    part = rows.join(_oof_folds(spark, base, pairs), "id_code")
    return trees.forest_fold_scores(part, models, feats)


def best_iteration(spark: SparkSession, base: str, patience: int = 100) -> DataFrame:
    """Best number of trees of every stored fold model by held-out AUC, with patience."""
    models = _models(spark, base)
    pairs = sorted({(k[0], k[1]) for k in models})
    feats = _used_features(models)
    rows = current_table(spark, base, TRAIN, feats).where(F.col("target").isNotNull())
    part = rows.join(_oof_folds(spark, base, pairs), "id_code")
    staged = trees.forest_fold_scores(part, models, feats, staged=True, keep=["id_code", "target"])
    curves = grouped_auc(staged, ["run_id", "model", "fold", "t"], "margin", "target")
    return trees.best_iteration(curves.select("run_id", "model", "fold", "t", "auc"), patience)


def fold_importances(spark: SparkSession, base: str) -> DataFrame:
    """Split count and total gain of every feature in every stored fold model, unused ones included."""
    return trees.node_importances(read_table(spark, base, "tree_nodes"), FEATURES)


def _contribution_model(spark: SparkSession, base: str) -> trees.FoldModel:
    run, model, fold = CONTRIBUTION_MODEL
    ms = _models(spark, base, (F.col("run_id") == run) & (F.col("model") == model) & (F.col("fold") == fold))
    return ms[(run, model, fold)]


def tree_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Additive contribution of each used feature of one stored stump model to each labelled row's margin."""
    model = _contribution_model(spark, base)
    rows = current_table(spark, base, TRAIN, model.features())
    return trees.forest_contributions(rows, model)


def contribution_summary(spark: SparkSession, base: str) -> DataFrame:
    """Features of one stored model ranked by mean absolute contribution over labelled rows."""
    return trees.contribution_summary(tree_contributions(spark, base))


def contribution_dependence(spark: SparkSession, base: str) -> DataFrame:
    """Mean contribution of the top feature per decile of its value (null values in their own bin)."""
    model = _contribution_model(spark, base)
    rows = current_table(spark, base, TRAIN, model.features())
    contribs = trees.forest_contributions(rows, model)
    top = trees.contribution_summary(contribs).where(F.col("rank") == 1).collect()[0]["feature"]
    sub = contribs.where(F.col("feature") == top)
    edges = quantile_edges(sub.select(F.col("value").alias(top)), [top])[top]
    binned = sub.withColumn("bin", edges_below(F.col("value"), edges) if edges else
                            F.when(F.col("value").isNotNull(), F.lit(0)))
    return binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"),
                                     F.avg("contribution").alias("mean_contribution")) \
        .select(F.col("bin").cast("int"), "n", "mean_value", "mean_contribution")


def local_surrogate(spark: SparkSession, base: str, per_class: int = 3, samples: int = 5000,
                    top_k: int = 10, seed: int = 0) -> DataFrame:
    """Kernel-weighted linear explanations of the stored ensemble for its worst-missed rows.

    The rows explained are, per class, the ``per_class`` labelled rows the
    run's ensemble misses most (largest absolute error) -- a top-k report over
    the whole table.  See ``explain.local_surrogate`` for the method.
    """
    models = _models(spark, base, (F.col("run_id") == SURROGATE_RUN) & (F.col("model") == SURROGATE_MODEL))
    feats = _used_features(models)
    rows = current_table(spark, base, TRAIN, FEATURES).where(F.col("target").isNotNull())
    return explain.local_surrogate(rows, models, FEATURES, feats, per_class, samples, top_k, seed)


# Reference SQL (DuckDB) stating what the exact stored-model jobs return.
FOLD_IMPORTANCES_SQL = f"""
WITH m AS (SELECT DISTINCT run_id, model, fold FROM tree_nodes),
f AS (SELECT unnest([{', '.join(repr(f) for f in FEATURES)}]) AS feature),
s AS (SELECT run_id, model, fold, feature, count(*) AS splits, sum(gain) AS gain
      FROM (SELECT DISTINCT * FROM tree_nodes) WHERE feature IS NOT NULL GROUP BY ALL)
SELECT m.run_id, m.model, m.fold, f.feature, CAST(coalesce(s.splits, 0) AS BIGINT) AS splits,
       coalesce(s.gain, 0.0) AS gain FROM m CROSS JOIN f LEFT JOIN s USING (run_id, model, fold, feature)"""
