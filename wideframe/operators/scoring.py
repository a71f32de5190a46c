"""Metrics over stored predictions: AUC, squared error, tuning loss, coverage, trials.

Every metric takes a predictions table and a labels table, so it applies to
any run -- stored or freshly trained -- without retraining.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideframe.functions.metrics import grouped_auc, penalised_loss
from wideframe.sources.current import latest_per_key

RUN_KEY = ["run_id", "repeat", "kind"]


def scored_pairs(scores: DataFrame, labels: DataFrame, label: str = "target") -> DataFrame:
    """Scores joined to their labels by id; both sides keep their columns."""
    return scores.join(labels.select("id_code", label), "id_code")


def roc_auc(scores: DataFrame, labels: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Exact AUC per group of ``scores`` (``prediction``) against ``labels.target``."""
    return grouped_auc(scored_pairs(scores, labels), keys, "prediction", "target")


def approx_roc_auc(scores: DataFrame, labels: DataFrame, keys: Sequence[str] = RUN_KEY,
                   levels: int = 2000, accuracy: int = 100000) -> DataFrame:
    """AUC from quantile sketches of the positive and the negative scores of each group.

    ``AUC = E_pos[F_neg(s-) + F_neg(s)/2 - F_neg(s-)/2]``, evaluated at
    ``levels`` quantiles of the positives against the negatives' sketch.  The
    sketches are bounded in size, so a group of any size costs one pass and a
    fixed-size summary; the error is of order ``2 / levels``.
    """
    keys = list(keys)
    probs = [i / (levels - 1) for i in range(levels)]
    pairs = scored_pairs(scores, labels).where(F.col("prediction").isNotNull() & F.col("target").isNotNull())
    sk = pairs.groupBy(*keys).agg(
        F.count_if(F.col("target") == 1).alias("n_pos"), F.count_if(F.col("target") != 1).alias("n_neg"),
        F.percentile_approx(F.when(F.col("target") == 1, F.col("prediction")), probs, accuracy).alias("qp"),
        F.percentile_approx(F.when(F.col("target") != 1, F.col("prediction")), probs, accuracy).alias("qn"))
    schema = sk.select(*keys, "n_pos", "n_neg").schema.add("auc", "double")

    def estimate(batches):
        for pdf in batches:
            out = []
            for qp, qn, npos, nneg in zip(pdf.qp, pdf.qn, pdf.n_pos, pdf.n_neg):
                if npos == 0 or nneg == 0 or qp is None or qn is None:
                    out.append(None)
                    continue
                qp, qn = np.asarray(qp, float), np.asarray(qn, float)
                below = np.searchsorted(qn, qp, side="left") / len(qn)
                upto = np.searchsorted(qn, qp, side="right") / len(qn)
                out.append(float(np.mean(below + (upto - below) / 2)))
            yield pdf.drop(columns=["qp", "qn"]).assign(auc=out)

    return sk.mapInPandas(estimate, schema)


def mean_squared_error(pred: DataFrame, truth: DataFrame, keys: Sequence[str] = RUN_KEY,
                       label: str = "label") -> DataFrame:
    """``keys, n, mse`` over ids where both the prediction and ``label`` are known."""
    j = pred.join(truth.select("id_code", label), "id_code") \
        .where(F.col("prediction").isNotNull() & F.col(label).isNotNull())
    return j.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                F.avg((F.col(label) - F.col("prediction")) ** 2).alias("mse"))


def run_penalised_loss(aucs: DataFrame) -> DataFrame:
    """Per run and repeat: oof and in-fold AUC side by side and the tuning loss."""
    wide = aucs.groupBy("run_id", "repeat").pivot("kind", ["oof", "in_fold"]).agg(F.first("auc"))
    return wide.select("run_id", "repeat", F.col("oof").alias("cv_auc"), F.col("in_fold").alias("train_auc"),
                       penalised_loss("oof", "in_fold").alias("loss"))


def finished_trials(trial_log: DataFrame) -> DataFrame:
    """Each trial's latest attempt, kept when it finished ``ok`` with both scores."""
    latest = latest_per_key(trial_log.dropDuplicates(["trial_id", "attempt"]), ["trial_id"], "attempt")
    return latest.where((F.col("status") == "ok") & F.col("cv_auc").isNotNull() & F.col("train_auc").isNotNull()) \
        .withColumn("loss", penalised_loss("cv_auc", "train_auc"))


INT_PARAMS = ["num_leaves", "max_depth", "min_data_in_leaf", "max_bin", "bagging_freq"]
FLOAT_PARAMS = ["lambda_l1", "lambda_l2", "feature_fraction", "bagging_fraction"]
SEARCH_LEARNING_RATE = 0.2


def best_trials(trials: DataFrame) -> DataFrame:
    """Lowest-loss finished trial per search (ties by trial number), parameters ready for training."""
    w = Window.partitionBy("search_id").orderBy("loss", "trial_no")
    best = trials.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select("search_id", "trial_id", "loss",
                       *[F.col(p).cast("int").alias(p) for p in INT_PARAMS],
                       *[F.col(p).cast("double").alias(p) for p in FLOAT_PARAMS],
                       F.lit(SEARCH_LEARNING_RATE).alias("learning_rate"))


def coverage_counts(scores_raw: DataFrame, runs: DataFrame, train_ids: DataFrame, test_ids: DataFrame) -> DataFrame:
    """Coverage report, one row per run, repeat in ``0..n_repeats-1`` and kind present for the run."""
    latest = latest_per_key(scores_raw, RUN_KEY + ["id_code"], "written_at") \
        .select(*RUN_KEY, "id_code", "prediction", F.lit(True).alias("_has"))
    rewrites = (scores_raw.groupBy(*RUN_KEY, "id_code").agg(F.countDistinct("written_at").alias("_nw"))
                .groupBy(*RUN_KEY).agg(F.count_if(F.col("_nw") > 1).alias("n_rewritten")))
    kinds = scores_raw.select("run_id", "kind").distinct()
    reps = runs.select("run_id", F.explode(F.sequence(F.lit(0), F.col("n_repeats") - 1)).alias("repeat"))
    slots = reps.join(kinds, "run_id")
    ids = (train_ids.select("id_code", F.explode(F.array(F.lit("oof"), F.lit("in_fold"))).alias("kind"))
           .unionByName(test_ids.select("id_code", F.lit("test").alias("kind"))))
    # slots: runs x repeats x kinds, bounded by the runs table; broadcast so ids are never shuffled by kind
    expected = ids.join(F.broadcast(slots), "kind").withColumn("_exp", F.lit(True))
    j = expected.join(latest, RUN_KEY + ["id_code"], "full_outer")
    exp, has = F.col("_exp").isNotNull(), F.col("_has").isNotNull()
    counts = j.groupBy(*RUN_KEY).agg(
        F.count_if(exp).alias("n_expected"),
        F.count_if(exp & has & F.col("prediction").isNotNull()).alias("n_scored"),
        F.count_if(exp & ~has).alias("n_missing"),
        F.count_if(exp & has & F.col("prediction").isNull()).alias("n_null"),
        F.count_if(~exp & has).alias("n_unknown"))
    out = slots.join(counts, RUN_KEY, "left").join(rewrites, RUN_KEY, "left")
    cols = ["n_expected", "n_scored", "n_missing", "n_null", "n_unknown", "n_rewritten"]
    return out.select(*RUN_KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
