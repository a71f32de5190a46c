"""Jobs over stored predictions, trial logs and importances: metrics, errors, exports, folds."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.functions.metrics import grouped_auc, penalised_loss
from wideframe.operators import errors, folds, importance, scoring
from wideframe.session import work_folder
from wideframe.sources.current import TEST, TRAIN, current_table, labels
from wideframe.sources.scores import classification_runs, latest_scores, regression_runs, run_scores
from wideframe.sources.sinks import write_csv, write_json_rows
from wideframe.plans import sqlparts as _q
from wideframe.sources.tables import FEATURES, read_table

BASE_RUN, BASE_REPEAT = 1001, 0


def _run_ids(runs: DataFrame) -> list[int]:
    return [r[0] for r in runs.select("run_id").collect()]


def _classification_scores(spark: SparkSession, base: str, kinds=("oof", "in_fold")) -> DataFrame:
    ids = _run_ids(classification_runs(spark, base))
    return latest_scores(spark, base, F.col("run_id").isin(ids) & F.col("kind").isin(list(kinds)))


def _test_submission(spark: SparkSession, base: str, ids: DataFrame, run_id: int, repeat: int) -> DataFrame:
    scores = run_scores(spark, base, run_id, repeat, "test").select("id_code", F.col("prediction").alias("target"))
    return ids.join(scores, "id_code", "left").select("id_code", F.col("target").cast("double"))


def submission_by_id(spark: SparkSession, base: str, run_id: int = BASE_RUN, repeat: int = BASE_REPEAT,
                     out: str | None = None) -> DataFrame:
    """One run's latest test scores paired with the current test ids, written as ``id_code,target`` CSV."""
    ids = current_table(spark, base, TEST, features=[], with_target=False).select("id_code")
    sub = _test_submission(spark, base, ids, run_id, repeat)
    path = write_csv(sub, out or work_folder(spark, "submission"))
    return spark.read.csv(path, header=True, schema="id_code string, target double")


def submission_from_template(spark: SparkSession, base: str, run_id: int = BASE_RUN,
                             repeat: int = BASE_REPEAT, out: str | None = None) -> DataFrame:
    """The submission template with its target replaced by one run's latest test scores."""
    ids = read_table(spark, base, "submission_template").select("id_code")
    sub = _test_submission(spark, base, ids, run_id, repeat)
    path = write_csv(sub, out or work_folder(spark, "submission"))
    return spark.read.csv(path, header=True, schema="id_code string, target double")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC of every classification run's oof and in-fold scores per repeat."""
    return scoring.roc_auc(_classification_scores(spark, base), labels(spark, base))


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based AUC of every classification run's oof and in-fold scores per repeat."""
    return scoring.approx_roc_auc(_classification_scores(spark, base), labels(spark, base))


def _error_labels(spark: SparkSession, base: str) -> DataFrame:
    """``id_code, label``: target minus the base run's latest oof score."""
    oof = run_scores(spark, base, BASE_RUN, BASE_REPEAT, "oof")
    return labels(spark, base).join(oof, "id_code").select(
        "id_code", (F.col("target") - F.col("prediction")).alias("label"))


def mean_squared_error(spark: SparkSession, base: str) -> DataFrame:
    """Oof and in-fold MSE of regression runs that predict the base run's error."""
    ids = _run_ids(regression_runs(spark, base))
    pred = latest_scores(spark, base, F.col("run_id").isin(ids) & F.col("kind").isin("oof", "in_fold"))
    return scoring.mean_squared_error(pred, _error_labels(spark, base))


def penalised_trial_loss(spark: SparkSession, base: str) -> DataFrame:
    """Loss of each finished search trial: AUC shortfall plus twice the train/held-out gap."""
    t = scoring.finished_trials(read_table(spark, base, "trial_log"))
    return t.select("trial_id", "search_id", "trial_no", "attempt", "cv_auc", "train_auc", "loss")


def best_trial(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Lowest-loss finished trial per search with integer parameters; written as JSON."""
    best = scoring.best_trials(scoring.finished_trials(read_table(spark, base, "trial_log")))
    rows = best.collect()
    write_json_rows(spark, rows, out or work_folder(spark, "best-trial"), "best_params")
    return spark.createDataFrame(rows, best.schema)


def run_penalised_loss(spark: SparkSession, base: str) -> DataFrame:
    """Classification runs compared by oof AUC, in-fold AUC and the tuning loss."""
    return scoring.run_penalised_loss(roc_auc(spark, base))


def oof_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Whether every run scored each current row once per repeat and kind; gaps, nulls, strays, rewrites."""
    raw = read_table(spark, base, "run_predictions")
    tr = current_table(spark, base, TRAIN, features=[], with_target=False).select("id_code")
    te = current_table(spark, base, TEST, features=[], with_target=False).select("id_code")
    return scoring.coverage_counts(raw, read_table(spark, base, "runs"), tr, te)


def _base_residuals(spark: SparkSession, base: str) -> DataFrame:
    oof = run_scores(spark, base, BASE_RUN, BASE_REPEAT, "oof")
    return errors.residuals(oof, labels(spark, base))


def residuals(spark: SparkSession, base: str) -> DataFrame:
    """The base run's oof score per labelled row with signed, absolute error and missed-positive flag."""
    return _base_residuals(spark, base)


def hard_example_strata(spark: SparkSession, base: str) -> DataFrame:
    """Stratum 1 for positives and rows the base run missed by more than 0.6."""
    oof = run_scores(spark, base, BASE_RUN, BASE_REPEAT, "oof")
    return errors.hard_example_strata(oof, labels(spark, base))


def trimmed_auc(spark: SparkSession, base: str) -> DataFrame:
    """The base run's oof AUC without missed positives, and how many were removed."""
    oof = run_scores(spark, base, BASE_RUN, BASE_REPEAT, "oof")
    pairs = oof.join(labels(spark, base), "id_code").select(
        F.lit(BASE_RUN).cast("long").alias("run_id"), F.lit(BASE_REPEAT).alias("repeat"),
        "prediction", "target")
    return errors.trimmed_auc(pairs, ["run_id", "repeat"])


def worst_errors_per_class(spark: SparkSession, base: str) -> DataFrame:
    """The five rows of each class with the largest absolute oof error of the base run."""
    return errors.worst_errors(_base_residuals(spark, base), 5)


def histogram(spark: SparkSession, base: str) -> DataFrame:
    """100-bin histogram of the base run's absolute oof error."""
    return errors.histogram(_base_residuals(spark, base), "abs_error", 100)


def class_density(spark: SparkSession, base: str) -> DataFrame:
    """Kernel density of the base run's absolute oof error per class."""
    return errors.class_density(_base_residuals(spark, base), "abs_error", "target", 100)


def postprocess_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The base run's oof scores clipped, rounded and thresholded; null stays null."""
    return errors.postprocess(run_scores(spark, base, BASE_RUN, BASE_REPEAT, "oof"))


def top_correlated(spark: SparkSession, base: str) -> DataFrame:
    """The 20 columns most correlated with the base run's oof error."""
    res = _base_residuals(spark, base).where(F.col("oof_pred").isNotNull())
    cur = current_table(spark, base, TRAIN).drop("target")
    table = res.join(cur, "id_code")
    cands = [*FEATURES, "target", "oof_pred", "error", "abs_error"]
    return errors.top_correlated(table.select(*[F.col(c).cast("double").alias(c) for c in cands]), cands, 20)


def error_analysis_report(spark: SparkSession, base: str) -> DataFrame:
    """Per classification run and repeat: oof AUC, missed positives, trimmed AUC and mean absolute error."""
    scores = _classification_scores(spark, base, ("oof",))
    pairs = scores.join(labels(spark, base), "id_code") \
        .where(F.col("prediction").isNotNull() & F.col("target").isNotNull())
    keys = ["run_id", "repeat"]
    auc = grouped_auc(pairs, keys, "prediction", "target")
    err = F.col("target") - F.col("prediction")
    basic = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(err > 0.7).alias("n_high_error"),
                                     F.avg(F.abs(err)).alias("mean_abs_error"))
    trimmed = grouped_auc(pairs.where(err < 0.7), keys, "prediction", "target") \
        .select(*keys, F.col("auc").alias("trimmed_auc"))
    return basic.join(auc.select(*keys, "auc"), keys, "left").join(trimmed, keys, "left").select(
        "run_id", "repeat", "n_rows", "auc", "n_high_error", "trimmed_auc", "mean_abs_error")


def artifact_name(cv: float, train: float) -> str:
    """Run name holding both scores to 5 decimals."""
    return f"lgbm_classif_CV_{cv:.5f}_TR_{train:.5f}"


def run_artifacts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Name each classification run by its oof and in-fold AUC and file its predictions under that name."""
    aucs = scoring.run_penalised_loss(roc_auc(spark, base)).select(
        "run_id", "repeat", F.bround("cv_auc", 5).alias("cv_auc"), F.bround("train_auc", 5).alias("train_auc"))
    name = F.concat(F.lit("lgbm_classif_CV_"), F.format_string("%.5f", "cv_auc"),
                    F.lit("_TR_"), F.format_string("%.5f", "train_auc"))
    named = aucs.withColumn("artifact_name", name)
    rows = named.collect()
    out = out or work_folder(spark, "artifacts")
    ids = [r["run_id"] for r in rows]
    preds = latest_scores(spark, base, F.col("run_id").isin(ids) & F.col("kind").isin("oof", "test"))
    names = spark.createDataFrame(rows, named.schema).select("run_id", "repeat", "artifact_name")
    preds.join(F.broadcast(names), ["run_id", "repeat"]) \
        .write.mode("overwrite").partitionBy("run_id", "repeat").parquet(f"{out}/predictions")
    params = read_table(spark, base, "runs").where(F.col("run_id").isin(ids)).select("run_id", "params").collect()
    by_run = {r["run_id"]: json.loads(r["params"]) for r in params}
    for r in rows:
        write_json_rows(spark, [dict(artifact_name=r["artifact_name"], run_id=r["run_id"], repeat=r["repeat"],
                                     params=by_run.get(r["run_id"]))], f"{out}/{r['artifact_name']}", "params")
    return spark.createDataFrame(rows, named.schema)


def pinned_training_sets(spark: SparkSession, base: str) -> DataFrame:
    """Each fold's training ids of the base run, with hard rows pinned into every fold."""
    oof = run_scores(spark, base, BASE_RUN, BASE_REPEAT, "oof")
    return folds.pinned_training_sets(oof, labels(spark, base), 0.99)


def _labelled_ids(spark: SparkSession, base: str) -> DataFrame:
    return labels(spark, base).where(F.col("target").isNotNull())


def stratified_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Labelled rows in k shuffled folds balanced within each class."""
    return folds.assign_folds(_labelled_ids(spark, base), k, seed, ["target"]).select("id_code", "fold")


def shuffled_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Labelled rows in k shuffled folds of equal size."""
    return folds.assign_folds(_labelled_ids(spark, base), k, seed).select("id_code", "fold")


def top_features(spark: SparkSession, base: str) -> DataFrame:
    """The ten features with the highest mean split count per stored run."""
    return importance.top_features(read_table(spark, base, "fold_importances"), 10)


def importance_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-fold importances with each feature's mean, spread and rank within its run."""
    return importance.importance_summary(read_table(spark, base, "fold_importances"))


# Reference SQL (DuckDB) stating what the exact evaluation jobs return.
_LAB = _q.labels()
_CLS = "(SELECT run_id FROM runs WHERE task = 'classification' AND label_column = 'target')"
_REF_OOF = _q.latest_scores("run_id = 1001 AND repeat = 0 AND kind = 'oof'")

SUBMISSION_BY_ID_SQL = (
    f"SELECT t.id_code, s.prediction AS target FROM (SELECT DISTINCT id_code FROM test_rows) t LEFT JOIN "
    f"({_q.latest_scores("run_id = 1001 AND repeat = 0 AND kind = 'test'")}) s USING (id_code)")

SUBMISSION_FROM_TEMPLATE_SQL = (
    f"SELECT t.id_code, s.prediction AS target FROM submission_template t LEFT JOIN "
    f"({_q.latest_scores("run_id = 1001 AND repeat = 0 AND kind = 'test'")}) s USING (id_code)")

_CLS_PAIRS = (f"SELECT s.run_id, s.repeat, s.kind, s.prediction, l.target FROM "
              f"({_q.latest_scores(f"run_id IN {_CLS} AND kind IN ('oof', 'in_fold')")}) s "
              f"JOIN ({_LAB}) l USING (id_code)")
ROC_AUC_SQL = _q.auc(_CLS_PAIRS, ["run_id", "repeat", "kind"])

RUN_PENALISED_LOSS_SQL = f"""
WITH a AS ({ROC_AUC_SQL})
SELECT o.run_id, o.repeat, o.auc AS cv_auc, i.auc AS train_auc, (1 - o.auc) + 2 * abs(o.auc - i.auc) AS loss
FROM a o JOIN a i ON o.run_id = i.run_id AND o.repeat = i.repeat AND o.kind = 'oof' AND i.kind = 'in_fold'"""

MEAN_SQUARED_ERROR_SQL = f"""
WITH e AS (SELECT l.id_code, l.target - o.prediction AS label FROM ({_LAB}) l JOIN ({_REF_OOF}) o USING (id_code)),
p AS ({_q.latest_scores("run_id IN (SELECT run_id FROM runs WHERE task = 'regression') AND kind IN ('oof', 'in_fold')")})
SELECT run_id, repeat, kind, count(*) AS n, avg((label - prediction) * (label - prediction)) AS mse
FROM p JOIN e USING (id_code) WHERE prediction IS NOT NULL AND label IS NOT NULL GROUP BY run_id, repeat, kind"""

_FINISHED = """SELECT *, (1 - cv_auc) + 2 * abs(cv_auc - train_auc) AS loss FROM (
  SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY attempt DESC) AS _rn
  FROM (SELECT DISTINCT * FROM trial_log)) WHERE _rn = 1 AND status = 'ok' AND cv_auc IS NOT NULL
  AND train_auc IS NOT NULL"""
PENALISED_TRIAL_LOSS_SQL = f"SELECT trial_id, search_id, trial_no, attempt, cv_auc, train_auc, loss FROM ({_FINISHED})"

BEST_TRIAL_SQL = f"""
SELECT search_id, trial_id, loss, CAST(trunc(num_leaves) AS INTEGER) AS num_leaves,
  CAST(trunc(max_depth) AS INTEGER) AS max_depth, CAST(trunc(min_data_in_leaf) AS INTEGER) AS min_data_in_leaf,
  CAST(trunc(max_bin) AS INTEGER) AS max_bin, CAST(trunc(bagging_freq) AS INTEGER) AS bagging_freq,
  lambda_l1, lambda_l2, feature_fraction, bagging_fraction, 0.2 AS learning_rate
FROM (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY loss, trial_no) AS _b FROM ({_FINISHED}))
WHERE _b = 1"""

RESIDUALS_SQL = f"""
SELECT l.id_code, l.target, o.prediction AS oof_pred, l.target - o.prediction AS error,
  abs(l.target - o.prediction) AS abs_error,
  CASE WHEN o.prediction IS NULL THEN NULL WHEN l.target - o.prediction > 0.7 THEN 1 ELSE 0 END AS high_error
FROM ({_LAB}) l JOIN ({_REF_OOF}) o USING (id_code) WHERE l.target IS NOT NULL"""

HARD_EXAMPLE_STRATA_SQL = f"""
SELECT l.id_code, CASE WHEN l.target = 1 OR coalesce(abs(l.target - o.prediction) > 0.6, FALSE) THEN 1 ELSE 0 END
  AS strat FROM ({_LAB}) l LEFT JOIN ({_REF_OOF}) o USING (id_code) WHERE l.target IS NOT NULL"""

_REF_PAIRS = (f"SELECT 1001 AS run_id, 0 AS repeat, o.prediction, l.target FROM ({_REF_OOF}) o "
              f"JOIN ({_LAB}) l USING (id_code) WHERE o.prediction IS NOT NULL AND l.target IS NOT NULL")
TRIMMED_AUC_SQL = f"""
WITH p AS ({_REF_PAIRS}), a AS ({_q.auc('SELECT * FROM p WHERE target - prediction < 0.7', ['run_id', 'repeat'])})
SELECT p.run_id, p.repeat, CAST(coalesce(max(a.n_pos + a.n_neg), 0) AS BIGINT) AS n_kept,
  CAST(count_if(target - prediction > 0.7) AS BIGINT) AS n_above, max(a.auc) AS auc_trimmed
FROM p LEFT JOIN a USING (run_id, repeat) GROUP BY p.run_id, p.repeat"""

WORST_ERRORS_PER_CLASS_SQL = f"""
SELECT target, CAST(r AS INTEGER) AS rank, id_code, oof_pred, abs_error FROM (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY abs_error DESC, id_code) AS r
  FROM ({RESIDUALS_SQL}) WHERE abs_error IS NOT NULL) WHERE r <= 5"""

POSTPROCESS_PREDICTIONS_SQL = f"""
SELECT id_code, prediction, CASE WHEN prediction IS NULL THEN NULL ELSE least(greatest(prediction, 0.0), 1.0) END
  AS clipped, round_even(prediction, 0) AS rounded,
  CASE WHEN prediction IS NULL THEN NULL WHEN prediction > 0.5 THEN 1 ELSE 0 END AS label FROM ({_REF_OOF})"""

ERROR_ANALYSIS_REPORT_SQL = f"""
WITH p AS (SELECT s.run_id, s.repeat, s.prediction, l.target FROM
  ({_q.latest_scores(f"run_id IN {_CLS} AND kind = 'oof'")}) s JOIN ({_LAB}) l USING (id_code)
  WHERE s.prediction IS NOT NULL AND l.target IS NOT NULL),
a AS ({_q.auc('SELECT * FROM p', ['run_id', 'repeat'])}),
t AS ({_q.auc('SELECT * FROM p WHERE target - prediction < 0.7', ['run_id', 'repeat'])}),
b AS (SELECT run_id, repeat, count(*) AS n_rows, count_if(target - prediction > 0.7) AS n_high_error,
             avg(abs(target - prediction)) AS mean_abs_error FROM p GROUP BY run_id, repeat)
SELECT b.run_id, b.repeat, b.n_rows, a.auc, CAST(b.n_high_error AS BIGINT) AS n_high_error,
       t.auc AS trimmed_auc, b.mean_abs_error
FROM b LEFT JOIN a USING (run_id, repeat) LEFT JOIN t USING (run_id, repeat)"""

RUN_ARTIFACTS_SQL = f"""
SELECT run_id, repeat, round_even(cv_auc, 5) AS cv_auc, round_even(train_auc, 5) AS train_auc,
  'lgbm_classif_CV_' || printf('%.5f', round_even(cv_auc, 5)) || '_TR_' || printf('%.5f', round_even(train_auc, 5))
  AS artifact_name FROM ({RUN_PENALISED_LOSS_SQL})"""

PINNED_TRAINING_SETS_SQL = f"""
WITH o AS (SELECT o.id_code, o.fold, coalesce(abs(l.target - o.prediction) > 0.99, FALSE) AS pinned
           FROM ({_REF_OOF}) o LEFT JOIN ({_LAB}) l USING (id_code) WHERE o.fold IS NOT NULL),
f AS (SELECT DISTINCT fold AS k FROM o)
SELECT CAST(k AS INTEGER) AS fold, id_code, pinned FROM o, f WHERE o.fold <> f.k OR pinned"""

_IMP = "SELECT DISTINCT run_id, feature, model, fold, gain FROM fold_importances"
TOP_FEATURES_SQL = f"""
SELECT run_id, CAST(r AS INTEGER) AS rank, feature, mean_gain FROM (
  SELECT run_id, feature, avg(gain) AS mean_gain,
         row_number() OVER (PARTITION BY run_id ORDER BY avg(gain) DESC, feature) AS r
  FROM ({_IMP}) GROUP BY run_id, feature) WHERE r <= 10"""

IMPORTANCE_SUMMARY_SQL = f"""
WITH d AS ({_IMP}), m AS (SELECT run_id, feature, avg(gain) AS mean_gain, max(gain) - min(gain) AS spread
                          FROM d GROUP BY run_id, feature)
SELECT d.run_id, d.feature, d.model, d.fold, d.gain, m.mean_gain, CAST(m.spread AS INTEGER) AS spread,
  CAST(dense_rank() OVER (PARTITION BY d.run_id ORDER BY m.mean_gain DESC) AS INTEGER) AS rank
FROM d JOIN m USING (run_id, feature)"""

OOF_COVERAGE_SQL = f"""
WITH raw AS (SELECT * FROM run_predictions),
latest AS ({_q.latest_scores()}),
slots AS (SELECT r.run_id, g.repeat, k.kind FROM runs r, LATERAL (SELECT unnest(range(r.n_repeats)) AS repeat) g,
          (SELECT DISTINCT run_id, kind FROM raw) k WHERE k.run_id = r.run_id),
ids AS (SELECT id_code, unnest(['oof', 'in_fold']) AS kind FROM ({_q.current('train_rows', [], False)})
        UNION ALL SELECT id_code, 'test' FROM ({_q.current('test_rows', [], False)})),
expected AS (SELECT s.run_id, s.repeat, s.kind, i.id_code FROM slots s JOIN ids i USING (kind)),
j AS (SELECT coalesce(e.run_id, l.run_id) AS run_id, coalesce(e.repeat, l.repeat) AS repeat,
             coalesce(e.kind, l.kind) AS kind, e.id_code IS NOT NULL AS exp, l.id_code IS NOT NULL AS has,
             l.prediction FROM expected e FULL OUTER JOIN latest l
             ON e.run_id = l.run_id AND e.repeat = l.repeat AND e.kind = l.kind AND e.id_code = l.id_code),
c AS (SELECT run_id, repeat, kind, count_if(exp) AS n_expected, count_if(exp AND has AND prediction IS NOT NULL)
             AS n_scored, count_if(exp AND NOT has) AS n_missing, count_if(exp AND has AND prediction IS NULL) AS n_null,
             count_if(NOT exp AND has) AS n_unknown FROM j GROUP BY run_id, repeat, kind),
w AS (SELECT run_id, repeat, kind, count_if(nw > 1) AS n_rewritten FROM (SELECT run_id, repeat, kind, id_code,
      count(DISTINCT written_at) AS nw FROM raw GROUP BY ALL) GROUP BY ALL)
SELECT s.run_id, s.repeat, s.kind, CAST(coalesce(n_expected, 0) AS BIGINT) AS n_expected,
  CAST(coalesce(n_scored, 0) AS BIGINT) AS n_scored, CAST(coalesce(n_missing, 0) AS BIGINT) AS n_missing,
  CAST(coalesce(n_null, 0) AS BIGINT) AS n_null, CAST(coalesce(n_unknown, 0) AS BIGINT) AS n_unknown,
  CAST(coalesce(n_rewritten, 0) AS BIGINT) AS n_rewritten
FROM slots s LEFT JOIN c USING (run_id, repeat, kind) LEFT JOIN w USING (run_id, repeat, kind)"""
