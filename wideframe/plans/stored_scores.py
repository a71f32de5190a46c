"""Jobs that keep the stored scores of earlier runs useful: refreshing, watching for shifts, and blending them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.functions.metrics import grouped_auc, ks_pvalue
from wideframe.operators import trees
from wideframe.operators.drift import ks_statistic
from wideframe.plans import sqlparts as _q
from wideframe.session import exists, work_folder
from wideframe.sources.current import TEST, clean, current_table, labels, latest_per_key
from wideframe.sources.scores import SCORE_KEY, classification_runs, latest_scores
from wideframe.sources.sinks import write_csv
from wideframe.sources.tables import FEATURES, read_table

SCORE_COLUMNS = [*SCORE_KEY, "fold", "prediction", "written_at"]


def _appended(spark: SparkSession, store: str) -> DataFrame | None:
    """Scores appended to ``store`` by earlier refreshes, or None before the first one."""
    if not exists(spark, store):
        return None
    return spark.read.parquet(store).select(*SCORE_COLUMNS)


def refresh_stale_scores(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """One up-to-date score per stored model ensemble and current test row; only stale ones are computed.

    A stored score is stale if there is none, if it is null or NaN, or if it
    was written before the current version of its row landed.  New scores are
    appended to the table at ``store`` (a folder of this run by default); the
    original scores stay as they are.  Each refresh adds one complete folder
    to the table, so a refresh that was stopped leaves nothing behind and is
    simply run again, and a second refresh over the same store finds nothing stale.
    """
    store = store or f"{work_folder(spark, 'scores')}/appended"
    models = trees.load_models(read_table(spark, base, "tree_nodes"))
    features = [f for f in FEATURES if any(f in m.features() for m in models.values())]
    ensembles = spark.createDataFrame(sorted({k[:2] for k in models}), "run_id long, repeat int")
    rows = current_table(spark, base, TEST, features, with_target=False, extra=["loaded_at"])

    stored = read_table(spark, base, "run_predictions").select(*SCORE_COLUMNS)
    appended = _appended(spark, store)
    if appended is not None:
        stored = stored.unionByName(appended)
    stored = latest_per_key(stored.where("kind = 'test'").join(F.broadcast(ensembles), ["run_id", "repeat"], "left_semi"),
                            SCORE_KEY, "written_at").select("run_id", "repeat", "id_code", clean("prediction").alias("prediction"), "written_at")
    # Every row is due a score from each of the few stored ensembles.
    due = rows.select("id_code", "loaded_at").withColumn("due", F.explode(F.array(*(
        F.struct(F.lit(r).cast("long").alias("run_id"), F.lit(m).alias("repeat")) for r, m in sorted({k[:2] for k in models}))))).select(
        "id_code", "loaded_at", "due.*")
    state = due.join(stored, ["run_id", "repeat", "id_code"], "left")
    fresh = F.col("prediction").isNotNull() & (F.col("written_at") >= F.col("loaded_at"))
    state = state.withColumn("fresh", F.coalesce(fresh, F.lit(False)))

    stale = state.where("not fresh").select("run_id", "repeat", "id_code", "loaded_at")
    to_score = rows.join(stale.select("id_code").distinct(), "id_code", "left_semi")
    scored = stale.join(trees.forest_ensemble(to_score, models, features), ["run_id", "repeat", "id_code"])
    batch = f"{store}/batch={uuid.uuid4().hex}"
    scored.select("run_id", "repeat", F.lit("test").alias("kind"), "id_code", F.lit(None).cast("int").alias("fold"), "prediction",
                  F.greatest(F.current_timestamp(), "loaded_at").alias("written_at")).write.parquet(batch)
    keep = ["run_id", "repeat", "id_code", "prediction"]
    return state.where("fresh").select(*keep, F.lit(False).alias("refreshed")).unionByName(
        spark.read.parquet(batch).select(*keep, F.lit(True).alias("refreshed")))


def run_score_drift(spark: SparkSession, base: str) -> DataFrame:
    """Do a run's test scores follow another distribution than its held-out scores?  KS statistic per run and repeat."""
    scores = latest_scores(spark, base, F.col("kind").isin("oof", "test")).select(
        "run_id", "repeat", clean("prediction").alias("prediction"),
        (F.col("kind") == "oof").cast("long").alias("_oof"), (F.col("kind") == "test").cast("long").alias("_test"))
    d = ks_statistic(scores.where("prediction is not null"), ["run_id", "repeat"], "prediction", "_oof", "_test")
    runs = read_table(spark, base, "runs").select("run_id", F.explode(F.expr("sequence(0, n_repeats - 1)")).alias("repeat"))
    p = ks_pvalue("d", "n_test", "n_oof")
    return runs.join(d, ["run_id", "repeat"], "left").select(
        "run_id", "repeat", "d", p.alias("p_value"), F.coalesce(p < 0.1, F.lit(False)).alias("shifted"),
        F.coalesce("n_oof", F.lit(0)).cast("long").alias("n_oof"), F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"))


BLENDS = ("mean", "min", "max")
"""Ways to blend the runs' scores; the first of equally good ones is taken."""


def blend_submission(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All classification runs' test scores blended in the way that ranks held-out rows best, written as a submission.

    The held-out AUC of every blend is written beside the submission.
    """
    out = out or work_folder(spark, "blend")
    scores = (latest_scores(spark, base, F.col("kind").isin("oof", "test"))
              .join(F.broadcast(classification_runs(spark, base).select("run_id")), "run_id", "left_semi")
              .withColumn("prediction", clean("prediction")).where("prediction is not null"))
    usable = scores.where("kind = 'test'").select("run_id").distinct()
    of_run = (scores.join(F.broadcast(usable), "run_id", "left_semi")  # one row for each run
              .groupBy("run_id", "kind", "id_code").agg(F.avg("prediction").alias("score")))
    blends = of_run.groupBy("kind", "id_code").agg(F.avg("score").alias("mean"), F.min("score").alias("min"), F.max("score").alias("max"))
    held_out = blends.where("kind = 'oof'").join(labels(spark, base), "id_code").unpivot(["target"], list(BLENDS), "blend", "score")
    aucs = grouped_auc(held_out, ["blend"], "score", "target").select("blend", "auc")
    aucs.write.parquet(f"{out}/held_out_auc")
    auc = {r["blend"]: r["auc"] for r in spark.read.parquet(f"{out}/held_out_auc").where("auc is not null").collect()}
    best = max(BLENDS, key=lambda b: auc.get(b, -1.0))
    ids = read_table(spark, base, TEST).select("id_code").distinct()
    submission = ids.join(blends.where("kind = 'test'"), "id_code", "left").select("id_code", F.col(best).alias("target"))
    return spark.read.csv(write_csv(submission, out), header=True, schema="id_code string, target double")


# Reference SQL (DuckDB) stating what the exact jobs return.
_SCORES = f"""SELECT run_id, repeat, kind, id_code, prediction FROM ({_q.latest_scores()})
  WHERE isfinite(prediction) OR isinf(prediction)"""

RUN_SCORE_DRIFT_SQL = f"""
WITH v AS (SELECT run_id, repeat, prediction, count(*) FILTER (kind = 'oof') AS o, count(*) FILTER (kind = 'test') AS t
           FROM ({_SCORES}) WHERE kind IN ('oof', 'test') GROUP BY ALL),
c AS (SELECT run_id, repeat, sum(o) OVER w AS o, sum(t) OVER w AS t, sum(o) OVER g AS n_oof, sum(t) OVER g AS n_test
      FROM v WINDOW w AS (PARTITION BY run_id, repeat ORDER BY prediction), g AS (PARTITION BY run_id, repeat)),
d AS (SELECT run_id, repeat, n_oof, n_test, max(CASE WHEN n_oof > 0 AND n_test > 0 THEN abs(o / n_oof - t / n_test) END) AS d
      FROM c GROUP BY ALL),
e AS (SELECT *, CASE WHEN d IS NOT NULL THEN sqrt(n_oof * n_test / (n_oof + n_test)) END AS e FROM d),
l AS (SELECT *, (e + 0.12 + 0.11 / e) * d AS lam FROM e),
p AS (SELECT *, CASE WHEN lam < 0.2 THEN 1.0 WHEN lam IS NOT NULL THEN least(greatest(2 * (
        SELECT sum(CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * j * j * lam * lam)) FROM range(1, 101) r(j)), 0.0), 1.0) END AS p FROM l)
SELECT run_id, r.repeat, d, p AS p_value, coalesce(p < 0.1, false) AS shifted, CAST(coalesce(n_oof, 0) AS BIGINT) AS n_oof,
       CAST(coalesce(n_test, 0) AS BIGINT) AS n_test
FROM (SELECT run_id, unnest(range(n_repeats)) AS repeat FROM runs) r LEFT JOIN p USING (run_id, repeat)"""

BLEND_SUBMISSION_SQL = f"""
WITH s AS (SELECT * FROM ({_SCORES}) WHERE run_id IN (SELECT run_id FROM runs WHERE task = 'classification' AND label_column = 'target')),
r AS (SELECT run_id, kind, id_code, avg(prediction) AS score FROM s
      WHERE run_id IN (SELECT run_id FROM s WHERE kind = 'test') GROUP BY ALL),
g AS (SELECT kind, id_code, [avg(score), min(score), max(score)] AS scores FROM r GROUP BY ALL),
b AS (SELECT kind, id_code, unnest([0, 1, 2]) AS blend, unnest(scores) AS score FROM g),
a AS ({_q.auc(f"SELECT blend, score, target FROM b JOIN ({_q.labels()}) USING (id_code) WHERE kind = 'oof'", ["blend"], "score")}),
w AS (SELECT coalesce((SELECT blend FROM a WHERE auc IS NOT NULL ORDER BY auc DESC, blend LIMIT 1), 0) AS blend)
SELECT id_code, score AS target FROM (SELECT DISTINCT id_code FROM test_rows)
LEFT JOIN (SELECT id_code, score FROM b JOIN w USING (blend) WHERE kind = 'test') USING (id_code)"""
