"""Refreshing stored scores: which ones are stale, what replaces them, and that a second refresh has nothing to do."""

import pandas as pd
from pyspark.sql import functions as F

from wideframe.plans import stored_models, stored_scores
from wideframe.sources.tables import read_table


def _with_stale_scores(spark, source, folder):
    """The tables of ``source`` with made-up trouble: rows that landed late, scores that are missing, null or NaN."""
    digit = F.substring("id_code", -1, 1)
    late = F.when(digit == "1", F.col("loaded_at") + F.expr("interval 90 days")).otherwise(F.col("loaded_at"))
    odd = F.when(digit == "2", None).when(digit == "3", float("nan")).otherwise(F.col("prediction"))
    read_table(spark, source, "test_rows").withColumn("loaded_at", late).write.parquet(f"{folder}/test_rows.parquet")
    read_table(spark, source, "run_predictions").where(digit != "4").withColumn("prediction", odd).write.parquet(
        f"{folder}/run_predictions.parquet")
    read_table(spark, source, "tree_nodes").write.parquet(f"{folder}/tree_nodes.parquet")
    return folder


def test_only_stale_scores_are_refreshed_and_only_once(spark, sf0001, tmp_path):
    store, sf0001 = str(tmp_path / "scores"), _with_stale_scores(spark, sf0001, str(tmp_path / "tables"))
    key = ["run_id", "repeat", "id_code"]
    first = stored_scores.refresh_stale_scores(spark, sf0001, store).toPandas().set_index(key).sort_index()
    again = stored_scores.refresh_stale_scores(spark, sf0001, store).toPandas().set_index(key).sort_index()
    assert first.index.is_unique and first.refreshed.any() and not first.refreshed.all() and not again.refreshed.any()
    pd.testing.assert_series_equal(first.prediction, again.prediction)

    model = stored_models.ensemble_predict(spark, sf0001).toPandas().set_index(key).prediction
    assert set(first.index) == set(model.index)
    assert (first.prediction - model)[first.refreshed].abs().max() < 1e-12

    rows = read_table(spark, sf0001, "test_rows").groupBy("id_code").agg(F.max_by("loaded_at", "snapshot_at").alias("loaded_at")).toPandas()
    scores = read_table(spark, sf0001, "run_predictions").where("kind = 'test'").toPandas()
    latest = scores.sort_values("written_at").drop_duplicates(key, keep="last").set_index(key)
    loaded = rows.set_index("id_code").loaded_at
    for i, r in first.iterrows():
        own = latest.loc[i] if i in latest.index else None
        stale = own is None or own.prediction != own.prediction or own.written_at < loaded[i[2]]
        assert r.refreshed == stale == (i[2][-1] in "1234") and (stale or r.prediction == own.prediction)
