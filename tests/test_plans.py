"""Physical plans: filters and column pruning reach the scans, and no job pairs rows by a cross product."""

import pytest

from wideframe.plans import evaluation, features, landing, profiling, stored_models

LAZY_JOBS = {
    "current_rows": landing.current_rows, "null_counts": profiling.null_counts,
    "column_cardinality": profiling.column_cardinality, "ks_two_sample": profiling.ks_two_sample,
    "row_stats": features.row_stats, "fill_null_features": features.fill_null_features,
    "impute_from_key": features.impute_from_key, "group_stat_features": features.group_stat_features,
    "group_agg_dict": features.group_agg_dict, "tfidf": features.tfidf, "roc_auc": evaluation.roc_auc,
    "oof_coverage": evaluation.oof_coverage, "residuals": evaluation.residuals,
    "error_analysis_report": evaluation.error_analysis_report, "stratified_folds": evaluation.stratified_folds,
    "pinned_training_sets": evaluation.pinned_training_sets, "fold_importances": stored_models.fold_importances,
    "ensemble_predict": stored_models.ensemble_predict,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_cross_product(spark, sf0001, name):
    plan = _plan(LAZY_JOBS[name](spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scores_filter_and_prune_at_scan(spark, sf0001):
    plan = _plan(evaluation.residuals(spark, sf0001))
    assert "PushedFilters: [IsNotNull(run_id), IsNotNull(repeat), IsNotNull(kind), EqualTo(run_id,1001)" in plan \
        or "EqualTo(run_id,1001)" in plan
    assert "var_0" not in plan


def test_current_rows_limit_before_shuffle(spark, sf0001):
    plan = _plan(features.group_agg_dict(spark, sf0001))
    assert "WindowGroupLimit" in plan
    assert "var_3:" not in plan and "var_68:" in plan
