"""Reference SQL statements (DuckDB) of the jobs whose results can be stated exactly, by query name."""

from __future__ import annotations

from wideframe.plans import evaluation, features, landing, profiling, stored_models, stored_scores

ORACLE_SQL: dict[str, str] = {
    "current_rows": landing.CURRENT_ROWS_SQL,
    "downcast_numeric": landing.DOWNCAST_NUMERIC_SQL,
    "null_counts": profiling.NULL_COUNTS_SQL,
    "column_cardinality": profiling.COLUMN_CARDINALITY_SQL,
    "low_cardinality_columns": profiling.LOW_CARDINALITY_COLUMNS_SQL,
    "describe_column": profiling.DESCRIBE_COLUMN_SQL,
    "profile_columns": profiling.PROFILE_COLUMNS_SQL,
    "ks_two_sample": profiling.KS_TWO_SAMPLE_SQL,
    "fill_null_features": features.FILL_NULL_FEATURES_SQL,
    "impute_from_key": features.IMPUTE_FROM_KEY_SQL,
    "standard_scale": features.STANDARD_SCALE_SQL,
    "row_stats": features.ROW_STATS_SQL,
    "equal_width_bins": features.EQUAL_WIDTH_BINS_SQL,
    "quantile_bins": features.QUANTILE_BINS_SQL,
    "pairwise_products": features.PAIRWISE_PRODUCTS_SQL,
    "pairwise_sum_diff": features.PAIRWISE_SUM_DIFF_SQL,
    "sorted_row_profile": features.SORTED_ROW_PROFILE_SQL,
    "group_agg_dict": features.GROUP_AGG_DICT_SQL,
    "tfidf": features.TFIDF_SQL,
    "submission_by_id": evaluation.SUBMISSION_BY_ID_SQL,
    "submission_from_template": evaluation.SUBMISSION_FROM_TEMPLATE_SQL,
    "roc_auc": evaluation.ROC_AUC_SQL,
    "run_penalised_loss": evaluation.RUN_PENALISED_LOSS_SQL,
    "mean_squared_error": evaluation.MEAN_SQUARED_ERROR_SQL,
    "penalised_trial_loss": evaluation.PENALISED_TRIAL_LOSS_SQL,
    "best_trial": evaluation.BEST_TRIAL_SQL,
    "residuals": evaluation.RESIDUALS_SQL,
    "hard_example_strata": evaluation.HARD_EXAMPLE_STRATA_SQL,
    "trimmed_auc": evaluation.TRIMMED_AUC_SQL,
    "worst_errors_per_class": evaluation.WORST_ERRORS_PER_CLASS_SQL,
    "postprocess_predictions": evaluation.POSTPROCESS_PREDICTIONS_SQL,
    "error_analysis_report": evaluation.ERROR_ANALYSIS_REPORT_SQL,
    "run_artifacts": evaluation.RUN_ARTIFACTS_SQL,
    "pinned_training_sets": evaluation.PINNED_TRAINING_SETS_SQL,
    "top_features": evaluation.TOP_FEATURES_SQL,
    "importance_summary": evaluation.IMPORTANCE_SUMMARY_SQL,
    "oof_coverage": evaluation.OOF_COVERAGE_SQL,
    "fold_importances": stored_models.FOLD_IMPORTANCES_SQL,
    "run_score_drift": stored_scores.RUN_SCORE_DRIFT_SQL,
    "blend_submission": stored_scores.BLEND_SUBMISSION_SQL,
}
