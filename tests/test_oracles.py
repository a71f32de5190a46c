"""Every job with reference SQL returns the same rows as that SQL, run by DuckDB on the same tables."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from wideframe.oracles import ORACLE_SQL
from wideframe.plans import evaluation, features, landing, profiling, stored_models, stored_scores

JOBS = {
    "current_rows": landing.current_rows, "downcast_numeric": landing.downcast_numeric,
    "null_counts": profiling.null_counts, "column_cardinality": profiling.column_cardinality,
    "low_cardinality_columns": profiling.low_cardinality_columns, "describe_column": profiling.describe_column,
    "profile_columns": profiling.profile_columns, "ks_two_sample": profiling.ks_two_sample,
    "fill_null_features": features.fill_null_features, "impute_from_key": features.impute_from_key,
    "standard_scale": features.standard_scale, "row_stats": features.row_stats,
    "equal_width_bins": features.equal_width_bins, "quantile_bins": features.quantile_bins,
    "pairwise_products": features.pairwise_products, "pairwise_sum_diff": features.pairwise_sum_diff,
    "sorted_row_profile": features.sorted_row_profile, "group_agg_dict": features.group_agg_dict,
    "tfidf": features.tfidf, "submission_by_id": evaluation.submission_by_id,
    "submission_from_template": evaluation.submission_from_template, "roc_auc": evaluation.roc_auc,
    "run_penalised_loss": evaluation.run_penalised_loss, "mean_squared_error": evaluation.mean_squared_error,
    "penalised_trial_loss": evaluation.penalised_trial_loss, "best_trial": evaluation.best_trial,
    "residuals": evaluation.residuals, "hard_example_strata": evaluation.hard_example_strata,
    "trimmed_auc": evaluation.trimmed_auc, "worst_errors_per_class": evaluation.worst_errors_per_class,
    "postprocess_predictions": evaluation.postprocess_predictions,
    "error_analysis_report": evaluation.error_analysis_report, "run_artifacts": evaluation.run_artifacts,
    "pinned_training_sets": evaluation.pinned_training_sets, "top_features": evaluation.top_features,
    "importance_summary": evaluation.importance_summary, "oof_coverage": evaluation.oof_coverage,
    "fold_importances": stored_models.fold_importances,
    "run_score_drift": stored_scores.run_score_drift, "blend_submission": stored_scores.blend_submission,
}
TABLES = ["train_rows", "test_rows", "submission_template", "run_predictions", "runs", "fold_importances",
          "tree_nodes", "trial_log", "documents"]


def _cell(v, digits):
    if v is np.ma.masked:
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x, digits) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).isoformat()
    return str(v)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.fixture(scope="module")
def duck(sf0001):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf0001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf0001, duck, name):
    got = JOBS[name](spark, sf0001).toPandas()
    exp = duck.sql(ORACLE_SQL[name]).df()
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp)
    full_a = sorted((tuple(_cell(v, 12) for v in row) for row in got.itertuples(index=False)),
                    key=lambda r: repr(tuple(_cell(v, 3) if not isinstance(v, tuple) else v for v in r)))
    full_b = sorted((tuple(_cell(v, 12) for v in row) for row in exp.itertuples(index=False)),
                    key=lambda r: repr(tuple(_cell(v, 3) if not isinstance(v, tuple) else v for v in r)))
    bad = [(x, y) for x, y in zip(full_a, full_b) if not _close(x, y)]
    assert not bad, bad[:3]
