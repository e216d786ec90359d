"""Queries with a SQL statement of their result, compared with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from riskframe.plans import book, comparisons, credit, survival

from conftest import duck, normalise

CASES = [
    ("credit_label_table", credit.credit_label_table_job, credit.CREDIT_LABEL_TABLE_SQL),
    ("credit_history_load", credit.credit_history_load_job, credit.CREDIT_HISTORY_LOAD_SQL),
    ("class_balance", credit.class_balance_job, credit.CLASS_BALANCE_SQL),
    ("auc", credit.auc_job, credit.AUC_SQL),
    ("roc_curve", credit.roc_curve_job, credit.ROC_CURVE_SQL),
    ("classification_error", credit.classification_error_job, credit.CLASSIFICATION_ERROR_SQL),
    ("oversample", credit.oversample_job, credit.OVERSAMPLE_SQL),
    ("kaplan_meier", survival.kaplan_meier_job, survival.KAPLAN_MEIER_SQL),
    ("baseline_km_fit", survival.baseline_km_fit_job, survival.BASELINE_KM_FIT_SQL),
    ("event_time_quantile", survival.event_time_quantile_job, survival.EVENT_TIME_QUANTILE_SQL),
    ("holdout_split", survival.holdout_split_job, survival.HOLDOUT_SPLIT_SQL),
    ("kfold_assign", survival.kfold_assign_job, survival.KFOLD_ASSIGN_SQL),
    ("bind_task", survival.bind_task_job, survival.BIND_TASK_SQL),
    ("concordance", survival.concordance_job, survival.CONCORDANCE_SQL),
    ("score_submissions", survival.score_submissions_job, survival.SCORE_SUBMISSIONS_SQL),
    ("level_guard", survival.level_guard_job, survival.LEVEL_GUARD_SQL),
    ("status_migration", book.status_migration_job, book.STATUS_MIGRATION_SQL),
    ("credit_vintage", book.credit_vintage_job, book.CREDIT_VINTAGE_SQL),
    ("level_logrank", comparisons.level_logrank_job, comparisons.LEVEL_LOGRANK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    folder = f"{data_dir}/{scale}"
    got = job(spark, folder)
    rows = got.collect()
    res = duck(folder).execute(sql)
    cols = [d[0] for d in res.description]
    assert list(got.columns) == cols
    assert normalise(rows) == normalise(res.fetchall())

