"""Evaluation of stored scores against DuckDB and hand-computed cases."""

import pytest
from aeroprism.plans import evaluation as e
from tests.oracle import assert_same

CASES = [
    (e.confusion_matrix, e.CONFUSION_MATRIX_SQL),
    (e.classification_report, e.CLASSIFICATION_REPORT_SQL),
    (e.roc_auc, e.ROC_AUC_SQL),
    (e.average_precision, e.AVERAGE_PRECISION_SQL),
    (e.calibration_curve, e.CALIBRATION_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_score_report_agrees(spark, small_dir):
    rep = {(r.model_name, r.metric, r.class_label): r.value for r in e.score_report(spark, small_dir).collect()}
    for r in e.roc_auc(spark, small_dir).collect():
        assert rep[(r.model_name, "roc_auc", None)] == pytest.approx(r.roc_auc)
    for r in e.confusion_matrix(spark, small_dir).collect():
        assert rep[(r.model_name, f"count_{r.actual}_{r.predicted}", None)] == r.flights
