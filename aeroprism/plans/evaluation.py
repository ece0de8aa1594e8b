"""Evaluation jobs over the stored scores of earlier cancellation models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroprism.operators import metrics as m
from aeroprism.plans.common import flights, stored_scores
from aeroprism.session import stored_output

GROUP = "model_name"


def stored_scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored scores with a probability, each with its flight's label."""
    return m.scored_rows(stored_scores(spark, folder), flights(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return m.classification_report(stored_scored_rows(spark, folder), GROUP)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return m.confusion_matrix(stored_scored_rows(spark, folder), GROUP)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return m.roc_auc(stored_scored_rows(spark, folder), GROUP)


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return m.average_precision(stored_scored_rows(spark, folder), GROUP)


def calibration_curve(spark: SparkSession, folder: str) -> DataFrame:
    return m.calibration_curve(stored_scored_rows(spark, folder), GROUP)


def decision_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Every possible decision threshold of each stored model, the best by F1 marked."""
    return m.decision_thresholds(stored_scored_rows(spark, folder), GROUP)


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """What each stored model's probabilities are really worth, written so that later scores can be calibrated."""
    return stored_output(spark, folder, "calibration", lambda: m.calibrated_scores(stored_scored_rows(spark, folder), GROUP))


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """All metrics of each stored model in one long table, scores read once."""
    scored = stored_scored_rows(spark, folder).persist()
    try:
        out = m.evaluation_rows(spark, scored, GROUP, calibration=True)
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        scored.unpersist()


SCORED_CTE = """
labels AS (SELECT record_id, max(Flight_Status) AS label FROM flight_records
           WHERE Flight_Status IS NOT NULL GROUP BY record_id),
scored AS (SELECT s.model_name, s.probability, l.label
           FROM (SELECT DISTINCT * FROM flight_scores WHERE probability IS NOT NULL) s
           JOIN labels l USING (record_id))"""

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE},
cells AS (SELECT model_name, a AS actual, p AS predicted
          FROM (SELECT DISTINCT model_name FROM scored), (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p)),
counts AS (SELECT model_name, label AS actual, CAST(probability >= 0.5 AS INTEGER) AS predicted,
                  count(*) AS n FROM scored GROUP BY ALL)
SELECT c.model_name, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       CAST(coalesce(n, 0) AS BIGINT) AS flights
FROM cells c LEFT JOIN counts USING (model_name, actual, predicted)"""

_CELLS = f"""
WITH {SCORED_CTE},
k AS (SELECT model_name,
             count_if(label = 0 AND probability < 0.5) AS tn, count_if(label = 0 AND probability >= 0.5) AS fp,
             count_if(label = 1 AND probability < 0.5) AS fn, count_if(label = 1 AND probability >= 0.5) AS tp
      FROM scored GROUP BY model_name),
c AS (SELECT model_name, tn, fp, fn, tp,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1
      FROM k),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
                CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
                tn + fp + fn + tp AS total FROM c)"""

CLASSIFICATION_REPORT_SQL = _CELLS + """
SELECT model_name, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1_score, tn + fp AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1, fn + tp FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, (tn + tp) / total, total FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT model_name, 'weighted avg', (p0 * (tn + fp) + p1 * (fn + tp)) / total,
                 (r0 * (tn + fp) + r1 * (fn + tp)) / total, (f0 * (tn + fp) + f1 * (fn + tp)) / total, total
FROM f"""

ROC_AUC_SQL = f"""
WITH {SCORED_CTE},
g AS (SELECT model_name, probability, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY ALL),
c AS (SELECT *, sum(neg) OVER (PARTITION BY model_name ORDER BY probability
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM g)
SELECT model_name, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * coalesce(below, 0) + 0.5 * pos * neg) / (sum(pos) * sum(neg)) END AS roc_auc
FROM c GROUP BY model_name"""

AVERAGE_PRECISION_SQL = f"""
WITH {SCORED_CTE},
g AS (SELECT model_name, probability, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY model_name) AS total_pos
      FROM g WINDOW w AS (PARTITION BY model_name ORDER BY probability DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_name, CASE WHEN max(total_pos) > 0 THEN sum(pos / total_pos * tp / (tp + fp)) END
       AS average_precision
FROM c GROUP BY model_name"""

CALIBRATION_CURVE_SQL = f"""
WITH {SCORED_CTE}
SELECT model_name, CAST(greatest(ceil(CAST(probability AS DECIMAL(20, 10)) * 10) - 1, 0) AS INTEGER) AS bin,
       count(*) AS flights, avg(probability) AS mean_probability, avg(label) AS fraction_positive
FROM scored GROUP BY ALL"""

DECISION_THRESHOLDS_SQL = f"""
WITH {SCORED_CTE},
g AS (SELECT model_name, probability, count(*) AS n, sum(label) AS pos FROM scored GROUP BY ALL),
c AS (SELECT *, sum(n) OVER w AS flagged, sum(pos) OVER w AS hits, sum(pos) OVER (PARTITION BY model_name) AS every
      FROM g WINDOW w AS (PARTITION BY model_name ORDER BY probability DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_name, probability AS threshold, CAST(flagged AS BIGINT) AS flagged, CAST(hits AS BIGINT) AS true_positives,
       hits / flagged AS precision, CASE WHEN every > 0 THEN hits / every END AS recall,
       2 * hits / (flagged + every) AS f1_score,
       row_number() OVER (PARTITION BY model_name ORDER BY hits / (flagged + every) DESC, probability DESC) = 1 AS is_best
FROM c"""
