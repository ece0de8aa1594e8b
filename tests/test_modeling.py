"""Training, curve, importance, persistence and scoring laws."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from aeroprism import schemas
from aeroprism.operators.features import FeatureModel
from aeroprism.plans import modeling as md
from aeroprism.session import named_path


def test_curve_ends_at_the_metrics_of_the_scored_rows(spark, small_dir):
    run = md.training_run(spark, small_dir)
    best = next(c for c in run.fit.curve if c[5])
    found = md.train_classifier(spark, small_dir).first()
    assert abs(best[1] - found.train_roc_auc) < 1e-9 and abs(best[3] - found.validation_roc_auc) < 1e-9


def test_train_classifier_laws(spark, small_dir):
    r = md.train_classifier(spark, small_dir).first()
    assert 1 <= r.best_round <= r.trees <= 1000
    assert 0 <= r.validation_roc_auc <= 1 and 0 <= r.train_roc_auc <= 1


def test_early_stopping_curve_laws(spark, small_dir):
    curve = md.early_stopping_curve(spark, small_dir).collect()
    rounds = [c["round"] for c in curve]
    assert rounds == list(range(1, len(rounds) + 1)) and len(rounds) <= 1000
    best = [c["round"] for c in curve if c.is_best]
    assert len(best) == 1 and len(rounds) - best[0] <= 50
    assert all(c.reported == (c["round"] % 50 == 0) for c in curve)


def test_feature_importance_laws(spark, small_dir):
    run = md.training_run(spark, small_dir)
    imp = md.feature_importance(spark, small_dir).collect()
    assert 1 <= len(imp) <= 20
    assert [r.feature_rank for r in imp] == list(range(1, len(imp) + 1))
    assert all(r.split_count > 0 and r.feature in run.feature_cols for r in imp)
    keys = [(-r.split_count, r.feature) for r in imp]
    assert keys == sorted(keys)


def test_saved_classifier_scores_identically(spark, small_dir):
    rows = md.save_classifier(spark, small_dir).collect()
    assert rows and all(r.probability == r.reloaded_probability for r in rows)


def test_score_flights(spark, small_dir):
    scores = md.score_flights(spark, small_dir)
    rows = scores.collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/flight_records.parquet").count()
    by_id = {}
    for r in rows:
        assert 0 <= r.probability <= 1 and r.predicted == int(r.probability >= 0.5)
        by_id.setdefault(r.record_id, set()).add(r.probability)
    assert all(len(v) == 1 for v in by_id.values())


def test_evaluation_consistent(spark, small_dir):
    ev = {(r.split, r.metric, r.class_label): r.value
          for r in md.evaluate_model(spark, small_dir).collect()}
    for s in ("train", "test"):
        cells = sum(ev[(s, f"count_{a}_{p}", None)] for a in (0, 1) for p in (0, 1))
        assert cells == ev[(s, "support", "macro avg")]
        assert 0 <= ev[(s, "roc_auc", None)] <= 1


def test_changing_test_labels_leaves_state(spark, small_dir):
    from aeroprism.operators.features import FeaturePreparation
    from aeroprism.operators.sampling import SPLIT
    run = md.training_run(spark, small_dir)
    flipped = run.split.withColumn(
        schemas.LABEL, F.when(F.col(SPLIT) == "test", 1 - F.col(schemas.LABEL))
        .otherwise(F.col(schemas.LABEL)))
    again = FeaturePreparation("A").fit(flipped.where(F.col(SPLIT) == "train").drop(SPLIT))
    assert again.imputer.fills == run.features.imputer.fills
    assert sorted(map(tuple, again.airlines.collect())) == sorted(map(tuple, run.features.airlines.collect()))
    assert again.centres == run.features.centres


@pytest.mark.parametrize("sampler", ["random", "smote"])
def test_resampled_model_rows(spark, small_dir, sampler):
    rows = md.train_resampled_model(spark, small_dir, sampler).collect()
    metrics = {r.metric for r in rows}
    assert {"roc_auc", "average_precision"} <= metrics
    assert any(m.startswith("calibration_bin_") for m in metrics)
    assert {r.split for r in rows} == {"train", "test"}


def test_leak_free_training_leaves_the_date_out(spark, small_dir):
    run = md.resampled_run(spark, small_dir, leak_free=True)
    assert "DATE" in run.encoded.columns and "DATE" not in run.feature_cols
    assert run.fit.model.numFeatures == len(run.feature_cols)
    rows = md.train_resampled_model(spark, small_dir, leak_free=True).collect()
    assert {r.split for r in rows} == {"train", "test"}


def test_smote_job_balances_train_rows(spark, small_dir):
    out = md.smote_oversample(spark, small_dir)
    counts = {(r["Flight_Status"], r["synthetic"]): r["count"]
              for r in out.groupBy("Flight_Status", "synthetic").count().collect()}
    real = counts[(0, 0)] + counts[(1, 0)]
    assert counts[(0, 0)] == counts[(1, 0)] + counts[(1, 1)]
    assert (0, 1) not in counts
    assert real == out.where(F.col("record_id").isNotNull()).count()
    synth = out.where(F.col("synthetic") == 1)
    assert synth.where(F.col("record_id").isNotNull()).count() == 0
    feats = [c for c in out.columns if c not in ("record_id", "Flight_Status", "synthetic")]
    bounds = out.where((F.col("Flight_Status") == 1) & (F.col("synthetic") == 0)).agg(
        *[F.min(c).alias(f"lo_{c}") for c in feats], *[F.max(c).alias(f"hi_{c}") for c in feats]).first()
    made = synth.agg(*[F.min(c).alias(f"lo_{c}") for c in feats],
                     *[F.max(c).alias(f"hi_{c}") for c in feats]).first()
    for c in feats:
        assert made[f"lo_{c}"] >= bounds[f"lo_{c}"] - 1e-9
        assert made[f"hi_{c}"] <= bounds[f"hi_{c}"] + 1e-9


def test_leak_free_models_share_their_test_rows(spark, small_dir):
    rows = md.train_leak_free_models(spark, small_dir, ("balanced", "combined")).collect()
    by_method = {m: {(r["split"], r["metric"], r["class_label"]): r["value"] for r in rows if r["method"] == m}
                 for m in ("balanced", "combined")}
    assert len(rows) == sum(map(len, by_method.values()))
    support = [{k: v for k, v in found.items() if k[1] == "support"} for found in by_method.values()]
    assert support[0] == support[1] and support[0]
    base = named_path(spark, small_dir, "leak_free_models")
    for method, found in by_method.items():
        state = FeatureModel.load(spark, f"{base}/{method}/preparation")
        assert "DATE" not in state.feature_columns() and "DISTANCE" in state.feature_columns()
        model = GBTClassificationModel.load(f"{base}/{method}/classifier")
        assert model.numFeatures == len(state.feature_columns())
        scored = spark.read.parquet(f"{base}/{method}/scored_rows")
        assert scored.count() == sum(v for (_, m, c), v in found.items() if m == "support" and c in ("0", "1"))
