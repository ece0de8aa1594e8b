"""Training, scoring, evaluation and model persistence jobs.

One training run per (session, input folder, variant) is kept in memory, so
the jobs that read the same fit (curve, importance, evaluation, save) share it.
Every run writes its tables and models under the shared work folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroprism import schemas
from aeroprism.operators import metrics as mt
from aeroprism.operators import sampling as sm
from aeroprism.operators import training as tr
from aeroprism.operators.features import FeatureModel, FeaturePreparation
from aeroprism.plans.cleaning import clean_flights
from aeroprism.plans.features import build_feature_table
from aeroprism.plans.sampling import SEED, TEST_SIZE, split_flights
from aeroprism.session import (
    input_version,
    named_path,
    path_exists,
    persist,
    stored_output,
)

VALIDATION_SIZE = 0.1
PART = "_part"
# Labelled rows that one classifier is fitted and validated on, at most (in expectation).
TRAINING_ROWS = 2_000_000
# First and last test month of each fold of the backtest.
BACKTEST_FOLDS = ((4, 6), (7, 9), (10, 12))
# Ways to make up for the rare label: two row weights and two samplers.
BALANCING_METHODS = ("balanced", "combined", "oversampled", "smote")


@dataclass
class TrainingRun:
    work: str
    features: FeatureModel | None
    feature_cols: list[str]
    encoded: DataFrame
    fit: tr.BoostedFit
    model_path: str
    state_path: str | None
    scored: DataFrame
    parts: DataFrame
    split: DataFrame | None = None


_RUNS: dict = {}


def _labelled(df: DataFrame, weight: DataFrame | None, column: str = "balanced_weight") -> DataFrame:
    out = df.withColumn(tr.LABEL, F.col(schemas.LABEL).cast("double"))
    if weight is None:
        return out.withColumn(tr.WEIGHT, F.lit(1.0))
    return sm.with_weights(out, schemas.LABEL, weight, column, out=tr.WEIGHT)


def _fit_and_score(spark, work, encoded, feature_cols, method: str = "balanced",
                   training_rows: int = TRAINING_ROWS):
    """Carve validation from train, balance the rest by one of ``BALANCING_METHODS``,
    fit, score all rows. A hash of the id draws about ``training_rows`` of the
    train rows, if there are more."""
    train = encoded.where(F.col(sm.SPLIT) == "train")
    share = training_rows / max(1, train.count())
    if share < 1:
        train = train.where(F.pmod(F.xxhash64(F.lit("fit"), schemas.ID), F.lit(1_000_000)) < share * 1_000_000)
    parts = sm.stratified_split(train, schemas.LABEL, schemas.ID, VALIDATION_SIZE, SEED,
                                out_col=PART, names=("fit", "validation"))
    parts = persist(parts, spark, "train_parts")
    fit_rows = parts.where(F.col(PART) == "fit").drop(PART)
    val_rows = _labelled(parts.where(F.col(PART) == "validation").drop(PART), None)
    if method == "smote":
        fit_rows = sm.smote_oversample(fit_rows, schemas.LABEL, schemas.ID, feature_cols,
                                       k=5, seed=SEED).drop("synthetic")
        fit_rows = _labelled(fit_rows, None)
    elif method == "oversampled":
        fit_rows = sm.random_oversample(fit_rows, schemas.LABEL, schemas.ID, SEED).drop("synthetic")
        fit_rows = _labelled(fit_rows, None)
    elif method == "combined":
        fit_rows = _labelled(fit_rows, sm.balanced_weights(parts, schemas.LABEL), "combined_weight")
    else:
        fit_rows = _labelled(fit_rows, sm.balanced_weights(fit_rows, schemas.LABEL))
    fit_rows = persist(fit_rows, spark, "fit_rows")
    fit = tr.train_with_early_stopping(spark, fit_rows, val_rows, feature_cols, work)
    model_path = f"{work}/classifier"
    fit.model.write().overwrite().save(model_path)
    scored = tr.predict(fit.model, encoded, feature_cols,
                        [schemas.ID, schemas.LABEL, sm.SPLIT])
    scored = persist(scored, spark, "scored_rows")
    return fit, model_path, scored, parts


def _training_place(spark: SparkSession, folder: str, preset: str = "A") -> str:
    return named_path(spark, folder, "training" + ("" if preset == "A" else f"-{preset}"))


def training_run(spark: SparkSession, folder: str, preset: str = "A") -> TrainingRun:
    """Raw tables -> cleaned -> split -> state fitted on train -> classifier.

    Preset 'B' leaves out the columns that are known only after a flight.
    """
    version = input_version(spark, folder)
    key = (spark.sparkContext.applicationId, folder, version, "weighted", preset)
    if key in _RUNS:
        return _RUNS[key]
    work = _training_place(spark, folder, preset)
    split = split_flights(spark, folder)
    train_clean = split.where(F.col(sm.SPLIT) == "train").drop(sm.SPLIT)
    prep = FeaturePreparation(preset).fit(train_clean)
    state_path = f"{work}/preparation"
    prep.save(spark, state_path)
    encoded = persist(prep.encode(prep.transform(split), carry=(sm.SPLIT,)), spark, "encoded")
    cols = prep.feature_columns()
    fit, model_path, scored, parts = _fit_and_score(spark, work, encoded, cols)
    run = TrainingRun(work, prep, cols, encoded, fit, model_path, state_path, scored, parts, split)
    _RUNS[key] = run
    return run


def resampled_run(spark: SparkSession, folder: str, sampler: str = "random",
                  leak_free: bool = False) -> TrainingRun:
    """Written feature table -> split -> oversampled train rows -> classifier.

    ``sampler`` is 'random' (copies drawn with replacement) or 'smote'
    (synthetic rows between minority neighbours). ``leak_free`` takes the
    leak-free feature table, which brings its own split."""
    if sampler not in ("random", "smote"):
        raise ValueError(f"unknown sampler {sampler!r}")
    key = (spark.sparkContext.applicationId, folder, input_version(spark, folder), "resampled", sampler, leak_free)
    if key in _RUNS:
        return _RUNS[key]
    work = named_path(spark, folder, f"resampled-{sampler}" + ("-leak-free" if leak_free else ""))
    if leak_free:
        state_path = f"{work}/preparation"
        encoded = build_feature_table_leak_free(spark, folder, state_path)
    else:
        table = build_feature_table(spark, folder)
        state_path = named_path(spark, folder, "feature_state")
        encoded = persist(sm.stratified_split(table, schemas.LABEL, schemas.ID, TEST_SIZE, SEED),
                          spark, "resampled_split")
    cols = [c for c in encoded.columns if c not in (schemas.ID, schemas.LABEL, sm.SPLIT, "DATE")]
    method = "smote" if sampler == "smote" else "oversampled"
    fit, model_path, scored, parts = _fit_and_score(spark, work, encoded, cols, method)
    run = TrainingRun(work, None, cols, encoded, fit, model_path, state_path, scored, parts)
    _RUNS[key] = run
    return run


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Preset A feature table, the 80/20 split, and the train rows balanced by
    synthetic minority rows between each row and its five nearest minority
    neighbours (unscaled features, as the model sees them)."""
    table = build_feature_table(spark, folder)
    split = sm.stratified_split(table, schemas.LABEL, schemas.ID, TEST_SIZE, SEED)
    train = persist(split.where(F.col(sm.SPLIT) == "train").drop(sm.SPLIT), spark, "smote_train")
    cols = [c for c in table.columns if c not in (schemas.ID, schemas.LABEL)]
    balanced = sm.smote_oversample(train, schemas.LABEL, schemas.ID, cols, k=5, seed=SEED)
    return persist(balanced, spark, "smote_rows")


def build_feature_table_leak_free(spark: SparkSession, folder: str, state_path: str | None = None) -> DataFrame:
    """Preset B: split the cleaned rows first, fit imputation (without the
    leaky columns) and all feature state on train rows only, keep DATE and
    DISTANCE, and encode both splits with the same vocabulary."""
    split = split_flights(spark, folder)
    prep = FeaturePreparation("B").fit(split.where(F.col(sm.SPLIT) == "train").drop(sm.SPLIT))
    prep.save(spark, state_path or named_path(spark, folder, "leak_free_state"))
    featured = prep.transform(split)
    encoded = prep.encode(featured, carry=("DATE", sm.SPLIT))
    return persist(encoded, spark, "leak_free_features")


def _auc(df: DataFrame) -> float | None:
    s = df.select(F.lit("all").alias("g"), F.col(schemas.LABEL).alias(mt.LABEL), "probability")
    return mt.roc_auc(s, "g").first()["roc_auc"]


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Trees kept, best round and ROC AUC on the fit and validation rows."""
    run = training_run(spark, folder)
    scored = tr.predict(run.fit.model, run.parts, run.feature_cols, [schemas.LABEL, PART])
    fit_auc = _auc(scored.where(F.col(PART) == "fit"))
    val_auc = _auc(scored.where(F.col(PART) == "validation"))
    n_trees = len(run.fit.model.trees)
    return spark.createDataFrame([(n_trees, run.fit.best_round, fit_auc, val_auc)],
                                 "trees int, best_round int, train_roc_auc double, "
                                 "validation_roc_auc double")


def early_stopping_curve(spark: SparkSession, folder: str) -> DataFrame:
    run = training_run(spark, folder)
    return spark.createDataFrame(run.fit.curve, tr.CURVE_SCHEMA)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    run = training_run(spark, folder)
    return tr.feature_importance(spark, run.fit.model, run.feature_cols,
                                 f"{run.work}/importance_model")


def _evaluation(spark: SparkSession, scored: DataFrame, splits=("train", "test")) -> DataFrame:
    rows = scored.where(F.col(sm.SPLIT).isin(*splits)).select(
        F.col(sm.SPLIT).alias("split"), F.col(schemas.LABEL).alias(mt.LABEL), "probability")
    out = mt.evaluation_rows(spark, rows, "split")
    return spark.createDataFrame(out.collect(), out.schema)


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report, confusion cells, ROC AUC and AP on train and test."""
    return _evaluation(spark, training_run(spark, folder).scored)


def train_cancellation_model(spark: SparkSession, folder: str, preset: str = "A") -> DataFrame:
    """Whole modelling job from the raw tables; returns the evaluation rows.

    ``preset`` as in :func:`training_run`."""
    return _evaluation(spark, training_run(spark, folder, preset).scored)


def save_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Save the classifier and its preparation state, reload both and score
    the test rows with the model in memory and the reloaded one."""
    run = training_run(spark, folder)
    target = named_path(spark, folder, "saved_classifier")
    run.fit.model.write().overwrite().save(f"{target}/classifier")
    run.features.save(spark, f"{target}/preparation")
    reloaded = GBTClassificationModel.load(f"{target}/classifier")
    state = FeatureModel.load(spark, f"{target}/preparation")
    test_rows = persist(run.split.where(F.col(sm.SPLIT) == "test").drop(sm.SPLIT)
                        .withColumn("_row", F.monotonically_increasing_id()), spark, "test_rows")
    enc_mem = run.features.encode(run.features.transform(test_rows), carry=("_row",))
    enc_new = state.encode(state.transform(test_rows), carry=("_row",))
    a = tr.predict(run.fit.model, enc_mem, run.feature_cols, [schemas.ID, "_row"])
    b = tr.predict(reloaded, enc_new, state.feature_columns(), ["_row"]).select(
        "_row", F.col("probability").alias("reloaded_probability"))
    return a.join(b, "_row").select(schemas.ID, "probability", "reloaded_probability")


def score_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved preparation state and classifier, score every cleaned
    flight row and write the scores. Only where no session has trained on these
    files yet, the training job runs first."""
    work = _training_place(spark, folder)
    if not path_exists(spark, f"{work}/classifier/metadata/_SUCCESS"):
        training_run(spark, folder)

    def scores() -> DataFrame:
        state = FeatureModel.load(spark, f"{work}/preparation")
        model = GBTClassificationModel.load(f"{work}/classifier")
        encoded = state.encode(state.transform(clean_flights(spark, folder)), label=None)
        return tr.predict(model, encoded, state.feature_columns(), [schemas.ID])

    return stored_output(spark, folder, "scored_flights", scores)


def backtest_model(spark: SparkSession, folder: str, folds: tuple = BACKTEST_FOLDS) -> DataFrame:
    """Train on all months before a quarter and test on it, for each quarter but the first.

    Whatever is fitted (fill values, centres, tiers, airline rates, vocabulary,
    class weights, trees) comes from the fold's train rows. Each fold's scored test
    rows, its state and its classifier stay in a folder of their own."""
    cleaned, rows = clean_flights(spark, folder), []
    for fold, (first, last) in enumerate(folds, 1):
        work = named_path(spark, folder, f"backtest-{fold}")
        part = F.when(F.col("MONTH") < first, "train").otherwise("test")
        own = cleaned.where((F.col("MONTH") <= last) & F.col(schemas.LABEL).isNotNull()).withColumn(sm.SPLIT, part)
        prep = FeaturePreparation("B").fit(own.where(F.col(sm.SPLIT) == "train").drop(sm.SPLIT))
        prep.save(spark, f"{work}/preparation")
        encoded = persist(prep.encode(prep.transform(own), carry=(sm.SPLIT,)), spark, "encoded")
        scored = _fit_and_score(spark, work, encoded, prep.feature_columns())[2]
        test = scored.where(F.col(sm.SPLIT) == "test")
        test.write.mode("overwrite").parquet(f"{work}/scored_test_rows")
        label = F.col(schemas.LABEL)
        counts = scored.agg(F.count_if(F.col(sm.SPLIT) == "train"), F.count_if(F.col(sm.SPLIT) == "test"),
                            F.count_if((F.col(sm.SPLIT) == "test") & (label == 1))).first()
        grouped = test.select(F.lit("all").alias("g"), label.alias(mt.LABEL), "probability")
        auc, precision = mt.roc_auc(grouped, "g").first(), mt.average_precision(grouped, "g").first()
        rows.append((fold, first, last, *counts, auc and auc["roc_auc"], precision and precision["average_precision"]))
    return spark.createDataFrame(rows, "fold int, first_test_month int, last_test_month int, train_flights bigint, "
                                       "test_flights bigint, test_cancelled bigint, roc_auc double, average_precision double")


def train_resampled_model(spark: SparkSession, folder: str, sampler: str = "random",
                          leak_free: bool = False) -> DataFrame:
    """Oversampled training; evaluation on real train and test rows, then the
    test calibration curve. Options as in :func:`resampled_run`."""
    return _with_calibration(spark, resampled_run(spark, folder, sampler, leak_free).scored)


def _with_calibration(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Evaluation rows of both splits, then the points of the test calibration curve."""
    base = _evaluation(spark, scored)
    test = scored.where(F.col(sm.SPLIT) == "test").select(
        F.col(sm.SPLIT).alias("split"), F.col(schemas.LABEL).alias(mt.LABEL), "probability")
    cal = mt.calibration_curve(test, "split").collect()
    rows = []
    for r in cal:
        rows.append(("test", f"calibration_bin_{r['bin']}_score", None, r["mean_probability"]))
        rows.append(("test", f"calibration_bin_{r['bin']}_rate", None, r["fraction_positive"]))
    return base.unionByName(spark.createDataFrame(rows, base.schema))


def train_leak_free_models(spark: SparkSession, folder: str, methods: tuple = BALANCING_METHODS) -> DataFrame:
    """One classifier per balancing method on the same leak-free features, compared on the same real rows.

    All fitted state comes from train rows, and only rows that are fitted on are
    weighted or resampled. Each method's folder keeps its classifier, the
    preparation state and the scored train and test rows."""
    base = named_path(spark, folder, "leak_free_models")
    encoded = build_feature_table_leak_free(spark, folder, f"{base}/preparation")
    state, found = FeatureModel.load(spark, f"{base}/preparation"), None
    for method in methods:
        work = f"{base}/{method}"
        state.save(spark, f"{work}/preparation")
        scored = _fit_and_score(spark, work, encoded, state.feature_columns(), method)[2]
        scored.write.mode("overwrite").parquet(f"{work}/scored_rows")
        rows = _with_calibration(spark, scored).select(F.lit(method).alias("method"), "*")
        found = rows if found is None else found.unionByName(rows)
    return found
