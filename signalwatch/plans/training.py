"""Training, evaluation and scoring jobs.

The training workflow featurizes ``readings`` (with two seeded decoy
columns), weighs classes, ranks candidate features with a probe model on a
time-ordered 80/20 split, keeps the useful real features, tunes tree shapes
on expanding folds, refits the winner on all usable training rows, stores the
model with its manifest and evaluates it on ``holdout_readings``, whose
features are computed within that table alone.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.operators import features as feat
from signalwatch.operators import inject, metrics, model, tuning, validation
from signalwatch.sources import models as store
from signalwatch.sources.tables import active_session, read_table, work_path
from signalwatch.spec import CANDIDATE_FEATURES, REAL_FEATURES, SeriesSpec

SPEC = SeriesSpec()
PROBE = model.TreeParams(depth=4, l2_leaf_reg=6.0, min_leaf=10)


def training_features(spark: SparkSession, base_dir: str, seed: int = 1, spec: SeriesSpec = SPEC) -> DataFrame:
    """Candidate feature table of ``readings``: twelve features, two decoys, label."""
    feats = feat.rolling_features(read_table(spark, base_dir, "readings"), spec)
    return feat.add_noise_features(feats, seed)


def test_features(spark: SparkSession, base_dir: str, spec: SeriesSpec = SPEC) -> DataFrame:
    return feat.rolling_features(read_table(spark, base_dir, "holdout_readings"), spec)


# --- single fits -----------------------------------------------------------------


def train_classifier(train_feats: DataFrame, features: list[str] = REAL_FEATURES,
                     params: model.TreeParams = model.TreeParams(depth=4), trees: int = 100):
    """Fit class-weighted boosted trees on usable labelled rows."""
    rows = model.training_rows(train_feats, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return model.fit_trees(rows, features, params, trees)
    finally:
        rows.unpersist()


def train_classifier_job(spark: SparkSession, base_dir: str, trees: int = 100) -> DataFrame:
    """Fit on ``readings`` (stored with its manifest) and give every distinct
    held-out reading a probability."""
    fitted, _ = store.load_model(spark, stored_model(spark, base_dir, trees))
    scored = model.score(fitted, test_features(spark, base_dir))
    return scored.select("reading_id", "device_id", "probability")


def early_stopping_fit(split: DataFrame, features: list[str], params: model.TreeParams,
                       stopping: tuning.EarlyStopping = tuning.EarlyStopping()) -> DataFrame:
    """Tree count and metrics of a fit on the first 80% of the table, stopped by the rest.

    ``split`` is the table with ``is_validation`` (see ``validation.holdout_split``)."""
    role = F.when(F.col("is_validation"), "validate").otherwise("train")
    return model.stopped_fits(split.withColumns({"fold": F.lit(1), "role": role}), features, [params],
                              stopping.max_trees, stopping.patience)


def train_early_stopping_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trees chosen by validation average precision, with that best value."""
    split = validation.with_holdout(training_features(spark, base_dir), read_table(spark, base_dir, "readings"), SPEC)
    split = split.select("is_validation", model.LABEL, *REAL_FEATURES)
    # Read for its counts, its thresholds and the fit.
    split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        best = early_stopping_fit(split, REAL_FEATURES, model.TreeParams(depth=4)).first()
    finally:
        split.unpersist()
    return spark.createDataFrame([(best["trees"], best["average_precision"])], "trees int, validation_average_precision double")


def feature_importance(feats: DataFrame, candidates: list[str] = CANDIDATE_FEATURES,
                       stopping: tuning.EarlyStopping = tuning.EarlyStopping(max_trees=400), spec: SeriesSpec = SPEC) -> DataFrame:
    """Percent importance of each candidate in a probe model on the first 80% of the table.

    The rest decides when to stop; the probe is then fitted on all training rows."""
    split = validation.with_holdout(feats, feats, spec).select("is_validation", model.LABEL, *candidates).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trees = early_stopping_fit(split, candidates, PROBE, stopping).first()["trees"]
        return model.feature_importance(train_classifier(split.where(~F.col("is_validation")), candidates, PROBE, trees), candidates)
    finally:
        split.unpersist()


def inputs_version(spark: SparkSession, base_dir: str, *names: str) -> str:
    """Changes whenever a file of the named tables is added, removed or rewritten."""
    files = [read_table(spark, base_dir, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
             for name in names]
    seen = [f.agg(F.count("*"), F.bit_xor(F.xxhash64(*f.columns))).first() for f in files]
    return f"{os.path.abspath(base_dir)} {[tuple(s) for s in seen]}"


#: Results kept below are those of unchanged input files within one process.
_PROBED: dict[str, list] = {}


def probe_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importances of the probe model on ``base_dir``'s training table
    (fourteen small rows), computed once per process."""
    key = inputs_version(spark, base_dir, "readings")
    if key not in _PROBED:
        _PROBED[key] = feature_importance(training_features(spark, base_dir)).collect()
    return spark.createDataFrame(_PROBED[key], "feature string, ordinal int, importance double")


def feature_importance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fourteen candidates ranked by a probe model's percent importance."""
    return probe_importances(spark, base_dir)


def select_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates kept at 1% importance or more (or the top six)."""
    return model.select_features(probe_importances(spark, base_dir))


# --- folds and tuning ------------------------------------------------------------


def blocked_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training table with each reading's ``block`` of the expanding folds."""
    return validation.with_fold_blocks(training_features(spark, base_dir), read_table(spark, base_dir, "readings"), SPEC)


def cross_validate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanding-fold validation with early stopping, depth 4, min leaf 10."""
    out = tuning.cross_validate(blocked_training(spark, base_dir), REAL_FEATURES, PROBE)
    return out.select("fold", "n_train", "n_validate", "n_validate_positive",
                      "average_precision", "f1", "trees")


def cross_validate_fixed_trees_job(spark: SparkSession, base_dir: str, trees: int = 100) -> DataFrame:
    """Expanding folds with a scaler-plus-classifier unit and exactly ``trees`` rounds."""
    out = tuning.cross_validate(blocked_training(spark, base_dir), REAL_FEATURES, PROBE, stopping=None, trees=trees)
    return out.select("fold", "n_train", "n_validate", "average_precision", "f1")


# Tuning results are small (one row per candidate and fold) and deterministic
# for a folder of tables, so a process computes them once per folder.
_TUNED: dict[tuple, list] = {}


def tuned_folds(spark: SparkSession, base_dir: str, features: list[str] = REAL_FEATURES) -> DataFrame:
    """``tune`` over the training table of ``base_dir``, computed once per process."""
    key = (inputs_version(spark, base_dir, "readings"), tuple(features))
    if key not in _TUNED:
        _TUNED[key] = tuning.tune(blocked_training(spark, base_dir), list(features)).collect()
    schema = "candidate int, depth int, l2_leaf_reg double, min_leaf int, " + tuning.FOLD_SCHEMA
    return spark.createDataFrame(_TUNED[key], schema)


def tune_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four tree-shape candidates on five expanding folds."""
    out = tuned_folds(spark, base_dir)
    return out.select("candidate", "depth", "l2_leaf_reg", "min_leaf", "fold", "n_validate",
                      "average_precision", "f1", "trees")


def best_config_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tuned candidate with the best mean fold average precision."""
    return tuning.best_config(tuned_folds(spark, base_dir))


def cv_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold statistics of the settings that tuning chose, with the selected features."""
    selection = model.select_features(probe_importances(spark, base_dir))
    chosen = model.real_only(model.selected_names(selection)) or REAL_FEATURES
    best = tuning.params_of(best_config_job(spark, base_dir).first())
    return tuning.cv_report(tuning.cross_validate(blocked_training(spark, base_dir), chosen, best))


# --- the whole training workflow ---------------------------------------------------


@dataclass
class TrainingResult:
    summary: DataFrame
    model_dir: str
    output_dir: str


def fit_and_evaluate(train: DataFrame, test: DataFrame, output_dir: str, spec: SeriesSpec = SPEC,
                     min_trees: int = 100, importances: DataFrame | None = None,
                     tuned_for=None) -> TrainingResult:
    """Run the training workflow on two readings tables and write its outputs.

    Writes ``output_dir``: ``model`` (model and manifest), ``folds`` (the
    chosen candidate's fold metrics), ``fixed_tree_folds``, ``test_scores``
    and ``report`` (per-class report).  Returns a one-row summary.
    ``importances`` (of the probe model) and ``tuned_for`` (feature list to
    tuning rows) may supply results already computed for the same table.
    """
    spark = active_session()
    feats = feat.add_noise_features(feat.rolling_features(train, spec), 1).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if importances is None:
            importances = feature_importance(feats)
        selection = model.select_features(importances)
        chosen = model.real_only(model.selected_names(selection))
        if not chosen:
            chosen = model.real_only(
                [r["feature"] for r in selection.orderBy("rank").collect()]
            )[:6]
        blocked = validation.with_fold_blocks(feats, train, spec)
        if tuned_for is not None:
            tuned = tuned_for(chosen)
        else:
            tuned = tuning.tune(blocked, chosen).persist()
        best = tuning.best_config(tuned, min_trees).first()
        tuned.where(F.col("candidate") == F.lit(best["candidate"])).write.parquet(f"{output_dir}/folds")
        params = tuning.params_of(best)
        fixed = tuning.cross_validate(blocked, chosen, params, stopping=None, trees=int(best["trees"]))
        fixed.write.parquet(f"{output_dir}/fixed_tree_folds")
        final = train_classifier(feats, chosen, params, int(best["trees"]))
    finally:
        feats.unpersist()
    model_dir = f"{output_dir}/model"
    store.save_model(final, chosen, model_dir)
    scores = model.score(final, feat.rolling_features(test, spec)).select(
        "reading_id", "device_id", "ts", "is_anomaly", "probability"
    )
    scores.write.parquet(f"{output_dir}/test_scores")
    written = spark.read.parquet(f"{output_dir}/test_scores")
    metrics.classification_report(written).write.parquet(f"{output_dir}/report")
    row = evaluation_row(written)
    summary = spark.createDataFrame(
        [(chosen, int(best["candidate"]), int(best["trees"]), row["n"], row["n_positive"],
          row["tp"], row["fp"], row["fn"], row["f1"], row["average_precision"])],
        "selected_features array<string>, candidate int, trees int, n_test bigint, n_test_positive bigint, "
        "tp bigint, fp bigint, fn bigint, f1 double, average_precision double",
    )
    return TrainingResult(summary, model_dir, output_dir)


EVALUATION_SCHEMA = (
    "n bigint, n_positive bigint, tp bigint, fp bigint, fn bigint, precision double, recall double, "
    "f1 double, average_precision double"
)


def evaluation_row(scored: DataFrame, threshold: float = 0.5) -> dict:
    """Counts and metrics of a scored, labelled table (two small aggregates)."""
    ap = metrics.average_precision(scored).first()
    cm = metrics.confusion(scored, threshold=threshold).first()
    out = {"n": 0, "n_positive": 0, "average_precision": None}
    if ap is not None:
        out.update(n=int(ap["n"]), n_positive=int(ap["n_positive"]), average_precision=ap["average_precision"])
    for k in ("tp", "fp", "fn"):
        out[k] = int(cm[k]) if cm is not None else 0
    for k in ("precision", "recall", "f1"):
        out[k] = float(cm[k]) if cm is not None else 0.0
    return out


_TRAINED: dict[str, TrainingResult] = {}


def trained(spark: SparkSession, base_dir: str) -> TrainingResult:
    """The training workflow over ``base_dir``, run once per process; its
    outputs stay in their work folder."""
    key = inputs_version(spark, base_dir, "readings", "holdout_readings")
    if key not in _TRAINED:
        out = work_path(spark, "training")
        result = fit_and_evaluate(read_table(spark, base_dir, "readings"),
                                  read_table(spark, base_dir, "holdout_readings"), out,
                                  importances=probe_importances(spark, base_dir),
                                  tuned_for=lambda chosen: tuned_folds(spark, base_dir, chosen))
        summary = spark.createDataFrame(result.summary.collect(), result.summary.schema)
        _TRAINED[key] = TrainingResult(summary, result.model_dir, result.output_dir)
    return _TRAINED[key]


def fit_and_evaluate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole training job on ``readings``, evaluated on ``holdout_readings``."""
    return trained(spark, base_dir).summary


def save_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training workflow's stored model: its manifest read back."""
    result = trained(spark, base_dir)
    return spark.read.schema(store.MANIFEST_SCHEMA).json(f"{result.model_dir}/manifest")


# --- scoring with a stored model ------------------------------------------------------

_STORED: dict[str, str] = {}


def stored_model(spark: SparkSession, base_dir: str, trees: int = 100) -> str:
    """Location of a model trained on ``readings`` (all twelve features,
    depth 4) and stored with its manifest; trained once per session."""
    key = f"{inputs_version(spark, base_dir, 'readings')}:{trees}"
    path = _STORED.get(key)
    if path is None:
        path = work_path(spark, "model")
        fitted = train_classifier(training_features(spark, base_dir), REAL_FEATURES, model.TreeParams(depth=4), trees)
        store.save_model(fitted, REAL_FEATURES, path)
        _STORED[key] = path
    return path


def score_batch(readings: DataFrame, model_dir: str, spec: SeriesSpec = SPEC) -> DataFrame:
    """Score every distinct reading with a stored model: rolling features
    with the manifest's window, narrowed to its names; probability and the
    manifest-threshold prediction."""
    spark = active_session()
    fitted, manifest = store.load_model(spark, model_dir)
    feats = feat.rolling_features(readings, spec.with_window(manifest["window"]))
    scored = model.score(fitted, feats)
    return scored.withColumn(
        "prediction", (F.col("probability") >= F.lit(float(manifest["threshold"]))).cast("int")
    )


def score_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities and predictions for every held-out reading; scores are written."""
    path = stored_model(spark, base_dir)
    scored = score_batch(read_table(spark, base_dir, "holdout_readings"), path)
    out = work_path(spark, "scores")
    scored.select("reading_id", "device_id", "ts", "probability", "prediction").write.parquet(out)
    return spark.read.parquet(out)


def evaluate_holdout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and AP of a stored model on held-out readings."""
    path = stored_model(spark, base_dir)
    _, manifest = store.load_model(spark, path)
    scored = score_batch(read_table(spark, base_dir, "holdout_readings"), path)
    row = evaluation_row(scored, manifest["threshold"])
    names = [c.split()[0] for c in EVALUATION_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(row[c] for c in names)], EVALUATION_SCHEMA)


def score_latest(readings: DataFrame, model_dir: str, spec: SeriesSpec = SPEC) -> DataFrame:
    """Each device's newest reading with a stored model's probability and whether it alerts."""
    fitted, manifest = store.load_model(active_session(), model_dir)
    scored = model.score(fitted, feat.latest_features(readings, spec.with_window(manifest["window"])))
    alert = F.coalesce(F.col("probability") >= F.lit(float(manifest["threshold"])), F.lit(False))
    return scored.select("device_id", "reading_id", "ts", "probability", alert.alias("alert"))


def score_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk board: each device's newest held-out reading, its probability and alert."""
    return score_latest(read_table(spark, base_dir, "holdout_readings"), stored_model(spark, base_dir))


def backtest_injected(baseline: DataFrame, ramps: DataFrame, spikes: DataFrame, model_dir: str,
                      seed: int = 0, spec: SeriesSpec = SPEC) -> DataFrame:
    """Inject planned ramps then spikes into healthy readings, score the
    result, and report alerts per kind: 'spike', 'ramp' (labelled only by a
    ramp) and 'normal' (unlabelled, the false-alarm rate)."""
    spark = active_session()
    _, manifest = store.load_model(spark, model_dir)
    ramped = inject.inject_ramps(baseline, ramps, spec).withColumnRenamed("is_anomaly", "_ramp")
    cols = [c for c in ramped.columns if c != "pos"]
    spiked = inject.inject_spikes(ramped.select(*cols), spikes, seed, spec)
    kind = (
        F.when(F.col("n_spikes") > 0, F.lit("spike"))
        .when(F.col("_ramp") == 1, F.lit("ramp"))
        .otherwise(F.lit("normal"))
    )
    labelled = spiked.withColumn("kind", kind).drop("is_anomaly")
    scored = score_batch(labelled, model_dir, spec)
    alert = F.coalesce(F.col("probability") >= F.lit(float(manifest["threshold"])), F.lit(False))
    per_kind = scored.groupBy("kind").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(alert).alias("n_alerts"))
    kinds = spark.createDataFrame([("spike",), ("ramp",), ("normal",)], "kind string")
    out = kinds.join(per_kind, ["kind"], "left").select(
        "kind",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_alerts"), F.lit(0)).cast("long").alias("n_alerts"),
    )
    return out.withColumn("alert_rate", F.try_divide(F.col("n_alerts").cast("double"), F.col("n_rows").cast("double")))


def backtest_injected_job(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Alert rates of a stored model on healthy telemetry with planned faults."""
    path = stored_model(spark, base_dir)
    out = backtest_injected(read_table(spark, base_dir, "baseline_readings"),
                            read_table(spark, base_dir, "ramp_plan"),
                            read_table(spark, base_dir, "spike_plan"), path, seed)
    return out
