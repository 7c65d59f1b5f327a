"""Training, evaluation, tuning and selection of the credit-score classifiers.

The prepared training set (cleaned, encoded, split 80/20 by class, standardised
with training statistics) is written once per input, partitioned by split, and
every fit reads its split from there (partition pruning).
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.evaluation import METRIC_COLUMNS, METRIC_NAMES, classification_metrics
from riskloom.operators.models import (
    FAMILIES, ModelConfig, assemble, config_from_row, cross_validate, describe, fit, fit_all, fold_metrics,
    grid_scores, predict,
)
from riskloom.operators.encoders import fit_standardizer, standardize
from riskloom.operators.sampling import group_folds, stratified_folds
from riskloom.plans.features import FeatureSpec, encode_features, prepare_training_set
from riskloom.sources.models import save_bundle
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.splits import read_splits, write_splits
from riskloom.workspace import materialize

DEFAULT_FOREST = ModelConfig("rfc", n_estimators=200, max_depth=None, min_samples_split=2,
                             class_weight="balanced")
DEFAULT_DEPTHWISE = ModelConfig("xgb", n_estimators=200, max_depth=6, learning_rate=0.1,
                                class_weight=None)
DEFAULT_LEAFBOUND = ModelConfig("lgbm", n_estimators=200, max_depth=None, learning_rate=0.1,
                                class_weight=None)
FOLDS = 5
SEED = 42


def _read_json_text(spark: SparkSession, path: str):
    return json.loads(spark.read.text(path).first()["value"])


def _write_json_text(spark: SparkSession, path: str, value) -> None:
    spark.createDataFrame([(json.dumps(value, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class PreparedSet:
    """The written training set: splits folder, scaler statistics, feature spec."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.splits_path = f"{root}/splits"
        self.scaler = {c: tuple(v) for c, v in _read_json_text(spark, f"{root}/scaler").items()}
        self.spec = FeatureSpec.from_json(json.dumps(_read_json_text(spark, f"{root}/spec")))

    @property
    def features(self):
        return self.spec.features

    def split(self, name: str | None = None) -> DataFrame:
        return read_splits(self.spark, self.splits_path, self.features, name)


def write_prepared(cleaned: DataFrame, root: str, test_size: float = 0.2, seed: int = SEED) -> None:
    """Encode, split, standardise and write; the scaler and spec go beside the splits."""
    spark = cleaned.sparkSession
    encoded, spec = encode_features(cleaned)
    prepared, scaler = prepare_training_set(encoded, spec, test_size, seed)
    write_splits(prepared, f"{root}/splits")
    _write_json_text(spark, f"{root}/scaler", {c: list(v) for c, v in scaler.items()})
    _write_json_text(spark, f"{root}/spec", json.loads(spec.to_json()))
    _write_json_text(spark, f"{root}/_DONE", {"test_size": test_size, "seed": seed})


def load_prepared(spark: SparkSession, root: str) -> PreparedSet:
    return PreparedSet(spark, root)


def prepared_exists(spark: SparkSession, root: str) -> bool:
    return _exists(spark, f"{root}/_DONE")


def training_table(prepared: PreparedSet, split: str = "train") -> DataFrame:
    """Assembled rows of one split. Not cached: its vectors take several times the space of the written split,
    from which binning picks its rows before they are assembled."""
    return assemble(prepared.split(split), prepared.features).select("row_id", "label", "features")


def fit_and_predict(prepared: PreparedSet, config: ModelConfig):
    """Fit on the training split, predict the test split: (model, predictions)."""
    train = training_table(prepared, "train")
    model = fit(train, config)
    test = assemble(prepared.split("test"), prepared.features)
    preds = predict(model, test).select("row_id", "label", "class_index", "probabilities")
    return model, preds


def save_model(prepared: PreparedSet, model, path: str, config: ModelConfig, extra=None) -> None:
    meta = {"kind": model.kind, "config": config.to_dict(), **(extra or {})}
    save_bundle(prepared.spark, path, model, prepared.scaler, prepared.spec, meta)


def publish(prepared: PreparedSet, registry: ModelRegistry, model, config: ModelConfig, extra: dict) -> int:
    """Save a model with the scaler and features of its training set as a new version."""
    return registry.publish(model, prepared.scaler, prepared.spec, {"kind": model.kind, "config": config.to_dict(), **extra})


def unseen_group_quality(encoded: DataFrame, group: str, config: ModelConfig, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Quality of a model on groups of rows that it has not seen, for each fold of whole groups.

    ``encoded`` has row_id, label, the group and the features. Each fold is predicted by a model fitted on the others and
    standardised with their statistics."""
    folded = materialize(group_folds(encoded, group, folds, seed), "group-folds")
    features = [c for c in encoded.columns if c not in ("row_id", "label", group)]
    parts = None
    for fold in range(folds):
        scaled = assemble(standardize(folded, fit_standardizer(folded.where(F.col("fold") != fold), features)), features)
        model = fit(scaled.where(F.col("fold") != fold), config)
        part = predict(model, scaled.where(F.col("fold") == fold)).select("fold", group, "label", "class_index")
        parts = part if parts is None else parts.unionAll(part)
    parts = materialize(parts, "unseen-predictions")
    poor = F.col("label") == 0
    counts = parts.groupBy("fold").agg(
        F.count_distinct(group).alias("customers"), F.count("*").alias("records"),
        F.try_divide(F.count_if(poor & (F.col("class_index") != 0)).cast("double"), F.count_if(poor).cast("double")).alias("poor_miss_rate"))
    return counts.join(fold_metrics(parts), "fold").select("fold", "customers", "records", "accuracy", "f1_macro", "poor_miss_rate")


def cv_fold_metrics(prepared: PreparedSet, config: ModelConfig, folds: int = FOLDS,
                    seed: int = SEED) -> DataFrame:
    """Metrics of each shuffled stratified fold of the training rows, the model
    refitted on the other folds."""
    train = training_table(prepared, "train")
    folded = stratified_folds(train, "label", folds, seed).persist(StorageLevel.MEMORY_AND_DISK)
    metrics = materialize(fold_metrics(cross_validate(folded, config)), "fold-metrics")
    folded.unpersist()
    return metrics


def evaluate(prepared: PreparedSet, config: ModelConfig, model=None, folds: int = FOLDS,
             seed: int = SEED, cv: DataFrame | None = None):
    """Five-metric report: mean and population deviation over shuffled stratified
    folds of the training rows (refitted per fold, or ``cv`` when given), and
    the holdout value of ``model`` (fitted on all training rows when not given)."""
    if config is None:
        raise ValueError("no model given to evaluate")
    train = training_table(prepared, "train")
    cv = (cv if cv is not None else cv_fold_metrics(prepared, config, folds, seed)).persist()
    if model is None:
        model = fit(train, config)
    test = predict(model, assemble(prepared.split("test"), prepared.features))
    holdout = classification_metrics(test.withColumn("_all", F.lit(1)), ["_all"], "label", "class_index")
    cv_row = cv.agg(*[F.avg(c).alias(f"m_{c}") for c in METRIC_COLUMNS],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in METRIC_COLUMNS]).first()
    test_row = holdout.first()
    rows = [(name, float(cv_row[f"m_{c}"]), float(cv_row[f"s_{c}"]), float(test_row[c]))
            for name, c in zip(METRIC_NAMES, METRIC_COLUMNS)]
    report = prepared.spark.createDataFrame(rows, "Metric string, cv_mean double, cv_std double, test double")
    return report, cv, model


def unshuffled_folds(train: DataFrame, folds: int = FOLDS) -> DataFrame:
    return stratified_folds(train, "label", folds, seed=None)


def search(prepared: PreparedSet, configs, folds: int = FOLDS, store: str | None = None):
    """Mean cross-validated macro-F1 of every candidate over unshuffled stratified folds.

    With ``store`` (a folder), scores are written and read back on a rerun; only new candidates are fitted."""
    spark = prepared.spark
    done = {}
    if store is not None and _exists(spark, store):
        done = {r["key"]: r["score"] for r in spark.read.json(store).collect()}
    todo = [c for c in configs if describe(c) not in done]
    if todo:
        folded = unshuffled_folds(training_table(prepared, "train"), folds).persist(StorageLevel.MEMORY_AND_DISK)
        fresh = {describe(c): s for c, s in zip(todo, grid_scores(folded, todo))}
        folded.unpersist()
        done.update(fresh)
        if store is not None:
            spark.createDataFrame(list(fresh.items()), "key string, score double").coalesce(1).write.mode("append").json(store)
    return [done[describe(c)] for c in configs]


def grid_configs(grid: DataFrame):
    """Candidates of a tuning-grid table; an unknown family fails here."""
    return [config_from_row(r) for r in grid.orderBy("candidate_id").collect()]


def best_per_family(configs, scores) -> dict:
    """Highest mean macro-F1 per family, ties to the smallest candidate id."""
    best = {}
    for cfg, s in zip(configs, scores):
        cur = best.get(cfg.family)
        if cur is None or s > cur[1] or (s == cur[1] and cfg.candidate_id < cur[0].candidate_id):
            best[cfg.family] = (cfg, s)
    return best


def pick_winner(cv_f1: dict) -> str:
    """Highest cross-validated macro-F1; a missing family scores -1; ties go to
    rfc, then xgb, then lgbm."""
    scores = {f: cv_f1.get(f, -1.0) for f in FAMILIES}
    return max(FAMILIES, key=lambda f: (scores[f], -FAMILIES.index(f)))
