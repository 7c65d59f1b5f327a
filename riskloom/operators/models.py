"""Tree-ensemble classifiers, their cross-validation and the search of a tuning grid.

The families are a random forest with class weights (``rfc``), boosted trees limited in depth (``xgb``) and
boosted trees limited to 31 leaves of at least 20 rows (``lgbm``).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.ensembles import TreeSettings, fit_ensembles, matrix
from riskloom.operators.evaluation import CLASSES, classification_metrics, metrics_from_cells
from riskloom.operators.trees import Trees, pack_for_scoring, read_packed
from riskloom.workspace import materialize

FAMILIES = ("rfc", "xgb", "lgbm")
MAX_TREE_DEPTH = 30          # stands in for "unlimited"
MAX_LEAVES = 31              # of a leaf-bounded tree
LEAF_MIN_ROWS = 20


@dataclass(frozen=True)
class ModelConfig:
    """One candidate: family and hyperparameters (a tuning-grid row)."""

    family: str
    n_estimators: int = 200
    max_depth: int | None = None
    min_samples_split: int | None = None
    class_weight: str | None = "balanced"
    learning_rate: float | None = None
    seed: int = 42
    candidate_id: int | None = None

    def to_dict(self) -> dict:
        return dict(self.__dict__)


def config_from_row(row) -> ModelConfig:
    d = row.asDict() if hasattr(row, "asDict") else dict(row)
    family = d["model_family"]
    if family not in FAMILIES:
        raise ValueError(f"unknown model family {family!r}; expected one of {FAMILIES}")
    return ModelConfig(family=family, n_estimators=int(d["n_estimators"]),
                       max_depth=d.get("max_depth"), min_samples_split=d.get("min_samples_split"),
                       class_weight=d.get("class_weight"), learning_rate=d.get("learning_rate"),
                       candidate_id=d.get("candidate_id"))


def assemble(df: DataFrame, features, output: str = "features") -> DataFrame:
    """The standardised features as one vector; a missing one takes 0, the training mean."""
    df = df.fillna(0.0, subset=list(features))
    return VectorAssembler(inputCols=list(features), outputCol=output,
                           handleInvalid="error").transform(df)


def class_shares(totals: np.ndarray, kind: str) -> np.ndarray:
    """Class probabilities from the summed values of all trees: votes of a forest, log-odds of a booster."""
    if kind == "boosted":
        totals = np.exp(totals - totals.max(axis=1, keepdims=True))
    return totals / totals.sum(axis=1, keepdims=True)


@dataclass
class EnsembleModel:
    """A fitted forest or booster: a written table of nodes.

    Deep forests have millions of nodes, so tasks save the table, pack it for scoring and read it when they score."""

    nodes: DataFrame
    kind: str

    @property
    def trees(self) -> Trees:
        """The whole model in memory, for looking into small ones."""
        return Trees.of(self.nodes)

    @cached_property
    def _packed(self) -> list[str]:
        return pack_for_scoring(self.nodes)

    def predict(self, df: DataFrame) -> DataFrame:
        """The rows with the column ``probabilities``, in class order."""
        files, kind = self._packed, self.kind

        @F.pandas_udf("array<double>")
        def probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            parts = None
            for rows in batches:
                if not len(rows):
                    yield pd.Series([])
                    continue
                parts = parts or read_packed(files)
                x = np.stack(rows)
                totals = np.zeros((len(x), parts[0].values.shape[1]))
                for part in parts:
                    part.add_to(totals, x)
                yield pd.Series(list(class_shares(totals, kind)))

        return df.withColumn("probabilities", probabilities(vector_to_array("features")))

    def save(self, path: str) -> None:
        self.nodes.write.mode("overwrite").parquet(path)


def load_classifier(path: str, kind: str) -> EnsembleModel:
    if kind not in ("forest", "boosted"):
        raise ValueError(f"unknown model kind {kind!r}")
    return EnsembleModel(SparkSession.active().read.parquet(path), kind)


def with_prediction(df: DataFrame) -> DataFrame:
    """class_index = position of the largest probability (first on ties)."""
    p = F.col("probabilities")
    best = F.array_position(p, F.array_max(p)) - 1
    return df.withColumn("class_index", best.cast("int"))


def tree_settings(config: ModelConfig, without_fold: int | None = None) -> TreeSettings:
    """How to grow a candidate's trees. ``min_samples_split`` of a forest is applied to the grown trees."""
    if config.family not in FAMILIES:
        raise ValueError(f"unknown model family {config.family!r}; expected one of {FAMILIES}")
    leaf_bound = config.family == "lgbm"
    default_depth = 6 if config.family == "xgb" else MAX_TREE_DEPTH
    return TreeSettings(
        trees=int(config.n_estimators), boosted=config.family != "rfc", rate=float(config.learning_rate or 0.1),
        depth=default_depth if config.max_depth is None else int(config.max_depth),
        leaves=MAX_LEAVES if leaf_bound else None, leaf_rows=LEAF_MIN_ROWS if leaf_bound else 1,
        balanced=config.class_weight is not None, without_fold=without_fold, seed=config.seed)


def _model(nodes: DataFrame, config: ModelConfig) -> EnsembleModel:
    """The model of a written node table; nodes of a forest with too few rows become leaves."""
    nodes = nodes.drop("model")
    if config.family == "rfc":
        feature = F.when(F.col("rows") < (config.min_samples_split or 0), -1).otherwise(F.col("feature"))
        return EnsembleModel(nodes.withColumn("feature", feature), "forest")
    return EnsembleModel(nodes, "boosted")


def fit(train: DataFrame, config: ModelConfig) -> EnsembleModel:
    """Fit one candidate on an assembled table (``row_id``, ``features``, ``label``)."""
    return fit_all(train, [config])[0]


def predict(model: EnsembleModel, df: DataFrame) -> DataFrame:
    """The rows with ``probabilities`` and ``class_index``."""
    return with_prediction(model.predict(df))


def fit_all(train: DataFrame, configs: list[ModelConfig]) -> list[EnsembleModel]:
    """Fit several candidates on the same rows at once."""
    nodes = materialize(fit_ensembles(train, [tree_settings(c) for c in configs]), "models")
    return [_model(nodes.where(F.col("model") == k), c) for k, c in enumerate(configs)]


def cross_validate(data: DataFrame, config: ModelConfig) -> DataFrame:
    """Refit on all folds but one and predict that one, for every ``fold``; returns the
    held-out predictions of all folds (``fold``, ``label``, ``class_index``, ...). All folds are fitted at once."""
    folds = sorted(r[0] for r in data.select("fold").distinct().collect())
    nodes = materialize(fit_ensembles(data, [tree_settings(config, f) for f in folds]), "fold-models")
    parts = [predict(_model(nodes.where(F.col("model") == k), config), data.where(F.col("fold") == f)) for k, f in enumerate(folds)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_metrics(predictions: DataFrame, fold_col: str = "fold", label: str = "label") -> DataFrame:
    return classification_metrics(predictions, [fold_col], true_col=label, pred_col="class_index")


def shared_fit(config: ModelConfig) -> ModelConfig:
    """The fit that also holds this candidate, but for its number of trees.

    A forest's shallower trees, and those that leave small nodes whole, are parts of its deepest ones."""
    if config.family == "rfc":
        config = replace(config, max_depth=None, min_samples_split=None,
                         class_weight=config.class_weight and "balanced")
    return replace(config, n_estimators=0, candidate_id=None)


def grid_scores(data: DataFrame, configs: list[ModelConfig]) -> list[float]:
    """Mean held-out macro-F1 over the folds for each candidate.

    Candidates that differ in the number of trees share one fit, and so do all forests with the same weights."""
    folds = sorted(r[0] for r in data.select("fold").distinct().collect())
    shared: dict[ModelConfig, list[int]] = {}
    for k, config in enumerate(configs):
        shared.setdefault(shared_fit(config), []).append(k)
    for members in shared.values():
        members.sort(key=lambda k: configs[k].n_estimators)
    fits = [(fold, members, replace(common, n_estimators=configs[members[-1]].n_estimators))
            for fold in folds for common, members in shared.items()]
    nodes = materialize(fit_ensembles(data, [tree_settings(c, fold) for fold, _, c in fits], fewest=min(c.n_estimators for c in configs)),
                        "search-models")
    cells = None
    for fold in folds:
        mine = [k for k, f in enumerate(fits) if f[0] == fold]
        table = nodes.where(F.col("model").isin(mine)).toArrow()
        models = [(fits[k][1], Trees.of(table.filter(pc.equal(table["model"], k)))) for k in mine]
        part = _held_out_cells(data.where(F.col("fold") == fold), models, configs)
        cells = part if cells is None else cells.unionAll(part)
    names = [c for c in cells.columns if c.startswith("cell_")]
    summed = cells.groupBy("candidate", "fold").agg(*[F.sum(c).alias(c) for c in names])
    means = metrics_from_cells(summed, ["candidate", "fold"]).groupBy("candidate").agg(F.avg("f1_macro")).collect()
    return [mean for _, mean in sorted(map(tuple, means))]


def _held_out_cells(rows: DataFrame, models: list[tuple[list[int], Trees]], configs: list[ModelConfig]) -> DataFrame:
    """The confusion cells of each candidate over ``rows``, in parts that add up."""
    held = rows.sparkSession.sparkContext.broadcast(models)
    names = [f"cell_{t}_{p}" for t in CLASSES for p in CLASSES]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, label, counts = matrix(batch.column(0)), batch.column(1).to_numpy(), []
            for members, trees in held.value:
                boosted = configs[members[0]].family != "rfc"
                for cut in {(None, 0) if boosted else (configs[k].max_depth, configs[k].min_samples_split or 0) for k in members}:
                    same = [k for k in members if boosted or (configs[k].max_depth, configs[k].min_samples_split or 0) == cut]
                    # A booster begins with a tree of the classes' shares.
                    totals = trees.totals(x, [configs[k].n_estimators + boosted for k in same], *cut)
                    counts += [(k, *np.bincount(label * len(CLASSES) + t.argmax(axis=1), minlength=len(names))) for k, t in zip(same, totals)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*counts)] + [
                pa.array([batch.column(2)[0].as_py()] * len(counts), pa.int32())], ["candidate", *names, "fold"])

    return rows.select(vector_to_array("features"), F.col("label").cast("int"), F.col("fold").cast("int")).mapInArrow(
        score, f"candidate long, {', '.join(f'{n} long' for n in names)}, fold int")


def describe(config: ModelConfig) -> str:
    return json.dumps(config.to_dict(), sort_keys=True)
