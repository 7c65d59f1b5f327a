"""Model code paths on the smallest scale, with small configurations."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import trees
from riskloom.operators.ensembles import TreeSettings, fit_ensembles
from riskloom.operators.evaluation import classification_metrics
from riskloom.operators.models import (
    ModelConfig, assemble, cross_validate, fit, fold_metrics, grid_scores, predict,
)
from riskloom.operators.trees import Trees
from riskloom.plans import jobs
from riskloom.plans import training as T


@pytest.fixture(scope="module")
def prepared(spark):
    from tests.conftest import data_root
    d = os.path.join(data_root(), "sf0.001")
    return jobs.ensure_prepared(spark, d), d


def _macro_f1(df):
    return classification_metrics(df.withColumn("g", F.lit(1)), ["g"], "label", "class_index").first()["f1_macro"]


def test_search_marks_best_per_family(spark, prepared):
    p, _ = prepared
    configs = [ModelConfig("rfc", 10, 4, candidate_id=1), ModelConfig("rfc", 10, 2, candidate_id=2),
               ModelConfig("xgb", 3, 2, learning_rate=0.3, class_weight=None, candidate_id=3)]
    store = tempfile.mkdtemp(prefix="riskloom-grid-") + "/scores"
    scores = T.search(p, configs, folds=3, store=store)
    assert all(0 <= s <= 1 for s in scores)
    assert T.search(p, configs, folds=3, store=store) == scores
    best = T.best_per_family(configs, scores)
    assert set(best) == {"rfc", "xgb"}
    assert best["xgb"][0].candidate_id == 3


def test_shared_fits_score_like_separate_ones(spark, prepared):
    """A candidate's score from the fit that it shares with others is that of a fit of its own."""
    p, _ = prepared
    folded = T.unshuffled_folds(T.training_table(p), 3)
    configs = [ModelConfig("rfc", n, depth, split, candidate_id=n) for n, depth, split in ((7, 3, 2), (15, None, 5), (15, 2, 5), (30, None, 2))]
    configs += [ModelConfig(family, n, depth, class_weight=None, learning_rate=0.2, candidate_id=n)
                for family in ("xgb", "lgbm") for n, depth in ((4, 3), (9, 3), (6, 5))]
    scores = grid_scores(folded, configs)
    for config, score in zip(configs, scores):
        alone = fold_metrics(cross_validate(folded, config)).agg(F.avg("f1_macro")).first()[0]
        assert abs(alone - score) < 1e-12, config


@pytest.mark.parametrize("config", [ModelConfig("rfc", 12, None), ModelConfig("xgb", 12, 4, class_weight=None)], ids=["forest", "booster"])
def test_first_trees_are_the_smaller_ensemble(prepared, config):
    p, _ = prepared
    train = T.training_table(p)
    large, small = (fit(train, replace(config, n_estimators=n)).trees for n in (12, 5))
    first = large.cut(5 + (config.family != "rfc"))
    assert all(np.array_equal(a, b) for a, b in zip(vars(first).values(), vars(small).values()))


@pytest.mark.parametrize("boosted", [False, True], ids=["forest", "booster"])
def test_trees_in_turn_learn_from_all_rows(prepared, boosted):
    """Rows beyond one block are not left out, and later blocks are learned where earlier trees are wrong."""
    p, _ = prepared
    train = T.training_table(p)
    total = train.count()
    settings = TreeSettings(12, boosted, depth=4, rate=0.3)
    grown = Trees.of(fit_ensembles(train, [settings], block_rows=total // 4 + 1))
    learned = grown.rows[grown.roots][boosted:]
    assert learned[::3].sum() == total and max(learned) < total / 2
    x, label = (np.array(c) for c in zip(*((r.features.toArray(), r.label) for r in train.collect())))
    right = [np.mean(t.argmax(axis=1) == label) for t in grown.totals(x, [1 + boosted, 12 + boosted])]
    assert right[1] > right[0]


def test_a_shallow_forest_is_the_top_of_a_deep_one(prepared):
    p, _ = prepared
    train = T.training_table(p)
    deep, shallow = (fit(train, ModelConfig("rfc", 10, depth)).trees for depth in (None, 3))
    x = np.array([r.features.toArray() for r in train.select("features").limit(200).collect()])
    for trees in (deep.cut(10, depth=3), shallow):
        assert np.array_equal(next(trees.totals(x, [10])), next(deep.totals(x, [10], depth=3)))


def test_scoring_takes_a_forest_in_slices(prepared, monkeypatch):
    """No tree comes to the driver, tasks pack one at once, and all of them are counted."""
    p, _ = prepared
    test, model = assemble(p.split("test"), p.features), fit(T.training_table(p), ModelConfig("rfc", 6, None))
    whole, taken, read = model.trees, [], trees.Trees.of
    monkeypatch.setattr(trees, "SLICE_NODES", 1)
    monkeypatch.setattr(trees.Trees, "of", staticmethod(lambda nodes: taken.append(read(nodes)) or taken[-1]))
    rows = predict(model, test).select("features", "probabilities").collect()
    assert taken == []
    assert [len(t.roots) for t in trees.read_packed(model._packed)] == [1] * 6
    want = next(whole.totals(np.array([r.features.toArray() for r in rows]), [6]))
    assert np.allclose([r.probabilities for r in rows], want / 6, rtol=0, atol=1e-12)


def test_class_weights_change_a_booster(spark, prepared):
    """Rows of a rare class count more, so it is predicted more often."""
    p, _ = prepared
    train = T.training_table(p)
    rare = train.groupBy("label").count().orderBy("count").first()["label"]
    plain, weighted = (predict(fit(train, ModelConfig("lgbm", 15, 3, class_weight=w)), train).where(F.col("class_index") == rare).count()
                       for w in (None, "balanced"))
    assert weighted > plain


def test_evaluation_report_laws(spark, prepared):
    p, _ = prepared
    report, cv, _ = T.evaluate(p, ModelConfig("rfc", 10, 4))
    rows = {r["Metric"]: r for r in report.collect()}
    assert list(rows) == ["Accuracy", "Precision (Macro)", "Recall (Macro)", "F1 Macro", "F1 Micro"]
    for r in rows.values():
        assert 0 <= r["cv_mean"] <= 1 and 0 <= r["test"] <= 1 and r["cv_std"] >= 0
    for col in ("cv_mean", "cv_std", "test"):
        assert rows["F1 Micro"][col] == rows["Accuracy"][col]
    assert cv.count() == 5


def test_copies_score_alike(spark, prepared):
    p, _ = prepared
    model, _ = T.fit_and_predict(p, ModelConfig("rfc", 10, 4))
    out = predict(model, assemble(p.split(), p.features)).select("row_id", "class_index", "probabilities")
    per_row = out.groupBy("row_id").agg(F.countDistinct("class_index", "probabilities").alias("k"))
    assert per_row.where(F.col("k") > 1).count() == 0
    assert out.count() == p.split().count()
