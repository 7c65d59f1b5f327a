"""Classification evaluation over any table of true and predicted classes.

A group (run, family, split or fold) is reduced by one aggregate to a wide row
of the nine confusion cells; every metric is then a projection of that row, so
there is no join and zero cells come for free. Macro averages run over the
classes that occur among the group's true or predicted classes; 0/0 is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.encoding import CLASS_NAMES, label_code

CLASSES = (0, 1, 2)
METRIC_NAMES = ("Accuracy", "Precision (Macro)", "Recall (Macro)", "F1 Macro", "F1 Micro")
METRIC_COLUMNS = ("accuracy", "precision_macro", "recall_macro", "f1_macro", "f1_micro")


def _cell(t: int, p: int) -> str:
    return f"cell_{t}_{p}"


def confusion_cells(df: DataFrame, group_cols, true_col: str = "true_class",
                    pred_col: str = "predicted_class") -> DataFrame:
    """One row per group with ``cell_t_p`` counts for every class pair."""
    return df.groupBy(*group_cols).agg(*[
        F.count_if((F.col(true_col) == t) & (F.col(pred_col) == p)).cast("long").alias(_cell(t, p))
        for t in CLASSES for p in CLASSES])


def _div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _per_class():
    out = {}
    for c in CLASSES:
        tp = F.col(_cell(c, c))
        support = sum((F.col(_cell(c, p)) for p in CLASSES), F.lit(0))
        predicted = sum((F.col(_cell(t, c)) for t in CLASSES), F.lit(0))
        precision = _div(tp, predicted)
        recall = _div(tp, support)
        f1 = _div(2 * precision * recall, precision + recall)
        occurs = (support + predicted) > 0
        out[c] = dict(tp=tp, support=support, predicted=predicted, precision=precision,
                      recall=recall, f1=f1, occurs=occurs)
    return out


def _macro(pc, metric: str) -> Column:
    num = sum((F.when(pc[c]["occurs"], pc[c][metric]).otherwise(0.0) for c in CLASSES), F.lit(0.0))
    den = sum((pc[c]["occurs"].cast("double") for c in CLASSES), F.lit(0.0))
    return _div(num, den)


def metrics_from_cells(cells: DataFrame, group_cols) -> DataFrame:
    """accuracy, precision_macro, recall_macro, f1_macro, f1_micro per group."""
    pc = _per_class()
    total = sum((F.col(_cell(t, p)) for t in CLASSES for p in CLASSES), F.lit(0))
    correct = sum((pc[c]["tp"] for c in CLASSES), F.lit(0))
    accuracy = _div(correct, total)
    return cells.select(*group_cols, accuracy.alias("accuracy"),
                        _macro(pc, "precision").alias("precision_macro"),
                        _macro(pc, "recall").alias("recall_macro"),
                        _macro(pc, "f1").alias("f1_macro"),
                        accuracy.alias("f1_micro"))


def classification_metrics(df: DataFrame, group_cols, true_col: str = "true_class",
                           pred_col: str = "predicted_class") -> DataFrame:
    return metrics_from_cells(confusion_cells(df, group_cols, true_col, pred_col), group_cols)


def confusion_matrix(df: DataFrame, group_cols, true_col: str = "true_class",
                     pred_col: str = "predicted_class") -> DataFrame:
    """Nine rows per group: (true_class, predicted_class, count), zeros included."""
    cells = confusion_cells(df, group_cols, true_col, pred_col)
    rows = [F.struct(F.lit(t).alias("true_class"), F.lit(p).alias("predicted_class"),
                     F.col(_cell(t, p)).alias("count")) for t in CLASSES for p in CLASSES]
    return cells.select(*group_cols, F.inline(F.array(*rows)))


def classification_report(df: DataFrame, group_cols, true_col: str = "true_class",
                          pred_col: str = "predicted_class") -> DataFrame:
    """Per group: one row per occurring class, then accuracy, macro and weighted averages."""
    cells = confusion_cells(df, group_cols, true_col, pred_col)
    pc = _per_class()
    total = sum((pc[c]["support"] for c in CLASSES), F.lit(0))
    accuracy = _div(sum((pc[c]["tp"] for c in CLASSES), F.lit(0)), total)

    def weighted(metric):
        return _div(sum((pc[c][metric] * pc[c]["support"] for c in CLASSES), F.lit(0.0)), total)

    def row(label, p, r, f, s, keep=F.lit(True)):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"), keep.alias("_keep"))

    rows = [row(CLASS_NAMES[c], pc[c]["precision"], pc[c]["recall"], pc[c]["f1"],
                pc[c]["support"], pc[c]["occurs"]) for c in CLASSES]
    rows += [row("accuracy", F.lit(None), F.lit(None), accuracy, total),
             row("macro avg", _macro(pc, "precision"), _macro(pc, "recall"), _macro(pc, "f1"), total),
             row("weighted avg", weighted("precision"), weighted("recall"), weighted("f1"), total)]
    out = cells.select(*group_cols, F.inline(F.filter(F.array(*rows), lambda s: s["_keep"])))
    return out.drop("_keep")


def cv_summary(metrics: DataFrame, group_cols, fold_col: str = "fold") -> DataFrame:
    """Per group and metric: mean and population deviation over the folds, and the
    holdout value (the row whose fold is NULL)."""
    rows = [F.struct(F.lit(name).alias("Metric"), F.col(col).alias("value"))
            for name, col in zip(METRIC_NAMES, METRIC_COLUMNS)]
    long = metrics.select(*group_cols, fold_col, F.inline(F.array(*rows)))
    in_cv = F.col(fold_col).isNotNull()
    return long.groupBy(*group_cols, "Metric").agg(
        F.avg(F.when(in_cv, F.col("value"))).alias("cv_mean"),
        F.stddev_pop(F.when(in_cv, F.col("value"))).alias("cv_std"),
        F.max(F.when(~in_cv, F.col("value"))).alias("test"))


def labelled_predictions(predictions: DataFrame, records: DataFrame) -> DataFrame:
    """Stored predictions (retried copies once) beside the record's true class.

    Adds ``true_class`` (NULL without a record), ``predicted_class`` and ``split``
    ('test' for a holdout prediction, 'cv' for an out-of-fold one).
    """
    truth = (records.select("row_id", label_code("Credit_Score").alias("true_class"))
             .dropDuplicates(["row_id"]))
    # Retried copies of a prediction share its row_id, so de-duplicating after
    # the join on row_id reuses the join's partitioning: one shuffle of the
    # predictions instead of two.
    joined = predictions.join(truth, "row_id", "left").dropDuplicates(["row_id", "prediction_id"])
    return joined.withColumns({
        "predicted_class": F.col("class_index"),
        "split": F.when(F.col("fold").isNull(), F.lit("test")).otherwise(F.lit("cv")),
    })
