"""Numeric repair of the delivered records, driven by per-column recipes.

A recipe is a list of steps per output column. Steps are either projections
(parse, mask, floor, cap, constant fill), statistics (fences, medians, group
medians) or the neighbour fill. The executor advances all columns together and
groups the work into few jobs: one aggregate per round of statistics for all
columns that need one, and one shared fill pass (one shuffle, one sort) for all
columns that reach a fill. Each statistic sees its column as it is at that step.

The fitted numbers are returned as a :class:`RepairState`, which can be saved,
reloaded and applied to new records, and which the outlier audit reads.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import (
    digits_to_number, history_months, parse_number, present, replace_sentinel,
)
from riskloom.operators import stats
from riskloom.operators.fill import fill_neighbours
from riskloom.workspace import artifact_path, materialize


@dataclass(frozen=True)
class Step:
    op: str
    args: tuple = ()


def parse(src=None):
    return Step("parse", (src,))


def parse_digits(src=None):
    return Step("digits", (src,))


def parse_history(src="Credit_History_Age"):
    return Step("history", (src,))


def mask_outside(lo=None, hi=None):
    """Values below ``lo`` or above ``hi`` become NULL."""
    return Step("mask", (lo, hi))


def floor(value=0.0):
    """Values below ``value`` become ``value``; NULL stays NULL."""
    return Step("floor", (value,))


def cap(value):
    """Values above ``value`` become ``value``; NULL stays NULL."""
    return Step("cap", (value,))


def constant(value=0.0):
    """Remaining NULLs become ``value``."""
    return Step("const", (value,))


FILL = Step("fill")                        # forward per customer, then backward
FORWARD = Step("forward")                  # forward per customer only
FILL_WITHIN = Step("fill_within")          # forward, then backward, both per customer
MEDIAN = Step("median")                    # NULLs take the column median
FENCE_MASK = Step("fence_mask")            # values above the IQR fence become NULL
FENCE_CAP = Step("fence_cap")              # values above the IQR fence become the fence
AUDIT_FENCE = Step("audit_fence")          # fence recorded for the audit only
FENCE_KEEP = Step("fence_keep")            # fence recorded now, used by CAP_AT_KEPT later
CAP_AT_KEPT = Step("cap_at_kept")
ZERO_OUTSIDE_FENCE = Step("zero_outside")  # keep 0 <= v <= fence, anything else 0


def group_median(group: str):
    """NULLs take the median of their group (a working column such as ``_occ_raw``)."""
    return Step("group_median", (group,))


_STAT_OPS = {"fence_mask", "fence_cap", "audit_fence", "fence_keep", "zero_outside",
             "median", "group_median"}
_FILL_OPS = {"fill", "forward", "fill_within"}

# Working group columns the recipes can refer to.
RAW_OCCUPATION = "_occ_raw"          # Occupation text as delivered; the sentinel is a group
CLEAN_OCCUPATION = "_occ_clean"      # sentinel and missing become 'Unknown'
OCCUPATION_SENTINEL = "_______"

NUMERIC_COLUMNS = (
    "Age", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts",
    "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Delay_from_due_date",
    "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Num_Credit_Inquiries",
    "Outstanding_Debt", "Credit_Utilization_Ratio", "Total_EMI_per_month",
    "Amount_invested_monthly", "Monthly_Balance", "Credit_History_Age_Months",
)

# The training pipeline's recipe.
TRAINING_RECIPE = {
    "Age": [parse(), mask_outside(18, 100), FILL, MEDIAN],
    "Annual_Income": [parse(), mask_outside(None, 300000), FENCE_MASK, group_median(RAW_OCCUPATION)],
    "Monthly_Inhand_Salary": [parse(), FILL, group_median(RAW_OCCUPATION), FENCE_CAP],
    "Num_Bank_Accounts": [parse()],
    "Num_Credit_Card": [parse(), AUDIT_FENCE, mask_outside(None, 12), FILL, MEDIAN, cap(11.0)],
    "Interest_Rate": [parse(), FENCE_MASK, FILL, MEDIAN],
    "Num_of_Loan": [parse(), floor(), FILL, constant(), FENCE_CAP],
    "Delay_from_due_date": [parse(), floor(), FILL, MEDIAN],
    "Num_of_Delayed_Payment": [parse_digits(), floor(), FILL, constant(), FENCE_CAP],
    "Changed_Credit_Limit": [parse(), FILL, MEDIAN, floor()],
    "Num_Credit_Inquiries": [parse(), floor(), FILL, constant(), FENCE_CAP],
    "Outstanding_Debt": [parse(), floor(), FILL, constant()],
    "Credit_Utilization_Ratio": [parse()],
    "Total_EMI_per_month": [parse()],
    "Amount_invested_monthly": [parse(), floor(), FILL, constant()],
    "Monthly_Balance": [parse(), floor(), FILL, constant()],
    "Credit_History_Age_Months": [parse_history(), floor(), FILL, MEDIAN],
}

# The exploration notebook's variant: other medians, fill order, groups and
# treatment of inquiries.
EXPLORATORY_RECIPE = {
    **TRAINING_RECIPE,
    "Age": [parse(), mask_outside(18, 100), FILL],
    "Annual_Income": [parse(), FENCE_MASK, group_median(CLEAN_OCCUPATION)],
    "Interest_Rate": [parse(), FENCE_MASK, FILL],
    "Monthly_Inhand_Salary": [parse(), FENCE_KEEP, FILL, group_median(CLEAN_OCCUPATION), CAP_AT_KEPT],
    "Num_Credit_Card": [parse(), AUDIT_FENCE, mask_outside(None, 12), FILL, MEDIAN],
    "Num_of_Loan": [parse(), floor(), constant(), FENCE_CAP],
    "Num_of_Delayed_Payment": [parse_digits(), floor(), constant(), FENCE_CAP],
    "Num_Credit_Inquiries": [parse(), ZERO_OUTSIDE_FENCE],
    "Credit_History_Age_Months": [parse_history(), floor(), FILL, constant()],
}

# The training recipe without values that wander from one customer's records into another's.
WITHIN_CUSTOMER_RECIPE = {c: [FILL_WITHIN if s is FILL else s for s in steps]
                          for c, steps in TRAINING_RECIPE.items()}

# Columns whose repaired value the outlier audit compares with a fitted fence.
AUDITED_COLUMNS = (
    "Annual_Income", "Interest_Rate", "Monthly_Inhand_Salary", "Num_Credit_Card",
    "Num_of_Loan", "Num_of_Delayed_Payment", "Num_Credit_Inquiries",
)


@dataclass
class RepairState:
    """Numbers fitted by a repair run; JSON-serialisable."""

    fences: dict = field(default_factory=dict)          # column -> [q1, q3, fence]
    audit_fences: dict = field(default_factory=dict)    # column -> [q1, q3, fence]
    medians: dict = field(default_factory=dict)         # column -> median
    group_medians: dict = field(default_factory=dict)   # column -> {group: median}
    group_tables: dict = field(default_factory=dict)    # column -> table of the medians of very many groups

    def fence_of(self, column: str):
        if column in self.audit_fences:
            return self.audit_fences[column][2]
        if column in self.fences:
            return self.fences[column][2]
        return None

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "RepairState":
        return cls(**json.loads(text))


def _source_expr(step: Step, column: str) -> Column:
    src = step.args[0] if step.args and step.args[0] else column
    if step.op == "parse":
        return parse_number(src)  # no spelling of a missing value is a number
    if step.op == "digits":
        return digits_to_number(src)
    if step.op == "history":
        return history_months(src).cast("double")
    raise ValueError(f"recipe for {column} must start with a parse step, not {step.op}")


def _project(step: Step, c: Column, column: str, state: RepairState) -> Column | None:
    """Apply a projection step, or return None when the step is not a projection."""
    if step.op == "mask":
        lo, hi = step.args
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= F.lit(float(lo)))
        if hi is not None:
            cond = cond & (c <= F.lit(float(hi)))
        return F.when(cond, c)
    if step.op == "floor":
        v = float(step.args[0])
        return F.when(c < F.lit(v), F.lit(v)).otherwise(c)
    if step.op == "cap":
        v = float(step.args[0])
        return F.when(c > F.lit(v), F.lit(v)).otherwise(c)
    if step.op == "const":
        return F.coalesce(c, F.lit(float(step.args[0])))
    if step.op == "cap_at_kept":
        fence = state.fences[column][2]
        return c if fence is None else F.when(c > F.lit(fence), F.lit(fence)).otherwise(c)
    return None


def _apply_stat(step: Step, c: Column, column: str, state: RepairState) -> Column:
    if step.op in ("fence_mask", "fence_cap", "zero_outside"):
        fence = state.fences[column][2]
        if fence is None:  # a column without any value
            return F.coalesce(c, F.lit(0.0)) if step.op == "zero_outside" else c
        f = F.lit(fence)
        if step.op == "fence_mask":
            return F.when(c <= f, c)
        if step.op == "fence_cap":
            return F.when(c > f, f).otherwise(c)
        return F.when((c >= 0) & (c <= f), c).otherwise(F.lit(0.0))
    if step.op == "median":
        m = state.medians.get(column)
        return c if m is None else F.coalesce(c, F.lit(float(m)))
    return c  # audit_fence and fence_keep only record a number


def repair(df: DataFrame, recipe: dict, key: str = "Customer_ID", order: str = "row_id",
           keep=(), state: RepairState | None = None, exact: bool = True):
    """Run ``recipe`` on raw records; returns ``(repaired, state)``.

    ``keep`` lists input columns carried through unchanged (``order`` always is).
    With a fitted ``state`` the statistics are reused instead of learned, which
    is how new records are repaired with the numbers of a training run; the
    neighbour fills still use the new records' own neighbours.
    """
    fitting = state is None
    state = state or RepairState()
    columns = list(recipe)
    carry = [order] + [c for c in keep if c != order]
    work = df.select(
        *[F.col(c) for c in dict.fromkeys(carry + [key])],
        present("Occupation").alias(RAW_OCCUPATION),
        replace_sentinel("Occupation", OCCUPATION_SENTINEL).alias(CLEAN_OCCUPATION),
        *[_source_expr(recipe[c][0], c).alias(c) for c in columns],
    )
    # Statistics rounds and the fill each read the working table; parse the
    # text once and read narrow numbers from then on.
    work = materialize(work, "parsed")
    base_cols = [c for c in work.columns if c not in columns]
    exprs = {c: F.col(c) for c in columns}
    pos = {c: 1 for c in columns}

    while True:
        for c in columns:
            while pos[c] < len(recipe[c]):
                projected = _project(recipe[c][pos[c]], exprs[c], c, state)
                if projected is None:
                    break
                exprs[c] = projected
                pos[c] += 1
        pending = {c: recipe[c][pos[c]] for c in columns if pos[c] < len(recipe[c])}
        if not pending:
            break
        stat_cols = [c for c, s in pending.items() if s.op in _STAT_OPS]
        if stat_cols and any(s.op in _FILL_OPS for s in pending.values()):
            # A statistic that no later fill depends on can wait for the round
            # after the fill, where it shares a job with the others.
            if not any(any(st.op in _FILL_OPS for st in recipe[c][pos[c]:]) for c in stat_cols):
                stat_cols = []
        work = work.select(*base_cols, *[exprs[c].alias(c) for c in columns])
        exprs = {c: F.col(c) for c in columns}
        if stat_cols:
            if fitting:
                _fit_stats(work, {c: pending[c] for c in stat_cols}, state, exact)
            updates = {}
            for c in stat_cols:
                step = pending[c]
                if step.op == "group_median":
                    continue
                updates[c] = _apply_stat(step, F.col(c), c, state)
            if updates:
                work = work.withColumns(updates)
            for group in {pending[c].args[0] for c in stat_cols if pending[c].op == "group_median"}:
                group_cols = [c for c in stat_cols
                              if pending[c].op == "group_median" and pending[c].args[0] == group]
                for path in {state.group_tables.get(c) for c in group_cols}:
                    cols = [c for c in group_cols if state.group_tables.get(c) == path]
                    fitted = df.sparkSession.read.parquet(path) if path else {c: state.group_medians.get(c, {}) for c in cols}
                    work = stats.fill_from_groups(work, group, fitted, cols)
            for c in stat_cols:
                pos[c] += 1
            continue
        fill_cols = [c for c, s in pending.items() if s.op == "fill"]
        fwd_cols = [c for c, s in pending.items() if s.op == "forward"]
        own_cols = [c for c, s in pending.items() if s.op == "fill_within"]
        if fill_cols:
            work = fill_neighbours(work, fill_cols, key=key, order=order)
        if fwd_cols:
            work = fill_neighbours(work, fwd_cols, key=key, order=order, backward=False)
        if own_cols:
            # Written once: the medians and fences after the fill read it several times.
            work = materialize(fill_neighbours(work, own_cols, key=key, order=order, within_key=True), "fill")
        for c in fill_cols + fwd_cols + own_cols:
            pos[c] += 1

    out = work.select(*carry, *[exprs[c].alias(c) for c in columns])
    return out, state


def _fit_stats(work: DataFrame, steps: dict, state: RepairState, exact: bool) -> None:
    """Learn the statistics of ``steps`` into ``state``.

    Medians of more groups than a text should hold are written as a table, which the state names.
    """
    fence_cols = {c: F.col(c) for c, s in steps.items()
                  if s.op in ("fence_mask", "fence_cap", "fence_keep", "zero_outside", "audit_fence")}
    median_cols = {c: F.col(c) for c, s in steps.items() if s.op == "median"}
    probs = [0.25, 0.75, 0.5]
    q = (stats.exact_quantiles if exact else stats.approx_quantiles)(
        work, {**{f"f_{c}": e for c, e in fence_cols.items()},
               **{f"m_{c}": e for c, e in median_cols.items()}}, probs)
    for c in fence_cols:
        q1, q3 = q[f"f_{c}"][0], q[f"f_{c}"][1]
        target = state.audit_fences if steps[c].op == "audit_fence" else state.fences
        target[c] = [q1, q3, stats.upper_fence(q1, q3)]
    for c in median_cols:
        state.medians[c] = q[f"m_{c}"][2]
    groups = {}
    for c, s in steps.items():
        if s.op == "group_median":
            groups.setdefault(s.args[0], []).append(c)
    for group, cols in groups.items():
        fitted = stats.group_medians(work, group, {c: F.col(c) for c in cols})
        if isinstance(fitted, DataFrame):
            path = artifact_path(work.sparkSession, "group-medians", uuid.uuid4().hex)
            fitted.write.parquet(path)
            state.group_tables |= dict.fromkeys(cols, path)
            continue
        for c in cols:
            state.group_medians[c] = fitted[c]


def repair_training(df: DataFrame, columns=None, keep=(), state=None):
    """The training recipe, for all numeric columns or the named ones."""
    recipe = {c: TRAINING_RECIPE[c] for c in (columns or TRAINING_RECIPE)}
    return repair(df, recipe, keep=keep, state=state)


def repair_exploratory(df: DataFrame, columns=None, keep=(), state=None):
    """The exploration notebook's recipe, for all numeric columns or the named ones."""
    recipe = {c: EXPLORATORY_RECIPE[c] for c in (columns or EXPLORATORY_RECIPE)}
    return repair(df, recipe, keep=keep, state=state)


def repair_within_customers(df: DataFrame, columns=None, keep=(), state=None):
    """The training recipe with neighbour fills that never leave the customer's own records."""
    recipe = {c: WITHIN_CUSTOMER_RECIPE[c] for c in (columns or WITHIN_CUSTOMER_RECIPE)}
    return repair(df, recipe, keep=keep, state=state)


def repair_single_rows(df: DataFrame, state: RepairState, group: Column, keep=(), recipe=None) -> DataFrame:
    """Repair typed rows that have no neighbours, such as scoring requests, by a fitted state.

    Each column of ``recipe`` (the training recipe by default) starts from its number in
    ``df`` and takes its steps but for the neighbour fills. Fences and medians are those of
    ``state``; ``group`` is the row's group among the fitted group medians, and a row of
    an unknown group keeps its gap. A projection: no row influences another.
    """
    repaired = {}
    for column, steps in (recipe or TRAINING_RECIPE).items():
        value = F.col(column)
        for step in steps[1:]:
            if step.op in _FILL_OPS:
                continue
            if step.op == "group_median":
                if column not in state.group_medians:
                    raise ValueError(f"the fitted state holds no group medians of {column}")
                value = F.coalesce(value, stats.lookup(group, state.group_medians[column]))
                continue
            projected = _project(step, value, column, state)
            value = _apply_stat(step, value, column, state) if projected is None else projected
        repaired[column] = value.cast("double")
    return df.select(*keep, *[e.alias(c) for c, e in repaired.items()])


def outlier_audit(repaired: DataFrame, state: RepairState, columns=AUDITED_COLUMNS) -> DataFrame:
    """Per audited column: its fitted fence and the repaired rows still above it.

    A column without values has no fence and no row above it."""
    cols = [c for c in columns if c in repaired.columns]
    fences = {c: F.lit(state.fence_of(c)).cast("double") for c in cols}
    counts = repaired.agg(*[F.count_if(F.col(c) > fences[c]).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column_name"), fences[c].alias("upper_fence"),
                     F.col(c).cast("long").alias("rows_above")) for c in cols]
    return counts.select(F.inline(F.array(*rows)))
