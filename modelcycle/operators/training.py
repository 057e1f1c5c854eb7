"""Regressor families, penalty conversions, cross-validation and selection.

MLlib averages the squared error and standardizes the label inside its
linear solver, so textbook penalties must be converted.  With ``n`` training
rows and ``sy`` the population sd of their labels:

* lasso ``(1/2n)·SSE + a·|b|₁``: ``regParam = a``, ``elasticNetParam = 1``;
* ridge ``SSE + a·|b|²``: ``regParam = a·sy/n``, ``elasticNetParam = 0``;
* elastic net ``(1/2n)·SSE + a·r·|b|₁ + (a/2)(1-r)·|b|²``:
  ``regParam = a·r + a·(1-r)·sy`` and ``elasticNetParam = a·r / regParam``.

Both ``n`` and ``sy`` differ per fold, so each fit converts for its own rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.regression import (DecisionTreeRegressor, LinearRegression, RandomForestRegressor)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from . import least_squares as ls
from .evaluation import regression_metrics
from .like_rows import SPREAD, STEPPED, WEIGHT, LikeRows

MAX_TREE_DEPTH = 30          # MLlib's limit; stands for "no depth limit"
# Tree training: node ids are cached (checkpointed under the shared folder)
# instead of re-derived each level.  Every running task takes this much memory
# for the nodes it splits, so an executor needs it once per core.
TREE_MEMORY_MB = 256
# Trees are fitted on this many rows as they are; more are summed up first.
TREE_ROWS = 100_000
LINEAR_FAMILIES = ("linear", "lasso", "ridge", "elastic_net")
LINEAR_TOL = 1e-12
LINEAR_MAX_ITER = 1000
# Normal equations take this many features at most; wider inputs are solved by iteration.
NORMAL_EQUATION_FEATURES = 4096
# Where several solutions fit equally well, a penalty this small picks the one with the least norm.
LEAST_NORM_PENALTY = 1e-10


@dataclass(frozen=True)
class Setting:
    """One hyper-parameter setting of a family."""
    family: str
    params: tuple = ()

    def as_dict(self) -> dict:
        return dict(self.params)


@dataclass
class FitResult:
    setting: Setting
    model: object
    metrics: dict = field(default_factory=dict)


def label_stats(df: DataFrame, label: str = "price") -> tuple[int, float]:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sy")).first()
    return int(row.n), float(row.sy or 0.0)


def vector_size(df: DataFrame, column: str) -> int:
    """The length of a vector column, from its metadata if that tells it."""
    known = df.schema[column].metadata.get("ml_attr", {}).get("num_attrs")
    if known is None:
        row = df.select(column).first()
        known = len(row[0]) if row else 0
    return int(known)


def linear_estimator(family: str, params: dict, n: int, sy: float, features: str = "features",
                     label: str = "price", size: int = 0) -> LinearRegression:
    """An MLlib linear regression whose objective equals the family's textbook one.

    ``size`` is the number of features, which decides how the fit is solved.
    """
    alpha = float(params.get("alpha", 0.0))
    if family == "linear" or alpha == 0:
        reg, en = LEAST_NORM_PENALTY * sy, 0.0
    elif family == "lasso":
        reg, en = alpha, 1.0
    elif family == "ridge":
        reg, en = alpha * sy / n, 0.0
    elif family == "elastic_net":
        r = float(params.get("l1_ratio", 0.5))
        reg = alpha * r + alpha * (1 - r) * sy
        en = alpha * r / reg if reg else 0.0
    else:
        raise ValueError(family)
    return LinearRegression(featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=en,
                            standardization=False, fitIntercept=True,
                            solver="normal" if size <= NORMAL_EQUATION_FEATURES else "l-bfgs",
                            tol=LINEAR_TOL, maxIter=LINEAR_MAX_ITER)


def estimator(setting: Setting, n: int, sy: float, features: str = "features", label: str = "price",
              seed: int = 42, size: int = 0):
    p = setting.as_dict()
    if setting.family in LINEAR_FAMILIES:
        return linear_estimator(setting.family, p, n, sy, features, label, size)
    if setting.family == "decision_tree":
        return DecisionTreeRegressor(featuresCol=features, labelCol=label,
                                     maxDepth=min(int(p.get("max_depth", 5)), MAX_TREE_DEPTH), seed=seed,
                                     maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True)
    if setting.family == "random_forest":
        depth = p.get("max_depth")
        return RandomForestRegressor(featuresCol=features, labelCol=label,
                                     numTrees=int(p.get("n_estimators", 100)),
                                     maxDepth=MAX_TREE_DEPTH if depth is None else min(int(depth), MAX_TREE_DEPTH),
                                     featureSubsetStrategy="all", seed=seed,
                                     maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True)
    raise ValueError(setting.family)


def fit(setting: Setting, train: DataFrame | LikeRows, features: str = "features", label: str = "price"):
    """Fit one setting on ``train`` (penalties converted for its rows; trees have none).

    Only trees take rows that are summed up; their model then is a pipeline
    that ends with the trees.
    """
    if isinstance(train, LikeRows):
        ensure_checkpoint_dir(train.rows.sparkSession)
        trees = estimator(setting, 0, 0.0, STEPPED, label).setWeightCol(WEIGHT).fit(train.rows)
        return PipelineModel(stages=[*train.stages, trees])
    ensure_checkpoint_dir(train.sparkSession)
    if setting.family not in LINEAR_FAMILIES:
        return estimator(setting, 0, 0.0, features, label).fit(train)
    n, sy = label_stats(train, label)
    return estimator(setting, n, sy, features, label, size=vector_size(train, features)).fit(train)


def regressor(model):
    """The fitted regressor itself, without stages before it."""
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def evaluate(model, df: DataFrame, label: str = "price") -> dict:
    scored = model.transform(df)
    row = regression_metrics(scored, label=label).first()
    return row.asDict()


def squared_error(model, rows: DataFrame | LikeRows, label: str = "price") -> dict:
    """The ``mse`` and ``r2`` of :func:`evaluate`.

    Trees give all rows of a group the same prediction, so where rows are
    summed up, the groups tell the error of every row behind them.
    """
    if not isinstance(rows, LikeRows):
        return evaluate(model, rows, label)
    weight, mean = F.col(WEIGHT), rows.rows.agg(F.sum(F.col(WEIGHT) * F.col(label)) / F.sum(WEIGHT)).first()[0]
    about = lambda centre: F.sum(weight * ((F.col(label) - centre) ** 2 + F.col(SPREAD))) / F.sum(weight)
    mse, variance = regressor(model).transform(rows.rows).agg(about(F.col("prediction")), about(F.lit(mean))).first()
    return {"mse": mse, "r2": 1 - mse / variance if variance else None}


# The model search: families in order, with the settings each one tries.
SEARCH_GRID = (
    ("linear", [()]),
    ("lasso", [(("alpha", a),) for a in (0.1, 1.0, 10.0)]),
    ("ridge", [(("alpha", a),) for a in (0.1, 1.0, 10.0)]),
    ("decision_tree", [(("max_depth", d),) for d in (5, 10, 15)]),
    ("random_forest", [(("n_estimators", t), ("max_depth", d)) for t in (50, 100) for d in (5, 10)]),
)


def cross_validate(settings: list[Setting], data: DataFrame | LikeRows, folds: int = 3, fold_col: str = "fold",
                   features: str = "features", label: str = "price", parallelism: int = 8) -> list[tuple]:
    """Mean held-out MSE of each setting over the folds: ``[(setting, cv_mse), ...]``.

    The fits are independent Spark jobs; a thread pool submits several at
    once so small folds keep the cluster busy.
    """
    jobs = [(s, k) for s in settings for k in range(folds)]

    def run(job):
        s, k = job
        model = fit(s, data.where(F.col(fold_col) != k), features, label)
        return s, squared_error(model, data.where(F.col(fold_col) == k), label)["mse"]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, jobs))
    out = []
    for s in settings:
        mses = [m for t, m in results if t == s]
        out.append((s, sum(mses) / len(mses)))
    return out


def solve_linear(setting: Setting, moments: ls.Moments, standardize: bool = False):
    """Intercept and coefficients of a linear family's setting."""
    p = setting.as_dict()
    alpha, share = float(p.get("alpha", 0.0)), float(p.get("l1_ratio", 0.5))
    lasso = {"lasso": alpha, "elastic_net": alpha * share}.get(setting.family, 0.0)
    ridge = {"ridge": alpha / max(moments.rows, 1), "elastic_net": alpha * (1 - share)}.get(setting.family, 0.0)
    return ls.solve(moments, lasso=lasso, ridge=ridge, standardize=standardize)


def cross_validate_linear(settings: list[Setting], folds: dict[int, ls.Moments]) -> list[tuple]:
    """What :func:`cross_validate` returns, for linear families, from the moments of each fold."""
    out = []
    for setting in settings:
        errors = []
        for held, moments in folds.items():
            rest = sum((m for k, m in folds.items() if k != held), ls.Moments(0, 0 * moments.sums, 0 * moments.products))
            errors.append(ls.mean_squared_error(moments, *solve_linear(setting, rest)))
        out.append((setting, sum(errors) / len(errors)))
    return out


def choose(cv: list[tuple]) -> Setting:
    """Lowest CV MSE; ties go to the earlier setting in the grid."""
    best = min(range(len(cv)), key=lambda i: (cv[i][1], i))
    return cv[best][0]


def default_params(model) -> dict[str, str]:
    """Every parameter of a fitted MLlib model as text."""
    model, out = regressor(model), {}
    for p in model.params:
        if model.isDefined(p):
            out[p.name] = str(model.getOrDefault(p))
    return out


def compare_runs(runs: DataFrame, metric: str = "test_r2", higher_is_better: bool = True) -> DataFrame:
    """The best run by one metric of the runs' ``metrics`` map: ``family, metric, value``.

    Ties go to the earlier run in the search order when ``runs`` carries an
    ``order`` column, else to the smaller family name.
    """
    value = F.col("metrics").getItem(metric)
    scored = runs.select("family", value.alias("value"),
                         (F.col("order") if "order" in runs.columns else F.lit(0)).alias("_order"))
    scored = scored.where(F.col("value").isNotNull())
    key = F.struct((F.col("value") if higher_is_better else -F.col("value")).alias("v"),
                   (-F.col("_order")).alias("o"))
    best = scored.agg(F.max_by(F.struct("family", "value"), key).alias("b"))
    return best.select(F.col("b.family").alias("family"), F.lit(metric).alias("metric"),
                       F.col("b.value").alias("value"))
