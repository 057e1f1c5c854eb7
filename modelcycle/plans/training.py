"""Training jobs: encoding, splits, fits, the model search, the candidate and validation.

Training data is the cleaned output of the newest raw listing version.  It
is cleaned once per job and cached; every fit reads the cached encoded
frame.  Fitted models are saved as MLlib ``PipelineModel`` folders (encoder
and regressor together) under the shared work folder, next to their
feature manifest and metadata, and are reused by the scoring jobs when the
cleaned input's fingerprint matches.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import logging
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as cl
from ..operators import features as ft
from ..operators import least_squares as ls
from ..operators import training as tr
from ..operators import versions as vs
from ..operators.evaluation import regression_metrics, residuals
from ..operators.like_rows import LikeRows, like_rows
from ..operators.profiling import fingerprint, profile
from ..session import DEFAULT_AS_OF, data_work_dir, full_path, materialize, to_utc
from ..sources.sink import append_new
from ..sources.tables import Tables, table_path
from .listings import latest_source_key, listing_version, version_number

log = logging.getLogger(__name__)

CANDIDATE_ROTATION = ("ridge_tuned", "elastic_net", "random_forest", "ridge_no_scale")
FAMILY_ORDER = [f for f, _ in tr.SEARCH_GRID]


@dataclass
class Prepared:
    """Cleaned, encoded and split training data of one listing version."""
    spark: SparkSession
    data_dir: str
    source_key: str
    clean: DataFrame
    vocab: list
    encoder: PipelineModel
    encoded: DataFrame
    fingerprint: str
    rows: int

    @property
    def dataset_version(self) -> int | None:
        return version_number(self.source_key)

    def train(self) -> DataFrame:
        return self.encoded.where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.encoded.where(F.col("split") == "test")

    def feature_names(self) -> list[str]:
        return list(ft.NUMERIC_FEATURES) + list(self.vocab)

    @cached_property
    def fold_moments(self) -> dict[int, ls.Moments]:
        """All that linear fits need to know about each fold of the training rows, from one pass over them."""
        return ls.category_moments(self.train(), ft.NUMERIC_FEATURES, ft.location_key(), self.vocab, "price", "fold")

    @cached_property
    def tree_rows(self) -> DataFrame | LikeRows:
        """The training rows as trees are fitted on them: summed up if they are many."""
        train = self.train()
        if train.count() <= tr.TREE_ROWS:
            return train
        return like_rows(train, ft.NUMERIC_FEATURES, "features", len(self.feature_names()), "price", "fold", tr.TREE_ROWS)

    def release(self) -> None:
        """Drop the cached rows."""
        summed_up = self.__dict__.get("tree_rows")
        for rows in (self.clean, self.encoded, *([summed_up.rows] if isinstance(summed_up, LikeRows) else [])):
            rows.unpersist()

    def moments(self) -> ls.Moments:
        """The moments of all training rows."""
        size = len(self.feature_names()) + 1
        return sum(self.fold_moments.values(), ls.Moments(0, np.zeros(size), np.zeros((size, size))))


_PREPARED: dict = {}
_LOCK = threading.Lock()


def table_state(spark: SparkSession, data_dir: str) -> int | None:
    """A number that changes with the files of the listings table; no column is read for it."""
    files = spark.read.parquet(table_path(data_dir, "raw_listings")).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return files.distinct().agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]


def prepare(spark: SparkSession, data_dir: str, source_key: str | None = None) -> Prepared:
    """Clean, encode, split and cache one version of the listings.

    A session keeps the result until the table's files change.
    """
    raw = Tables(spark, data_dir).raw_listings()
    key = source_key or latest_source_key(raw)
    memo, state = (id(spark), full_path(data_dir), key), table_state(spark, data_dir)
    with _LOCK:
        known_state, known = _PREPARED.get(memo, (None, None))
    if known and known_state == state:
        return known
    if known:  # Spark would take the old rows for the new ones
        known.release()
    clean = cl.clean(listing_version(spark, data_dir, key)).cache()
    fp = fingerprint(clean).first()
    vocab = ft.vocabulary(clean)
    encoder = ft.fit_encoder(clean, vocab)
    encoded = ft.encoded_columns(encoder.transform(clean))
    encoded = ft.with_fold(ft.with_split(encoded)).cache()
    prepared = Prepared(spark, data_dir, key, clean, vocab, encoder, encoded, fp.fingerprint, fp.rows)
    with _LOCK:
        _PREPARED[memo] = (state, prepared)
    return prepared


def registry_root(spark: SparkSession, data_dir: str) -> str:
    """Where models trained from the tables under ``data_dir`` are stored."""
    return data_work_dir(spark, data_dir)


# ---------------------------------------------------------------- features

def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings as ``[total_sqft, bath, bhk, indicator per known location]``."""
    p = prepare(spark, data_dir)
    return ft.as_array(p.encoded).select("location", "price", "features")


def location_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered feature manifest: numeric features, then known locations."""
    return ft.manifest_frame(spark, prepare(spark, data_dir).vocab)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = ft.SPLIT_SEED,
                     test_percent: int = ft.TEST_PERCENT) -> DataFrame:
    """The split of every distinct listing id by a seeded hash."""
    ids = Tables(spark, data_dir).raw_listings().select("listing_id").distinct()
    return ft.with_split(ids, seed, test_percent).select("listing_id", "bucket", "split")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features standardized with the training split's mean and population sd."""
    p = prepare(spark, data_dir)
    cols = list(ft.NUMERIC_FEATURES)
    stats = ft.population_scale_stats(p.train(), cols)
    return ft.scale_columns(p.encoded, stats).select(
        "split", *[f"z_{c}" for c in cols], "price")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and missing values per column of the raw listings."""
    return profile(Tables(spark, data_dir).raw_listings())


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """An order-independent content fingerprint of the raw listings."""
    return fingerprint(Tables(spark, data_dir).raw_listings())


# ---------------------------------------------------------------- linear fits

def _coefficient_rows(p: Prepared, setting: tr.Setting, extra=(), standardize: bool = False) -> list:
    intercept, coefficients = tr.solve_linear(setting, p.moments(), standardize)
    return [(*extra, n, float(c)) for n, c in zip([*p.feature_names(), "intercept"], [*coefficients, intercept], strict=True)]


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares on the training split: one coefficient per feature and the intercept."""
    rows = _coefficient_rows(prepare(spark, data_dir), tr.Setting("linear"))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _penalised(spark, data_dir, family, alphas):
    p = prepare(spark, data_dir)
    rows = [row for a in alphas for row in _coefficient_rows(p, tr.Setting(family, (("alpha", a),)), (float(a),))]
    return spark.createDataFrame(rows, "alpha double, feature string, coefficient double")


def fit_lasso(spark: SparkSession, data_dir: str, alphas=(0.1, 1.0, 10.0)) -> DataFrame:
    """L1-penalised least squares for each alpha."""
    return _penalised(spark, data_dir, "lasso", alphas)


def fit_ridge(spark: SparkSession, data_dir: str, alphas=(0.1, 1.0, 10.0)) -> DataFrame:
    """L2-penalised least squares for each alpha."""
    return _penalised(spark, data_dir, "ridge", alphas)


def scaled_training(p: Prepared):
    """The encoded frame with a ``scaled`` vector (training mean and population sd)."""
    train = p.train()
    scaler = ft.vector_scaler(train, train.count())
    return scaler, scaler.transform(p.encoded)


def fit_elastic_net(spark: SparkSession, data_dir: str, alpha: float = 0.1, l1_ratio: float = 0.5) -> DataFrame:
    """The candidate elastic net on standardized features, coefficients on that scale."""
    setting = tr.Setting("elastic_net", (("alpha", alpha), ("l1_ratio", l1_ratio)))
    return spark.createDataFrame(_coefficient_rows(prepare(spark, data_dir), setting, standardize=True),
                                 "feature string, coefficient double")


# ---------------------------------------------------------------- trees

def _tree_rows(p: Prepared, settings) -> list:
    """Fit the settings concurrently (independent Spark jobs) and summarise each tree model."""
    rows_to_fit = p.tree_rows
    with ThreadPoolExecutor(max_workers=max(1, len(settings))) as pool:
        models = list(pool.map(lambda s: tr.fit(s, rows_to_fit), settings))
    rows = []
    for s, model in zip(settings, models):
        m = tr.evaluate(model, p.test())
        params, model = s.as_dict(), tr.regressor(model)
        if s.family == "decision_tree":
            nodes, depth, trees = model.numNodes, model.depth, 1
        else:
            nodes = sum(t.numNodes for t in model.trees)
            depth = max(t.depth for t in model.trees)
            trees = model.getNumTrees
        rows.append((s.family, int(params.get("n_estimators", 1)),
                     params.get("max_depth"), int(trees), int(nodes), int(depth),
                     m["mse"], m["rmse"], m["mae"], m["r2"]))
    return rows


_TREE_SCHEMA = ("family string, n_estimators int, max_depth int, trees int, total_nodes int, depth int, "
                "test_mse double, test_rmse double, test_mae double, test_r2 double")


def fit_decision_tree(spark: SparkSession, data_dir: str, depths=(5, 10, 15)) -> DataFrame:
    """Variance-split regression trees of each depth with their size and test error."""
    p = prepare(spark, data_dir)
    settings = [tr.Setting("decision_tree", (("max_depth", d),)) for d in depths]
    return spark.createDataFrame(_tree_rows(p, settings), _TREE_SCHEMA)


def fit_random_forest(spark: SparkSession, data_dir: str, trees=(50, 100), depths=(5, 10, None)) -> DataFrame:
    """Bagged regression forests of each size and depth (None: no depth limit)."""
    p = prepare(spark, data_dir)
    settings = [tr.Setting("random_forest", (("n_estimators", t), ("max_depth", d)))
                for t in trees for d in depths]
    return spark.createDataFrame(_tree_rows(p, settings), _TREE_SCHEMA)


def grid_search_cv(spark: SparkSession, data_dir: str, families=("lasso", "ridge"),
                   alphas=(0.1, 1.0, 10.0)) -> DataFrame:
    """Three-fold cross-validated MSE per penalty; the lowest is chosen (smaller alpha on ties)."""
    p = prepare(spark, data_dir)
    rows = []
    for family in families:
        settings = [tr.Setting(family, (("alpha", float(a)),)) for a in sorted(alphas)]
        cv = tr.cross_validate_linear(settings, p.fold_moments)
        best = tr.choose(cv)
        rows += [(family, s.as_dict()["alpha"], float(m), s == best) for s, m in cv]
    return spark.createDataFrame(rows, "family string, alpha double, cv_mse double, chosen boolean")


# ---------------------------------------------------------------- the model search

@dataclass
class SearchResult:
    leaderboard: list          # dicts per family in family order
    best_family: str
    best_model: PipelineModel
    model_path: str | None


_SEARCH: dict = {}


def _search_family(family: str, param_sets, p: Prepared):
    train, test = p.train(), p.test()
    settings = [tr.Setting(family, ps) for ps in param_sets]
    linear = family in tr.LINEAR_FAMILIES
    cv_mse = None
    if len(settings) > 1:
        cv = (tr.cross_validate_linear(settings, p.fold_moments) if linear
              else tr.cross_validate(settings, p.tree_rows))
        chosen = tr.choose(cv)
        cv_mse = dict(cv)[chosen]
    else:
        chosen = settings[0]
    fit_on = train if linear else p.tree_rows
    model = tr.fit(chosen, fit_on)
    m = tr.evaluate(model, test)
    train_m = tr.squared_error(model, fit_on)
    params = {k: str(v) for k, v in chosen.as_dict().items()}
    row = {"family": family, "params": {**tr.default_params(model), **params}, "tuned": params,
           "test_mse": m["mse"], "test_rmse": m["rmse"], "test_mae": m["mae"],
           "test_r2": m["r2"], "train_r2": train_m["r2"], "cv_mse": cv_mse}
    return row, model


def run_search(p: Prepared, grid=tr.SEARCH_GRID) -> tuple[list, dict]:
    """Cross-validate, refit and test every family; returns (rows, fitted models).

    Families are searched concurrently (their fits are independent Spark
    jobs).  A family that fails is logged and skipped, unless all fail; rows
    keep the grid's order.
    """
    if any(family not in tr.LINEAR_FAMILIES for family, _ in grid):
        p.tree_rows  # once, before the families share it
    with ThreadPoolExecutor(max_workers=len(grid)) as pool:
        futures = [(family, pool.submit(_search_family, family, ps, p)) for family, ps in grid]
    rows, models, failure = [], {}, None
    for family, fut in futures:
        try:
            row, model = fut.result()
        except Exception as err:  # the other families still compete
            log.warning("The %s fit failed and is not on the leaderboard", family, exc_info=True)
            failure = err
            continue
        rows.append(row)
        models[family] = model
    if not rows and failure:
        raise failure
    order = {f: i for i, f in enumerate(FAMILY_ORDER)}
    ranked = sorted(rows, key=lambda r: (-(r["test_r2"] if r["test_r2"] is not None else float("-inf")),
                                         order[r["family"]]))
    for i, r in enumerate(ranked, start=1):
        r["rank"] = i
        r["is_best"] = i == 1
    return rows, models


def save_model(model: PipelineModel, path: str, manifest: list[str], metadata: dict) -> None:
    """A model folder: the pipeline, ``columns.json`` and ``metadata.json``."""
    model.write().overwrite().save(os.path.join(path, "model"))
    spark = SparkSession.getActiveSession()
    for name, doc in (("columns.json", {"data_columns": manifest}), ("metadata.json", metadata)):
        (spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1)
         .write.mode("overwrite").text(os.path.join(path, name)))


def read_document(spark: SparkSession, path: str):
    """The JSON document that a job wrote at ``path``, or None if there is none yet."""
    try:
        return json.loads(spark.read.text(path).first().value)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(os.path.join(path, "model"))


def _next_version(spark, data_dir, role: str) -> int:
    mv = vs.model_versions(Tables(spark, data_dir).object_keys())
    return int(mv.where(F.col("role") == role).first().next_version)


def search_key(p: Prepared) -> str:
    """Identifies a search: the cleaned input, the grid and the library version."""
    from .. import __version__
    text = json.dumps([p.fingerprint, repr(tr.SEARCH_GRID), __version__])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def search(spark: SparkSession, data_dir: str, save: bool = True, reuse: bool = True) -> SearchResult:
    """Run (or reuse) the model search for the newest listing version.

    The best family's pipeline is saved under the next production version.
    With ``reuse``, a search already run in this session or saved for the
    same cleaned input, grid and library version is loaded instead.
    """
    p = prepare(spark, data_dir)
    key = search_key(p)
    memo = (id(spark), full_path(data_dir), key)
    root = registry_root(spark, data_dir)
    version = _next_version(spark, data_dir, "BO")
    path = os.path.join(root, "models", f"price_check_BO{version}")
    board_path = os.path.join(root, "search", key)
    if reuse:
        saved = read_document(spark, os.path.join(path, "metadata.json")) or {}
        current = saved.get("search") == key  # another input's search may have saved its model since
        if memo in _SEARCH and (current or not _SEARCH[memo].model_path):
            return _SEARCH[memo]
        board = read_document(spark, os.path.join(board_path, "leaderboard.json")) if current else None
        if board:
            result = SearchResult(board, next(r["family"] for r in board if r["is_best"]), load_model(path), path)
            _SEARCH[memo] = result
            return result
    rows, models = run_search(p)
    best_row = next(r for r in rows if r["is_best"])
    pipeline = PipelineModel(stages=p.encoder.stages + [models[best_row["family"]]])
    if save:
        meta = {"model_type": best_row["family"], "test_score": best_row["test_r2"],
                "train_score": best_row["train_r2"], "data_rows": p.rows,
                "dataset_version": p.dataset_version, "fingerprint": p.fingerprint, "search": key,
                "training_date": _dt.datetime.now(_dt.timezone.utc).isoformat()}
        save_model(pipeline, path, p.feature_names(), meta)
        # Validation report of the saved model on the held-out split, next to it.
        held_out = regression_metrics(models[best_row["family"]].transform(p.test()))
        held_out.coalesce(1).write.mode("overwrite").json(os.path.join(path, "validation", "test_split"))
        (spark.createDataFrame([(json.dumps(rows),)], "value string").coalesce(1)
         .write.mode("overwrite").text(os.path.join(board_path, "leaderboard.json")))
        from ..sources.csvio import write_csv
        write_csv(p.clean.drop("listing_id"), os.path.join(root, "data", "processed",
                                                           f"train_V{p.dataset_version}.csv"))
    result = SearchResult(rows, best_row["family"], pipeline, path if save else None)
    _SEARCH[memo] = result
    return result


def train_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard of the five families; the best is saved with its manifest."""
    res = search(spark, data_dir)
    rows = [(r["family"], r["params"], r["test_mse"], r["test_rmse"], r["test_mae"], r["test_r2"],
             r["rank"], r["is_best"]) for r in res.leaderboard]
    out = spark.createDataFrame(rows, "family string, params map<string,string>, test_mse double, "
                                      "test_rmse double, test_mae double, test_r2 double, rank int, "
                                      "is_best boolean")
    record_runs(spark, data_dir, res)
    return out


def experiment_runs(spark: SparkSession, data_dir: str, res: SearchResult) -> DataFrame:
    p = prepare(spark, data_dir)
    version = int(vs.latest_dataset_version(Tables(spark, data_dir).object_keys()).first().version)
    rows = []
    for r in res.leaderboard:
        metrics = {k: float(r[k]) for k in ("test_mse", "test_rmse", "test_mae", "test_r2", "train_r2",
                                            "cv_mse") if r.get(k) is not None}
        rows.append((r["family"], r["params"], metrics, p.rows, version, r["is_best"]))
    return spark.createDataFrame(rows, "family string, params map<string,string>, "
                                       "metrics map<string,double>, dataset_rows bigint, "
                                       "dataset_version int, best_by_r2 boolean")


def record_runs(spark: SparkSession, data_dir: str, res: SearchResult) -> None:
    """Append one run per family to the experiment table (once per cleaned input)."""
    p = prepare(spark, data_dir)
    raw_fp = fingerprint(Tables(spark, data_dir).raw_listings()).first().fingerprint
    runs = (experiment_runs(spark, data_dir, res).withColumn("fingerprint", F.lit(p.fingerprint))
            .withColumn("raw_fingerprint", F.lit(raw_fp)))
    append_new(runs, os.path.join(registry_root(spark, data_dir), "experiments"), ["fingerprint", "family"])


def experiment_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run per family with parameters, numeric metrics and the dataset profile.

    :func:`~modelcycle.operators.training.compare_runs` picks the best run by
    any recorded metric.
    """
    res = search(spark, data_dir)
    record_runs(spark, data_dir, res)
    return experiment_runs(spark, data_dir, res)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with the fitted best model and with its saved copy."""
    res = search(spark, data_dir)
    p = prepare(spark, data_dir)
    test = p.clean.join(p.encoded.select("listing_id", "split").distinct(), "listing_id") \
        .where(F.col("split") == "test").drop("split")
    base = test.select("listing_id", "location", "total_sqft", "bath", "bhk")
    first = res.best_model.transform(base).select(*base.columns, F.col("prediction").alias("_a"))
    reloaded = load_model(res.model_path)
    both = reloaded.transform(first).select("_a", F.col("prediction").alias("_b"))
    diff = F.abs(F.col("_a") - F.col("_b"))
    return both.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(~F.col("_a").eqNullSafe(F.col("_b"))).alias("differing"),
                    F.coalesce(F.max(diff), F.lit(0.0)).alias("max_abs_diff"))


def validate_model(spark: SparkSession, data_dir: str, source_key: str | None = None,
                   as_of=DEFAULT_AS_OF, report_dir: str | None = None) -> DataFrame:
    """Score a cleaned listing version with the stored best model and report its error.

    The report (and the residual data for the diagnostic plots) is written as
    JSON next to the model version, or under ``report_dir``.
    """
    res = search(spark, data_dir)
    model = load_model(res.model_path) if res.model_path else res.best_model
    labelled = cl.clean(listing_version(spark, data_dir, source_key))
    scored = materialize(model.transform(labelled).select("price", "prediction"))  # the report and the residuals read it
    report = regression_metrics(scored).withColumn("validated_at", F.lit(to_utc(as_of)))
    report = report.select("rows", "mse", "rmse", "mae", "r2", "validated_at").cache()
    out_dir = report_dir or os.path.join(res.model_path or registry_root(spark, data_dir), "validation")
    report.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "metrics"))
    residuals(scored).write.mode("overwrite").json(os.path.join(out_dir, "residuals"))
    return report


# ---------------------------------------------------------------- the weekly candidate

def candidate_type(as_of) -> tuple[int, str]:
    week = to_utc(as_of).isocalendar()[1]
    return week, CANDIDATE_ROTATION[week % 4]


def candidate_pipeline(p: Prepared, model_type: str):
    """Fit this week's candidate; returns (pipeline, train_r2, test_r2)."""
    stages = list(p.encoder.stages)
    if model_type in ("ridge_tuned", "elastic_net"):
        scaler, data = scaled_training(p)
        stages += scaler.stages
        features = "scaled"
        setting = (tr.Setting("ridge", (("alpha", 0.1),)) if model_type == "ridge_tuned"
                   else tr.Setting("elastic_net", (("alpha", 0.1), ("l1_ratio", 0.5))))
    else:
        data, features = p.encoded, "features"
        setting = (tr.Setting("random_forest", (("n_estimators", 50), ("max_depth", None)))
                   if model_type == "random_forest" else tr.Setting("ridge", (("alpha", 1.0),)))
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = tr.fit(setting, p.tree_rows if model_type == "random_forest" else train, features=features)
    r2_train = tr.evaluate(model, train)["r2"]
    r2_test = tr.evaluate(model, test)["r2"]
    return PipelineModel(stages=stages + [model]), r2_train, r2_test


_CANDIDATES: dict = {}


def candidate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, save: bool = True):
    """This week's candidate model and its report row (fitted once per input and week)."""
    p = prepare(spark, data_dir)
    week, model_type = candidate_type(as_of)
    memo = (id(spark), full_path(data_dir), p.fingerprint, week)
    if memo in _CANDIDATES:
        return _CANDIDATES[memo]
    pipeline, r2_train, r2_test = candidate_pipeline(p, model_type)
    keys = Tables(spark, data_dir).object_keys()
    top = vs.folder_versions(keys, "CO").agg(F.max("version").alias("v")).first().v
    cand_version = (top or 1) + 1
    row = (week, model_type, r2_train, r2_test, p.rows, p.dataset_version, cand_version)
    if save:
        path = os.path.join(registry_root(spark, data_dir), "models", f"price_check_CO{cand_version}")
        meta = {"model_type": model_type, "train_score": r2_train, "test_score": r2_test,
                "training_date": to_utc(as_of).isoformat(), "data_rows": p.rows,
                "dataset_version": p.dataset_version, "candidate_version": cand_version}
        save_model(pipeline, path, p.feature_names(), meta)
        record_candidate_run(spark, data_dir, p, pipeline, row)
    _CANDIDATES[memo] = (pipeline, row)
    return pipeline, row


def record_candidate_run(spark: SparkSession, data_dir: str, p: Prepared, pipeline: PipelineModel,
                         row: tuple) -> None:
    """Append the candidate's run (parameters, scores, dataset) once per input and week."""
    week, model_type, r2_train, r2_test, rows, version, cand_version = row
    params = tr.default_params(pipeline.stages[-1])
    run = spark.createDataFrame(
        [(int(week), model_type, params, {"train_r2": float(r2_train), "test_r2": float(r2_test)},
          int(rows), version, int(cand_version), p.fingerprint)],
        "week int, model_type string, params map<string,string>, metrics map<string,double>, "
        "dataset_rows bigint, dataset_version int, candidate_version int, fingerprint string")
    append_new(run, os.path.join(registry_root(spark, data_dir), "candidate_runs"), ["fingerprint", "week"])


def train_rotating_candidate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """This week's candidate family trained, scored and saved as the next candidate version."""
    _, row = candidate(spark, data_dir, as_of)
    return spark.createDataFrame([row], "week int, model_type string, train_r2 double, test_r2 double, "
                                        "data_rows bigint, dataset_version int, candidate_version int")


def _training_sql():
    from .listings import CLEAN_WITH_ID_SQL
    vocab = (f"(SELECT list(k ORDER BY k) FROM (SELECT DISTINCT lower(location) AS k "
             f"FROM ({CLEAN_WITH_ID_SQL}) WHERE lower(location) <> 'other'))")
    bucket = "CAST(('0x' || substr(md5('42:' || CAST(listing_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER)"
    one_hot = f"""
SELECT location, price,
       list_concat([total_sqft, bath, CAST(bhk AS DOUBLE)],
                   list_transform({vocab}, lambda v: CASE WHEN lower(location) = v THEN 1.0 ELSE 0.0 END))
         AS features
FROM ({CLEAN_WITH_ID_SQL})
"""
    names = f"""
SELECT CAST(row_number() OVER (ORDER BY o) AS INTEGER) AS position, feature FROM (
  SELECT 1 AS o, 'total_sqft' AS feature UNION ALL SELECT 2, 'bath' UNION ALL SELECT 3, 'bhk'
  UNION ALL SELECT 3 + row_number() OVER (ORDER BY k), k FROM (SELECT unnest({vocab}) AS k))
"""
    split = f"""
SELECT listing_id, {bucket} AS bucket, CASE WHEN {bucket} < 20 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT listing_id FROM raw_listings)
"""
    scale = f"""
WITH c AS (SELECT *, CASE WHEN {bucket} < 20 THEN 'test' ELSE 'train' END AS split
           FROM ({CLEAN_WITH_ID_SQL})),
s AS (SELECT avg(total_sqft) AS ma, stddev_pop(total_sqft) AS sa, avg(bath) AS mb, stddev_pop(bath) AS sb,
             avg(bhk) AS mk, stddev_pop(bhk) AS sk FROM c WHERE split = 'train')
SELECT split, CASE WHEN sa = 0 THEN 0.0 ELSE (total_sqft - ma) / sa END AS z_total_sqft,
       CASE WHEN sb = 0 THEN 0.0 ELSE (bath - mb) / sb END AS z_bath,
       CASE WHEN sk = 0 THEN 0.0 ELSE (bhk - mk) / sk END AS z_bhk, price
FROM c, s
"""
    cols = [("listing_id", "bigint", False), ("area_type", "string", False),
            ("availability", "string", False), ("location", "string", False),
            ("size", "string", False), ("society", "string", False),
            ("total_sqft", "string", False), ("bath", "double", True), ("balcony", "double", True),
            ("price", "double", True), ("source_key", "string", False)]
    parts = []
    for i, (c, t, fl) in enumerate(cols, start=1):
        miss = f"{c} IS NULL" + (f" OR isnan({c})" if fl else "")
        parts.append(f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {miss}) AS missing FROM raw_listings")
    profile_sql = "\nUNION ALL\n".join(parts)
    return one_hot, names, split, scale, profile_sql


(ONE_HOT_ENCODE_SQL, LOCATION_NAMES_SQL, TRAIN_TEST_SPLIT_SQL, STANDARD_SCALE_SQL,
 DATASET_PROFILE_SQL) = _training_sql()
