"""Model selection: ten-fold grid search for elastic net and gradient descent.

The grid is scored from per-fold moments (one distributed aggregate, see
:func:`~yearcast.plans.common.split_statistics`): the training set of fold k
is the merge of the other folds' statistics, and the validation error on
fold k follows from fold k's own statistics.  Every candidate is an exact
minimiser, so candidates differing only in ``max_iter`` score the same.

Restart safety: the fold statistics are written to the run's state folder
before any candidate is scored, and finished candidates' fold scores are
appended to a score table.  A rerun with the same ``state`` folder reads both
back and scores only the candidates not yet recorded.
"""

from __future__ import annotations

import json
import logging
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.operators.elastic_net import fit_elastic_net
from yearcast.operators.gradient import descend_from_moments
from yearcast.operators.moments import Moments
from yearcast.plans.common import SplitStatistics, song_lines, split_statistics, terms_frame
from yearcast.plans.regression import FEATURE_TERMS, linear_fit, scoring_pipeline
from yearcast.session import new_work_dir, read_if_written, read_table

log = logging.getLogger(__name__)

BEST_SCHEMA = "degree int, candidate_id int, reg_param double, train_rmse double, path string"
FOLD_SCORE_SCHEMA = "setting string, fold int, rmse double"


class StopRequested(RuntimeError):
    """Raised by the ``stop_after`` hook to simulate an interrupted run."""


def save_statistics(spark: SparkSession, st: SplitStatistics, path: str) -> None:
    rows = [(int(k), float(m.n), json.dumps(m.mean.tolist()), json.dumps(m.cov.tolist())) for k, m in st.folds.items()]
    rows.append((-1, float(st.test.n), json.dumps(st.test.mean.tolist()), json.dumps(st.test.cov.tolist())))
    meta = json.dumps({"min_year": st.min_year, "d": st.d, "n_folds": st.n_folds})
    df = spark.createDataFrame(rows, "grp int, n double, mean string, cov string").withColumn("meta", F.lit(meta))
    df.coalesce(1).write.mode("append").parquet(path)


def load_statistics(spark: SparkSession, path: str) -> SplitStatistics | None:
    """Recorded statistics; None if there are none or their write was cut short."""
    recorded = read_if_written(spark, path, "grp int, n double, mean string, cov string, meta string")
    rows = recorded.collect() if recorded is not None else []
    if not rows:
        return None
    meta = json.loads(rows[0]["meta"])
    d = meta["d"]
    parts = {}
    for r in rows:
        m = Moments(r["n"], np.array(json.loads(r["mean"])), np.array(json.loads(r["cov"])))
        parts[r["grp"]] = m if r["n"] > 0 else Moments.empty(d)
    test = parts.pop(-1, Moments.empty(d))
    return SplitStatistics(meta["min_year"], parts, test, d, meta["n_folds"], {k: int(m.n) for k, m in parts.items()})


def statistics_for(spark: SparkSession, root: str, state: str, degree: int, fresh: bool = False) -> SplitStatistics:
    """Fold statistics of the run: read back when recorded, else computed and recorded.

    ``fresh`` says the state folder was just created, so nothing can be
    recorded there yet and the lookup is skipped.
    """
    path = f"{state}/fold_statistics-degree{degree}"
    if not fresh and (known := load_statistics(spark, path)) is not None:
        return known
    st = split_statistics(song_lines(spark, root), degree)
    if st.min_year is None:
        raise ValueError("the song table holds no valid line")
    save_statistics(spark, st, path)
    return st


def recorded_scores(spark: SparkSession, state: str) -> dict[str, list[tuple[int, float | None]]]:
    """Fold scores of finished settings; a setting names its model, features and parameters."""
    recorded = read_if_written(spark, f"{state}/fold_scores", FOLD_SCORE_SCHEMA)
    out: dict[str, list] = {}
    for r in recorded.distinct().orderBy("setting", "fold").collect() if recorded is not None else []:
        out.setdefault(r["setting"], []).append((r["fold"], r["rmse"]))
    return out


class ScoreRecorder:
    """Appends each setting's fold scores to the score table as soon as it is finished.

    A search that nobody can resume, as its folder is new, writes them once at the end.
    """

    def __init__(self, spark: SparkSession, state: str, resumable: bool):
        self.spark, self.state, self.resumable = spark, state, resumable
        self.rows: list[tuple[str, int, float | None]] = []

    def add(self, setting: str, scores: list[tuple[int, float | None]]) -> None:
        self.rows.extend((setting, k, s) for k, s in scores)
        if self.resumable:
            self.flush()

    def flush(self) -> None:
        if self.rows:
            rows = self.spark.createDataFrame(self.rows, FOLD_SCORE_SCHEMA)
            rows.coalesce(1).write.mode("append").parquet(f"{self.state}/fold_scores")
            self.rows = []


def elastic_net_fold_scores(st: SplitStatistics, reg: float, alpha: float) -> list[tuple[int, float | None]]:
    """Validation RMSE on each fold of the model fitted on the other folds."""
    out = []
    for k in range(st.n_folds):
        held = st.fold(k)
        rest = st.train_without(k)
        if held.n == 0 or rest.n == 0:
            out.append((k, None))
            continue
        w, b = fit_elastic_net(rest, reg, alpha)
        out.append((k, held.rmse(w, b)))
    return out


def gd_fold_scores(st: SplitStatistics, iters: int, step: float = 1.0) -> list[tuple[int, float | None]]:
    out = []
    for k in range(st.n_folds):
        held = st.fold(k)
        rest = st.train_without(k)
        if held.n == 0 or rest.n == 0:
            out.append((k, None))
            continue
        w, _ = descend_from_moments(rest, iters, step)
        out.append((k, held.rmse(w, 0.0)))
    return out


def mean_score(scores: list[tuple[int, float | None]]) -> float | None:
    vals = [s for _, s in scores if s is not None]
    return float(np.mean(vals)) if vals else None


def run_grid(
    spark: SparkSession,
    root: str,
    degree: int = 1,
    state: str | None = None,
    stop_after: int | None = None,
    fresh: bool = False,
) -> tuple[list[dict], dict[int, list], SplitStatistics, str]:
    """Score every search-grid candidate; resumable through ``state``.

    Without ``state`` a new folder is made; ``fresh`` tells that a given
    folder was just made, so no earlier records are looked up.
    ``stop_after`` raises :class:`StopRequested` once that many new
    candidates were recorded (for restart tests).
    """
    fresh = fresh or state is None
    state = state or new_work_dir(spark, f"grid_cv_deg{degree}")
    grid = [r.asDict() for r in read_table(spark, root, "search_grid").orderBy("candidate_id").collect()]
    st = statistics_for(spark, root, state, degree, fresh)
    recorded = {} if fresh else recorded_scores(spark, state)
    done = {}
    recorder = ScoreRecorder(spark, state, resumable=not fresh)
    fresh = 0
    for cand in grid:
        cid = cand["candidate_id"]
        setting = " ".join([f"elastic_net degree={degree}", *(f"{name}={value}" for name, value in sorted(cand.items()))])
        if setting in recorded:
            done[cid] = recorded[setting]
            continue
        scores = elastic_net_fold_scores(st, cand["reg_param"], cand["elastic_net_param"])
        recorder.add(setting, scores)
        done[cid] = scores
        fresh += 1
        if stop_after is not None and fresh >= stop_after:
            raise StopRequested(f"stopped after {fresh} candidates")
    recorder.flush()
    return grid, done, st, state


def best_candidate(grid: list[dict], scores: dict[int, list]) -> dict:
    """Lowest mean fold RMSE; ties go to the smallest candidate id."""
    ranked = [(mean_score(scores[c["candidate_id"]]), c["candidate_id"], c) for c in grid]
    ranked = [r for r in ranked if r[0] is not None]
    if not ranked:
        raise ValueError("no candidate could be scored")
    return min(ranked, key=lambda r: (r[0], r[1]))[2]


def _grid_frame(spark: SparkSession, grid: list[dict], scores: dict[int, list]) -> DataFrame:
    data = [(c["candidate_id"], c["max_iter"], float(c["reg_param"]), mean_score(scores[c["candidate_id"]])) for c in grid]
    return spark.createDataFrame(data, "candidate_id int, max_iter int, reg_param double, cv_rmse double")


def _grid_job(spark: SparkSession, root: str, degree: int, state: str | None) -> DataFrame:
    """Score the grid, then refit the best candidate on all training rows.

    The refit is saved under ``state`` as a pipeline from raw line to
    prediction; the table ``state/best`` has its
    training RMSE and its path, one row for each degree searched.
    """
    fresh = state is None
    state = state or new_work_dir(spark, f"grid_cv_deg{degree}")
    grid, scores, st, state = run_grid(spark, root, degree, state, fresh=fresh)
    best = best_candidate(grid, scores)
    model = linear_fit(st, best["reg_param"], best["elastic_net_param"])
    recorded = None if fresh else read_if_written(spark, f"{state}/best", BEST_SCHEMA)
    if recorded is None or recorded.where(F.col("degree") == degree).isEmpty():
        path = f"{state}/best_model-{uuid.uuid4().hex[:12]}"
        scoring_pipeline(st.min_year, model, degree).save(path)
        summary = [(degree, best["candidate_id"], float(best["reg_param"]), float(model.getOrDefault(model.trainRmse)), path)]
        spark.createDataFrame(summary, BEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state}/best")
    log.info(
        "best candidate %s (reg_param %s): training RMSE %.6f",
        best["candidate_id"], best["reg_param"], model.getOrDefault(model.trainRmse),
    )
    return _grid_frame(spark, grid, scores)


def elastic_net_grid_cv(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Cross-validated RMSE per search-grid candidate; refits and saves the best."""
    return _grid_job(spark, root, 1, state)


def polynomial_grid_cv(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The same grid search on degree-two features, the grid applied to the tuned model."""
    return _grid_job(spark, root, 2, state)


def cv_fold_rmse(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Validation RMSE of every candidate on every fold."""
    grid, scores, _, _ = run_grid(spark, root, 1, state)
    data = [(c["candidate_id"], k, s) for c in grid for k, s in sorted(scores[c["candidate_id"]])]
    return spark.createDataFrame(data, "candidate_id int, fold int, rmse double")


def _best_model(spark: SparkSession, root: str, degree: int, state: str | None):
    fresh = state is None
    state = state or new_work_dir(spark, f"best_model_deg{degree}")
    grid, scores, st, state = run_grid(spark, root, degree, state, fresh=fresh)
    best = best_candidate(grid, scores)
    model = linear_fit(st, best["reg_param"], 0.1)
    scoring_pipeline(st.min_year, model, degree).save(f"{state}/chosen_model-{uuid.uuid4().hex[:12]}")
    return best, model


def elastic_net_best_model(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The cross-validated choice refitted on all training rows: terms, penalty, RMSE."""
    best, model = _best_model(spark, root, 1, state)
    terms = terms_frame(spark, ["intercept"] + FEATURE_TERMS, [model.getOrDefault(model.intercept)] + model.weights())
    return terms.select(
        "term",
        "value",
        F.lit(float(best["reg_param"])).alias("reg_param"),
        F.lit(float(model.getOrDefault(model.trainRmse))).alias("train_rmse"),
    )


def polynomial_best_model(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The cross-validated polynomial choice refitted on all training rows."""
    best, model = _best_model(spark, root, 2, state)
    return spark.createDataFrame(
        [(float(best["reg_param"]), float(model.getOrDefault(model.trainRmse)))], "reg_param double, train_rmse double"
    )


def gd_iteration_cv(
    spark: SparkSession, root: str, state: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Number of descent steps chosen by ten-fold CV over the grid's iteration counts."""
    fresh = state is None
    state = state or new_work_dir(spark, "gd_iteration_cv")
    iters = sorted({r["max_iter"] for r in read_table(spark, root, "search_grid").select("max_iter").collect()})
    st = statistics_for(spark, root, state, 1, fresh)
    recorded = {} if fresh else recorded_scores(spark, state)
    done = {}
    recorder = ScoreRecorder(spark, state, resumable=not fresh)
    fresh = 0
    for m in iters:
        setting = f"gradient_descent steps={m}"
        if setting in recorded:
            done[m] = recorded[setting]
            continue
        scores = gd_fold_scores(st, m)
        recorder.add(setting, scores)
        done[m] = scores
        fresh += 1
        if stop_after is not None and fresh >= stop_after:
            raise StopRequested(f"stopped after {fresh} settings")
    recorder.flush()
    data = [(m, mean_score(done[m])) for m in iters]
    return spark.createDataFrame(data, "max_iter int, cv_rmse double")


def elastic_net_fold_coefficients(
    spark: SparkSession, root: str, reg: float = 0.1, alpha: float = 0.1
) -> DataFrame:
    """The elastic-net model refitted on each cross-validation training set.

    One row per fold 0 to 9: the fold, the penalty, the intercept and weights
    fitted on training rows outside the fold, how many rows that was, and
    the RMSE on the fold itself.  Weights that swing between folds mark an
    unstable model.  All ten fits come from the one statistics pass.
    """
    st = statistics_for_run(spark, root)
    out = []
    for k in range(st.n_folds):
        rest, held = st.train_without(k), st.fold(k)
        if rest.n == 0:
            out.append((k, float(reg), None, None, None, None, 0, held.rmse(np.zeros(st.d), 0.0) if held.n else None))
            continue
        w, b = fit_elastic_net(rest, reg, alpha)
        out.append((k, float(reg), b, *[float(x) for x in w], int(rest.n), held.rmse(w, b)))
    return spark.createDataFrame(
        out,
        "fold int, reg_param double, intercept double, w1 double, w2 double, w3 double, n_train bigint, fold_rmse double",
    )


def statistics_for_run(spark: SparkSession, root: str, degree: int = 1) -> SplitStatistics:
    st = split_statistics(song_lines(spark, root), degree)
    if st.min_year is None:
        raise ValueError("the song table holds no valid line")
    return st
