"""Choosing between models: which descriptors to use, and which kind of model to score with.

All candidates are fitted and scored from the per-fold moments of one pass over
the songs.  The moments of a subset of the features are a part of those of all
features, so no step of a search reads the songs again.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions.vectors import poly_terms
from yearcast.models.stages import GradientDescentModel, LinearRegressionFit, SongLineFeaturizer
from yearcast.operators.elastic_net import fit_elastic_net
from yearcast.operators.gradient import descend_from_moments
from yearcast.operators.moments import Moments
from yearcast.plans.common import SplitStatistics, as_float_list, labelled, song_lines, split_statistics, statistics_of, write_narrow
from yearcast.plans.regression import ELASTIC_NET_PARAM, GD_ITERATIONS, GD_STEP, REG_PARAM, linear_fit, scoring_pipeline
from yearcast.plans.tuning import best_candidate, elastic_net_fold_scores, mean_score
from yearcast.session import new_work_dir, read_table
from yearcast.sources.songs import N_FEATURES

DESCRIPTORS = 12
LEAST_GAIN = 1e-3
TIE = 1e-9
REGISTRY_SCHEMA = "model string, train_rmse double, cv_rmse double, test_rmse double, path string, in_use boolean"

Fit = Callable[[Moments], tuple[np.ndarray, float]]


def finite(value: float | None) -> float | None:
    """The value, or None when there is none or it is not a finite number."""
    return value if value is not None and math.isfinite(value) else None


def fold_error(st: SplitStatistics, fit: Fit) -> float | None:
    """Mean RMSE on the folds with rows, each under the model fitted on the other folds."""
    scores = []
    for k in range(st.n_folds):
        held, rest = st.fold(k), st.train_without(k)
        if held.n and rest.n:
            scores.append(held.rmse(*fit(rest)))
    return finite(float(np.mean(scores))) if scores else None


# --- descriptors ---------------------------------------------------------------


def forward_selection(st: SplitStatistics, fit: Fit, least_gain: float = LEAST_GAIN) -> list[tuple[int, float]]:
    """Features added one at a time, each with the mean fold error after it.

    Every step takes the feature with the lowest error (the first of those
    within one part in 10^9), and the search ends when the error would fall by
    less than ``least_gain`` of itself.  No training rows give no steps.
    """

    def error(positions: list[int]) -> float | None:
        folds = {k: m.of_features(positions) for k, m in st.folds.items()}
        return fold_error(SplitStatistics(st.min_year, folds, st.test, len(positions), st.n_folds), fit)

    chosen: list[int] = []
    steps: list[tuple[int, float]] = []
    current = error(chosen)
    while current is not None and len(chosen) < st.d:
        errors = {j: error([*chosen, j]) for j in range(st.d) if j not in chosen}
        lowest = min(errors.values())
        best = min(j for j, e in errors.items() if e <= lowest * (1 + TIE))
        if current - errors[best] < least_gain * current:
            break
        chosen.append(best)
        current = errors[best]
        steps.append((best, current))
    return steps


def feature_selection_cv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The descriptors worth using for the year, in the order in which forward selection adds them.

    Saves the model of the chosen descriptors, fitted on all training rows, as
    a pipeline from raw line to prediction.
    """
    out = out or new_work_dir(spark, "feature_selection_cv")
    st = split_statistics(song_lines(spark, root), width=DESCRIPTORS)
    fit = lambda m: fit_elastic_net(m, REG_PARAM, ELASTIC_NET_PARAM)
    steps = forward_selection(st, fit)
    train = st.train()
    if train.n:
        chosen = sorted(j for j, _ in steps)
        weights = np.zeros(DESCRIPTORS)
        weights[chosen], intercept = fit(train.of_features(chosen))
        model = LinearRegressionFit(
            width=DESCRIPTORS, coefficients=as_float_list(weights), intercept=intercept, regParam=REG_PARAM,
            elasticNetParam=ELASTIC_NET_PARAM, trainRmse=train.rmse(weights, intercept),
        )
        featurizer = SongLineFeaturizer(offset=float(st.min_year), numFeatures=DESCRIPTORS)
        PipelineModel(stages=[featurizer, model]).save(f"{out}/pipeline")
    data = [(i, j + 1, e) for i, (j, e) in enumerate(steps, 1)]
    return spark.createDataFrame(data, "step int, position int, cv_rmse double")


# --- kinds of model --------------------------------------------------------------


@dataclass
class Candidate:
    """One way to fit a model, over statistics of the features it uses."""

    name: str
    st: SplitStatistics
    fit: Fit
    degree: int = 1

    def row(self) -> tuple[str, float | None, float | None, float | None]:
        """Name and RMSE over the training rows, the folds and the test rows; null where there is none or it diverges."""
        train = self.st.train()
        if not train.n:
            return self.name, None, None, None
        with np.errstate(over="ignore", invalid="ignore"):
            model = self.fit(train)
            return self.name, finite(train.rmse(*model)), fold_error(self.st, self.fit), finite(self.st.test.rmse(*model))

    def model(self) -> Model:
        weights, intercept = self.fit(self.st.train())
        if self.name == "gradient_descent":
            return GradientDescentModel(width=self.st.d, weights=as_float_list(weights))
        return LinearRegressionFit(width=self.st.d, coefficients=as_float_list(weights), intercept=float(intercept))


def of_features(st: SplitStatistics, positions: list[int]) -> SplitStatistics:
    folds = {k: m.of_features(positions) for k, m in st.folds.items()}
    return SplitStatistics(st.min_year, folds, st.test.of_features(positions), len(positions), st.n_folds)


def descend(m: Moments) -> tuple[np.ndarray, float]:
    """Gradient-descent weights; not-a-number when the steps diverge."""
    try:
        return descend_from_moments(m, GD_ITERATIONS, GD_STEP)[0], 0.0
    except (ArithmeticError, ValueError):
        return np.full(m.d, np.nan), 0.0


def tuned(st: SplitStatistics, grid: list[dict]) -> Fit:
    """The elastic net with the penalty that does best over the folds."""
    if not st.train().n:
        return lambda m: fit_elastic_net(m, REG_PARAM, ELASTIC_NET_PARAM)
    scores = {c["candidate_id"]: elastic_net_fold_scores(st, c["reg_param"], c["elastic_net_param"]) for c in grid}
    if all(mean_score(s) is None for s in scores.values()):
        return lambda m: fit_elastic_net(m, REG_PARAM, ELASTIC_NET_PARAM)
    best = best_candidate(grid, scores)
    return lambda m: fit_elastic_net(m, best["reg_param"], best["elastic_net_param"])


def model_comparison(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training, cross-validation and test error of five kinds of model on the same songs.

    The one with the lowest cross-validation error is saved as a pipeline from
    raw line to prediction.  The table ``registry`` beside it lists all models
    and marks the one in use; :func:`model_in_use` loads it.
    """
    out = out or new_work_dir(spark, "model_comparison")
    poly = split_statistics(song_lines(spark, root), degree=2)
    plain = of_features(poly, [i for i, term in enumerate(poly_terms(N_FEATURES, 2)) if len(term) == 1])
    grid = [r.asDict() for r in read_table(spark, root, "search_grid").orderBy("candidate_id").collect()]
    candidates = [
        Candidate("mean_label", plain, lambda m: (np.zeros(m.d), m.y_mean)),
        Candidate("elastic_net", plain, lambda m: fit_elastic_net(m, REG_PARAM, ELASTIC_NET_PARAM)),
        Candidate("elastic_net_tuned", plain, tuned(plain, grid)),
        Candidate("polynomial_tuned", poly, tuned(poly, grid), degree=2),
        Candidate("gradient_descent", plain, descend),
    ]
    rows = [c.row() for c in candidates]
    scored = [(cv, i) for i, (_, _, cv, _) in enumerate(rows) if cv is not None]
    best = min(scored)[1] if scored else None
    path = f"{out}/pipeline-{uuid.uuid4().hex[:12]}"
    if best is not None:
        scoring_pipeline(poly.min_year, candidates[best].model(), candidates[best].degree).save(path)
    registry = [(*row, path if i == best else None, i == best) for i, row in enumerate(rows)]
    spark.createDataFrame(registry, REGISTRY_SCHEMA).coalesce(1).write.parquet(f"{out}/registry")
    return spark.createDataFrame(rows, "model string, train_rmse double, cv_rmse double, test_rmse double")


def model_in_use(spark: SparkSession, out: str) -> PipelineModel:
    """The pipeline that a comparison under ``out`` chose for scoring."""
    chosen = spark.read.parquet(f"{out}/registry").where("in_use").first()
    if chosen is None:
        raise ValueError(f"no model is in use under {out}")
    return PipelineModel.load(chosen["path"])


def polynomial_holdout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predictions of the cross-validated degree-two model for every test row.

    Saves the pipeline, scores with the pipeline as loaded again, and writes
    the training RMSE beside it as the one-row table ``training``.
    """
    out = out or new_work_dir(spark, "polynomial_holdout")
    narrow = write_narrow(spark, song_lines(spark, root), out)
    st = statistics_of(narrow, degree=2)
    if st.min_year is None:
        raise ValueError("the song table holds no valid line")
    grid = [r.asDict() for r in read_table(spark, root, "search_grid").orderBy("candidate_id").collect()]
    scores = {c["candidate_id"]: elastic_net_fold_scores(st, c["reg_param"], c["elastic_net_param"]) for c in grid}
    best = best_candidate(grid, scores)
    model = linear_fit(st, best["reg_param"], best["elastic_net_param"])
    scoring_pipeline(st.min_year, model, 2).save(f"{out}/pipeline")
    trained = [(float(model.getOrDefault(model.trainRmse)),)]
    spark.createDataFrame(trained, "train_rmse double").coalesce(1).write.parquet(f"{out}/training")
    # The test rows are parsed already, so the featurizer is skipped.
    test = labelled(narrow, st.min_year).where(~F.col("is_train"))
    for stage in PipelineModel.load(f"{out}/pipeline").stages[1:]:
        test = stage.transform(test)
    return test.select("line_id", "label", "prediction")
