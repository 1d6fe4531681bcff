"""Elastic-net and gradient-descent regression jobs: fits, holdout predictions, errors.

Fits come from :func:`~yearcast.plans.common.split_statistics`: one pass over
the raw lines yields the moments of every fold and of the test side, so the
model, its training RMSE and its test RMSE need no further scan.  Jobs that
return per-row predictions make one more pass over the prepared test rows.

Fitted models and whole pipelines (raw line to prediction) are saved with
``pyspark.ml`` persistence under the job's work folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.models.stages import GradientDescentModel, LinearRegressionFit, PolynomialFeatures, SongLineFeaturizer
from yearcast.operators import profile as P
from yearcast.operators.elastic_net import fit_elastic_net
from yearcast.operators.gradient import descend_from_moments
from yearcast.plans.common import (
    SplitStatistics,
    as_float_list,
    labelled,
    song_lines,
    split_statistics,
    statistics_of,
    terms_frame,
    write_narrow,
)
from yearcast.session import new_work_dir, read_table

REG_PARAM = 0.1
ELASTIC_NET_PARAM = 0.1
GD_ITERATIONS = 100
GD_STEP = 1.0
FEATURE_TERMS = ["f1", "f2", "f3"]


def linear_fit(st: SplitStatistics, reg: float = REG_PARAM, alpha: float = ELASTIC_NET_PARAM) -> LinearRegressionFit:
    """The exact elastic-net model on the training side of the statistics."""
    train = st.train()
    w, b = fit_elastic_net(train, reg, alpha)
    return LinearRegressionFit(
        width=st.d, coefficients=as_float_list(w), intercept=b, regParam=reg,
        elasticNetParam=alpha, trainRmse=train.rmse(w, b),
    )


def gd_fit(st: SplitStatistics, iters: int = GD_ITERATIONS, alpha: float = GD_STEP) -> GradientDescentModel:
    """Gradient descent on the training side, from the same statistics."""
    w, errors = descend_from_moments(st.train(), iters, alpha)
    return GradientDescentModel(width=st.d, weights=as_float_list(w), trainingError=errors)


def scoring_pipeline(min_year: int, model, degree: int = 1) -> PipelineModel:
    """Raw song line to prediction: the featurizer with the fixed offset, then the model.

    A model of a higher ``degree`` reads the expanded features.
    """
    featurizer = SongLineFeaturizer(offset=float(min_year))
    if degree == 1:
        return PipelineModel(stages=[featurizer, model])
    expansion = PolynomialFeatures(degree=degree)
    model = model.copy({model.featuresCol: expansion.getOrDefault(expansion.outputCol)})
    return PipelineModel(stages=[featurizer, expansion, model])


def _narrow_job(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, SplitStatistics]:
    """Write the narrow table once; statistics and test rows both read it."""
    narrow = write_narrow(spark, song_lines(spark, root), out)
    st = statistics_of(narrow)
    if st.min_year is None:
        raise ValueError("the song table holds no valid line")
    return narrow, st


def test_side(narrow: DataFrame, min_year: int) -> DataFrame:
    return labelled(narrow, min_year).where(~F.col("is_train"))


def _stats(spark: SparkSession, root: str, degree: int = 1) -> SplitStatistics:
    st = split_statistics(song_lines(spark, root), degree)
    if st.min_year is None:
        raise ValueError("the song table holds no valid line")
    return st


# --- elastic net -------------------------------------------------------------


def elastic_net_coefficients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Intercept and weights of the exact elastic-net fit; saves the model."""
    model = linear_fit(_stats(spark, root))
    out = out or new_work_dir(spark, "elastic_net")
    model.save(f"{out}/model")
    return terms_frame(spark, ["intercept"] + FEATURE_TERMS, [model.getOrDefault(model.intercept)] + model.weights())


def elastic_net_train_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the fitted model on its own training rows."""
    model = linear_fit(_stats(spark, root))
    return spark.createDataFrame([(model.getOrDefault(model.trainRmse),)], "train_rmse double")


def elastic_net_test_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the fitted model on the held-out test rows (null without any)."""
    st = _stats(spark, root)
    model = linear_fit(st)
    rmse = st.test.rmse(np.array(model.weights()), model.getOrDefault(model.intercept))
    return spark.createDataFrame([(rmse,)], "test_rmse double")


def elastic_net_holdout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the elastic net on the training split and predict every test row.

    Saves the fitted pipeline (raw line to prediction) and, beside it, the
    training RMSE as the one-row table ``training``.
    """
    out = out or new_work_dir(spark, "elastic_net_holdout")
    narrow, st = _narrow_job(spark, root, out)
    model = linear_fit(st)
    scoring_pipeline(st.min_year, model).save(f"{out}/pipeline")
    trained = [(float(model.getOrDefault(model.trainRmse)),)]
    spark.createDataFrame(trained, "train_rmse double").coalesce(1).write.parquet(f"{out}/training")
    return model.transform(test_side(narrow, st.min_year)).select("line_id", "label", "prediction")


def elastic_net_path(spark: SparkSession, root: str) -> DataFrame:
    """Weights, training and test RMSE at every penalty strength of the grid."""
    st = _stats(spark, root)
    regs = sorted({r["reg_param"] for r in read_table(spark, root, "search_grid").select("reg_param").collect()})
    out = []
    for reg in regs:
        model = linear_fit(st, reg, ELASTIC_NET_PARAM)
        w, b = np.array(model.weights()), model.getOrDefault(model.intercept)
        out.append((float(reg), b, *[float(x) for x in w], st.train().rmse(w, b), st.test.rmse(w, b)))
    return spark.createDataFrame(
        out,
        "reg_param double, intercept double, w1 double, w2 double, w3 double, train_rmse double, test_rmse double",
    )


def residuals_by_year_band(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of the elastic-net model per named (overlapping) year band."""
    narrow, st = _narrow_job(spark, root, new_work_dir(spark, "residuals_by_year_band"))
    model = linear_fit(st)
    scored = model.transform(test_side(narrow, st.min_year)).select(
        "year", ((F.col("label") - F.col("prediction")) ** 2).alias("sq_err")
    )
    return P.band_error(scored, read_table(spark, root, "year_bands"))


def polynomial_elastic_net_fit(spark: SparkSession, root: str) -> DataFrame:
    """Elastic net (lambda 0.1, alpha 0.1) on degree-two features, with its training RMSE."""
    model = linear_fit(_stats(spark, root, degree=2))
    names = ["intercept"] + [f"p{i}" for i in range(1, 10)] + ["train_rmse"]
    values = [model.getOrDefault(model.intercept)] + model.weights() + [model.getOrDefault(model.trainRmse)]
    return terms_frame(spark, names, values)


def elastic_net_capped_fit(spark: SparkSession, root: str, max_iter: int = 10) -> DataFrame:
    """Spark ML's own solver stopped after ``max_iter`` iterations.

    ``LinearRegression`` with only the penalty and the iteration cap set
    (L-BFGS / OWL-QN, standardisation and intercept at their defaults), so
    the result shows where the capped solver stands against the exact
    minimiser of :func:`elastic_net_coefficients`.

    Rows: intercept, f1..f3, then the training RMSE and iteration count the
    solver reports.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    narrow, st = _narrow_job(spark, root, new_work_dir(spark, "elastic_net_capped_fit"))
    train = labelled(narrow, st.min_year).where(F.col("is_train")).select(
        "label", array_to_vector("features").alias("features")
    )
    lr = LinearRegression(maxIter=max_iter, regParam=REG_PARAM, elasticNetParam=ELASTIC_NET_PARAM)
    fit = lr.fit(train)
    s = fit.summary
    names = ["intercept"] + FEATURE_TERMS + ["train_rmse", "iterations"]
    values = [fit.intercept] + list(fit.coefficients.toArray()) + [s.rootMeanSquaredError, s.totalIterations]
    return terms_frame(spark, names, values)


# --- gradient descent --------------------------------------------------------


def gd_weights(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gradient-descent weights after 100 steps; saves the model."""
    model = gd_fit(_stats(spark, root))
    out = out or new_work_dir(spark, "gd_weights")
    model.save(f"{out}/model")
    data = [(i, float(x)) for i, x in enumerate(model.getWeights())]
    return spark.createDataFrame(data, "idx int, weight double")


def gd_error_trace(spark: SparkSession, root: str) -> DataFrame:
    """Training RMSE before each of the 100 updates."""
    model = gd_fit(_stats(spark, root))
    data = [(i, float(e)) for i, e in enumerate(model.getTrainingError())]
    return spark.createDataFrame(data, "iteration int, rmse double")


def gd_test_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the gradient-descent weights on the test rows, no intercept."""
    st = _stats(spark, root)
    model = gd_fit(st)
    return spark.createDataFrame([(st.test.rmse(np.array(model.getWeights()), 0.0),)], "test_rmse double")


def gradient_descent_holdout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit gradient descent on the training split and predict every test row.

    Saves the pipeline and the training error trace beside it.
    """
    out = out or new_work_dir(spark, "gradient_descent_holdout")
    narrow, st = _narrow_job(spark, root, out)
    model = gd_fit(st)
    scoring_pipeline(st.min_year, model).save(f"{out}/pipeline")
    trace = [(i, float(e)) for i, e in enumerate(model.getTrainingError())]
    spark.createDataFrame(trace, "iteration int, rmse double").write.parquet(f"{out}/error_trace")
    return model.transform(test_side(narrow, st.min_year)).select("line_id", "label", "prediction")
