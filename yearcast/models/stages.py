"""``pyspark.ml`` pipeline stages: featurizer, regressors and their models.

Every stage adds columns with Spark expressions -- no Python UDF -- and keeps
its state in plain Params, so pipelines save and load with the standard
``DefaultParamsWritable`` / ``DefaultParamsReadable`` machinery and models can
be copied (as cross-validation does).

* :class:`SongLineFeaturizer` turns a raw song line into ``features`` (fields
  2 to 4 as DOUBLE) and ``label`` (field 1 minus a fixed offset).
* :class:`PolynomialFeatures` expands fixed-width features.
* :class:`ElasticNetRegression` fits the exact elastic-net minimiser from one
  moments aggregate; its model is :class:`LinearRegressionFit`.
* :class:`GradientDescentRegression` runs full-batch gradient descent without
  intercept; its model is :class:`GradientDescentModel`.

Feature columns may be arrays or Spark ML vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.functions import text as T
from yearcast.functions.vectors import dot_fixed, poly_expand
from yearcast.operators.elastic_net import fit_elastic_net
from yearcast.operators.gradient import descend_from_moments, descend_per_iteration
from yearcast.operators.moments import collect_moments
from yearcast.sources.songs import scoring_valid


def feature_array(dataset: DataFrame, name: str) -> Column:
    """The column ``name`` as an array of numbers, whether it is one or a Spark ML vector."""
    return vector_to_array(name) if isinstance(dataset.schema[name].dataType, VectorUDT) else F.col(name)


class SongLineFeaturizer(
    Transformer, HasInputCol, HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Raw song line to ``label`` and ``features``.

    ``features`` holds fields 2 to ``numFeatures + 1`` as DOUBLE when the line
    has at least that many fields, every field from the second on is a
    number, and field 1 is blank or a number whose truncation fits INT;
    otherwise it is null.
    ``label`` is field 1 as DOUBLE minus ``offset`` (null when blank).  The
    offset is the smallest year of the training table, fixed before any
    split, and is never added back.
    """

    offset = Param(Params._dummy(), "offset", "value subtracted from the year", TypeConverters.toFloat)
    numFeatures = Param(Params._dummy(), "numFeatures", "feature fields used", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="value", featuresCol="features", labelCol="label", offset=0.0, numFeatures=3):
        super().__init__()
        self._setDefault(inputCol="value", featuresCol="features", labelCol="label", offset=0.0, numFeatures=3)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        k = self.getOrDefault(self.numFeatures)
        value = F.col(self.getInputCol())
        ok = scoring_valid(value, k)
        first = T.first_field(value)
        label = F.when(ok, first.try_cast("double") - F.lit(self.getOrDefault(self.offset)))
        feats = F.when(ok, T.leading_fields(value, k).try_cast("array<double>"))
        return dataset.withColumn(self.getFeaturesCol(), feats).withColumn(self.getLabelCol(), label)


class PolynomialFeatures(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """All monomials of degree 1..``degree`` of a fixed-width array, no constant.

    The term order is that of Spark's ``PolynomialExpansion``: for (x, y, z)
    at degree 2 it is x, x^2, y, xy, y^2, z, xz, yz, z^2.
    """

    outputCol = Param(Params._dummy(), "outputCol", "output column", TypeConverters.toString)
    degree = Param(Params._dummy(), "degree", "largest total degree", TypeConverters.toInt)
    width = Param(Params._dummy(), "width", "input width", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="features", outputCol="poly_features", degree=2, width=3):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="poly_features", degree=2, width=3)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = poly_expand(feature_array(dataset, self.getInputCol()), self.getOrDefault(self.width), self.getOrDefault(self.degree))
        return dataset.withColumn(self.getOrDefault(self.outputCol), out)


class _RegressionParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    width = Param(Params._dummy(), "width", "number of features", TypeConverters.toInt)


class LinearRegressionFit(Model, _RegressionParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted linear model: ``prediction = intercept + coefficients . features``."""

    coefficients = Param(Params._dummy(), "coefficients", "weights", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)
    regParam = Param(Params._dummy(), "regParam", "penalty strength", TypeConverters.toFloat)
    elasticNetParam = Param(Params._dummy(), "elasticNetParam", "L1 share", TypeConverters.toFloat)
    trainRmse = Param(Params._dummy(), "trainRmse", "RMSE on the training rows", TypeConverters.toFloat)

    @keyword_only
    def __init__(
        self, featuresCol="features", labelCol="label", predictionCol="prediction", width=3,
        coefficients=None, intercept=0.0, regParam=0.0, elasticNetParam=0.0, trainRmse=0.0,
    ):
        super().__init__()
        self._setDefault(
            featuresCol="features", labelCol="label", predictionCol="prediction", width=3,
            coefficients=[], intercept=0.0, regParam=0.0, elasticNetParam=0.0, trainRmse=0.0,
        )
        self._set(**self._input_kwargs)

    def weights(self) -> list[float]:
        return list(self.getOrDefault(self.coefficients))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pred = F.lit(self.getOrDefault(self.intercept)) + dot_fixed(feature_array(dataset, self.getFeaturesCol()), self.weights())
        return dataset.withColumn(self.getPredictionCol(), pred)


class PredictionRange(Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``low`` and ``high``, the prediction less and plus a fixed ``margin``; null without a margin."""

    margin = Param(Params._dummy(), "margin", "half the width of the range", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, predictionCol="prediction", margin=None):
        super().__init__()
        self._setDefault(predictionCol="prediction")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = F.lit(self.getOrDefault(self.margin) if self.isDefined(self.margin) else None).cast("double")
        prediction = F.col(self.getPredictionCol())
        return dataset.withColumns({"low": prediction - margin, "high": prediction + margin})


class ElasticNetRegression(Estimator, _RegressionParams, DefaultParamsReadable, DefaultParamsWritable):
    """Linear regression with intercept and an L1 + L2 penalty, solved exactly.

    The fit runs one Spark aggregate of count, means and covariances of
    ``(features, label)`` and solves the small penalised problem on the
    driver; ``maxIter`` is kept for API parity and does not cut the solve.
    """

    regParam = Param(Params._dummy(), "regParam", "penalty strength", TypeConverters.toFloat)
    elasticNetParam = Param(Params._dummy(), "elasticNetParam", "L1 share", TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "kept for API parity", TypeConverters.toInt)

    @keyword_only
    def __init__(
        self, featuresCol="features", labelCol="label", predictionCol="prediction", width=3,
        regParam=0.1, elasticNetParam=0.1, maxIter=10,
    ):
        super().__init__()
        self._setDefault(
            featuresCol="features", labelCol="label", predictionCol="prediction", width=3,
            regParam=0.1, elasticNetParam=0.1, maxIter=10,
        )
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LinearRegressionFit:
        d = self.getOrDefault(self.width)
        f = feature_array(dataset, self.getFeaturesCol())
        xs = [f[j] for j in range(d)]
        rows = dataset.where(F.col(self.getFeaturesCol()).isNotNull() & F.col(self.getLabelCol()).isNotNull())
        moments, _ = collect_moments(rows, xs, F.col(self.getLabelCol()))
        m = moments[None]
        reg, alpha = self.getOrDefault(self.regParam), self.getOrDefault(self.elasticNetParam)
        w, b = fit_elastic_net(m, reg, alpha)
        return LinearRegressionFit(
            featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
            predictionCol=self.getPredictionCol(), width=d,
            coefficients=[float(x) for x in w], intercept=b, regParam=reg,
            elasticNetParam=alpha, trainRmse=m.rmse(w, b),
        )


class GradientDescentModel(Model, _RegressionParams, DefaultParamsReadable, DefaultParamsWritable):
    """Weights from gradient descent: ``prediction = weights . features``."""

    weights = Param(Params._dummy(), "weights", "fitted weights", TypeConverters.toListFloat)
    trainingError = Param(Params._dummy(), "trainingError", "RMSE before each step", TypeConverters.toListFloat)

    @keyword_only
    def __init__(
        self, featuresCol="features", labelCol="label", predictionCol="prediction", width=3,
        weights=None, trainingError=None,
    ):
        super().__init__()
        self._setDefault(
            featuresCol="features", labelCol="label", predictionCol="prediction", width=3,
            weights=[], trainingError=[],
        )
        self._set(**self._input_kwargs)

    def getWeights(self) -> list[float]:
        return list(self.getOrDefault(self.weights))

    def getTrainingError(self) -> list[float]:
        return list(self.getOrDefault(self.trainingError))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pred = dot_fixed(feature_array(dataset, self.getFeaturesCol()), self.getWeights())
        return dataset.withColumn(self.getPredictionCol(), pred)


class GradientDescentRegression(Estimator, _RegressionParams, DefaultParamsReadable, DefaultParamsWritable):
    """Full-batch gradient descent from zero weights with step ``stepSize / sqrt(i + 1)``.

    ``method='moments'`` runs the whole recurrence from one aggregate;
    ``method='per_iteration'`` scans the (checkpointed) rows once per step.
    """

    maxIter = Param(Params._dummy(), "maxIter", "number of steps", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "base step", TypeConverters.toFloat)
    method = Param(Params._dummy(), "method", "moments or per_iteration", TypeConverters.toString)

    @keyword_only
    def __init__(
        self, featuresCol="features", labelCol="label", predictionCol="prediction", width=3,
        maxIter=100, stepSize=1.0, method="moments",
    ):
        super().__init__()
        self._setDefault(
            featuresCol="features", labelCol="label", predictionCol="prediction", width=3,
            maxIter=100, stepSize=1.0, method="moments",
        )
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> GradientDescentModel:
        d = self.getOrDefault(self.width)
        iters, alpha = self.getOrDefault(self.maxIter), self.getOrDefault(self.stepSize)
        f, y = feature_array(dataset, self.getFeaturesCol()), F.col(self.getLabelCol())
        rows = dataset.where(F.col(self.getFeaturesCol()).isNotNull() & y.isNotNull())
        if self.getOrDefault(self.method) == "per_iteration":
            from yearcast.session import ensure_checkpoint_dir

            ensure_checkpoint_dir(dataset.sparkSession)
            rows = rows.select(f.alias(self.getFeaturesCol()), self.getLabelCol()).checkpoint()
            w, errors = descend_per_iteration(rows, d, iters, alpha, self.getFeaturesCol(), self.getLabelCol())
        else:
            moments, _ = collect_moments(rows, [f[j] for j in range(d)], y)
            w, errors = descend_from_moments(moments[None], iters, alpha)
        return GradientDescentModel(
            featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
            predictionCol=self.getPredictionCol(), width=d,
            weights=[float(x) for x in np.asarray(w)], trainingError=errors,
        )


class ColumnFunction(Transformer, HasInputCol):
    """Apply a user function from Column to Column, adding ``outputCol``.

    Covers turning a vector into a scalar (``fn = lambda v: v[0]``) and any
    map of a double column.  The function builds a Spark expression, so it
    runs in the JVM; a stage holding a Python function is not saveable.
    """

    outputCol = Param(Params._dummy(), "outputCol", "output column", TypeConverters.toString)

    def __init__(self, fn, inputCol: str, outputCol: str):
        super().__init__()
        self.fn = fn
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOrDefault(self.outputCol), self.fn(F.col(self.getInputCol())))


class LabelShiftModel(Model, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Subtracts a fixed offset: ``outputCol = inputCol - offset``."""

    outputCol = Param(Params._dummy(), "outputCol", "output column", TypeConverters.toString)
    offset = Param(Params._dummy(), "offset", "value subtracted", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol="label_raw", outputCol="label", offset=0.0):
        super().__init__()
        self._setDefault(inputCol="label_raw", outputCol="label", offset=0.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shifted = F.col(self.getInputCol()) - F.lit(self.getOrDefault(self.offset))
        return dataset.withColumn(self.getOrDefault(self.outputCol), shifted)


class LabelShift(Estimator, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the column's global minimum so the smallest label becomes 0.

    Fit it once on the whole table, before any split, and reuse the model:
    refitting per split or fold would move the labels of a model without
    intercept.
    """

    outputCol = Param(Params._dummy(), "outputCol", "output column", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="label_raw", outputCol="label"):
        super().__init__()
        self._setDefault(inputCol="label_raw", outputCol="label")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LabelShiftModel:
        low = dataset.agg(F.min(self.getInputCol())).first()[0]
        if low is None:
            raise ValueError("cannot fit a label shift on an empty or all-null column")
        return LabelShiftModel(inputCol=self.getInputCol(), outputCol=self.getOrDefault(self.outputCol), offset=float(low))
