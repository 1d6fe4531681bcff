"""Vector operators, pipeline stages and small aggregates."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from yearcast.functions import vectors as V
from yearcast.models.stages import (
    ColumnFunction,
    ElasticNetRegression,
    GradientDescentModel,
    GradientDescentRegression,
    LabelShift,
    LinearRegressionFit,
    PolynomialFeatures,
    SongLineFeaturizer,
)
from yearcast.operators import metrics
from yearcast.operators.cache import cached
from yearcast.operators.split import keyed_hash, keyed_split, random_split_flags


def vec_frame(spark, rows):
    return spark.createDataFrame([(a, b) for a, b in rows], "a array<double>, b array<double>")


def test_dot_add_scale_fill(spark):
    df = vec_frame(spark, [([1.0, 2.0, 3.0], [4.0, 5.0])])
    r = df.select(
        V.vector_dot("a", "b").alias("dot"),
        V.vector_add("a", "b").alias("add"),
        V.vector_scale("a", 2.0).alias("scale"),
        V.vector_fill(3, 0.0).alias("zero"),
        V.dot_const("a", [1.0, 1.0]).alias("dotc"),
    ).first()
    assert r["dot"] == 14.0 and r["add"] == [5.0, 7.0]
    assert r["scale"] == [2.0, 4.0, 6.0] and r["zero"] == [0.0, 0.0, 0.0] and r["dotc"] == 3.0


def test_vector_slice(spark):
    df = vec_frame(spark, [([2.0, 3.0, 5.0], [])])
    assert df.select(V.vector_slice("a", [2, 0])).first()[0] == [5.0, 2.0]
    with pytest.raises(ValueError):
        V.vector_slice("a", [1, 1])
    with pytest.raises(Exception):
        df.select(V.vector_slice("a", [7])).collect()


def test_polynomial_order_matches_spark_ml(spark):
    from pyspark.ml.feature import PolynomialExpansion
    from pyspark.ml.functions import array_to_vector, vector_to_array

    df = vec_frame(spark, [([2.0, 3.0, 5.0], []), ([0.5, -1.0, 4.0], [])])
    ours = [r[0] for r in df.select(V.poly_expand("a", 3, 2)).collect()]
    assert ours[0] == [2.0, 4.0, 3.0, 6.0, 9.0, 5.0, 10.0, 15.0, 25.0]
    ml = PolynomialExpansion(degree=2, inputCol="v", outputCol="p").transform(df.select(array_to_vector("a").alias("v")))
    theirs = [r[0] for r in ml.select(vector_to_array("p")).collect()]
    assert ours == theirs
    three = PolynomialExpansion(degree=3, inputCol="v", outputCol="p").transform(df.select(array_to_vector("a").alias("v")))
    assert [r[0] for r in df.select(V.poly_expand("a", 3, 3)).collect()] == [
        r[0] for r in three.select(vector_to_array("p")).collect()
    ]


def test_keyed_hash_matches_hashlib(spark):
    import hashlib

    df = spark.range(0, 50).select(F.col("id").alias("line_id"))
    got = {r["line_id"]: r["h"] for r in df.select("line_id", keyed_hash("split:1:", "line_id").alias("h")).collect()}
    for k, h in got.items():
        assert h == int(hashlib.md5(f"split:1:{k}".encode()).hexdigest()[:8], 16)
    split = keyed_split(df).collect()
    assert all((r["fold"] is None) == (not r["is_train"]) for r in split)


def test_random_split_is_repeatable_and_complete(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("line_id")).repartition(4, "line_id")
    a = {r["line_id"]: r["is_train"] for r in random_split_flags(df, 0.8, 1).collect()}
    b = {r["line_id"]: r["is_train"] for r in random_split_flags(df, 0.8, 1).collect()}
    assert a == b and len(a) == 5000
    share = sum(a.values()) / len(a)
    assert abs(share - 0.8) <= 3 * np.sqrt(0.16 / len(a))


def test_label_shift_and_function_stages(spark):
    df = spark.createDataFrame([(1998.0, [1.0, 2.0]), (2000.0, [3.0, 4.0]), (2010.0, [5.0, 6.0])], "label_raw double, v array<double>")
    model = Pipeline(stages=[LabelShift(), ColumnFunction(lambda c: c[0], "v", "first")]).fit(df)
    rows = model.transform(df).orderBy("label_raw").collect()
    assert [r["label"] for r in rows] == [0.0, 2.0, 12.0]
    assert [r["first"] for r in rows] == [1.0, 3.0, 5.0]


def test_rmse_and_cache(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 10.0)], "label double, prediction double")
    with cached(df) as d:
        assert abs(metrics.rmse(d).first()[0] - 5.0) < 1e-12
    assert metrics.rmse(df.where("label > 5")).first()[0] is None


def test_pipeline_save_load_and_copy(spark, scratch_dir):
    # Made-up song lines.
    lines = spark.createDataFrame(
        [(i, f"{1990 + i % 20},{(i % 7) / 7:.6f},{(i % 5) / 5:.6f},{(i % 3) / 3:.6f}") for i in range(300)],
        "line_id bigint, value string",
    )
    feats = SongLineFeaturizer(offset=1990.0).transform(lines)
    model = ElasticNetRegression(regParam=0.1, elasticNetParam=0.1).fit(feats)
    pipe = PipelineModel(stages=[SongLineFeaturizer(offset=1990.0), model])
    pipe.save(f"{scratch_dir}/p")
    back = PipelineModel.load(f"{scratch_dir}/p")
    a = [r["prediction"] for r in pipe.transform(lines).orderBy("line_id").collect()]
    b = [r["prediction"] for r in back.transform(lines).orderBy("line_id").collect()]
    assert a == b
    gd = GradientDescentRegression(maxIter=5).fit(feats)
    copy = gd.copy()
    assert copy.getWeights() == gd.getWeights()
    gd.save(f"{scratch_dir}/gd")
    assert GradientDescentModel.load(f"{scratch_dir}/gd").getTrainingError() == gd.getTrainingError()
    assert LinearRegressionFit.load(f"{scratch_dir}/p/stages/1_" + model.uid).weights() == model.weights()


def test_featurizer_rejects_and_keeps_rows(spark):
    # Made-up scoring lines: blank year, bad feature, short line.
    lines = spark.createDataFrame([(0, ",1,2,3"), (1, "2001,1,x,3"), (2, "2001,1,2"), (3, "2001,1,2,3,4")], "line_id int, value string")
    rows = {r["line_id"]: (r["label"], r["features"]) for r in SongLineFeaturizer(offset=2000.0).transform(lines).collect()}
    assert rows == {0: (None, [1.0, 2.0, 3.0]), 1: (None, None), 2: (None, None), 3: (1.0, [1.0, 2.0, 3.0])}


def test_polynomial_stage(spark):
    df = vec_frame(spark, [([2.0, 3.0, 5.0], [])])
    out = PolynomialFeatures(inputCol="a", outputCol="p").transform(df).first()["p"]
    assert out == [2.0, 4.0, 3.0, 6.0, 9.0, 5.0, 10.0, 15.0, 25.0]


def test_estimators_work_with_spark_ml_tuning(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    # Made-up song lines with a known linear signal.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        x = rng.normal(size=3)
        rows.append((i, f"{int(1990 + 3 * x[0] - 2 * x[1] + rng.normal()):d},{x[0]:.6f},{x[1]:.6f},{x[2]:.6f}"))
    lines = spark.createDataFrame(rows, "line_id bigint, value string")
    est = ElasticNetRegression()
    pipe = Pipeline(stages=[SongLineFeaturizer(offset=1980.0), est])
    grid = ParamGridBuilder().addGrid(est.regParam, [0.01, 5.0]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=RegressionEvaluator(), numFolds=3, seed=3)
    fitted = cv.fit(lines)
    assert fitted.avgMetrics[0] < fitted.avgMetrics[1]
    best = fitted.bestModel.stages[-1]
    assert best.getOrDefault(best.regParam) == 0.01
    w = best.weights()
    assert abs(w[0] - 3) < 0.3 and abs(w[1] + 2) < 0.3 and abs(w[2]) < 0.3
    gd = CrossValidator(
        estimator=Pipeline(stages=[SongLineFeaturizer(offset=1980.0), GradientDescentRegression(maxIter=5)]),
        estimatorParamMaps=ParamGridBuilder().build(), evaluator=RegressionEvaluator(), numFolds=2,
    ).fit(lines)
    assert len(gd.avgMetrics) == 1


def test_typed_width_parameter(spark):
    from yearcast.sources.songs import typed_songs

    df = spark.createDataFrame([(1, "2001,1,2,3,4,5"), (2, "2002,1")], "line_id bigint, value string")
    got = {r["line_id"]: r["features"] for r in typed_songs(df, n_features=4).collect()}
    assert got == {1: [1.0, 2.0, 3.0, 4.0], 2: [1.0]}


def test_featurizer_width(spark):
    lines = spark.createDataFrame([(0, "2001,1,2,3,4,5"), (1, "2001,1,2,3")], "line_id int, value string")
    rows = {r["line_id"]: r["features"] for r in SongLineFeaturizer(numFeatures=5).transform(lines).collect()}
    assert rows == {0: [1.0, 2.0, 3.0, 4.0, 5.0], 1: None}
