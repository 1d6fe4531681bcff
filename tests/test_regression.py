"""Elastic net, gradient descent and grid search against NumPy on raw rows."""

from __future__ import annotations

import numpy as np
import pytest

from yearcast.operators.elastic_net import fit_elastic_net
from yearcast.operators.gradient import descend_from_moments
from yearcast.operators.moments import Moments, collect_moments
from yearcast.plans import common, features, regression, tuning
from yearcast.plans.common import split_statistics

from pyspark.sql import functions as F


def moments_of(x: np.ndarray, y: np.ndarray) -> Moments:
    z = np.column_stack([x, y])
    return Moments(float(len(y)), z.mean(axis=0), np.cov(z, rowvar=False, bias=True))


def objective(x, y, w, b, reg, a):
    sx, sy = x.std(axis=0), y.std()
    r = y - x @ w - b
    return (r @ r) / (2 * len(y)) + reg * a * np.sum(sx * np.abs(w)) + reg * (1 - a) / (2 * sy) * np.sum((sx * w) ** 2)


def prox_grad(x, y, reg, a, iters=200_000):
    """Independent solver: proximal gradient on the standardised problem."""
    sx, sy = x.std(axis=0), y.std()
    xs = (x - x.mean(axis=0)) / sx
    yc = y - y.mean()
    n = len(y)
    lip = np.linalg.eigvalsh(xs.T @ xs / n).max() + reg * (1 - a) / sy
    v = np.zeros(x.shape[1])
    for _ in range(iters):
        g = xs.T @ (xs @ v - yc) / n + reg * (1 - a) / sy * v
        u = v - g / lip
        nv = np.sign(u) * np.maximum(np.abs(u) - reg * a / lip, 0)
        if np.max(np.abs(nv - v)) < 1e-15:
            v = nv
            break
        v = nv
    w = v / sx
    return w, y.mean() - x.mean(axis=0) @ w


@pytest.fixture(scope="module")
def data(spark, sf001):
    rows = common.keyed_split(features.prepared(spark, sf001)).collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    train = np.array([r["is_train"] for r in rows])
    fold = np.array([r["fold"] if r["fold"] is not None else -1 for r in rows])
    return x, y, train, fold


def test_elastic_net_is_the_minimiser(data):
    x, y, train, _ = data
    m = moments_of(x[train], y[train])
    for reg in (0.02, 0.1, 1.4):
        w, b = fit_elastic_net(m, reg, 0.1)
        w2, b2 = prox_grad(x[train], y[train], reg, 0.1)
        assert np.allclose(w, w2, atol=1e-7) and abs(b - b2) < 1e-6
        f0 = objective(x[train], y[train], w, b, reg, 0.1)
        for _ in range(20):
            dw = np.random.default_rng(1).normal(scale=1e-4, size=w.shape)
            assert objective(x[train], y[train], w + dw, y[train].mean() - x[train].mean(0) @ (w + dw), reg, 0.1) >= f0 - 1e-12


def test_zero_variance_feature_gets_zero_weight():
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=50), np.full(50, 2.0)])
    y = 3 * x[:, 0] + rng.normal(size=50)
    w, _ = fit_elastic_net(moments_of(x, y), 0.1, 0.1)
    assert w[1] == 0.0 and w[0] > 2
    w, b = fit_elastic_net(moments_of(x, np.full(50, 4.0)), 0.1, 0.1)
    assert np.all(w == 0) and b == 4.0


def test_spark_statistics_match_numpy(spark, sf001, data):
    x, y, train, fold = data
    st = split_statistics(common.song_lines(spark, sf001))
    tr = st.train()
    ref = moments_of(x[train], y[train])
    assert tr.n == ref.n
    assert np.allclose(tr.mean, ref.mean, rtol=1e-12) and np.allclose(tr.cov, ref.cov, rtol=1e-9, atol=1e-12)
    for k in range(10):
        assert st.fold(k).n == np.sum(fold == k)
    te = st.test
    assert te.n == np.sum(~train)


def test_coefficients_rmse_and_holdout(spark, sf001, data, scratch_dir):
    x, y, train, _ = data
    w2, b2 = prox_grad(x[train], y[train], 0.1, 0.1)
    coef = {r["term"]: r["value"] for r in regression.elastic_net_coefficients(spark, sf001, out=scratch_dir).collect()}
    assert abs(coef["intercept"] - b2) < 1e-6
    assert np.allclose([coef["f1"], coef["f2"], coef["f3"]], w2, atol=1e-7)
    train_rmse = regression.elastic_net_train_rmse(spark, sf001).first()[0]
    test_rmse = regression.elastic_net_test_rmse(spark, sf001).first()[0]
    assert abs(train_rmse - np.sqrt(np.mean((y[train] - x[train] @ w2 - b2) ** 2))) < 1e-9
    assert abs(test_rmse - np.sqrt(np.mean((y[~train] - x[~train] @ w2 - b2) ** 2))) < 1e-9
    hold = regression.elastic_net_holdout(spark, sf001, out=scratch_dir + "/h").collect()
    assert len(hold) == np.sum(~train)
    pr = np.array([r["prediction"] for r in hold])
    lab = np.array([r["label"] for r in hold])
    assert abs(np.sqrt(np.mean((lab - pr) ** 2)) - test_rmse) < 1e-9


def test_gradient_descent_matches_row_recurrence(spark, sf001, data):
    x, y, train, _ = data
    xt, yt = x[train], y[train]
    w = np.zeros(3)
    errs = []
    for i in range(100):
        r = xt @ w - yt
        errs.append(np.sqrt(np.mean(r * r)))
        w = w - 1.0 / (len(yt) * np.sqrt(i + 1)) * (xt.T @ r)
    got = {r["idx"]: r["weight"] for r in regression.gd_weights(spark, sf001).collect()}
    assert np.allclose([got[0], got[1], got[2]], w, rtol=1e-10)
    trace = sorted((r["iteration"], r["rmse"]) for r in regression.gd_error_trace(spark, sf001).collect())
    assert np.allclose([e for _, e in trace], errs, rtol=1e-10)
    assert abs(trace[0][1] - np.sqrt(np.mean(yt**2))) < 1e-9


def test_small_gradient_descent_case():
    # Four rows: label 0, 2, 4, 14 on unit and all-ones vectors.
    x = np.array([[1, 0, 0], [0, 1, 0], [0, 0, 1], [1, 1, 1]], dtype=float)
    y = np.array([0, 2, 4, 14], dtype=float)
    m = moments_of(x, y)
    w1, e1 = descend_from_moments(m, 1)
    assert np.allclose(w1, [3.5, 4, 4.5])
    w2, e2 = descend_from_moments(m, 2)
    assert np.allclose(w2, [3.234835, 4, 4.765165], atol=1e-6)
    assert abs(e2[-1] - np.sqrt(np.mean((y - x @ w1) ** 2))) < 1e-12
    w100, _ = descend_from_moments(m, 100)
    assert np.allclose(w100, [2.016069, 4, 5.983931], atol=1e-6)
    with pytest.raises(ValueError):
        descend_from_moments(Moments.empty(3), 5)


def test_gradient_paths_agree(spark, sf001):
    from yearcast.models.stages import GradientDescentRegression

    rows = common.keyed_split(features.prepared(spark, sf001)).where("is_train")
    a = GradientDescentRegression(maxIter=20).fit(rows)
    b = GradientDescentRegression(maxIter=20, method="per_iteration").fit(rows)
    assert np.allclose(a.getWeights(), b.getWeights(), rtol=1e-9)
    assert np.allclose(a.getTrainingError(), b.getTrainingError(), rtol=1e-9)


def test_gradient_sum_and_terms(spark, sf001, data):
    x, y, train, _ = data
    w = np.array([1.0, 2.0, 3.0])
    want = ((x[train] @ w - y[train])[:, None] * x[train]).sum(axis=0)
    got = {r["idx"]: r["gradient"] for r in features.gradient_sum(spark, sf001).collect()}
    assert np.allclose([got[0], got[1], got[2]], want, rtol=1e-10)
    terms = np.array([r["term"] for r in features.gradient_terms(spark, sf001).collect()])
    assert np.allclose(terms.sum(axis=0), want, rtol=1e-10)


def test_grid_cv_matches_brute_force(spark, sf001, data, scratch_dir):
    x, y, train, fold = data
    got = {r["candidate_id"]: r for r in tuning.elastic_net_grid_cv(spark, sf001, state=scratch_dir).collect()}
    grid = {r["candidate_id"]: r for r in spark.read.parquet(f"{sf001}/search_grid.parquet").collect()}
    for cid, cand in grid.items():
        if cand["max_iter"] != 6:
            continue
        scores = []
        for k in range(10):
            tr = train & (fold != k)
            va = train & (fold == k)
            w, b = prox_grad(x[tr], y[tr], cand["reg_param"], cand["elastic_net_param"])
            scores.append(np.sqrt(np.mean((y[va] - x[va] @ w - b) ** 2)))
        assert abs(got[cid]["cv_rmse"] - np.mean(scores)) < 1e-8
    by_reg = {}
    for cid, r in got.items():
        by_reg.setdefault(r["reg_param"], set()).add(round(r["cv_rmse"], 12))
    assert all(len(v) == 1 for v in by_reg.values())


def test_grid_resume_skips_recorded_candidates(spark, sf001, scratch_dir):
    with pytest.raises(tuning.StopRequested):
        tuning.run_grid(spark, sf001, 1, scratch_dir, stop_after=7)
    recorded = tuning.recorded_scores(spark, scratch_dir)
    assert len(recorded) == 7
    grid, scores, _, _ = tuning.run_grid(spark, sf001, 1, scratch_dir)
    again = spark.read.parquet(f"{scratch_dir}/fold_scores")
    assert again.count() == 250
    assert again.select("setting", "fold").distinct().count() == 250
    fresh = tuning.run_grid(spark, sf001, 1, None)[1]
    for cid in scores:
        assert np.allclose([s for _, s in sorted(scores[cid])], [s for _, s in sorted(fresh[cid])])


def test_polynomial_grid_applies_to_the_tuned_model(spark, sf001, scratch_dir):
    got = [r["cv_rmse"] for r in tuning.polynomial_grid_cv(spark, sf001, state=scratch_dir).collect()]
    assert len(set(round(v, 10) for v in got)) > 1


def test_capped_solver_is_close_to_the_minimiser(spark, sf001):
    capped = {r["term"]: r["value"] for r in regression.elastic_net_capped_fit(spark, sf001).collect()}
    exact = {r["term"]: r["value"] for r in regression.elastic_net_coefficients(spark, sf001).collect()}
    assert capped["iterations"] <= 10
    for t in ("intercept", "f1", "f2", "f3"):
        assert abs(capped[t] - exact[t]) < 1e-2


def test_moments_merge_and_aggregate(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 2))
    y = x @ [1.0, -2.0] + rng.normal(size=200)
    df = spark.createDataFrame([(i % 3, [float(a), float(b)], float(c)) for i, ((a, b), c) in enumerate(zip(x, y))],
                               "g int, f array<double>, y double")
    parts, _ = collect_moments(df, [F.col("f")[0], F.col("f")[1]], F.col("y"), by=F.col("g"))
    total = parts[0].merge(parts[1]).merge(parts[2])
    ref = moments_of(x, y)
    assert np.allclose(total.mean, ref.mean) and np.allclose(total.cov, ref.cov)
    w = np.array([0.5, 0.5])
    assert abs(total.mse(w, 0.3) - np.mean((y - x @ w - 0.3) ** 2)) < 1e-10


def test_finished_grid_reruns_with_the_same_state(spark, sf001, scratch_dir):
    rows = tuning.elastic_net_grid_cv(spark, sf001, state=scratch_dir).collect()
    again = tuning.elastic_net_grid_cv(spark, sf001, state=scratch_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    winner = min(rows, key=lambda r: (r["cv_rmse"], r["candidate_id"]))
    best = spark.read.parquet(f"{scratch_dir}/best").first()
    assert best["candidate_id"] == winner["candidate_id"]
    assert best["reg_param"] == winner["reg_param"] and best["train_rmse"] > 0
    assert spark.read.parquet(f"{scratch_dir}/fold_scores").count() == 250


def test_gradient_descent_fails_on_divergence():
    from yearcast.operators.gradient import DivergedError

    rng = np.random.default_rng(2)
    x = rng.normal(scale=1e3, size=(100, 3))
    y = x @ [1.0, 2.0, 3.0]
    with pytest.raises(DivergedError):
        descend_from_moments(moments_of(x, y), 100)


@pytest.mark.parametrize("degree", [1, 2])
@pytest.mark.parametrize("first", [True, False])
def test_a_huge_value_on_the_test_side_leaves_the_training_moments_alone(spark, degree, first):
    from yearcast.plans.common import narrow_rows, split_statistics

    rows = [(i, f"{1950 + i % 60},{i % 7 / 3},{i % 11 / 5},{i % 13 / 7}" + ",0.1" * 9) for i in range(400)]
    lines = spark.createDataFrame(rows, "line_id long, value string")
    more = spark.createDataFrame([(i, "1990,1000000000000.0,0.5,0.5" + ",0.1" * 9) for i in range(1000, 1040)], lines.schema)
    huge = more.join(narrow_rows(more).where("not is_train").select("line_id"), "line_id", "left_semi").select("line_id", "value")
    assert not huge.isEmpty()
    plain = split_statistics(lines, degree).train()
    mixed = split_statistics(huge.unionByName(lines) if first else lines.unionByName(huge), degree).train()
    assert np.allclose(plain.mean, mixed.mean, rtol=1e-12) and np.allclose(plain.cov, mixed.cov, rtol=1e-9, atol=1e-12)


def test_a_search_that_breaks_off_keeps_finished_candidates_and_stays_apart_from_others(spark, sf0001, scratch_dir, monkeypatch):
    fit, calls = tuning.elastic_net_fold_scores, []

    def breaks(*args):
        calls.append(args)
        if len(calls) == 4:
            raise OSError("lost")
        return fit(*args)

    monkeypatch.setattr(tuning, "elastic_net_fold_scores", breaks)
    with pytest.raises(OSError):
        tuning.run_grid(spark, sf0001, 1, scratch_dir)
    tuning.run_grid(spark, sf0001, 1, scratch_dir)
    assert len(calls) == 4 + 22
    alone = {r.max_iter: r.cv_rmse for r in tuning.gd_iteration_cv(spark, sf0001).collect()}
    shared = {r.max_iter: r.cv_rmse for r in tuning.gd_iteration_cv(spark, sf0001, scratch_dir).collect()}
    assert shared == pytest.approx(alone)


def test_random_split_places_every_prepared_row_once(spark, sf0001):
    split = features.song_random_split(spark, sf0001).collect()
    ids = [r["line_id"] for r in features.song_keyed_split(spark, sf0001).collect()]
    assert sorted(r["line_id"] for r in split) == sorted(ids)
    assert abs(sum(r["is_train"] for r in split) / len(split) - 0.8) < 0.05


def test_saved_polynomial_pipeline_scores_raw_lines(spark, sf0001, scratch_dir):
    from pyspark.ml import PipelineModel

    tuning.polynomial_grid_cv(spark, sf0001, state=scratch_dir)
    best = spark.read.parquet(f"{scratch_dir}/best").first()
    lines = common.song_lines(spark, sf0001).select("line_id", "value")
    scored = PipelineModel.load(best["path"]).transform(lines).select("line_id", "prediction").distinct()
    errors = features.training_rows(spark, sf0001).join(scored, "line_id").selectExpr("sqrt(avg(pow(prediction - label, 2))) as rmse")
    assert errors.first()["rmse"] == pytest.approx(best["train_rmse"], rel=1e-9)


@pytest.mark.parametrize("method", ["elastic_net", "moments", "per_iteration"])
def test_estimators_take_vectors_and_arrays_alike(spark, method):
    from pyspark.ml.functions import array_to_vector

    from yearcast.models.stages import ElasticNetRegression, GradientDescentRegression

    rows = [([i % 7 / 3, i % 5 / 2, i % 3 / 1.0], float(i % 11)) for i in range(60)]
    arrays = spark.createDataFrame(rows, "features array<double>, label double")
    vectors = arrays.withColumn("features", array_to_vector("features"))
    estimator = ElasticNetRegression() if method == "elastic_net" else GradientDescentRegression(maxIter=3, stepSize=0.1, method=method)
    predicted = [
        sorted(r["prediction"] for r in estimator.fit(fitted_on).transform(scored).collect())
        for fitted_on, scored in ((arrays, arrays), (vectors, vectors), (vectors, arrays))
    ]
    assert predicted[0] == pytest.approx(predicted[1]) and predicted[0] == pytest.approx(predicted[2])
