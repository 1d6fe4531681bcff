"""Model choice, refresh, weight intervals and year ranges against NumPy on the raw rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from yearcast.operators.moments import Moments
from yearcast.operators.distributions import kth_smallest
from yearcast.operators import distributions
from yearcast.plans import confidence, refresh, selection
from yearcast.session import read_table

from .brute import Songs, elastic_net, rmse, scoring_line
from .conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request) -> str:
    return f"{data_root()}/{request.param}"


def fold_error(songs: Songs, x: np.ndarray, fit=elastic_net) -> float:
    errors = []
    for k in range(10):
        held, rest = songs.train & (songs.fold == k), songs.train & (songs.fold != k)
        if held.any() and rest.any():
            errors.append(rmse(x[held], songs.y[held], fit(x[rest], songs.y[rest])))
    return float(np.mean(errors))


def test_descriptors_are_added_in_the_order_of_refitting_every_choice(spark, root, scratch_dir):
    songs = Songs(read_table(spark, root, "song_lines"), width=12)
    mean = lambda x, y: (np.zeros(x.shape[1]), y.mean())
    steps, current = [], fold_error(songs, songs.x[:, :0], mean)
    while len(steps) < 12:
        chosen = [j for j, _ in steps]
        errors = {j: fold_error(songs, songs.x[:, [*chosen, j]]) for j in range(12) if j not in chosen}
        best = min(j for j, e in errors.items() if e <= min(errors.values()) * (1 + 1e-9))
        if current - errors[best] < 1e-3 * current:
            break
        current = errors[best]
        steps.append((best, current))
    found = selection.feature_selection_cv(spark, root, scratch_dir).collect()
    assert [(r.step, r.position) for r in found] == [(i, j + 1) for i, (j, _) in enumerate(steps, 1)]
    assert np.allclose([r.cv_rmse for r in found], [e for _, e in steps], rtol=1e-8)
    scored = PipelineModel.load(f"{scratch_dir}/pipeline").transform(read_table(spark, root, "song_lines").distinct())
    scored = {r.line_id: r.prediction for r in scored.select("line_id", "prediction").collect()}
    chosen = sorted(j for j, _ in steps)
    w, b = elastic_net(songs.x[songs.train][:, chosen], songs.y[songs.train])
    assert np.allclose([scored[i] for i in songs.ids.tolist()], songs.x[:, chosen] @ w + b, rtol=1e-7)


def test_compared_models_have_the_errors_of_fits_on_raw_rows(spark, root, scratch_dir):
    songs = Songs(read_table(spark, root, "song_lines"))
    found = {r.model: r for r in selection.model_comparison(spark, root, scratch_dir).collect()}
    mean = lambda x, y: (np.zeros(x.shape[1]), y.mean())
    for name, fit in (("mean_label", mean), ("elastic_net", elastic_net)):
        model = fit(songs.x[songs.train], songs.y[songs.train])
        want = [rmse(songs.x[s], songs.y[s], model) for s in (songs.train, ~songs.train)]
        row = found[name]
        assert np.allclose([row.train_rmse, row.test_rmse, row.cv_rmse], [*want, fold_error(songs, songs.x, fit)], rtol=1e-8)
    assert len(found) == 5
    registry = spark.read.parquet(f"{scratch_dir}/registry").collect()
    (used,) = [r for r in registry if r.in_use]
    assert used.cv_rmse == min(r.cv_rmse for r in registry if r.cv_rmse is not None)
    scored = selection.model_in_use(spark, scratch_dir).transform(read_table(spark, root, "song_lines").distinct())
    scored = {r.line_id: r.prediction for r in scored.select("line_id", "prediction").collect()}
    test = songs.ids[~songs.train].tolist()
    error = np.sqrt(np.mean((songs.y[~songs.train] - [scored[i] for i in test]) ** 2))
    assert math.isclose(error, used.test_rmse, rel_tol=1e-7)


def test_a_diverging_model_has_no_errors():
    apart = Moments(10.0, np.array([0.0, 1.0]), np.array([[1e6, 10.0], [10.0, 1.0]]))
    st = selection.SplitStatistics(1900, {0: apart, 1: apart}, apart, 1)
    assert selection.Candidate("gradient_descent", st, selection.descend).row() == ("gradient_descent", None, None, None)


def test_polynomial_pipeline_scores_the_raw_text_of_test_lines(spark, root, scratch_dir):
    found = {r.line_id: (r.label, r.prediction) for r in selection.polynomial_holdout(spark, root, scratch_dir).collect()}
    songs = Songs(read_table(spark, root, "song_lines"))
    assert set(found) == set(songs.ids[~songs.train].tolist())
    lines = read_table(spark, root, "song_lines").select("line_id", "value").distinct()
    for r in PipelineModel.load(f"{scratch_dir}/pipeline").transform(lines).select("line_id", "label", "prediction").collect():
        if r.line_id in found:
            assert np.allclose((r.label, r.prediction), found[r.line_id], rtol=1e-12)


def test_refreshed_model_equals_a_fit_on_old_and_new_rows(spark, root, scratch_dir):
    songs = Songs(read_table(spark, root, "song_lines"))
    requests = {r.request_id: scoring_line(r.value) for r in read_table(spark, root, "fresh_song_lines").collect()}
    known = [r for r in requests.values() if r is not None and r[0] is not None]
    x = np.concatenate([songs.x[songs.train], [f for _, f in known]])
    y = np.concatenate([songs.y[songs.train], [year - songs.min_year for year, _ in known]])
    models = {"current": (songs.x[songs.train], songs.y[songs.train]), "refreshed": (x, y)}
    found = {r.model: r for r in refresh.model_refresh(spark, root, scratch_dir).collect()}
    errors = {}
    for name, rows in models.items():
        w, b = elastic_net(*rows)
        errors[name] = rmse(songs.x[~songs.train], songs.y[~songs.train], (w, b))
        got = found[name]
        assert got.n_train == len(rows[1])
        want = [b, *w, rmse(*rows, (w, b)), errors[name]]
        assert np.allclose([got.intercept, got.w1, got.w2, got.w3, got.train_rmse, got.test_rmse], want, rtol=1e-6, atol=1e-9)
    winner = "refreshed" if errors["refreshed"] < errors["current"] * (1 - 1e-9) else "current"
    assert [name for name, r in found.items() if r.in_use] == [winner]
    assert PipelineModel.load(spark.read.parquet(f"{scratch_dir}/model").first().path).stages


def test_weight_intervals_hold_the_stated_share_of_refits(spark, root):
    songs = Songs(read_table(spark, root, "song_lines"))
    x, y = songs.x[songs.train], songs.y[songs.train]
    draw = np.random.default_rng(2)
    refits = []
    for _ in range(1500):
        rows = draw.integers(0, len(y), len(y))
        w, b = elastic_net(x[rows], y[rows])
        refits.append([b, *w])
    found = confidence.elastic_net_weight_intervals(spark, root).collect()
    assert np.allclose([r.value for r in found], np.roll(np.append(*elastic_net(x, y)), 1), rtol=1e-6)
    for r, values in zip(found, np.array(refits).T):
        assert 0.01 <= np.mean(values <= r.low) and np.mean(values < r.low) <= 0.04, r
        assert 0.96 <= np.mean(values <= r.high) and np.mean(values < r.high) <= 0.99, r


def test_year_ranges_hold_nine_in_ten_test_rows(spark, root, scratch_dir):
    songs = Songs(read_table(spark, root, "song_lines"))
    w, b = elastic_net(songs.x[songs.train], songs.y[songs.train])
    errors = np.sort(np.abs(songs.y - songs.x @ w - b)[~songs.train])
    margin = errors[math.ceil(0.9 * (len(errors) + 1) - 1e-9) - 1]
    requests = {r.request_id: scoring_line(r.value) for r in read_table(spark, root, "fresh_song_lines").collect()}
    found = {r.request_id: r for r in confidence.fresh_song_year_ranges(spark, root, scratch_dir).collect()}
    assert set(found) == {i for i, r in requests.items() if r is not None}
    for i, r in found.items():
        prediction = float(np.dot(requests[i][1], w) + b)
        assert np.allclose([r.prediction, r.low, r.high], [prediction, prediction - margin, prediction + margin], rtol=1e-6, atol=1e-6)


@pytest.mark.parametrize("few", [1, 50])
def test_kth_smallest_of_skewed_values(spark, monkeypatch, few):
    monkeypatch.setattr(distributions, "FEW_VALUES", few)
    draw = np.random.default_rng(5)
    values = [*np.exp(draw.normal(0, 9, 500)), *[0.25] * 300, 0.0, 1e300, -1e300, None]
    rows = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    ordered = sorted(v for v in values if v is not None)
    for k in (1, 2, 3, 250, 400, 700, len(ordered)):
        assert kth_smallest(rows, "v", k) == ordered[k - 1]
    assert kth_smallest(rows, "v", len(ordered) + 1) is None and kth_smallest(rows.limit(0), "v", 1) is None
