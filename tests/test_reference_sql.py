"""Spark jobs against the reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from yearcast.plans import features, ingest, profile, quality, regression, scoring, tuning
from yearcast.plans import reference_sql as R

from .conftest import data_root

TABLES = ["song_lines", "bank_lines", "fresh_song_lines", "search_grid", "year_bands"]

CASES = {
    "song_lines_typed": (ingest.song_lines_typed, R.SONG_LINES_TYPED_SQL, False),
    "song_lines_quarantine": (ingest.song_lines_quarantine, R.SONG_LINES_QUARANTINE_SQL, False),
    "song_profile": (profile.song_profile, R.SONG_PROFILE_SQL, False),
    "song_year_histogram": (profile.song_year_histogram, R.SONG_YEAR_HISTOGRAM_SQL, False),
    "songs_in_year_range": (profile.songs_in_year_range, R.SONGS_IN_YEAR_RANGE_SQL, False),
    "year_band_counts": (profile.year_band_counts, R.YEAR_BAND_COUNTS_SQL, False),
    "song_preview": (profile.song_preview, R.SONG_PREVIEW_SQL, True),
    "feature_profile": (profile.feature_profile, R.FEATURE_PROFILE_SQL, False),
    "song_load_audit": (ingest.song_load_audit, R.SONG_LOAD_AUDIT_SQL, False),
    "song_line_fields": (ingest.song_line_fields, R.SONG_LINE_FIELDS_SQL, False),
    "song_tokens": (ingest.song_tokens, R.SONG_TOKENS_SQL, False),
    "notebook_token_vectors": (ingest.notebook_token_vectors, R.NOTEBOOK_TOKEN_VECTORS_SQL, False),
    "notebook_songs_view": (ingest.notebook_songs_view, R.NOTEBOOK_SONGS_VIEW_SQL, False),
    "fresh_lines_typed": (ingest.fresh_lines_typed, R.FRESH_LINES_TYPED_SQL, False),
    "bank_typed": (ingest.bank_typed, R.BANK_TYPED_SQL, False),
    "bank_lines_quarantine": (ingest.bank_lines_quarantine, R.BANK_LINES_QUARANTINE_SQL, False),
    "bank_load_audit": (ingest.bank_load_audit, R.BANK_LOAD_AUDIT_SQL, False),
    "bank_age_histogram": (ingest.bank_age_histogram, R.BANK_AGE_HISTOGRAM_SQL, True),
    "bank_age_histogram_top20": (ingest.bank_age_histogram_top20, R.BANK_AGE_HISTOGRAM_TOP20_SQL, True),
    "bank_job_counts": (ingest.bank_job_counts, R.BANK_JOB_COUNTS_SQL, False),
    "bank_balance_by_job": (ingest.bank_balance_by_job, R.BANK_BALANCE_BY_JOB_SQL, False),
    "song_label_features": (features.song_label_features, R.SONG_LABEL_FEATURES_SQL, False),
    "song_poly_features": (features.song_poly_features, R.SONG_POLY_FEATURES_SQL, False),
    "song_feature_dot": (features.song_feature_dot, R.SONG_FEATURE_DOT_SQL, False),
    "song_keyed_split": (features.song_keyed_split, R.SONG_KEYED_SPLIT_SQL, False),
    "cv_fold_sizes": (features.cv_fold_sizes, R.CV_FOLD_SIZES_SQL, False),
    "linear_predict_fixed": (features.linear_predict_fixed, R.LINEAR_PREDICT_FIXED_SQL, False),
    "gradient_terms": (features.gradient_terms, R.GRADIENT_TERMS_SQL, False),
    "gradient_sum": (features.gradient_sum, R.GRADIENT_SUM_SQL, False),
    "song_repeated_texts": (quality.song_repeated_texts, R.SONG_REPEATED_TEXTS_SQL, False),
    "bank_reason_summary": (quality.bank_reason_summary, R.BANK_REASON_SUMMARY_SQL, False),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows):
    return [tuple(norm(x) for x in r) for r in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, folder, con, name):
    job, sql, ordered = CASES[name]
    got = rows_of(job(spark, folder).collect())
    want = rows_of(con.execute(sql).fetchall())
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want)
    assert got == want


MODEL_CASES = {
    "elastic_net_coefficients": (regression.elastic_net_coefficients, R.ELASTIC_NET_COEFFICIENTS_SQL),
    "elastic_net_train_rmse": (regression.elastic_net_train_rmse, R.ELASTIC_NET_TRAIN_RMSE_SQL),
    "elastic_net_test_rmse": (regression.elastic_net_test_rmse, R.ELASTIC_NET_TEST_RMSE_SQL),
    "elastic_net_holdout": (regression.elastic_net_holdout, R.ELASTIC_NET_HOLDOUT_SQL),
    "elastic_net_path": (regression.elastic_net_path, R.ELASTIC_NET_PATH_SQL),
    "residuals_by_year_band": (regression.residuals_by_year_band, R.RESIDUALS_BY_YEAR_BAND_SQL),
    "polynomial_elastic_net_fit": (regression.polynomial_elastic_net_fit, R.POLYNOMIAL_ELASTIC_NET_FIT_SQL),
    "gd_weights": (regression.gd_weights, R.GD_WEIGHTS_SQL),
    "gd_error_trace": (regression.gd_error_trace, R.GD_ERROR_TRACE_SQL),
    "gd_test_rmse": (regression.gd_test_rmse, R.GD_TEST_RMSE_SQL),
    "gradient_descent_holdout": (regression.gradient_descent_holdout, R.GRADIENT_DESCENT_HOLDOUT_SQL),
    "elastic_net_grid_cv": (tuning.elastic_net_grid_cv, R.ELASTIC_NET_GRID_CV_SQL),
    "cv_fold_rmse": (tuning.cv_fold_rmse, R.CV_FOLD_RMSE_SQL),
    "elastic_net_best_model": (tuning.elastic_net_best_model, R.ELASTIC_NET_BEST_MODEL_SQL),
    "polynomial_grid_cv": (tuning.polynomial_grid_cv, R.POLYNOMIAL_GRID_CV_SQL),
    "polynomial_best_model": (tuning.polynomial_best_model, R.POLYNOMIAL_BEST_MODEL_SQL),
    "gd_iteration_cv": (tuning.gd_iteration_cv, R.GD_ITERATION_CV_SQL),
    "fresh_song_scoring": (scoring.fresh_song_scoring, R.FRESH_SONG_SCORING_SQL),
    "gd_fresh_scoring": (scoring.gd_fresh_scoring, R.GD_FRESH_SCORING_SQL),
    "fresh_song_test_rmse": (scoring.fresh_song_test_rmse, R.FRESH_SONG_TEST_RMSE_SQL),
    "elastic_net_fold_coefficients": (tuning.elastic_net_fold_coefficients, R.ELASTIC_NET_FOLD_COEFFICIENTS_SQL),
}


def close(a, b, rel=1e-7):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


@pytest.fixture(scope="module")
def con001():
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root()}/sf0.01/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(MODEL_CASES))
def test_model_job_equals_reference_sql(spark, sf001, con001, name):
    job, sql = MODEL_CASES[name]
    key = lambda r: repr(r[:2]) if not isinstance(r[0], float) else repr(r[0])
    got = sorted(rows_of(job(spark, sf001).collect()), key=key)
    want = sorted(rows_of(con001.execute(sql).fetchall()), key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(close(a, b) for a, b in zip(g, w)), (g, w)
