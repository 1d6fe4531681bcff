"""Every job over tables with the right schemas and no rows."""

from __future__ import annotations

import pytest

from yearcast.plans import drift, features, incremental, ingest, profile, recovery, regression, response, selection, tuning

from .conftest import data_root

EMPTY_OK = [
    profile.song_profile, profile.song_year_histogram, profile.year_band_counts, profile.feature_profile,
    profile.song_year_quantiles_approx, profile.song_preview, ingest.song_lines_typed,
    ingest.song_lines_quarantine, ingest.song_load_audit, ingest.song_tokens, ingest.fresh_lines_typed,
    ingest.bank_typed, ingest.bank_load_audit, ingest.bank_age_histogram, ingest.bank_balance_by_job,
    features.song_label_features, features.cv_fold_sizes, features.gradient_sum,
    incremental.song_lines_incremental_load, recovery.song_lines_recovered, response.bank_response_cube,
    drift.fresh_feature_drift, selection.feature_selection_cv, selection.model_comparison,
]


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for t in ["song_lines", "fresh_song_lines", "bank_lines", "search_grid", "year_bands"]:
        df = spark.read.parquet(f"{data_root()}/sf0.001/{t}.parquet")
        keep = t in ("search_grid", "year_bands")
        (df if keep else df.limit(0)).coalesce(1).write.parquet(f"{root}/{t}.parquet")
    return root


@pytest.mark.parametrize("job", EMPTY_OK, ids=lambda f: f.__name__)
def test_runs_on_empty_tables(spark, empty_root, job):
    rows = job(spark, empty_root).collect()
    if job is profile.song_profile:
        assert rows[0]["n_rows"] == 0
    if job is features.cv_fold_sizes:
        assert [r["n"] for r in rows] == [0] * 10
    if job is profile.year_band_counts:
        assert len(rows) == 12 and all(r["n"] == 0 for r in rows)


@pytest.mark.parametrize("job", [regression.gd_weights, regression.elastic_net_coefficients, tuning.elastic_net_grid_cv],
                         ids=lambda f: f.__name__)
def test_model_jobs_fail_clearly_without_rows(spark, empty_root, job):
    with pytest.raises(ValueError):
        job(spark, empty_root).collect()
