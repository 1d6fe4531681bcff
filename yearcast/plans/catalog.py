"""Every job by name, for the command-line runner."""

from __future__ import annotations

from yearcast.plans import confidence, drift, features, incremental, ingest, profile, quality, recovery, refresh, regression
from yearcast.plans import response, scoring, selection, tuning
from yearcast.streaming import jobs as streaming
from yearcast.streaming import monitor

JOBS = {
    f.__name__: f
    for f in [
        profile.song_profile, profile.song_year_histogram, profile.songs_in_year_range, profile.year_band_counts,
        profile.feature_profile, profile.song_year_quantiles_approx, profile.song_preview,
        ingest.song_lines_typed, ingest.song_lines_quarantine, ingest.song_load_audit, ingest.song_line_fields,
        ingest.song_tokens, ingest.notebook_token_vectors, ingest.notebook_songs_view, ingest.notebook_sql_preview,
        ingest.fresh_lines_typed, ingest.bank_typed, ingest.bank_lines_quarantine, ingest.bank_load_audit,
        ingest.bank_age_histogram, ingest.bank_age_histogram_top20, ingest.bank_job_counts,
        ingest.bank_balance_by_job,
        features.song_label_features, features.song_poly_features, features.song_feature_dot,
        features.song_keyed_split, features.song_random_split, features.cv_fold_sizes,
        features.linear_predict_fixed, features.gradient_terms, features.gradient_sum,
        regression.elastic_net_coefficients, regression.elastic_net_train_rmse, regression.elastic_net_test_rmse,
        regression.elastic_net_holdout, regression.elastic_net_path, regression.residuals_by_year_band,
        regression.polynomial_elastic_net_fit, regression.elastic_net_capped_fit, regression.gd_weights,
        regression.gd_error_trace, regression.gd_test_rmse, regression.gradient_descent_holdout,
        tuning.elastic_net_grid_cv, tuning.cv_fold_rmse, tuning.elastic_net_best_model, tuning.polynomial_grid_cv,
        tuning.polynomial_best_model, tuning.gd_iteration_cv, tuning.elastic_net_fold_coefficients,
        scoring.fresh_song_scoring, scoring.gd_fresh_scoring, scoring.fresh_song_test_rmse,
        incremental.song_lines_incremental_load, quality.song_repeated_texts, quality.bank_reason_summary,
        quality.fresh_request_lateness,
        selection.feature_selection_cv, selection.model_comparison, selection.polynomial_holdout,
        confidence.elastic_net_weight_intervals, confidence.fresh_song_year_ranges, refresh.model_refresh,
        recovery.song_lines_recovered, response.bank_response_cube, drift.fresh_feature_drift,
        monitor.scoring_monitor_stream,
        streaming.song_lines_stream_ingest, streaming.song_profile_stream, streaming.fresh_song_scoring_stream,
    ]
}
