"""Physical plans: JVM-only expressions, pruned scans, hash aggregation."""

from __future__ import annotations

import pytest

from yearcast.plans import common, features, ingest, profile, regression
from yearcast.sources import songs as S


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "song_profile": profile.song_profile,
    "song_year_histogram": profile.song_year_histogram,
    "year_band_counts": profile.year_band_counts,
    "feature_profile": profile.feature_profile,
    "song_lines_quarantine": ingest.song_lines_quarantine,
    "song_load_audit": ingest.song_load_audit,
    "song_tokens": ingest.song_tokens,
    "bank_age_histogram": ingest.bank_age_histogram,
    "bank_load_audit": ingest.bank_load_audit,
    "song_poly_features": features.song_poly_features,
    "gradient_terms": features.gradient_terms,
    "elastic_net_holdout": regression.elastic_net_holdout,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf0001, name):
    plan = plan_of(JOBS[name](spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(profile.song_profile(spark, sf0001))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_copies_removed_by_hash_aggregate(spark, sf0001):
    lines = common.song_lines(spark, sf0001)
    for df in (S.typed_songs(lines), S.song_quarantine(lines), ingest.classify_song_lines(lines)):
        plan = plan_of(df)
        assert "HashAggregate" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("job", [profile.song_profile, profile.song_year_histogram, profile.year_band_counts])
def test_year_profiles_shuffle_ids_and_years_only(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    keys = [line for line in plan.split("\n") if "HashAggregate(keys=[line_id" in line]
    assert keys and all("year" in k and "array<" not in k for k in keys)


@pytest.mark.parametrize(
    "job", [features.song_poly_features, features.song_feature_dot, features.song_keyed_split, features.song_random_split, features.cv_fold_sizes]
)
def test_jobs_without_labels_scan_the_text_once_and_start_no_job_before(spark, sf0001, job):
    group = f"plan-{job.__name__}"
    spark.sparkContext.setJobGroup(group, "planning")
    scans = [line for line in plan_of(job(spark, sf0001)).split("\n") if "value:string" in line]
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setJobGroup("tests", "tests")
    assert len(scans) == 1
    assert len(jobs) <= 1  # reading the table's schema


@pytest.mark.parametrize("job", [features.linear_predict_fixed, features.gradient_terms, features.gradient_sum])
def test_jobs_with_labels_read_parsed_rows(spark, sf0001, job):
    assert "value:string" not in plan_of(job(spark, sf0001))


def test_band_join_broadcasts_the_band_table(spark, sf0001):
    plan = plan_of(profile.year_band_counts(spark, sf0001))
    assert "Broadcast" in plan and "CartesianProduct" not in plan
