"""Streaming and file-by-file loading: restarts give the batch result exactly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from yearcast.operators.profile import year_profile
from yearcast.plans import incremental as I
from yearcast.plans.scoring import fit_and_save, score_requests
from yearcast.sources import songs as S
from yearcast.streaming import jobs as J


def split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` Parquet files; row copies fall into different files."""
    os.makedirs(folder, exist_ok=True)
    tagged = df.withColumn("_r", F.monotonically_increasing_id() % parts)
    for p in range(parts):
        tagged.where(F.col("_r") == p).drop("_r").coalesce(1).write.parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(parts)]


def link_files(paths, into):
    os.makedirs(into, exist_ok=True)
    for i, p in enumerate(paths):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(into, f"f{i}-{name}"))


def same_rows(a, b):
    """Equal as multisets of rows (compared on the driver; the tables are small)."""
    key = lambda r: repr(tuple(r))
    return sorted(a.collect(), key=key) == sorted(b.select(*a.columns).collect(), key=key)


@pytest.fixture(scope="module")
def odd_lines(spark, odd):
    return spark.read.parquet(f"{odd}/song_lines.parquet")


def test_stream_ingest_resumes_without_loss_or_copies(spark, odd_lines, scratch_dir):
    # Copies of a line land in different files: the whole table again, shifted.
    doubled = odd_lines.unionByName(odd_lines.limit(3000))
    parts = split_into_files(doubled, f"{scratch_dir}/parts", 3, "line_id")
    src, state = f"{scratch_dir}/src", f"{scratch_dir}/state"
    link_files(parts[:2], src)
    J.stream_song_ingest(spark, src, state, max_files_per_trigger=1)
    link_files(parts[2:], src + "_late")
    for name in os.listdir(src + "_late"):
        os.link(os.path.join(src + "_late", name), os.path.join(src, name))
    typed, bad = J.stream_song_ingest(spark, src, state, max_files_per_trigger=1)
    assert same_rows(typed, S.typed_songs(odd_lines))
    assert same_rows(bad, S.song_quarantine(odd_lines))


def test_stream_profile_counts_each_line_once(spark, odd_lines, scratch_dir):
    parts = split_into_files(odd_lines.unionByName(odd_lines), f"{scratch_dir}/parts", 4, "line_id")
    src, state = f"{scratch_dir}/src", f"{scratch_dir}/state"
    link_files(parts[:1], src)
    J.stream_song_profile(spark, src, state, max_files_per_trigger=1)
    for i, p in enumerate(parts[1:], start=1):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(src, f"g{i}-{name}"))
    got = J.stream_song_profile(spark, src, state, max_files_per_trigger=1).first()
    want = year_profile(S.typed_songs(odd_lines)).first()
    assert tuple(got) == tuple(want)


def test_stream_scoring_equals_batch_scoring(spark, odd, scratch_dir):
    path, _ = fit_and_save(spark, odd, scratch_dir, "elastic_net")
    req = spark.read.parquet(f"{odd}/fresh_song_lines.parquet")
    parts = split_into_files(req.unionByName(req.limit(200)), f"{scratch_dir}/parts", 3, "request_id")
    src = f"{scratch_dir}/src"
    link_files(parts, src)
    got = J.stream_scoring(spark, src, path, f"{scratch_dir}/state", max_files_per_trigger=1)
    typed = req.where(S.scoring_valid(F.col("value"))).dropDuplicates(["request_id"])
    want = score_requests(spark, typed, path)
    assert got.count() == got.select("request_id").distinct().count()
    assert same_rows(got, want)


def test_incremental_load_restarts(spark, odd_lines, scratch_dir):
    # Spread the lines over several made-up delivered files.
    lines = odd_lines.withColumn("source_file", F.concat(F.lit("in/f"), (F.col("line_id") % 5).cast("string")))
    state = f"{scratch_dir}/state"
    with pytest.raises(I.StopRequested):
        I.load_incrementally(spark, lines, state, files_per_batch=1, stop_after=2)
    assert len(I.pending_files(spark, lines, state)) == 3
    with pytest.raises(I.StopRequested):
        I.load_incrementally(spark, lines, state, files_per_batch=1, fail_before_commit=True)
    assert len(I.pending_files(spark, lines, state)) == 3
    final = I.load_incrementally(spark, lines, state, files_per_batch=2)
    want = S.typed_songs(lines)
    assert same_rows(final, want)
    again = I.load_incrementally(spark, lines, state, files_per_batch=2)
    assert again.count() == want.count() == again.select("line_id").distinct().count()
    assert same_rows(I.loaded_quarantine(spark, state), S.song_quarantine(lines))


def test_scoring_stream_goes_on_with_its_saved_model(spark, sf0001, scratch_dir):
    from yearcast.streaming.jobs import fresh_song_scoring_stream

    first = sorted(fresh_song_scoring_stream(spark, sf0001, scratch_dir).collect())
    assert sorted(fresh_song_scoring_stream(spark, sf0001, scratch_dir).collect()) == first
    assert spark.read.parquet(f"{scratch_dir}/model").count() == 1


def test_incremental_load_reports_a_lost_batch(spark, sf0001, scratch_dir):
    from pyspark.errors import AnalysisException

    state = f"{scratch_dir}/load"
    table = I.song_lines_incremental_load(spark, sf0001, state)
    assert table.count() == I.song_lines_incremental_load(spark, sf0001, state).count() > 0
    gone = spark.createDataFrame([("lost.txt", "x", f"{state}/batches/batch=x")], I.MANIFEST_SCHEMA)
    gone.write.mode("append").parquet(f"{state}/manifest")
    with pytest.raises(AnalysisException):
        I.loaded_table(spark, state)
