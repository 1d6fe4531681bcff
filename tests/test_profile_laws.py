"""Profiles whose output is not fixed, checked against their stated laws."""

from __future__ import annotations

import bisect

from yearcast.plans import ingest, profile
from yearcast.sources import songs as S

from . import brute


def valid_years(spark, root):
    raw = spark.read.parquet(f"{root}/song_lines.parquet").select("line_id", "value").collect()
    once = {r["line_id"]: r["value"] for r in raw}
    return sorted(y for y, _, reason in (brute.song_line(v) for v in once.values()) if reason is None)


def test_quantiles_within_rank_error(spark, sf001, odd):
    for root in (sf001, odd):
        years = valid_years(spark, root)
        n = len(years)
        got = {r["p"]: r["year_q"] for r in profile.song_year_quantiles_approx(spark, root).collect()}
        assert sorted(got) == [0.01, 0.25, 0.5, 0.75, 0.99]
        for p, q in got.items():
            assert q in years
            smaller = bisect.bisect_left(years, q)
            no_larger = bisect.bisect_right(years, q)
            assert smaller <= (p + 0.01) * n
            assert no_larger >= (p - 0.01) * n


def test_sql_preview_rows_come_from_the_view(spark, sf001):
    view = {r["line_id"]: tuple(r) for r in S.songs_view_rows(spark.read.parquet(f"{sf001}/song_lines.parquet")).collect()}
    rows = ingest.notebook_sql_preview(spark, sf001).collect()
    assert len(rows) == min(10, len(view))
    assert len({r["line_id"] for r in rows}) == len(rows)
    assert all(view[r["line_id"]] == tuple(r) for r in rows)
    assert spark.catalog.tableExists("songs")


def test_year_histogram_and_range_laws(spark, sf001):
    years = valid_years(spark, sf001)
    hist = {r["year"]: r["n"] for r in profile.song_year_histogram(spark, sf001).collect()}
    prof = profile.song_profile(spark, sf001).first()
    assert sum(hist.values()) == prof["n_rows"] == len(years)
    assert profile.songs_in_year_range(spark, sf001).count() == prof["n_1998_2000"]
    assert prof["min_year"] <= prof["mean_year"] <= prof["max_year"]
