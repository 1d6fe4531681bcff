"""Data-quality reports against brute force."""

from __future__ import annotations

from collections import Counter

from yearcast.plans import quality
from yearcast.sources import bank as B

from . import brute


def test_repeated_texts(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/song_lines.parquet").collect()
    once = {r["line_id"]: r for r in raw}
    valid = {k: r for k, r in once.items() if brute.song_line(r["value"])[2] is None}
    per_text = Counter(r["value"] for r in valid.values())
    want = {k: per_text[r["value"]] for k, r in valid.items() if per_text[r["value"]] > 1}
    got = {r["line_id"]: r["n_ids"] for r in quality.song_repeated_texts(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_bank_reason_summary(spark, sf001):
    got = {(r["source_file"], r["reason"]): r["n"] for r in quality.bank_reason_summary(spark, sf001).collect()}
    bad = B.bank_quarantine(spark.read.parquet(f"{sf001}/bank_lines.parquet")).collect()
    assert got == dict(Counter((r["source_file"], r["reason"]) for r in bad))


def test_request_lateness_matches_a_sequential_scan(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/fresh_song_lines.parquet").select(
        "request_id", "received_at", "source"
    ).collect()
    seen, firsts, best = set(), [], None
    for r in rows:  # the file's stored order
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            lag = (best - r["received_at"]).total_seconds() if best is not None and best > r["received_at"] else None
            firsts.append((r["source"], lag))
        best = r["received_at"] if best is None else max(best, r["received_at"])
    want = {}
    for src, lag in firsts:
        n, k, mx, tot = want.get(src, (0, 0, None, 0.0))
        want[src] = (n + 1, k + (lag is not None), max(mx or 0.0, lag) if lag is not None else mx, tot + (lag or 0.0))
    for small_blocks in (1 << 20, 97):
        got = {r["source"]: r for r in quality.fresh_request_lateness(spark, sf001, block_rows=small_blocks).collect()}
        assert set(got) == set(want)
        for src, (n, k, mx, tot) in want.items():
            assert got[src]["requests"] == n and got[src]["late"] == k
            if k:
                assert abs(got[src]["max_late_seconds"] - mx) < 1e-6
                assert abs(got[src]["mean_late_seconds"] - tot / k) < 1e-6
