"""Song-line ingest: typed rows, quarantine and audit against row-by-row rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from yearcast.plans import ingest
from yearcast.sources import songs as S

from . import brute

# Made-up lines covering the dirt the ingest must handle.
ODD_LINES = [
    "2001,0.5,0.25,0.75,0.125",
    "2001.9,0.5,0.25,0.75,",
    "2001,0.5",
    "2001,,0.25,0.75,0.5",
    '"2001","0.5",0.25,0.75',
    "1999, 0.5 ,0.25,0.75 ",
    "2007.0,1.23450E-01,-1E+00,2",
    "2003,NaN,1,2",
    "2003,Infinity,1,2",
    "\u00a01972,1,2,3",
    "\ufeff2008,1,2,3",
    "1990,1,2,3\r",
    "",
    "   ",
    ",,",
    "timbre_01,timbre_02",
    "3e10,1,2,3",
    "-5,1,2,3",
    "2005",
    "2011,0.1,0.2,0.3," + ",".join(["0.5"] * 500),
]


def lines_frame(spark, values):
    rows = [(i, "f.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, value string")


def expected_typed(values):
    out = {}
    for i, v in enumerate(values):
        year, feats, reason = brute.song_line(v)
        if reason is None:
            out[i] = (year, feats)
    return out


def test_typed_rows_match_the_rules(spark):
    got = {r["line_id"]: (r["year"], r["features"]) for r in S.typed_songs(lines_frame(spark, ODD_LINES)).collect()}
    assert got == expected_typed(ODD_LINES)
    assert got[0] == (2001, [0.5, 0.25, 0.75])
    assert got[1][0] == 2001 and got[2] == (2001, [0.5])
    assert 3 not in got and 4 not in got and 18 in got


def test_quarantine_reasons(spark):
    got = {r["line_id"]: r["reason"] for r in S.song_quarantine(lines_frame(spark, ODD_LINES)).collect()}
    want = {i: brute.song_line(v)[2] for i, v in enumerate(ODD_LINES) if brute.song_line(v)[2]}
    assert got == want
    assert got[12] == "empty" and got[14] == "bad_field" and got[16] == "year_range"


def test_copies_count_once(spark):
    df = lines_frame(spark, ODD_LINES)
    doubled = df.unionByName(df)
    assert S.typed_songs(doubled).count() == len(expected_typed(ODD_LINES))
    audit = S.song_load_audit(doubled.withColumn("loaded_at", F.lit(None).cast("timestamp"))).first()
    assert audit["lines"] == len(ODD_LINES)
    assert audit["repeated_rows"] == len(ODD_LINES)
    assert audit["valid_lines"] + audit["invalid_lines"] == audit["lines"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_tables_match_the_rules(spark, folder):
    from .conftest import data_root

    raw = spark.read.parquet(f"{data_root()}/{folder}/song_lines.parquet")
    pairs = {r["line_id"]: r["value"] for r in raw.select("line_id", "value").collect()}
    want = {k: v for k, v in ((i, brute.song_line(x)) for i, x in pairs.items()) if v[2] is None}
    got = {r["line_id"]: r for r in S.typed_songs(raw).collect()}
    assert set(got) == set(want)
    for k, (year, feats, _) in want.items():
        assert got[k]["year"] == year
        assert np.allclose(got[k]["features"], feats, rtol=0, atol=0)
    bad = {r["line_id"]: r["reason"] for r in S.song_quarantine(raw).collect()}
    assert set(bad) | set(got) == set(pairs) and not set(bad) & set(got)


def test_written_typed_table_and_quarantine(spark, sf0001, scratch_dir):
    typed = ingest.song_lines_typed(spark, sf0001, out=scratch_dir)
    assert typed.columns == ["line_id", "year", "features"]
    assert typed.count() == typed.select("line_id").distinct().count()
    bad = spark.read.parquet(f"{scratch_dir}/songs").where("side = 'quarantine'")
    raw = spark.read.parquet(f"{sf0001}/song_lines.parquet")
    assert typed.count() + bad.count() == raw.select("line_id").distinct().count()


def test_fresh_requests_match_the_rules(spark, odd):
    raw = spark.read.parquet(f"{odd}/fresh_song_lines.parquet")
    pairs = {r["request_id"]: r["value"] for r in raw.select("request_id", "value").collect()}
    want = {k: brute.scoring_line(v) for k, v in pairs.items()}
    want = {k: v for k, v in want.items() if v is not None}
    got = {r["request_id"]: (r["year"], r["features"]) for r in S.fresh_typed(raw).collect()}
    assert set(got) == set(want)
    for k, (year, feats) in want.items():
        assert got[k][0] == year
        assert np.allclose(got[k][1], feats)
    assert any(v[0] is None for v in got.values())


def test_fresh_odd_cases(spark):
    # Made-up scoring lines.
    values = [",1,2,3", "2001,1,2,3", ",1,2", " ,1,2,3,4", "x,1,2,3", "2001,1,2,NaN", "3e10,1,2,3", ",1,2,3,,"]
    df = spark.createDataFrame(
        [(i, None, "t", v) for i, v in enumerate(values)], "request_id bigint, received_at timestamp, source string, value string"
    )
    got = {r["request_id"]: r["year"] for r in S.fresh_typed(df).collect()}
    assert got == {0: None, 1: 2001, 3: None, 7: None}


def test_field_and_token_views(spark):
    df = lines_frame(spark, ["1,,2,", ",,", " 4, ", "A,,B"])
    fields = {r["line_id"]: r["fields"] for r in S.line_fields(df).collect()}
    assert fields == {0: ["1", "", "2"], 1: [], 2: [" 4", " "], 3: ["A", "", "B"]}
    toks = {r["line_id"]: r["tokens"] for r in S.line_tokens(df).collect()}
    assert toks == {0: ["1", "2"], 1: [], 2: [" 4", " "], 3: ["a", "b"]}
    vec = {r["line_id"]: r["vector"] for r in S.token_vectors(df).collect()}
    assert vec == {0: [1.0, 2.0]}


def test_notebook_view_strips_quotes(spark):
    df = lines_frame(spark, ['"2001","0.5",0.25,0.75,junk', "2001,0.5", '2001.5,"1",2,3'])
    rows = {r["line_id"]: tuple(r)[1:] for r in S.songs_view_rows(df).collect()}
    assert rows == {0: (2001.0, 0.5, 0.25, 0.75), 2: (2001.5, 1.0, 2.0, 3.0)}


def test_parse_keeps_every_row_with_its_reason(spark):
    df = lines_frame(spark, ODD_LINES)
    rows = {r["line_id"]: (r["reason"], r["year"]) for r in S.parse_song_lines(df).collect()}
    assert len(rows) == len(ODD_LINES)
    for i, v in enumerate(ODD_LINES):
        year, _, reason = brute.song_line(v)
        assert rows[i] == (reason, year)


def test_fresh_quarantine_holds_the_rest(spark, odd):
    raw = spark.read.parquet(f"{odd}/fresh_song_lines.parquet")
    good = {r["request_id"] for r in S.fresh_typed(raw).collect()}
    bad = {r["request_id"]: r["reason"] for r in S.fresh_quarantine(raw).collect()}
    assert not good & set(bad)
    assert good | set(bad) == {r["request_id"] for r in raw.select("request_id").collect()}
    assert set(bad.values()) <= {"empty", "bad_field", "year_range"}
