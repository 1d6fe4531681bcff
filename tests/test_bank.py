"""Bank export ingest, audit and SQL histogram."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from yearcast.plans import ingest
from yearcast.sources import bank as B

from . import brute

# Made-up export lines.
LINES = [
    '"age";"job";"marital";"education";"default";"balance";"housing"',
    '30;"clerk";"married";"primary";"no";"-12"',
    '42;"Management";"single";"tertiary";"no";478.50;"yes"',
    '"42";"technician";"married";"secondary";"no";5',
    '35;" technician";"married";"secondary";"no";;"yes"',
    '50;"ad;min";"married";"secondary";"no";100;"yes"',
    '40;"management";"married"',
    "",
    '\ufeff"age";"job";"marital";"education";"default";"balance";"housing"',
    '69;"x";"y";"z";"no";1',
    '70;"x";"y";"z";"no";1',
    '"age";"job";"marital"',
]


def frame(spark, values, file="export.csv"):
    rows = [(i, file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, value string")


def test_typed_and_quarantine_match_the_rules(spark):
    df = frame(spark, LINES)
    typed = {r["line_id"]: tuple(r)[1:] for r in B.typed_bank(df).collect()}
    bad = {r["line_id"]: r["reason"] for r in B.bank_quarantine(df).collect()}
    want_typed, want_bad = {}, {}
    for i, v in enumerate(LINES):
        kind, info = brute.bank_line(v)
        if kind == "valid":
            want_typed[i] = info
        elif kind == "invalid":
            want_bad[i] = info
    assert typed == want_typed
    assert bad == want_bad
    assert typed[1] == (30, "clerk", "married", "primary", -12)
    assert bad[2] == "bad_balance" and bad[3] == "bad_age" and bad[6] == "short" and bad[7] == "empty"
    assert bad[8] == "bad_age"  # a byte-order mark makes the first field no header


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_tables(spark, folder):
    from .conftest import data_root

    raw = spark.read.parquet(f"{data_root()}/{folder}/bank_lines.parquet")
    pairs = {r["line_id"]: (r["source_file"], r["value"]) for r in raw.collect()}
    kinds = {k: brute.bank_line(v) for k, (_, v) in pairs.items()}
    typed = {r["line_id"]: tuple(r)[1:] for r in B.typed_bank(raw).collect()}
    assert typed == {k: info for k, (kind, info) in kinds.items() if kind == "valid"}
    audit = {r["source_file"]: r for r in B.bank_load_audit(raw).collect()}
    per_file = Counter((pairs[k][0], kinds[k][0]) for k in pairs)
    rows_per_file = Counter(r["source_file"] for r in raw.select("source_file").collect())
    for f, a in audit.items():
        assert a["header_lines"] == per_file[(f, "header")]
        assert a["valid_lines"] == per_file[(f, "valid")]
        assert a["invalid_lines"] == per_file[(f, "invalid")]
        assert a["header_lines"] + a["valid_lines"] + a["invalid_lines"] + a["repeated_rows"] == rows_per_file[f]


def test_age_histogram_by_sql_matches_duckdb(spark, sf001):
    got = [tuple(r) for r in ingest.bank_age_histogram(spark, sf001).collect()]
    typed = B.typed_bank(ingest.bank_lines(spark, sf001)).toPandas()
    con = duckdb.connect()
    con.register("bank", typed)
    want = [tuple(r) for r in con.sql(ingest.BANK_AGE_HISTOGRAM_SQL).fetchall()]
    assert got == want
    assert all(a < 70 for a, _ in got)
    top = [tuple(r) for r in ingest.bank_age_histogram_top20(spark, sf001).collect()]
    assert top == want[:20]


def test_job_profiles(spark, sf001):
    counts = {r["job"]: r["n"] for r in ingest.bank_job_counts(spark, sf001).collect()}
    prof = {r["job"]: r for r in ingest.bank_balance_by_job(spark, sf001).collect()}
    typed = B.typed_bank(ingest.bank_lines(spark, sf001)).collect()
    assert sum(counts.values()) == len(typed)
    for job, r in prof.items():
        bal = [t["balance"] for t in typed if t["job"] == job]
        assert r["n"] == len(bal) == counts[job]
        assert (r["min_balance"], r["max_balance"]) == (min(bal), max(bal))
        assert abs(r["mean_balance"] - sum(bal) / len(bal)) < 1e-9
