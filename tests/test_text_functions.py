"""Column expressions for delimited text, checked on hand-made values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from yearcast.functions import text as T

from . import brute


def one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_split_fields_keeps_interior_and_drops_trailing(spark):
    got = one(spark, T.split_fields("v"), ["1,,2,", ",,", " 4, ", "", "a", "1,2,,,"])
    assert got == [["1", "", "2"], [], [" 4", " "], [], ["a"], ["1", "2"]]


def test_tokenize_lowers_and_drops_empty_tokens(spark):
    got = one(spark, T.tokenize("v"), ["1,,2,NaN,1E3, 4,", ",,", "A,b"])
    assert got == [["1", "2", "nan", "1e3", " 4"], [], ["a", "b"]]


def test_strip_quotes_removes_every_quote(spark):
    assert one(spark, T.strip_quotes("v"), ['"a"b"', "x"]) == ["ab", "x"]


def test_number_rule(spark):
    values = ["1", "-2.5", " 3 ", "1.23450E-01", "\x00\x007\r", "NaN", "Infinity", "-Infinity",
              '"1"', "", " ", "\u00a01972", "\ufeff2008", "1.", ".5", "+4", "1e", "0x10", "2007.0"]
    got = one(spark, T.is_number("v"), values)
    assert got == [brute.is_number(v) for v in values]


def test_whole_line_rule_matches_per_field_rule(spark):
    rng = random.Random(7)
    pieces = ["1", "-0.5", " 2 ", "", "NaN", '"3"', "1E-2", "x", "\t4", "2007.0", "\u00a05"]
    lines = []
    for _ in range(400):
        k = rng.randint(0, 8)
        lines.append(",".join(rng.choice(pieces) for _ in range(k)) + "," * rng.randint(0, 2))
    lines.append(",".join(["0.123456"] * 3000))  # a very long line
    got = one(spark, T.all_number_line("v"), lines)
    want = [bool(brute.split_fields(v)) and all(brute.is_number(f) for f in brute.split_fields(v)) for v in lines]
    assert got == want


def test_token_rule_matches_per_token_rule(spark):
    rng = random.Random(11)
    pieces = ["1", "-0.5", " 2 ", "", "NaN", '"3"', "1E-2", "x", "\t4", "2007.0", " ", "E5"]
    lines = [",".join(rng.choice(pieces) for _ in range(rng.randint(0, 7))) for _ in range(400)]
    got = one(spark, T.all_number_tokens("v"), lines)
    toks = [[t for t in v.lower().split(",") if t != ""] for v in lines]
    want = [bool(t) and all(brute.is_number(x) for x in t) for t in toks]
    assert got == want


def test_int_literal(spark):
    values = ["42", "-7", "+3", "007", " 1", "1.0", '"5"', "2147483647", "2147483648", "-2147483648", ""]
    got = one(spark, T.is_int_literal("v"), values)
    assert got == [brute.int_literal(v) is not None for v in values]


def test_leading_fields_limit_split(spark):
    got = one(spark, T.leading_fields("v", 3), ["2001,1,2,3,4,5", "2001,1,", "2001", "2001,1,2,3,,"])
    assert got == [["1", "2", "3"], ["1"], [], ["1", "2", "3"]]


def test_no_python_in_plans(spark):
    df = spark.createDataFrame([("1,2,3,4",)], "v string")
    plan = df.select(T.all_number_line("v"), T.split_fields("v"), T.tokenize("v"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert F is not None
