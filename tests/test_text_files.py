"""Text-folder scan: file names and line numbers across many file blocks."""

from __future__ import annotations

import os

from yearcast.sources.text_files import read_text_files


def write(path, lines, ending="\n", bom=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        if bom:
            fh.write("\ufeff")
        for line in lines:
            fh.write(line + ending)


def test_line_numbers_survive_block_splits(spark, scratch_dir):
    # Made-up song lines, long enough to span many 64 KB scan splits.
    big = [f"{1950 + i % 60},{i % 97 / 97:.6f},{i % 89 / 89:.6f},{i % 83 / 83:.6f}" for i in range(60_000)]
    big[10] = ""
    big[20_000] = ""
    write(f"{scratch_dir}/in/a/big.txt", big)
    small = ["2001,1,2,3", "", "1999, 4 ,5,6"]
    write(f"{scratch_dir}/in/b/crlf.txt", small, ending="\r\n", bom=True)
    write(f"{scratch_dir}/in/empty.txt", [])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        df = read_text_files(spark, f"{scratch_dir}/in")
        assert df.rdd.getNumPartitions() > 10
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r["source_file"], r["line_no"]): r["value"] for r in rows}
    assert len(got) == len(rows) == len(big) + len(small)
    for i, v in enumerate(big, start=1):
        assert got[("a/big.txt", i)] == v
    assert got[("b/crlf.txt", 1)].lstrip("\ufeff") == "2001,1,2,3"
    assert got[("b/crlf.txt", 2)] == "" and got[("b/crlf.txt", 3)] == "1999, 4 ,5,6"


def test_a_bare_carriage_return_stays_inside_its_line(spark, scratch_dir):
    write(f"{scratch_dir}/cr/x.txt", ["a\rb", "c"])
    rows = sorted((r["line_no"], r["value"]) for r in read_text_files(spark, f"{scratch_dir}/cr").collect())
    assert rows == [(1, "a\rb"), (2, "c")]


def test_file_names_with_spaces_and_plus_signs(spark, scratch_dir):
    write(f"{scratch_dir}/names/sub dir/x y+z%.txt", ["a", "b"])
    rows = sorted((r["source_file"], r["line_no"], r["value"]) for r in read_text_files(spark, f"{scratch_dir}/names").collect())
    assert rows == [("sub dir/x y+z%.txt", 1, "a"), ("sub dir/x y+z%.txt", 2, "b")]


def test_file_names_are_decoded_once_a_block_not_once_a_line(spark, scratch_dir):
    write(f"{scratch_dir}/plan/a b.txt", ["x", "y"])
    plan = read_text_files(spark, f"{scratch_dir}/plan")._jdf.queryExecution().executedPlan().toString()
    above_join, found, _ = plan.partition("Join")
    assert found and "regexp_replace" not in above_join
