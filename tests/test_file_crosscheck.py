"""Each file against the model of the others, refitted from the rows."""

from __future__ import annotations

import numpy as np
import pytest

from yearcast.operators.elastic_net import fit_elastic_net
from yearcast.operators.moments import Moments
from yearcast.plans.crosscheck import compare_files, file_rows

LINES = "line_id bigint, source_file string, value string"


def made_lines(sizes):
    """Song lines made up for the test; the second file's years are off by nine."""
    rng = np.random.default_rng(2)
    rows = []
    for number, size in enumerate(sizes):
        for _ in range(size):
            x = rng.normal(size=3).round(4)
            year = 1990 + 6 * x[0] - 3 * x[1] + rng.normal() + (9 if number == 1 else 0)
            rows.append((len(rows), f"file-{number}", ",".join(map(str, [int(year), *x]))))
    return rows


def fitted(rows):
    z = np.array([r["z"] for r in rows])
    return fit_elastic_net(Moments(float(len(z)), z.mean(axis=0), np.cov(z.T, bias=True)), 0.1, 0.1)


def errors(rows, model):
    z = np.array([r["z"] for r in rows])
    return z[:, -1] - z[:, :-1] @ model[0] - model[1]


@pytest.mark.parametrize("sizes", [(60, 40, 50), (3000, 12, 15)])
def test_equals_a_refit_without_each_file(spark, sizes):
    lines = made_lines(sizes)
    table = spark.createDataFrame(lines + lines[:5] + [(9999, "file-0", "junk"), (9998, "empty", "")], LINES)
    got = {r["source_file"]: r for r in compare_files(spark, table).collect()}
    rows = file_rows(table).collect()
    everything = fitted([r for r in rows if r["is_train"]])
    assert sorted(got) == [f"file-{i}" for i in range(len(sizes))]
    rms = lambda e: float(np.sqrt(np.mean(e**2)))
    for name, r in got.items():
        own = [x for x in rows if x["source_file"] == name]
        others = [x for x in rows if x["source_file"] != name]
        test = [x for x in others if not x["is_train"]]
        outside = fitted([x for x in others if x["is_train"]])
        assert r["n"] == len(own)
        want = (errors(own, outside).mean(), rms(errors(own, outside)), rms(errors(test, outside)), rms(errors(test, everything)))
        assert tuple(r)[2:] == pytest.approx(want, abs=1e-8)


def test_one_file_has_no_model_beside_it_and_an_empty_table_no_rows(spark):
    alone = compare_files(spark, spark.createDataFrame(made_lines([30]), LINES)).collect()
    assert [tuple(r) for r in alone] == [("file-0", 30, None, None, None, None)]
    assert compare_files(spark, spark.createDataFrame([], LINES)).collect() == []
