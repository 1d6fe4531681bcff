"""The subscription model against Newton's method on the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from yearcast.operators.split import keyed_split
from yearcast.plans.ingest import bank_lines
from yearcast.plans.response import bank_responses, response_chances
from yearcast.sources.bank import typed_bank

LINES = "line_id bigint, value string"


def newton(rows, penalty=0.0005):
    """Probabilities of the test rows under the penalised logistic model of the training rows."""
    train = [r for r in rows if r["is_train"]]
    numbers = np.array([[r["age"], r["balance"]] for r in train], dtype=float)
    mean, spread = numbers.mean(axis=0), numbers.std(axis=0)
    values = sorted({(c, r[c]) for r in train for c in ("job", "marital", "education")})

    def design(part):
        scaled = (np.array([[r["age"], r["balance"]] for r in part], dtype=float) - mean) / np.where(spread, spread, 1)
        return np.hstack([np.ones((len(part), 1)), scaled, np.array([[float(r[c] == v) for c, v in values] for r in part])])

    x, y = design(train), np.array([float(r["subscribed"]) for r in train])
    ridge = np.full(x.shape[1], 2 * penalty)
    ridge[0] = 0
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(ridge), x.T @ (p - y) / len(y) + ridge * w)
    test = [r for r in rows if not r["is_train"]]
    return {r["line_id"]: p for r, p in zip(test, 1 / (1 + np.exp(-design(test) @ w)))}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_newton_and_the_saved_pipeline_scores_raw_lines(spark, request, scratch_dir, folder):
    lines = bank_lines(spark, request.getfixturevalue(folder))
    got = response_chances(lines, scratch_dir).collect()
    rows = keyed_split(bank_responses(lines).join(typed_bank(lines, ("age", "balance")), "line_id")).collect()
    want = newton(rows)
    assert len(got) == len(want)
    assert {r["line_id"]: r["probability"] for r in got} == pytest.approx(want, abs=1e-6)
    assert {r["line_id"]: r["subscribed"] for r in got} == {r["line_id"]: r["subscribed"] for r in rows if not r["is_train"]}
    # A line of an unknown job, and one cut short, both made up for the test.
    new = [(1, '30;"astronaut";"single";"tertiary";"no";5;"no";"no";"cellular";1;"may";9;1;-1;0;"unknown";""'), (2, "30;x")]
    model = PipelineModel.load(f"{scratch_dir}/model")
    scored = {r["line_id"]: r["probability"] for r in model.transform(spark.createDataFrame(new, LINES)).collect()}
    assert 0 < scored[1] < 1 and scored[2] is None


@pytest.mark.parametrize("answer, chance", [("yes", 1.0), ("no", 0.0)])
def test_one_answer_only_and_no_rows(spark, scratch_dir, answer, chance):
    line = f'40;"technician";"";"primary";"no";10;"no";"no";"cellular";1;"may";9;1;-1;0;"unknown";"{answer}"'
    table = spark.createDataFrame([(i, line) for i in range(40)], LINES)
    got = response_chances(table, scratch_dir).collect()
    assert got and {r["probability"] for r in got} == {chance}
    assert response_chances(table.limit(0), f"{scratch_dir}/none").collect() == []
