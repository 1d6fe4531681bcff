"""Recovered lines, response totals, drift and the scoring monitor against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from yearcast.operators.distributions import largest_distances
from yearcast.plans import drift, ingest, recovery, response, scoring
from yearcast.session import read_table
from yearcast.streaming import monitor

from .brute import Songs, as_float32, bank_line, is_number, scoring_line, song_line, split_fields, trunc_fits_int
from .conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request) -> str:
    return f"{data_root()}/{request.param}"


def test_lines_are_recovered_and_published_once(spark, root, scratch_dir):
    outer = "".join(map(chr, range(33))) + "\u00a0\ufeff"
    want, bad = {}, set()
    for r in read_table(spark, root, "song_lines").collect():
        if song_line(r.value)[2] is None:
            continue
        fields = [f.replace('"', "").strip(outer) for f in split_fields(r.value)]
        if fields and all(is_number(f) for f in fields) and trunc_fits_int(as_float32(fields[0])):
            want[r.line_id] = int(as_float32(fields[0])), [as_float32(f) for f in fields[1:4]]
        else:
            bad.add(r.line_id)
    found = recovery.song_lines_recovered(spark, root, scratch_dir).collect()
    assert want and len(found) == len(want) and {r.line_id: (r.year, r.features) for r in found} == want
    typed = {r.line_id for r in ingest.song_lines_typed(spark, root).select("line_id").collect()}
    for _ in range(2):
        songs, quarantine = recovery.publish_songs(spark, read_table(spark, root, "song_lines"), scratch_dir)
        assert sorted(r.line_id for r in songs.collect()) == sorted(typed | set(want))
        left = quarantine.collect()
        assert sorted(r.line_id for r in left) == sorted(bad) and all(r.reason and r.source_file for r in left)


def test_repair_keeps_empty_fields_invalid(spark):
    # Lines made up for the test.
    cases = {'"1999",1,2,3': True, '1999,"",2,3': False, '1999,1,2,""': False, '1999,1,\u00a0 2\ufeff,3,,': True, '""': False, '19"9"9, "1" ,2,3': True, "1 2,3,4,5": False}
    rows = spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(cases)], "line_id long, source_file string, line_no long, value string")
    found = {r.line_id for r in recovery.with_recovered(rows).where("recovered").collect()}
    assert found == {i for i, ok in enumerate(cases.values()) if ok}


def test_response_totals_equal_counting_every_subset(spark, root):
    counts, yes = Counter(), Counter()
    once = {r.line_id: r.value for r in read_table(spark, root, "bank_lines").collect()}
    low = "".join(map(chr, range(33)))
    for value in once.values():
        fields = value.split(";")
        if bank_line(value)[0] != "valid" or len(fields) != 17:
            continue
        plain = [fields[k].replace('"', "").strip(low).lower() for k in (1, 2, 3, 16)]
        if plain[3] in ("yes", "no"):
            for kept in itertools.product([True, False], repeat=3):
                key = tuple(v if k else None for v, k in zip(plain, kept))
                counts[key] += 1
                yes[key] += plain[3] == "yes"
    found = response.bank_response_cube(spark, root).collect()
    assert len(found) == len(counts)
    assert {(r.job, r.marital, r.education): (r.n, r.subscribed, r.rate) for r in found} == {k: (n, yes[k], yes[k] / n) for k, n in counts.items()}


def distance(a: np.ndarray, b: np.ndarray) -> float:
    at = np.concatenate([a, b])
    share = lambda v: np.searchsorted(np.sort(v), at, side="right") / len(v)
    return float(np.abs(share(a) - share(b)).max())


def test_drift_equals_comparing_both_distributions_everywhere(spark, root):
    songs = Songs(read_table(spark, root, "song_lines"))
    clients = defaultdict(list)
    for r in {r.request_id: r for r in read_table(spark, root, "fresh_song_lines").collect()}.values():
        if (typed := scoring_line(r.value)) is not None:
            clients[r.source].append(typed[1])
    found = {(r.source, r.position): (r.n_train, r.n_fresh, r.drift) for r in drift.fresh_feature_drift(spark, root).collect()}
    assert set(found) == set(itertools.product(clients, (1, 2, 3)))
    for (source, position), (n_train, n_fresh, value) in found.items():
        fresh = np.array(clients[source])[:, position - 1]
        assert (n_train, n_fresh) == (songs.train.sum(), len(fresh))
        assert math.isclose(value, distance(songs.x[songs.train, position - 1], fresh), abs_tol=1e-12)


def test_distances_with_ties_zeros_and_no_base(spark):
    base = [(1, v) for v in (0.0, -0.0, 1.0, 1.0, 2.0)]
    groups = [(1, "same", v) for _, v in base] + [(1, None, 5.0), (2, "alone", 1.0), (1, "low", -1.0), (1, "low", 1.0)]
    found = largest_distances(
        spark.createDataFrame(base, "by int, v double"), spark.createDataFrame(groups, "by int, who string, v double"), "by", "who", "v"
    )
    assert {(r.by, r.who): r.distance for r in found.collect()} == {(1, "same"): 0.0, (1, None): 1.0, (2, "alone"): None, (1, "low"): 0.5}


def test_monitor_counts_each_request_once_across_restarts(spark, root, scratch_dir):
    requests = read_table(spark, root, "fresh_song_lines")
    source = f"{scratch_dir}/requests"
    state = f"{scratch_dir}/state"
    pipeline, min_year = scoring.fit_and_save(spark, root, scratch_dir)
    parts = requests.randomSplit([1.0, 1.0, 1.0], seed=3)
    for part in [*parts, parts[0].limit(20)]:  # the last delivery only repeats requests
        part.coalesce(2).write.mode("append").parquet(source)
        found = monitor.stream_monitor(spark, source, pipeline, state, max_files_per_trigger=1).collect()
    predicted = {r.request_id: r.prediction for r in scoring.fresh_song_scoring(spark, root).collect()}
    want = defaultdict(lambda: [0, 0, []])
    for r in {r.request_id: r for r in requests.selectExpr("*", "unix_micros(received_at) as at").collect()}.values():
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["at"])).date()
        entry, typed = want[day, r.source], scoring_line(r.value)
        entry[0] += 1
        entry[1] += typed is None
        if typed is not None and typed[0] is not None:
            entry[2].append((typed[0] - min_year, predicted[r.request_id]))
    assert len(found) == len(want)
    for r in found:
        n, invalid, known = want[r.day, r.source]
        assert (r.requests, r.invalid, r.labelled) == (n, invalid, len(known))
        if known:
            actual, guess = np.array(known, dtype=float).T
            expected = [actual.mean(), guess.mean(), np.sqrt(np.mean((actual - guess) ** 2))]
            assert np.allclose([r.mean_actual, r.mean_predicted, r.rmse], expected, rtol=1e-9)
        else:
            assert r.mean_actual is None and r.mean_predicted is None and r.rmse is None
    assert os.path.isdir(f"{state}/checkpoints/monitor")
