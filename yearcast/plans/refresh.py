"""Retraining the year model with newly sent songs whose year is known."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.operators.moments import Moments, collect_moments
from yearcast.plans.common import SplitStatistics, feature_columns, song_lines, split_statistics
from yearcast.plans.ingest import ingest_requests
from yearcast.plans.regression import linear_fit, scoring_pipeline
from yearcast.session import new_work_dir, read_table

BETTER = 1e-9
MODEL_SCHEMA = (
    "model string, n_train bigint, intercept double, w1 double, w2 double, w3 double, "
    "train_rmse double, test_rmse double, in_use boolean"
)


def labelled_request_moments(typed: DataFrame, min_year: int) -> Moments:
    """Moments of the features and label of typed requests whose year is known."""
    rows = typed.where(F.col("year").isNotNull())
    found, _ = collect_moments(rows, feature_columns(F.col("features")), F.col("year"))
    return found[None].shift_label(float(min_year))


def model_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The model in use and one that also learned from new songs, compared on the held-out songs.

    The new songs' moments are merged into those of the training songs, so the
    songs are not read again.  The refreshed model replaces the current one
    only if its test error is lower.  The winner is saved as a pipeline from
    raw line to prediction; the written table ``model`` has its path and is
    written last.
    """
    out = out or new_work_dir(spark, "model_refresh")
    st = split_statistics(song_lines(spark, root))
    if st.min_year is None:
        raise ValueError("the song table holds no valid line")
    typed, _ = ingest_requests(spark, read_table(spark, root, "fresh_song_lines"), f"{out}/run-{uuid.uuid4().hex[:12]}")
    together = st.train().merge(labelled_request_moments(typed, st.min_year))
    refreshed = SplitStatistics(st.min_year, {0: together}, st.test, st.d, n_folds=1)
    models, rows = {}, []
    for name, statistics in (("current", st), ("refreshed", refreshed)):
        train = statistics.train()
        if not train.n:
            rows.append([name, 0, None, None, None, None, None, None])
            continue
        models[name] = model = linear_fit(statistics)
        w, b = model.weights(), model.getOrDefault(model.intercept)
        rows.append([name, int(train.n), b, *w, train.rmse(np.array(w), b), st.test.rmse(np.array(w), b)])
    errors = [row[-1] for row in rows]
    better = None not in errors and errors[1] < errors[0] * (1 - BETTER)
    in_use = "refreshed" if better else "current"
    if in_use in models:
        path = f"{out}/pipeline-{uuid.uuid4().hex[:12]}"
        scoring_pipeline(st.min_year, models[in_use]).save(path)
        spark.createDataFrame([(in_use, path)], "model string, path string").coalesce(1).write.mode("append").parquet(f"{out}/model")
    return spark.createDataFrame([(*row, row[0] == in_use) for row in rows], MODEL_SCHEMA)
