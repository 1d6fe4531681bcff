"""How far the year model can be trusted: intervals for its weights, and ranges for its predictions."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.models.stages import PredictionRange
from yearcast.operators.distributions import kth_smallest
from yearcast.operators.elastic_net import fit_elastic_net
from yearcast.operators.moments import Moments, collect_moments
from yearcast.plans.common import feature_columns, labelled, song_lines, write_narrow
from yearcast.plans.ingest import ingest_requests
from yearcast.plans.regression import ELASTIC_NET_PARAM, FEATURE_TERMS, REG_PARAM, linear_fit, scoring_pipeline, statistics_of, test_side
from yearcast.session import new_work_dir, read_table

CELLS = 1 << 14
DRAWS = 2000
COVERAGE_TENTHS = 9


def redrawn_moments(cells: list[Moments], draws: int, seed: int = 11) -> list[Moments]:
    """Moments of ``draws`` samples of the cells, each as many cells as there are, with replacement."""
    n = np.array([m.n for m in cells])
    centre = np.average([m.mean for m in cells], axis=0, weights=n)
    apart = np.array([m.mean for m in cells]) - centre
    squares = np.array([m.cov for m in cells]) + apart[:, :, None] * apart[:, None, :]
    p = len(centre)
    sums = np.column_stack([n, n[:, None] * apart, n[:, None] * squares.reshape(len(cells), p * p)])
    picked = np.random.Generator(np.random.PCG64(seed)).multinomial(len(cells), np.full(len(cells), 1 / len(cells)), size=draws)
    out = []
    for total in picked @ sums:
        mean = total[1 : p + 1] / total[0]
        out.append(Moments(float(total[0]), centre + mean, total[p + 1 :].reshape(p, p) / total[0] - np.outer(mean, mean)))
    return out


def elastic_net_weight_intervals(spark: SparkSession, root: str, draws: int = DRAWS) -> DataFrame:
    """Each term of the elastic-net model with an interval that holds 95% of refits on redrawn training rows.

    One pass deals the training rows into cells by their id and takes each
    cell's moments; whole cells are then redrawn.  As long as rows are fewer
    than cells nearly every row is a cell of its own.  With more rows, a cell is
    a random handful of them and varies like its rows do, so the work of a draw
    does not grow with the table.
    """
    narrow = write_narrow(spark, song_lines(spark, root), new_work_dir(spark, "weight_intervals"))
    train = narrow.where("is_train and y is not null")
    cell = F.pmod(F.xxhash64("line_id"), F.lit(CELLS))
    found, _ = collect_moments(train, feature_columns(F.col("features")), F.col("y"), by=cell)
    smallest = narrow.agg(F.min("year")).first()[0]
    if not found:
        raise ValueError("the song table holds no training row")
    cells = [found[k].shift_label(float(smallest)) for k in sorted(found)]
    whole = cells[0]
    for m in cells[1:]:
        whole = whole.merge(m)
    terms = lambda m: np.roll(np.append(*fit_elastic_net(m, REG_PARAM, ELASTIC_NET_PARAM)), 1)
    redrawn = np.array([terms(m) for m in redrawn_moments(cells, draws)])
    low, high = np.quantile(redrawn, [0.025, 0.975], axis=0, method="inverted_cdf")
    names = ["intercept", *FEATURE_TERMS]
    data = [(name, *map(float, values)) for name, *values in zip(names, terms(whole), low, high)]
    return spark.createDataFrame(data, "term string, value double, low double, high double")


def fresh_song_year_ranges(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Newly sent songs with a range of years that holds the true one nine times in ten.

    The margin is the error that nine in ten test rows stay within, which the
    model was not fitted on.  It is saved as the last stage of the pipeline, so
    later requests get their range from the pipeline alone.
    """
    out = out or new_work_dir(spark, "fresh_song_year_ranges")
    narrow = write_narrow(spark, song_lines(spark, root), out)
    st = statistics_of(narrow)
    if st.min_year is None:
        raise ValueError("the song table holds no valid line")
    model = linear_fit(st)
    error = F.abs(F.col("label") - F.col("prediction")).alias("error")
    model.transform(test_side(narrow, st.min_year)).select(error).write.parquet(f"{out}/errors")
    k = -(-COVERAGE_TENTHS * (int(st.test.n) + 1) // 10)
    margin = kth_smallest(spark.read.schema("error double").parquet(f"{out}/errors"), "error", k)
    scoring = scoring_pipeline(st.min_year, model)
    PipelineModel(stages=[*scoring.stages, PredictionRange(margin=margin)]).save(f"{out}/pipeline")
    typed, _ = ingest_requests(spark, read_table(spark, root, "fresh_song_lines"), out)
    return PipelineModel.load(f"{out}/pipeline").transform(typed).select("request_id", "prediction", "low", "high")
