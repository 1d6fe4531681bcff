"""Building blocks shared by the song regression jobs.

``split_statistics`` is the workhorse: one pass over the raw lines parses
them, keeps each line_id once, assigns the keyed split and folds, and
aggregates count / means / covariances per fold (plus the test side and the
global minimum year) in a single grouped aggregate.  Every fit, every
cross-validation score and every RMSE of the regression jobs is then derived
on the driver from those few rows.

Jobs that also return rows (holdout predictions) write the same narrow,
de-duplicated rows once with ``write_narrow`` and compute both the
statistics and the predictions from that table, so the text is parsed and
shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions.vectors import poly_terms
from yearcast.operators.dedupe import drop_copies
from yearcast.operators.moments import Moments, collect_moments, merge_all
from yearcast.operators.split import keyed_split
from yearcast.functions import text as T
from yearcast.session import new_work_dir, read_table
from yearcast.sources.songs import (
    N_FEATURES,
    song_features,
    song_year,
    valid_song_lines,
)

TEST_GROUP = -1
SHORT_GROUP = -2


def song_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_lines")


def feature_columns(features: Column, degree: int = 1, width: int = N_FEATURES) -> list[Column]:
    """Feature expressions: the raw elements, or their polynomial expansion."""
    if degree == 1:
        return [features[j] for j in range(width)]
    cols = []
    for term in poly_terms(width, degree):
        e = features[term[0]]
        for i in term[1:]:
            e = e * features[i]
        cols.append(e)
    return cols


@dataclass
class SplitStatistics:
    """Per-fold and test-side moments of ``(features, label)``."""

    min_year: int | None
    folds: dict[int, Moments]
    test: Moments
    d: int
    n_folds: int = 10
    fold_sizes: dict[int, int] = field(default_factory=dict)

    def fold(self, k: int) -> Moments:
        return self.folds.get(k, Moments.empty(self.d))

    def train(self) -> Moments:
        return merge_all((self.fold(k) for k in range(self.n_folds)), self.d)

    def train_without(self, k: int) -> Moments:
        return merge_all((self.fold(j) for j in range(self.n_folds) if j != k), self.d)


def narrow_rows(
    lines: DataFrame, seed: int = 1, n_folds: int = 10, train_share: float = 0.8, width: int = N_FEATURES
) -> DataFrame:
    """Valid lines, each line_id once, reduced to what the regressions need.

    Columns: ``line_id``, ``year`` (INT), ``y`` (field 1 as DOUBLE, not
    shifted), ``features`` (the ``width`` fields after it), ``is_train``, ``fold``.
    ``y`` and ``features`` are null for valid lines with fewer fields, which
    still count toward the smallest year.
    """
    v = F.col("value")
    feats = song_features(v, "double", width)
    narrow = (
        valid_song_lines(lines.select("line_id", "value"))
        .select(
            "line_id",
            song_year(v).alias("year"),
            F.when(F.size(feats) == width, T.first_field(v).try_cast("double")).alias("y"),
            F.when(F.size(feats) == width, feats).alias("features"),
        )
        .transform(drop_copies)
    )
    return keyed_split(narrow, "line_id", train_share, seed, n_folds)


def statistics_of(narrow: DataFrame, degree: int = 1, n_folds: int = 10, width: int = N_FEATURES) -> SplitStatistics:
    """Moments per fold and of the test side, and the smallest year, from a written narrow table.

    Labels are aggregated as the raw year and shifted by the minimum
    afterwards; a shift changes only the label mean.
    """
    group = (
        F.when(F.col("y").isNull(), F.lit(SHORT_GROUP))
        .when(F.col("is_train"), F.col("fold"))
        .otherwise(F.lit(TEST_GROUP))
    )
    xs = feature_columns(F.col("features"), degree, width)
    moments, rows = collect_moments(
        narrow, xs, F.col("y"), by=group, extra=[F.min("year").alias("g_min_year")]
    )
    mins = [r["g_min_year"] for r in rows if r["g_min_year"] is not None]
    min_year = min(mins) if mins else None
    d = len(xs)
    shift = float(min_year) if min_year is not None else 0.0
    folds = {k: m.shift_label(shift) for k, m in moments.items() if k is not None and k >= 0}
    test = moments.get(TEST_GROUP, Moments.empty(d)).shift_label(shift)
    sizes = {k: int(m.n) for k, m in folds.items()}
    return SplitStatistics(min_year, folds, test, d, n_folds, sizes)


def split_statistics(
    lines: DataFrame, degree: int = 1, seed: int = 1, n_folds: int = 10, train_share: float = 0.8, width: int = N_FEATURES
) -> SplitStatistics:
    """Parse and de-duplicate raw lines into a written narrow table, and aggregate its moments."""
    path = new_work_dir(lines.sparkSession, "narrow")
    narrow_rows(lines, seed, n_folds, train_share, width).write.parquet(path)
    return statistics_of(lines.sparkSession.read.parquet(path), degree, n_folds, width)


def write_narrow(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write :func:`narrow_rows` once and read it back (lineage cut, no re-parse)."""
    narrow_rows(lines).write.parquet(f"{out}/narrow")
    return spark.read.parquet(f"{out}/narrow")


def labelled(narrow: DataFrame, min_year: int) -> DataFrame:
    """Prepared rows ``line_id, label, features`` (plus split columns) from a narrow table."""
    return narrow.where(F.col("y").isNotNull()).select(
        "line_id",
        (F.col("y") - F.lit(float(min_year))).alias("label"),
        "features",
        "year",
        "is_train",
        "fold",
    )


def terms_frame(spark: SparkSession, names: list[str], values) -> DataFrame:
    """A small ``term, value`` result table."""
    data = [(n, float(v)) for n, v in zip(names, values)]
    return spark.createDataFrame(data, "term string, value double")


def as_float_list(v) -> list[float]:
    return [float(x) for x in np.asarray(v)]
