"""Cross-check of delivered files: each file against the year model of all other files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions import text as T
from yearcast.operators.dedupe import drop_copies
from yearcast.operators.elastic_net import fit_elastic_net
from yearcast.operators.moments import Moments
from yearcast.operators.split import keyed_split
from yearcast.plans.common import song_lines
from yearcast.session import new_work_dir
from yearcast.sources.songs import N_FEATURES, song_features, valid_song_lines

SIDES = ("train", "test")
WIDTH = N_FEATURES + 1
PRODUCTS = [(i, j) for i in range(WIDTH) for j in range(i, WIDTH)]
SUMS = [f"{side}_{part}" for side in SIDES for part in ["n", *map(str, range(WIDTH)), *[f"{i}_{j}" for i, j in PRODUCTS]]]
RESULT = "source_file string, n bigint, mean_error double, rmse double, test_rmse_without double, test_rmse_with double"


def file_rows(lines: DataFrame) -> DataFrame:
    """Training and test rows with their file: ``line_id, source_file, z`` (features, then year) and the split."""
    value = F.col("value")
    features = song_features(value, "double")
    rows = valid_song_lines(lines.select("line_id", "source_file", "value")).where(F.size(features) == N_FEATURES)
    z = F.concat(features, F.array(T.first_field(value).try_cast("double")))
    return keyed_split(rows.select("line_id", "source_file", z.alias("z")).transform(drop_copies))


def sums_by_file(rows: DataFrame, centre: list[float]) -> DataFrame:
    """Per file and side of the split: row count, sums and sums of products of the distances from ``centre``."""
    apart = [F.col("z")[i] - F.lit(c) for i, c in enumerate(centre)]
    found = []
    for side in SIDES:
        here = F.col("is_train") if side == "train" else ~F.col("is_train")
        values = [F.lit(1.0), *apart, *[apart[i] * apart[j] for i, j in PRODUCTS]]
        found += [F.sum(F.when(here, v).otherwise(0.0)) for v in values]
    return rows.groupBy("source_file").agg(*[f.alias(name) for f, name in zip(found, SUMS)])


def moments_of(sums: np.ndarray, centre: np.ndarray) -> Moments:
    """Moments from one side's row count, sums and sums of products."""
    n = round(sums[0])
    if n == 0:
        return Moments.empty(N_FEATURES)
    mean = sums[1 : WIDTH + 1] / n
    products = np.zeros((WIDTH, WIDTH))
    for (i, j), p in zip(PRODUCTS, sums[WIDTH + 1 :]):
        products[i, j] = products[j, i] = p / n
    return Moments(float(n), centre + mean, products - np.outer(mean, mean))


def compare_files(spark: SparkSession, lines: DataFrame, reg: float = 0.1, l1_ratio: float = 0.1) -> DataFrame:
    """How the model of all other files fits each file, and how the file changes the model's error on them.

    Other files' sums are the total less the file's own.  For the largest
    file, which may hold nearly all rows, they are added up without it, so no
    digits are lost.  A figure is null when its model has no training rows or
    nothing to predict.
    """
    path = new_work_dir(spark, "files")
    file_rows(lines).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    middle = rows.agg(*[F.avg(F.col("z")[i]) for i in range(WIDTH)]).first()
    if middle[0] is None:
        return spark.createDataFrame([], RESULT)
    sums_by_file(rows, list(middle)).write.parquet(f"{path}/sums")
    files = spark.read.parquet(f"{path}/sums")
    centre = np.array(middle)
    largest = files.orderBy(F.desc(F.col("train_n") + F.col("test_n")), "source_file").first()
    others = files.where(F.col("source_file") != largest["source_file"]).agg(*[F.sum(c).alias(c) for c in SUMS]).first()
    rest = np.array([others[c] or 0.0 for c in SUMS])
    total = rest + np.array([largest[c] for c in SUMS])
    half = len(SUMS) // 2
    everything = fit_elastic_net(moments_of(total[:half], centre), reg, l1_ratio) if total[0] else None

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for name, own in zip(batch["source_file"], batch[SUMS].to_numpy()):
                outside = rest if name == largest["source_file"] else total - own
                train, test = moments_of(outside[:half], centre), moments_of(outside[half:], centre)
                mine = moments_of(own[:half], centre).merge(moments_of(own[half:], centre))
                with_file = test.rmse(*everything) if everything else None
                if train.n:
                    w, b = fit_elastic_net(train, reg, l1_ratio)
                    found.append((name, int(mine.n), mine.y_mean - float(w @ mine.x_mean) - b, mine.rmse(w, b), test.rmse(w, b), with_file))
                else:
                    found.append((name, int(mine.n), None, None, None, with_file))
            yield pd.DataFrame(found, columns=[c.split()[0] for c in RESULT.split(", ")])

    return files.mapInPandas(judged, RESULT)


def song_file_crosscheck(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered song file: its error under the other files' model, and theirs with and without it."""
    return compare_files(spark, song_lines(spark, root))
