"""Drift of incoming songs: how far a client's features lie from those of the training songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.operators.distributions import largest_distances
from yearcast.plans.common import song_lines
from yearcast.operators.split import keyed_split
from yearcast.session import read_table
from yearcast.sources.songs import N_FEATURES, fresh_typed, prepared_features


def positions(rows: DataFrame, *keys: str) -> DataFrame:
    """One row for each feature: ``keys``, ``position`` from 1 and ``value``."""
    each = [F.struct(F.lit(j + 1).alias("position"), F.col("features")[j].alias("value")) for j in range(N_FEATURES)]
    return rows.select(*keys, F.inline(F.array(*each)))


def fresh_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """For each client and feature, the largest distance between its distribution and the training songs'."""
    train = keyed_split(prepared_features(song_lines(spark, root))).where("is_train")
    fresh = fresh_typed(read_table(spark, root, "fresh_song_lines"))
    found = largest_distances(positions(train), positions(fresh, "source"), "position", "source", "value")
    return found.select(
        "source", "position", F.col("n_base").alias("n_train"), F.col("n_group").alias("n_fresh"), F.col("distance").alias("drift")
    )
