"""Profiles of the typed song table: counts, year ranges, histograms, quantiles.

Each job reads the raw ``song_lines`` table from ``root``, parses only the
columns it needs (each line_id once) and answers with one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions import text as T
from yearcast.operators import profile as P
from yearcast.operators.dedupe import drop_copies
from yearcast.plans.common import song_lines
from yearcast.session import read_table
from yearcast.sources.songs import song_years, typed_songs, valid_song_lines


def song_profile(spark: SparkSession, root: str) -> DataFrame:
    """Valid songs, two overlapping year-range counts, and min / mean / max year."""
    out = P.year_profile(song_years(song_lines(spark, root)))
    return out.select(
        F.col("n_rows").cast("bigint"),
        F.col("n_1998_2000").cast("bigint"),
        F.col("n_2000_2010").cast("bigint"),
        "min_year",
        "mean_year",
        "max_year",
    )


def song_year_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of valid songs per release year."""
    return P.group_count(song_years(song_lines(spark, root)), "year")


def songs_in_year_range(spark: SparkSession, root: str, lo: int = 1998, hi: int = 2000) -> DataFrame:
    """Valid songs with ``lo <= year <= hi``."""
    return typed_songs(song_lines(spark, root)).where(F.col("year").between(lo, hi))


def year_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid songs in each named, possibly overlapping, year band."""
    return P.band_counts(song_years(song_lines(spark, root)), read_table(spark, root, "year_bands"))


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, mean and population std of every feature position.

    Position k is field k + 1 of valid lines; long lines add positions held
    by few lines.
    """
    # Copies are removed on the raw text: the parsed arrays would be as large,
    # and floating-point arrays as grouping keys need a costly normalisation.
    lines = valid_song_lines(song_lines(spark, root).select("line_id", "value")).transform(drop_copies)
    return P.position_profile(lines, F.slice(T.split_fields("value"), 2, 1 << 30), first_position=1)


def song_year_quantiles_approx(
    spark: SparkSession, root: str, probs=(0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate year quantiles; rank error about ``1 / accuracy``."""
    songs = song_years(song_lines(spark, root))
    q = P.approx_quantiles(songs, "year", probs, accuracy)
    return q.select(F.col("p").cast("double"), F.col("q").cast("int").alias("year_q"))


def song_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` valid songs by line id."""
    return P.first_by(typed_songs(song_lines(spark, root)), "line_id", n)
