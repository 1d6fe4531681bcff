"""Profiles and counts over typed tables.

All of these are single Spark aggregates with map-side partial aggregation,
so the shuffle carries one small row per group per task.  Overlapping ranges
are counted with one conditional count each, never with a single bucket
column, so a value inside two ranges counts in both.

Band counts against a band table are pre-aggregated first: the big table is
reduced to one row per distinct value, and only that small histogram meets
the band table in the range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def range_count(c: Column, lo: int, hi: int) -> Column:
    """Rows with ``lo <= c <= hi`` (both ends inclusive), 0 when none."""
    return F.count_if(c.between(lo, hi))


def year_profile(
    songs: DataFrame, ranges: Sequence[tuple[int, int]] = ((1998, 2000), (2000, 2010))
) -> DataFrame:
    """Count, range counts and min / mean / max year in one scan."""
    y = F.col("year")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [range_count(y, lo, hi).alias(f"n_{lo}_{hi}") for lo, hi in ranges]
    aggs += [
        F.min(y).alias("min_year"),
        F.avg(y).alias("mean_year"),
        F.max(y).alias("max_year"),
    ]
    return songs.agg(*aggs)


def group_count(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Frequency per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def column_stats(df: DataFrame, c: str) -> DataFrame:
    """Global min, mean and max in one pass."""
    return df.agg(F.min(c).alias("min"), F.avg(c).alias("mean"), F.max(c).alias("max"))


def _in_bands(hist: DataFrame, bands: DataFrame) -> DataFrame:
    """The rows of ``hist`` (column ``v``) in each band they fall into, and one empty row per band.

    The band table is small beside any threshold for broadcasts, which Spark
    checks; ``hist`` holds one row per distinct value.
    """
    inside = hist.join(bands, F.col("v").between(F.col("year_lo"), F.col("year_hi")))
    every = bands.select("band_id", "band_name")
    return inside.drop("v", "year_lo", "year_hi").unionByName(every, allowMissingColumns=True)


def band_counts(values: DataFrame, bands: DataFrame, value_col: str = "year") -> DataFrame:
    """Rows of ``values`` inside each band ``[year_lo, year_hi]`` (bands may overlap).

    Returns ``band_id, band_name, n``; a band holding nothing has ``n = 0``.
    """
    hist = values.groupBy(F.col(value_col).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    found = _in_bands(hist, bands.select("band_id", "band_name", "year_lo", "year_hi"))
    return found.groupBy("band_id", "band_name").agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n"))


def band_error(
    scored: DataFrame, bands: DataFrame, value_col: str = "year", err_col: str = "sq_err"
) -> DataFrame:
    """Per band: rows and root mean of ``err_col`` over the rows inside it."""
    hist = scored.groupBy(F.col(value_col).alias("v")).agg(
        F.count(F.lit(1)).alias("c"), F.sum(err_col).alias("s")
    )
    found = _in_bands(hist, bands.select("band_id", "band_name", "year_lo", "year_hi"))
    agg = found.groupBy("band_id", "band_name").agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n"), F.sum("s").alias("s")
    )
    return agg.select(
        "band_id",
        "band_name",
        "n",
        F.when(F.col("n") > 0, F.sqrt(F.col("s") / F.col("n"))).alias("rmse"),
    )


def position_profile(rows: DataFrame, values: Column | str, first_position: int = 1) -> DataFrame:
    """Per array position: count, min, max, mean and population std of the values.

    ``values`` is an array column or expression of numbers or number texts;
    elements are read as DOUBLE one at a time after the explode (cheaper
    than casting whole arrays), and passing the expression itself lets the
    explode consume it directly instead of through an extra projection.  Positions are numbered from ``first_position``.
    Low-cardinality positions are partially aggregated on the map side, so a
    position held by nearly every row is no hot spot.
    """
    exploded = rows.select(F.posexplode(values).alias("pos", "raw")).select(
        "pos", F.col("raw").try_cast("double").alias("v")
    )
    return exploded.groupBy((F.col("pos") + F.lit(first_position)).cast("int").alias("position")).agg(
        F.count("v").alias("n"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"),
        F.stddev_pop("v").alias("stddev_value"),
    )


def approx_quantiles(
    df: DataFrame, c: str, probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles: rows ``p, q`` with rank error about 1/accuracy."""
    arr = F.percentile_approx(F.col(c), F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return df.agg(arr.alias("q")).select(
        F.inline(F.arrays_zip(ps.alias("p"), F.col("q").alias("q")))
    )


def first_by(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest key, ascending (a distributed top-k)."""
    return df.orderBy(F.col(key).asc()).limit(n)
