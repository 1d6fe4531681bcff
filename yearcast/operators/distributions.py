"""Distances between distributions, and order statistics, without sorting a table in one task.

Values are counted first and dealt out by range.  Counts below a range come
from one small row for each range, so every task only accumulates its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearcast.session import new_work_dir

BINS = 4096
FEW_VALUES = 100_000


def largest_distances(base: DataFrame, groups: DataFrame, by: str, group: str, value: str) -> DataFrame:
    """The Kolmogorov-Smirnov distance of every group's values from the base values.

    ``base`` has ``by`` and ``value``, ``groups`` also ``group``, which may be
    null.  Returns ``by, group, n_base, n_group, distance`` for each pair that
    occurs; ``distance`` is null when there are no base values.  Minus zero
    equals zero.

    The distance between two step functions is largest at or just before one of
    the group's values, so only those are compared.
    """
    spark = groups.sparkSession
    number = (F.col(value) + 0.0).alias("value")
    counts = (
        base.select(F.col(by).alias("by"), F.lit(None).cast(groups.schema[group].dataType).alias("group"), F.lit(True).alias("is_base"), number)
        .unionByName(groups.select(F.col(by).alias("by"), F.col(group).alias("group"), F.lit(False).alias("is_base"), number))
        .groupBy("by", "group", "is_base", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Written, so that a range keeps its number when a lost task runs again.
    path = new_work_dir(spark, "value-ranges")
    counts.repartitionByRange("by", "value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)

    in_base = F.when(F.col("is_base"), F.col("n")).otherwise(0)
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below_base = counts.groupBy("by", "range").agg(F.sum(in_base).alias("n_range"))
    below_base = below_base.select(
        "by", "range",
        F.coalesce(F.sum("n_range").over(earlier("by")), F.lit(0)).alias("base_before"),
        F.sum("n_range").over(Window.partitionBy("by")).alias("n_base"),
    )
    of_group = counts.where(~F.col("is_base")).groupBy("by", "group", "range").agg(F.sum("n").alias("n_range"))
    of_group = of_group.select(
        F.col("by").alias("g_by"), F.col("group").alias("g_group"), F.col("range").alias("g_range"),
        F.coalesce(F.sum("n_range").over(earlier("by", "group")), F.lit(0)).alias("group_before"),
        F.sum("n_range").over(Window.partitionBy("by", "group")).alias("n_group"),
    )
    upto = Window.partitionBy("range", "by").orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    own = Window.partitionBy("range", "by", "group").orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    placed = (
        counts.withColumn("base_upto", F.sum(in_base).over(upto))
        .withColumn("base_here", F.sum(in_base).over(Window.partitionBy("range", "by", "value")))
        .where(~F.col("is_base"))
        .withColumn("group_upto", F.sum("n").over(own))
        .join(below_base, ["by", "range"])
    )
    same = (F.col("by") == F.col("g_by")) & (F.col("range") == F.col("g_range")) & F.col("group").eqNullSafe(F.col("g_group"))
    placed = placed.join(of_group, same)

    def apart(base_less: Column, group_less: Column) -> Column:
        share = (F.col("base_before") + F.col("base_upto") - base_less) / F.nullif("n_base", F.lit(0))
        return F.abs(share - (F.col("group_before") + F.col("group_upto") - group_less) / F.col("n_group"))

    distance = F.greatest(apart(F.lit(0), F.lit(0)), apart(F.col("base_here"), F.col("n")))
    return placed.groupBy("by", "group", "n_base", "n_group").agg(F.max(distance).alias("distance")).withColumnsRenamed(
        {"by": by, "group": group}
    )


def kth_smallest(rows: DataFrame, value: str, k: int) -> float | None:
    """The ``k``-th smallest number of a column, from 1; equal numbers each count.  None if there are fewer.

    ``rows`` is read several times, so callers pass a written table.  Each pass
    counts the values in equal bins and goes on inside the bin that holds the
    result, until few distinct values are left.  Nulls don't count.
    """
    rows = rows.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    n, low, high = rows.agg(F.count("v"), F.min("v"), F.max("v")).first()
    if k < 1 or k > n:
        return None
    while n > FEW_VALUES and low < high:
        width = high / BINS - low / BINS
        edge = F.least(F.floor((F.col("v") - low) / width), F.lit(BINS - 1)) if width > 0 else F.col("v")
        bins = rows.groupBy(edge.alias("bin")).agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        for b in sorted(bins.collect(), key=lambda b: b["bin"]):
            if k <= b["n"]:
                break
            k -= b["n"]
        n, low, high = b["n"], b["low"], b["high"]
        rows = rows.where(F.col("v").between(low, high))
    if low == high:
        return low
    return rows.orderBy("v").limit(k).agg(F.max("v")).first()[0]
