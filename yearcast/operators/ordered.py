"""Running maxima along a table's stored row order, without one big window.

A window ordered over the whole table would put every row in one task.
Instead the stored order -- file path, then Parquet row index -- is cut into
blocks of ``block_rows`` rows: one aggregate gives each block's maximum, a
window over that small block table gives the maximum of all earlier blocks,
and a window inside each block (at most ``block_rows`` rows, one task per
block) finishes the running maximum.  The block table has one row per block,
so adaptive execution broadcasts it when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 20


def with_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (stored order) to a Parquet-backed DataFrame."""
    return df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))


def earlier_max(positioned: DataFrame, value: str, out: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out`` = the maximum of ``value`` over all rows stored before each row.

    ``positioned`` needs ``_file`` and ``_row`` (see :func:`with_position`);
    files are ordered by path.  The first row gets null.
    """
    df = positioned.withColumn("_block", F.floor(F.col("_row") / F.lit(block_rows)))
    blocks = df.groupBy("_file", "_block").agg(F.max(value).alias("_block_max"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prefix", F.max("_block_max").over(before)).drop("_block_max")
    inside = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(blocks, ["_file", "_block"])
    local = F.max(value).over(inside)
    return joined.withColumn(out, F.greatest(local, F.col("_prefix"))).drop("_block", "_prefix")
