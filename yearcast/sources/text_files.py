"""Scan a folder of delivered text files into ``source_file, line_no, value``.

Spark's text source yields one row per line but no line number.  Numbers
are recovered without moving the lines: every scan split (file block)
delivers its lines in order inside one task, so a line's ordinal within
its block is its ``monotonically_increasing_id`` minus the smallest id of
the block.  A small aggregate counts lines per block, a window over the
blocks of each file turns the counts into offsets, and the per-block table
-- one row per block, not per line -- is joined back (AQE broadcasts it when
its measured size allows).  It also brings each file's decoded relative path,
so that no path is decoded once a line.

Lines end at LF only; one trailing CR is removed from each line, so CRLF
files read like LF files and a CR inside a line is kept.  Text is UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _decoded(path: str):
    """A file URI with its percent-escapes decoded (a literal ``+`` stays ``+``)."""
    return F.url_decode(F.regexp_replace(F.col(path), r"\+", "%2B"))


def _relative(path: str, folder: str):
    """Expression cutting the folder prefix off a decoded file URI."""
    marker = folder.rstrip("/")
    if marker.startswith("file:"):
        marker = marker[len("file:"):]
    marker = marker.lstrip("/") + "/"
    full = _decoded(path)
    pos = F.instr(full, marker)
    return F.when(pos > 0, F.substring(full, pos + F.lit(len(marker)), F.lit(1 << 30))).otherwise(full)


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file under ``folder``: relative path, 1-based number, text."""
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            F.regexp_replace("value", "\r\\z", "").alias("value"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("mid"),
        )
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("mid").alias("first_mid")
    )
    per_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        "file_path",
        "block_start",
        (F.coalesce(F.sum("n").over(per_file), F.lit(0)) - F.col("first_mid") + 1).alias("shift"),
        _relative("file_path", folder).alias("source_file"),
    )
    numbered = raw.join(blocks, ["file_path", "block_start"])
    return numbered.select(
        "source_file",
        (F.col("mid") + F.col("shift")).cast("bigint").alias("line_no"),
        "value",
    )
