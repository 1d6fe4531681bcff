"""Data-quality reports over the delivered lines.

* ``song_repeated_texts``: valid song lines whose exact text appears under
  more than one line_id -- re-sent deliveries or merged files, which would
  count the same song twice in training.  Texts are counted with a
  partially aggregated ``groupBy``; only the (usually small) table of
  repeated texts is joined back, and adaptive execution broadcasts it or
  splits a hot text's partition.
* ``bank_reason_summary``: quarantined bank lines per export file and
  reason, to see which exports break and how.
* ``fresh_request_lateness``: per client, how many scoring requests arrived
  late -- with a ``received_at`` older than the latest one stored before
  them -- and by how much.  Stored order (file, then Parquet row index) is
  the arrival order; each request_id counts once, at its first copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearcast.operators.dedupe import drop_copies
from yearcast.operators.ordered import earlier_max, with_position
from yearcast.plans.common import song_lines
from yearcast.plans.ingest import bank_lines
from yearcast.session import read_table
from yearcast.sources import bank as B
from yearcast.sources import songs as S


def song_repeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, source_file, line_no, value, n_ids`` for every valid line whose
    text is shared by ``n_ids > 1`` distinct line_ids."""
    once = S.valid_song_lines(
        song_lines(spark, root).select("line_id", "source_file", "line_no", "value")
    ).transform(drop_copies)
    shared = once.groupBy("value").agg(F.count(F.lit(1)).alias("n_ids")).where(F.col("n_ids") > 1)
    return once.join(shared, "value").select("line_id", "source_file", "line_no", "value", "n_ids")


def bank_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """``source_file, reason, n``: quarantined bank lines per export file and reason."""
    bad = B.bank_quarantine(bank_lines(spark, root))
    return bad.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n"))


def fresh_request_lateness(spark: SparkSession, root: str, block_rows: int = 1 << 20) -> DataFrame:
    """``source, requests, late, max_late_seconds, mean_late_seconds`` per client.

    A request is late by ``latest earlier received_at - its received_at``
    when that is positive.  Retried copies of a request are judged once, at
    the first copy in stored order.  ``source`` may be null (its own group).
    """
    raw = with_position(read_table(spark, root, "fresh_song_lines").select("request_id", "received_at", "source"))
    seen = earlier_max(raw, "received_at", "seen_max", block_rows)
    first = Window.partitionBy("request_id").orderBy("_file", "_row")
    once = seen.withColumn("_k", F.row_number().over(first)).where(F.col("_k") == 1)
    lag = F.col("seen_max").cast("double") - F.col("received_at").cast("double")
    late = F.when(F.col("seen_max") > F.col("received_at"), lag)
    return once.groupBy("source").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(late).alias("late"),
        F.max(late).alias("max_late_seconds"),
        F.avg(late).alias("mean_late_seconds"),
    )
