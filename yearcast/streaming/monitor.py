"""Watching the deployed model while requests stream in.

Requests are counted once each, whichever micro-batch repeats them, and no late
request is dropped: it counts toward its own day.  Every micro-batch writes only
the days and clients that it changed; the newest row of each is the result.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearcast.session import new_work_dir, read_if_written, table_path
from yearcast.sources import songs as S
from yearcast.streaming.jobs import _run, deployed_model, prefer_rocksdb, table_stream

COUNTS = (
    "day date, source string, requests bigint, invalid bigint, labelled bigint, "
    "mean_actual double, mean_predicted double, rmse double, epoch bigint, run string"
)
DAY_MICROS = 86_400_000_000


def monitored(requests: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """Counts and errors per UTC day and client over requests that each occur once."""
    offset = pipeline.stages[0].getOrDefault("offset")
    value = F.col("value")
    scored = pipeline.transform(requests.withColumn("ok", S.scoring_valid(value)))
    known = F.col("ok") & S.scoring_year_float(value).isNotNull()
    actual = F.when(known, S.scoring_year_float(value).cast("int") - F.lit(offset))
    predicted = F.when(known, F.col("prediction"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(DAY_MICROS)).cast("int"))
    return scored.groupBy(day.alias("day"), "source").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("ok")).alias("invalid"),
        F.count_if(known).alias("labelled"),
        F.avg(actual).alias("mean_actual"),
        F.avg(predicted).alias("mean_predicted"),
        F.sqrt(F.avg((actual - predicted) * (actual - predicted))).alias("rmse"),
    )


def stream_monitor(
    spark: SparkSession, source: str, pipeline_path: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the monitor current over a stream of requests; a rerun with the same ``state`` goes on where it stopped."""
    prefer_rocksdb(spark)
    requests = table_stream(spark, source, max_files_per_trigger).select("request_id", "received_at", "source", "value")
    counts = monitored(requests.dropDuplicates(["request_id"]), PipelineModel.load(pipeline_path))
    out = f"{state}/monitor"

    def write_changes(changed: DataFrame, epoch: int) -> None:
        run = uuid.uuid4().hex[:12]
        changed.withColumns({"epoch": F.lit(epoch).cast("long"), "run": F.lit(run)}).write.mode("append").parquet(out)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{state}/checkpoints/monitor")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return newest_counts(spark, out)


def newest_counts(spark: SparkSession, out: str) -> DataFrame:
    """The last written row of every day and client."""
    written = read_if_written(spark, out, COUNTS)
    if written is None:
        return spark.createDataFrame([], COUNTS).drop("epoch", "run")
    newest = Window.partitionBy("day", "source").orderBy(F.desc("epoch"), F.desc("run"))
    return written.withColumn("age", F.row_number().over(newest)).where("age = 1").drop("age", "epoch", "run")


def scoring_monitor_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Requests, failures and prediction error per day and client, kept by a checkpointed stream."""
    state = state or new_work_dir(spark, "scoring_monitor")
    return stream_monitor(spark, table_path(root, "fresh_song_lines"), deployed_model(spark, root, state), state)
