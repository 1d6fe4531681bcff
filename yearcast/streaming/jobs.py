"""Structured Streaming jobs: ingest, live profile and scoring of song lines.

Each job reads a Parquet table (a folder of files, or one file) as a file
stream, keeps progress in a checkpoint folder and writes through Spark's
file sink, whose commit log makes appends exactly-once across restarts.
Valid and invalid rows leave one query through one sink partitioned by
``side``, so the source is read and de-duplicated once.
Copies of a line (same ``line_id`` / ``request_id``) are dropped with
stateful de-duplication, so a copy arriving in a later micro-batch adds
nothing.  No watermark is set: late rows are kept, never dropped.  Because
the de-duplication state holds every key seen, large deployments should use
the RocksDB state store, which the jobs select unless the session already
names a provider.

The jobs run with ``availableNow``: they process everything present, then
stop; a rerun with the same ``state`` folder resumes from the checkpoint.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.operators.profile import year_profile
from yearcast.plans.ingest import (
    QUARANTINE,
    QUARANTINE_COLS,
    TYPED,
    TYPED_SONG_COLS,
    classify_song_lines,
    with_side,
)
from yearcast.session import new_work_dir, read_if_written, table_path
from yearcast.sources import songs as S

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"


def prefer_rocksdb(spark: SparkSession) -> None:
    """Use the RocksDB state store unless a provider was chosen explicitly."""
    current = spark.conf.get(PROVIDER_CONF, None)
    if current is None or current.endswith(DEFAULT_PROVIDER_SUFFIX):
        spark.conf.set(PROVIDER_CONF, ROCKSDB)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a file stream; ``path`` may be a folder or one file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- ingest --------------------------------------------------------------


def _append_split(df: DataFrame, out: str, checkpoint: str):
    """One file sink for both sides, partitioned into ``side=typed`` / ``side=quarantine``."""
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("side")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )


def _side(path: str, spark: SparkSession, side: str, cols: list[str]) -> DataFrame:
    return spark.read.parquet(path).where(F.col("side") == F.lit(side)).select(*cols)


def stream_song_ingest(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Stream lines into the typed song table and its quarantine under ``state``.

    One query: each micro-batch is classified, copies of a line_id already
    seen (in this or any earlier batch) are dropped by the state store, and
    both sides go to one exactly-once file sink split by ``side``.
    """
    prefer_rocksdb(spark)
    lines = table_stream(spark, source, max_files_per_trigger)
    classified = with_side(classify_song_lines(lines, drop=False)).dropDuplicates(["line_id"])
    _run(_append_split(classified, f"{state}/songs", f"{state}/checkpoints/songs"))
    typed = _side(f"{state}/songs", spark, TYPED, TYPED_SONG_COLS)
    bad = _side(f"{state}/songs", spark, QUARANTINE, QUARANTINE_COLS)
    return typed, bad


def song_lines_stream_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The typed song table built by a checkpointed stream over ``song_lines``."""
    state = state or new_work_dir(spark, "song_stream_ingest")
    typed, _ = stream_song_ingest(spark, table_path(root, "song_lines"), state)
    return typed


# --- live profile ------------------------------------------------------


def stream_song_profile(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the song profile current over a stream of song lines.

    The aggregate runs in complete mode; every micro-batch writes the whole
    one-row profile to a new folder ``epoch=<batch>/run=<id>``, so no
    earlier output is ever overwritten.  The result is the latest epoch.
    """
    prefer_rocksdb(spark)
    lines = table_stream(spark, source, max_files_per_trigger)
    v = F.col("value")
    songs = (
        lines.where(S.song_valid(v))
        .select("line_id", S.song_year(v).alias("year"))
        .dropDuplicates(["line_id"])
    )
    profile = year_profile(songs)
    out = f"{state}/profile"

    def write_epoch(df: DataFrame, epoch: int) -> None:
        df.write.parquet(f"{out}/epoch={epoch}/run={uuid.uuid4().hex[:12]}")

    query = (
        profile.writeStream.outputMode("complete")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", f"{state}/checkpoints/profile")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return latest_profile(spark, out)


def latest_profile(spark: SparkSession, out: str) -> DataFrame:
    allp = spark.read.parquet(out)
    last = allp.agg(F.max("epoch")).first()[0]
    newest = allp.where(F.col("epoch") == last)
    run = newest.agg(F.min("run")).first()[0]
    return newest.where(F.col("run") == run).select(
        F.col("n_rows").cast("bigint"),
        F.col("n_1998_2000").cast("bigint"),
        F.col("n_2000_2010").cast("bigint"),
        "min_year",
        "mean_year",
        "max_year",
    )


def song_profile_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The song profile maintained by a checkpointed stream over ``song_lines``."""
    state = state or new_work_dir(spark, "song_profile_stream")
    return stream_song_profile(spark, table_path(root, "song_lines"), state)


# --- scoring -------------------------------------------------------------


def deployed_model(spark: SparkSession, root: str, state: str) -> str:
    """Path of the pipeline that this state folder scores with; fitted and recorded on first use."""
    from yearcast.plans.scoring import fit_and_save

    recorded = read_if_written(spark, f"{state}/model", "path string")
    known = recorded.first() if recorded is not None else None
    if known is not None:
        return known["path"]
    path, _ = fit_and_save(spark, root, f"{state}/fit-{uuid.uuid4().hex[:12]}", "elastic_net")
    # Written last, so that only a whole pipeline is found after a stop.
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(f"{state}/model")
    return path


def stream_scoring(
    spark: SparkSession,
    source: str,
    pipeline_path: str,
    state: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score a stream of requests with a saved pipeline, once per request_id.

    One query with one de-duplication state: valid requests get a
    prediction, invalid ones a reason, and both are appended to one file
    sink split by ``side`` (predictions under ``side=typed``).
    """
    prefer_rocksdb(spark)
    pipe = PipelineModel.load(pipeline_path)
    req = table_stream(spark, source, max_files_per_trigger)
    v = F.col("value")
    ok = S.scoring_valid(v)
    flagged = req.select("request_id", "received_at", "source", "value", ok.alias("ok")).dropDuplicates(
        ["request_id"]
    )
    scored = pipe.transform(flagged).select(
        "request_id",
        "received_at",
        F.when(F.col("ok"), F.col("prediction")).alias("prediction"),
        F.when(~F.col("ok"), F.col("source")).alias("source"),
        F.when(~F.col("ok"), F.col("value")).alias("value"),
        F.when(~F.col("ok"), S.scoring_reason(v)).alias("reason"),
        F.when(F.col("ok"), F.lit(TYPED)).otherwise(F.lit(QUARANTINE)).alias("side"),
    )
    _run(_append_split(scored, f"{state}/requests", f"{state}/checkpoints/requests"))
    return _side(f"{state}/requests", spark, TYPED, ["request_id", "received_at", "prediction"])


def fresh_song_scoring_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream ``fresh_song_lines`` through the saved elastic-net pipeline.

    Called again with the same ``state``, it goes on with the same model and
    scores only requests that came since.
    """
    state = state or new_work_dir(spark, "fresh_scoring_stream")
    return stream_scoring(spark, table_path(root, "fresh_song_lines"), deployed_model(spark, root, state), state)
