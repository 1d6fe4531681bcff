"""Winning back quarantined song lines that fail only because of quotes or invisible characters.

The repaired songs are published together with the typed ones.  A published
table only grows by lines that it does not hold yet, so running the job again
over the same lines changes nothing, and a run that was stopped can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions import text as T
from yearcast.operators.dedupe import drop_copies
from yearcast.plans.common import song_lines
from yearcast.plans.ingest import QUARANTINE, QUARANTINE_COLS, TYPED, TYPED_SONG_COLS, classify_song_lines, with_side
from yearcast.session import new_work_dir, read_if_written
from yearcast.sources import songs as S

INVISIBLE = "".join(map(chr, range(0x21))) + "\u00a0\ufeff"
PUBLISHED = (
    "line_id bigint, year int, features array<float>, source_file string, line_no bigint, value string, "
    "reason string, recovered boolean, side string"
)


def repaired(value: Column) -> Column:
    """The line with each field freed of double quotes, then of outer blanks and invisible characters."""
    return F.array_join(F.transform(T.split_fields(value), lambda f: F.btrim(T.strip_quotes(f), F.lit(INVISIBLE))), ",")


def is_song(line: Column) -> Column:
    """Whether a repaired line is valid; a field that repair left empty is not a number."""
    return S.song_valid(line) & ~line.endswith(",")


def with_recovered(lines: DataFrame) -> DataFrame:
    """Every line once, typed or with its reason, and whether it was ``recovered`` by repair."""
    classified = classify_song_lines(lines)
    line = repaired(F.col("value"))
    recovered = ~F.col("ok") & F.coalesce(is_song(line), F.lit(False))
    rows = classified.withColumn("recovered", recovered)
    fixed = F.col("recovered")
    return rows.select(
        "line_id",
        (F.col("ok") | fixed).alias("ok"),
        F.when(fixed, S.song_year(line)).otherwise(F.col("year")).alias("year"),
        F.when(fixed, S.song_features(line)).otherwise(F.col("features")).alias("features"),
        *[F.when(~fixed, F.col(c)).alias(c) for c in ("source_file", "line_no", "value", "reason")],
        "recovered",
    )


def publish_songs(spark: SparkSession, lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Add the lines that are not in the song table under ``out`` yet; returns typed songs and quarantine.

    The typed songs say which of them were ``recovered``.
    """
    path = f"{out}/songs"
    rows = with_side(with_recovered(lines))
    published = read_if_written(spark, path, PUBLISHED)
    if published is not None:
        rows = rows.join(published.select("line_id"), "line_id", "left_anti")
    rows.write.mode("append").partitionBy("side").parquet(path)
    table = spark.read.schema(PUBLISHED).parquet(path)
    typed = table.where(F.col("side") == TYPED).select(*TYPED_SONG_COLS, "recovered")
    return typed, table.where(F.col("side") == QUARANTINE).select(*QUARANTINE_COLS)


def song_lines_recovered(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The songs won back from quarantined lines; publishes them with the typed songs under ``out``."""
    typed, _ = publish_songs(spark, song_lines(spark, root), out or new_work_dir(spark, "song_lines_recovered"))
    return typed.where("recovered").select(*TYPED_SONG_COLS).transform(drop_copies)
