"""Restartable loading of delivered files into the typed song table.

Delivered files are loaded in batches of ``files_per_batch``, one scan each.  Each batch parses its files, keeps
each line_id once, and writes typed rows and quarantined lines to a fresh
folder of its own; only then is a manifest entry appended that lists the
batch's files and folder.  The manifest is the table's commit record:

* a restart skips every file already in the manifest;
* a batch interrupted before its manifest entry leaves a folder that no
  manifest entry names, so it is never read, and its files load again;
* rerunning on loaded files does nothing, so no line_id is written twice
  (copies of a line_id only ever sit in one file).

The final table is the union of the folders the manifest names.  Batches
select their files with an ``IN`` filter that reaches the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.plans.common import song_lines
from yearcast.plans.ingest import QUARANTINE, QUARANTINE_COLS, TYPED, TYPED_SONG_COLS, classify_song_lines, with_side
from yearcast.session import new_work_dir, read_if_written

MANIFEST_SCHEMA = "source_file string, batch string, folder string"
BATCH_SCHEMA = (
    "line_id bigint, source_file string, line_no bigint, value string, year int, features array<float>, "
    "reason string, side string"
)
FILES_PER_BATCH = 256


class StopRequested(RuntimeError):
    """Raised by the ``stop_after`` hook to simulate an interrupted load."""


def _read_manifest(spark: SparkSession, state: str) -> DataFrame | None:
    return read_if_written(spark, f"{state}/manifest", MANIFEST_SCHEMA)


def pending_files(spark: SparkSession, lines: DataFrame, state: str) -> list[str]:
    """Delivered files not yet in the manifest, in name order."""
    files = lines.select("source_file").distinct()
    manifest = _read_manifest(spark, state)
    if manifest is not None:
        files = files.join(manifest.select("source_file"), "source_file", "left_anti")
    return sorted(r["source_file"] for r in files.collect())


def load_incrementally(
    spark: SparkSession,
    lines: DataFrame,
    state: str,
    files_per_batch: int = FILES_PER_BATCH,
    stop_after: int | None = None,
    fail_before_commit: bool = False,
) -> DataFrame:
    """Load pending files batch by batch; return the final typed table.

    ``stop_after`` raises :class:`StopRequested` after that many committed
    batches; ``fail_before_commit`` raises after writing a batch but before
    its manifest entry.  Both exist to test restarts.
    """
    todo = pending_files(spark, lines, state)
    done = 0
    for start in range(0, len(todo), files_per_batch):
        batch_files = todo[start : start + files_per_batch]
        batch = uuid.uuid4().hex[:12]
        folder = f"{state}/batches/batch={batch}"
        part = lines.where(F.col("source_file").isin(batch_files))
        with_side(classify_song_lines(part)).write.partitionBy("side").parquet(folder)
        if fail_before_commit:
            raise StopRequested("stopped before the manifest entry")
        entries = [(f, batch, folder) for f in batch_files]
        spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{state}/manifest"
        )
        done += 1
        if stop_after is not None and done >= stop_after:
            raise StopRequested(f"stopped after {done} batches")
    return loaded_table(spark, state)


def _committed(spark: SparkSession, state: str, side: str, cols: list[str]) -> DataFrame:
    """Committed rows of one side, all batches in one scan; a missing or damaged batch raises."""
    manifest = _read_manifest(spark, state)
    folders = [] if manifest is None else sorted(r["folder"] for r in manifest.select("folder").distinct().collect())
    if not folders:
        return spark.createDataFrame([], BATCH_SCHEMA).select(*cols)
    rows = spark.read.schema(BATCH_SCHEMA).option("basePath", f"{state}/batches").parquet(*folders)
    return rows.where(F.col("side") == side).select(*cols)


def loaded_table(spark: SparkSession, state: str) -> DataFrame:
    """The typed song table as committed so far."""
    return _committed(spark, state, TYPED, TYPED_SONG_COLS)


def loaded_quarantine(spark: SparkSession, state: str) -> DataFrame:
    return _committed(spark, state, QUARANTINE, QUARANTINE_COLS)


def song_lines_incremental_load(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Load ``song_lines`` file by file into the typed table; restartable via ``state``."""
    state = state or new_work_dir(spark, "song_incremental_load")
    return load_incrementally(spark, song_lines(spark, root), state)
