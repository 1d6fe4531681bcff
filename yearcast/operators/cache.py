"""Keeping a table in executor memory while it is reused."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Persist ``df`` for the body of the ``with`` block, then release it.

    Lost cached blocks are recomputed from lineage; use a written table or
    ``DataFrame.checkpoint()`` when the lineage itself is long.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
