"""Tables written once under the shared folder, so that later steps do not redo the work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yearcast.session import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    The returned frame has no lineage: a lost executor costs no recomputation.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
