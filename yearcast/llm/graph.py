"""Connected components of a link table by randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.signature_tree import group_labels
from yearcast.llm.store import saved

#: Links that one task takes at once (16 MB); more are contracted first.
TASK_LINKS = 1 << 20


def _contracted(links: DataFrame, step: int) -> DataFrame:
    """``id, to``: every node with the neighbour, or itself, that comes first in an order drawn anew."""
    order = lambda c: F.struct(F.xxhash64(c, F.lit(step)).alias("rank"), F.col(c).alias("id"))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    joined = both.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a")))["id"].alias("to"))
    return joined.select(F.col("a").alias("id"), "to")


def _finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``id, to``: every node with the smallest one that the task's links reach."""
    parts = [batch[["a", "b"]].to_numpy(np.int64) for batch in batches]
    if parts:
        ids, at = np.unique(np.concatenate(parts), return_inverse=True)
        a, b = at.reshape(-1, 2).T
        yield pd.DataFrame({"id": ids, "to": ids[group_labels(len(ids), a, b)]})


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a``, ``b``).

    The component is the smallest id that links reach.  In each round every
    node joins a neighbour and the links between joined nodes vanish, so the
    number of rounds grows with the logarithm of the links.  Once at most
    ``TASK_LINKS`` are left, one task joins the rest.  Nulls are ignored.
    """
    links = saved(links.selectExpr("cast(a as long) a", "cast(b as long) b").where("a != b").distinct(), "links")
    labels = None
    step = 0
    last = False
    while not last:
        last = links.count() <= TASK_LINKS
        joined = links.coalesce(1).mapInPandas(_finished, "id long, to long") if last else _contracted(links, step)
        joined = saved(joined, "joined")
        if labels is None:
            labels = joined.select("id", F.col("to").alias("label"))
        else:
            step_to = joined.select(F.col("id").alias("label"), "to")
            labels = labels.join(step_to, "label", "left").select("id", F.coalesce("to", "label").alias("label"))
            labels = saved(labels, "labels")
        if not last:
            for side in ("a", "b"):
                links = links.join(joined.withColumnRenamed("id", side), side).drop(side).withColumnRenamed("to", side)
            links = saved(links.where("a != b").distinct(), "links")
        step += 1
    if step == 1:
        return labels.withColumnRenamed("label", "component")
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    # Written, so that Spark knows the real size when it plans joins with the result.
    return saved(labels.join(smallest, "label").select("id", "component"), "components")
