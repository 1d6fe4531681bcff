"""Train/test splits and cross-validation folds.

The keyed split is repeatable on any engine and any partitioning: a row's
side and fold depend on its key alone, through an MD5 digest.  For a text
prefix ``P``, ``h(P)`` is the first 8 hex digits of ``md5(P || key)`` read as
an unsigned 32-bit integer; a row trains when ``h('split:<seed>:')`` is below
``train_share * 2^32`` and its fold is ``h('fold:<seed>:') mod folds``.

The seeded random split mirrors ``DataFrame.randomSplit``: rows are sorted
within their partition first so a rerun over the same layout draws the same
numbers, then one uniform draw per row picks the side.  Each row lands on
exactly one side, in one pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_32 = float(2**32)


def keyed_hash(prefix: str, key: Column | str) -> Column:
    """``h(prefix)`` for each row: an integer in ``[0, 2^32)``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(prefix), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_split(
    df: DataFrame,
    key: str = "line_id",
    train_share: float = 0.8,
    seed: int = 1,
    folds: int = 10,
) -> DataFrame:
    """Add ``is_train`` and ``fold`` (null for test rows) to ``df``."""
    is_train = keyed_hash(f"split:{seed}:", key) < F.lit(train_share * TWO_32)
    fold = F.when(
        F.col("is_train"), F.pmod(keyed_hash(f"fold:{seed}:", key), F.lit(folds)).cast("int")
    )
    return df.withColumn("is_train", is_train).withColumn("fold", fold)


def random_split_flags(
    df: DataFrame, train_share: float = 0.8, seed: int = 1, order_by: str = "line_id"
) -> DataFrame:
    """Add ``is_train`` from a seeded uniform draw per row."""
    return df.sortWithinPartitions(order_by).withColumn(
        "is_train", F.rand(seed) < F.lit(train_share)
    )


def train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a flagged split."""
    return df.where(F.col("is_train")), df.where(~F.col("is_train"))
