"""Evaluation aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_error(label: str = "label", prediction: str = "prediction") -> Column:
    err = F.col(label) - F.col(prediction)
    return err * err


def rmse(df: DataFrame, label: str = "label", prediction: str = "prediction", name: str = "rmse") -> DataFrame:
    """``sqrt(mean((label - prediction)^2))`` as a one-row table; null on no rows."""
    return df.agg(F.sqrt(F.avg(squared_error(label, prediction))).alias(name))
